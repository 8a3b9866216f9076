"""Flow types, reasons and confidences of single rows, made up for the test."""

from decimal import Decimal

from ledgerline.plans.flow import FlowConfig
from ledgerline.plans.gold import assign_flows

SCHEMA = """i int, amount decimal(18,2), description string, full_description string, vendor_name string, category_id string,
    category_kind string, flow_evidence_aux_type string, paired_transaction_key string"""


def test_each_signal_gives_its_flow(spark):
    cases = [
        (0, "x", None, "groceries", "expense", None, None, "adjustment", "no_money_moved", 1.0),
        (None, "x", None, None, None, None, None, "needs_review", "no_amount", 0.25),
        (-5, "pocketpay payment 1", "Pocketpay", "groceries", "expense", None, None, "internal_transfer", "fills_wallet", 0.86),
        (9, "AUTOPAY PAYMENT - THANK YOU", None, "transfer", "transfer", None, None, "credit_card_payment", "text_card_bill", 0.95),
        (-9, "shop", None, "groceries", "expense", "internal transfer", None, "internal_transfer", "label_transfer", 0.81),
        (9, "shop", None, "groceries", "expense", "regular", None, "refund_reimbursement", "label_purchase", 0.95),
        (9, "Tern Analytics payroll PPD ID 1", None, "paycheck", "income", None, None, "earned_income", "text_wages", 0.95),
        (9, "Interest payment", None, None, None, None, None, "investment_income", "text_returns", 0.95),
        (-9, "Pinecrest Securities deposit", None, None, None, None, None, "investment_activity", "text_securities", 0.85),
        (-9, "ATM 12", None, None, None, None, None, "cash_withdrawal", "text_cash", 0.85),
        (9, "x", None, "transfer", "transfer", None, "k", "internal_transfer", "opposite_leg", 0.95),
        (9, "Online transfer from xxxx1", None, "transfer", "transfer", None, None, "internal_transfer", "text_own_accounts", 0.85),
        (9, "Mobile deposit check 1", None, "unclassified", "expense", None, None, "needs_review", "direction_only", 0.5),
        (9, "x", None, "dividends", "income", None, None, "investment_income", "category_returns", 0.85),
        (9, "x", None, "refunds", "income", None, None, "refund_reimbursement", "category_refund", 0.85),
        (-9, "x", None, "credit_card_payment", "transfer", None, None, "credit_card_payment", "category_card", 0.8),
        (-9, "x", None, "groceries", "expense", None, None, "expense", "category_spending", 0.9),
        (-9, None, None, None, None, None, None, "expense", "direction_only", 0.5),
    ]
    rows = [(i, None if c[0] is None else Decimal(c[0]), c[1], None, *c[2:7]) for i, c in enumerate(cases)]
    got = {r.i: (r.flow_type, r.flow_reason, r.flow_confidence) for r in assign_flows(spark.createDataFrame(rows, SCHEMA), FlowConfig()).collect()}
    assert got == {i: c[7:] for i, c in enumerate(cases)}
