"""Flow typing: what a money movement is, independent of its spending category.

Several things speak for a flow: the words of the description, the label of the second export,
the category, an opposite movement on another account, or only the direction. Each is a Signal
that says what money coming in and money going out would mean, and how far it can be trusted.

The first signal that holds decides the type. The reason is the most trusted signal that agrees
with the type, and the confidence is that trust, lowered if another signal speaks for another type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import computed_once, description_text

# Flow types a reviewer may suggest; manual overrides may also use capital_proceeds.
FLOW_TYPES = [
    "expense", "earned_income", "investment_income", "refund_reimbursement", "internal_transfer",
    "credit_card_payment", "investment_activity", "cash_withdrawal", "adjustment", "needs_review",
]

LEAST_CONFIDENCE = 0.25


@dataclass(frozen=True)
class FlowConfig:
    """Names and words of a household's own ledger; patterns meet the lower-cased description."""

    # Payments to these only fill a wallet, whose own feed lists what was bought.
    wallet_vendors: tuple[str, ...] = ("Pocketpay",)
    wages: str = r"\bpayroll\b|trust distribution"
    returns: str = r"^dividend|^interest\b"
    card_bill: str = r"payment to card|payment - thank you"
    own_accounts: str = r"^online transfer (to|from)\b|\bsweep$"
    securities: str = r"\bsecurities\b"
    cash: str = r"\batm\b|cash withdrawal"
    checks: str = r"^mobile deposit"


#: The fields of FlowConfig that are patterns of the description.
TEXT_PATTERNS = ("wages", "returns", "card_bill", "own_accounts", "securities", "cash", "checks")
TEXT_SIGNS = [f"text_has_{name}" for name in TEXT_PATTERNS]


def with_text_signs(rows: DataFrame, cfg: FlowConfig) -> DataFrame:
    """Add whether the description has each pattern, so that later steps need not move the text."""
    text = F.lower(description_text("description", "full_description"))
    signs = computed_once(text, lambda t: F.struct(*[t.rlike(getattr(cfg, name)).alias(sign) for sign, name in zip(TEXT_SIGNS, TEXT_PATTERNS)]))
    return rows.withColumn("_signs", signs).select(*[c for c in rows.columns if c not in TEXT_SIGNS], *[f"_signs.{sign}" for sign in TEXT_SIGNS])


@dataclass(frozen=True)
class Signal:
    """What money in and money out mean if the condition holds; None where it says nothing."""

    reason: str
    holds: Column
    money_in: str | None
    money_out: str | None
    trust: float

    def meaning(self) -> Column:
        amount = F.col("amount")
        return F.when(self.holds & (amount > 0), F.lit(self.money_in)).when(self.holds & (amount < 0), F.lit(self.money_out))


def _signals(cfg: FlowConfig) -> list[Signal]:
    """All signals, those that decide first at the top."""
    category, kind = F.col("category_id"), F.col("category_kind")
    label = F.col("flow_evidence_aux_type")
    wallet = F.col("vendor_name").isin(*cfg.wallet_vendors)
    return [
        Signal("fills_wallet", wallet, "internal_transfer", "internal_transfer", 0.95),
        Signal("text_card_bill", F.col("text_has_card_bill"), "credit_card_payment", "credit_card_payment", 0.95),
        Signal("label_transfer", label == "internal transfer", "internal_transfer", "internal_transfer", 0.9),
        Signal("label_purchase", label == "regular", "refund_reimbursement", "expense", 0.95),
        Signal("text_wages", F.col("text_has_wages"), "earned_income", "earned_income", 0.95),
        Signal("text_returns", F.col("text_has_returns"), "investment_income", "investment_income", 0.95),
        Signal("text_securities", F.col("text_has_securities"), "investment_activity", "investment_activity", 0.9),
        Signal("text_cash", F.col("text_has_cash"), None, "cash_withdrawal", 0.9),
        Signal("opposite_leg", F.col("paired_transaction_key").isNotNull(), "internal_transfer", "internal_transfer", 0.95),
        Signal("text_own_accounts", F.col("text_has_own_accounts"), "internal_transfer", "internal_transfer", 0.85),
        Signal("text_check", F.col("text_has_checks"), "needs_review", None, 0.4),
        Signal("category_returns", category.isin("interest_income", "dividends"), "investment_income", "investment_income", 0.85),
        Signal("category_refund", category == "refunds", "refund_reimbursement", "expense", 0.85),
        Signal("category_card", category == "credit_card_payment", "credit_card_payment", "credit_card_payment", 0.85),
        Signal("category_transfer", kind == "transfer", "needs_review", "needs_review", 0.4),
        Signal("category_income", kind == "income", "needs_review", "needs_review", 0.4),
        Signal("category_spending", (kind == "expense") & (category != "unclassified"), "refund_reimbursement", "expense", 0.9),
        Signal("direction_only", F.lit(True), "needs_review", "expense", 0.5),
    ]


def add_flows(rows: DataFrame, cfg: FlowConfig = FlowConfig()) -> DataFrame:
    """Add flow_type, flow_reason and flow_confidence to rows with the columns of `with_text_signs`.

    An amount of zero moves nothing and is an adjustment; a row without an amount needs review.
    The confidence goes from LEAST_CONFIDENCE to 1; a contrary signal costs a tenth of its trust.
    """
    signals = {f"_signal_{i}": s for i, s in enumerate(_signals(cfg))}
    rows = rows.withColumns({c: s.meaning() for c, s in signals.items()})
    still = F.col("amount") == 0
    rows = rows.withColumn("flow_type", F.when(still, "adjustment").otherwise(F.coalesce(*signals, F.lit("needs_review"))))
    # The most trusted first; of equal trust, the last by name.
    trusted = sorted(signals.items(), key=lambda item: (item[1].trust, item[1].reason), reverse=True)
    agrees = {c: F.col(c) == F.col("flow_type") for c in signals}
    reason = F.coalesce(*[F.when(agrees[c], s.reason) for c, s in trusted], F.lit("no_amount"))
    trust = F.coalesce(*[F.when(agrees[c], s.trust) for c, s in trusted])
    against = F.coalesce(*[F.when(~agrees[c] & (F.col(c) != "needs_review"), s.trust) for c, s in trusted], F.lit(0.0))
    score = F.greatest(F.lit(LEAST_CONFIDENCE), F.round(trust - against / 10, 2))
    return rows.withColumns({
        "flow_reason": F.when(still, "no_money_moved").otherwise(reason),
        "flow_confidence": F.when(still, 1.0).otherwise(score),
    }).drop(*signals)


def flow_measures(flow_col: str = "flow_type", amount_col: str = "amount") -> list[Column]:
    """Expense, income, refund, transfer, investment-activity and capital-proceeds measures."""
    ft, a = F.col(flow_col), F.col(amount_col)
    zero = F.lit(0).cast("decimal(18,2)")
    return [
        F.when(ft == "expense", -a).otherwise(zero).alias("flow_expense_amount"),
        F.when(ft.isin("earned_income", "investment_income"), a).otherwise(zero).alias("flow_income_amount"),
        F.when(ft == "refund_reimbursement", a).otherwise(zero).alias("flow_refund_amount"),
        F.when(ft.isin("internal_transfer", "credit_card_payment"), F.abs(a)).otherwise(zero).alias(
            "flow_transfer_amount"
        ),
        F.when(ft == "investment_activity", F.abs(a)).otherwise(zero).alias("flow_investment_activity_amount"),
        F.when(ft == "capital_proceeds", a).otherwise(zero).alias("flow_capital_proceeds_amount"),
    ]
