"""Flags of transactions and the judgement of the rule-based reviewer. All transactions are made up for the tests."""

import datetime as dt

from ledgerline.plans import reports

GOLD = (
    "transaction_key string, transaction_date date, vendor_id string, vendor_name string, account_id string, account_name string, amount double, flow_expense_amount double, "
    "flow_type string, flow_confidence double, category_id string, canonical_category string, classification_source string"
)


def row(key, day, vendor, amount, flow="expense", confidence=0.9, category="food", source="rule:R1"):
    spent = -amount if flow == "expense" else 0.0
    return (key, dt.date(2026, 6, 1) + dt.timedelta(day), vendor, vendor.title(), "a", None, amount, spent, flow, confidence, category, category.title(), source)


def test_sources_of_categories_by_spending(spark):
    gold = spark.createDataFrame([
        row("1", 1, "a", -30.0), row("2", 1, "a", -10.0, category="rent", source="rule:R2"), row("3", 1, "b", -60.0, source="source"),
        row("4", 1, "b", 90.0, "refund", source="override"),
    ], GOLD)
    assert [tuple(r)[1:] for r in reports.classification_sources(gold).collect()] == [(False, 60, 0.6, 1, "Food"), (True, 40, 0.4, 2, "Food")]
