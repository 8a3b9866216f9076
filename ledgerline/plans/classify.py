"""Classification: one category per transaction by a single precedence chain.

override > first matching rule > the source's own label > 'Uncategorized'.
Rules and overrides are input tables, so a household's choices are data, not code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerline.functions.text import blank_to_null, description_text, is_blank
from ledgerline.operators.latest import latest_of_long_rows, latest_per_key
from ledgerline.operators.rules import RuleList, regex_found

# Category labels that mark a movement between own accounts rather than spending.
TRANSFER_LABEL_PATTERN = "transfer|credit card payment"
# Category labels that mark money coming back.
REFUND_LABEL_PATTERN = "refund|reimbursement|reward"
# Of several rows of a key, the greatest by these columns is kept.
LATEST_ORDER = ["date_added", "transaction_date", "transaction_id"]


def is_transfer_label(category) -> F.Column:
    c = F.col(category) if isinstance(category, str) else category
    return F.lower(F.coalesce(c, F.lit(""))).rlike(TRANSFER_LABEL_PATTERN)


def is_refund_label(category, amount) -> F.Column:
    c = F.col(category) if isinstance(category, str) else category
    a = F.col(amount) if isinstance(amount, str) else amount
    return (a > 0) & F.lower(F.coalesce(c, F.lit(""))).rlike(REFUND_LABEL_PATTERN)


def _rule_condition(rule: Row) -> F.Column:
    amount = F.col("amount")
    holds = regex_found(description_text("description", "full_description"), rule["description_regex"])
    holds = holds & regex_found(F.col("account_name"), rule["account_regex"])
    if rule["min_absolute_amount"] is not None:
        holds = holds & (F.abs(amount) >= rule["min_absolute_amount"])
    if rule["max_absolute_amount"] is not None:
        holds = holds & (F.abs(amount) <= rule["max_absolute_amount"])
    sides = {None: F.lit(True), "any": F.lit(True), "expense": amount < 0, "income": amount > 0}
    direction = rule["direction"]
    return holds & sides.get(direction if direction is None else direction.lower(), F.lit(False))


def _class_rules(rules: DataFrame) -> RuleList:
    columns = [
        "rule_id", "priority", "category", "subcategory", "description_regex", "account_regex", "min_absolute_amount",
        "max_absolute_amount", "direction", "enabled",
    ]
    return RuleList.read(rules.select(*columns), ["priority", "rule_id"])


def _first_rules(ledger: DataFrame, rules: RuleList) -> DataFrame:
    """Per transaction key with a match, the place of the rule that comes first; rows sharing a key pool their matches."""
    matched = ledger.select("transaction_key", rules.first(_rule_condition).alias("_rule")).where("_rule IS NOT NULL")
    return matched.groupBy("transaction_key").agg(F.min("_rule").alias("_rule"))


def rule_matches(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Per transaction key, the enabled rule that matches first by (priority, rule_id)."""
    listed = _class_rules(rules)
    columns = ["rule_id", "category", "subcategory"]
    return _first_rules(ledger, listed).select("transaction_key", *[listed.value("_rule", c).alias(c) for c in columns])


def latest_overrides(override_log: DataFrame) -> DataFrame:
    """Current hand correction per (kind, key): latest created_at, ties to the greatest value."""
    cols = ["override_type", "transaction_key", "value", "subcategory", "notes", "created_at"]
    return latest_per_key(override_log.select(*cols), ["override_type", "transaction_key"], ["created_at", "value"])


def overrides_of_kind(override_log: DataFrame, kind: str) -> DataFrame:
    return latest_overrides(override_log.where(F.col("override_type") == kind)).drop("override_type")


def _decide(rows: DataFrame, rules: RuleList, override_log: DataFrame, columns: list[str]) -> DataFrame:
    """Category, subcategory and deciding source of rows that carry the place of their key's rule in `_rule`."""
    o = overrides_of_kind(override_log, "category").select(
        "transaction_key", F.col("value").alias("_o_value"), F.col("subcategory").alias("_o_sub"),
        F.lit(True).alias("_o_hit"),
    )
    category = F.coalesce(
        blank_to_null("_o_value"), blank_to_null(rules.value("_rule", "category")), blank_to_null("source_category"),
        F.lit("Uncategorized"),
    )
    subcategory = F.coalesce(blank_to_null("_o_sub"), blank_to_null(rules.value("_rule", "subcategory")))
    source = (
        F.when(F.col("_o_hit").isNotNull(), F.lit("override"))
        .when(F.col("_rule").isNotNull(), F.concat(F.lit("rule:"), rules.value("_rule", "rule_id")))
        .when(~is_blank("source_category"), F.lit("source"))
        .otherwise(F.lit("uncategorized"))
    )
    decided = {"category": category, "subcategory": subcategory, "classification_source": source}
    return rows.join(o, "transaction_key", "left").select(*[decided[c].alias(c) if c in decided else c for c in columns])


DECIDED_COLUMNS = ["category", "subcategory", "classification_source"]


def classify(ledger: DataFrame, rules: DataFrame, override_log: DataFrame) -> DataFrame:
    """Every ledger row with its category, subcategory and the source that decided it."""
    listed = _class_rules(rules)
    rows = ledger.join(_first_rules(ledger, listed), "transaction_key", "left")
    return _decide(rows, listed, override_log, [*ledger.columns, *DECIDED_COLUMNS])


def classify_latest(ledger: DataFrame, rules: DataFrame, override_log: DataFrame, frequent_keys: Sequence[str] = ()) -> DataFrame:
    """The same rows as `deduplicate(classify(...))`, with each ledger row shuffled once.

    What decides a category is the same for all rows of a key, except their own label. So the
    latest row and the first rule of a key are found together, and only that row is classified.
    `frequent_keys` are those with very many rows.
    """
    listed = _class_rules(rules)
    rows = ledger.withColumns({"_rule": listed.first(_rule_condition), "n_delivered": F.lit(1).cast("bigint")})
    pooled = {"_rule": F.min("_rule"), "n_delivered": F.sum("n_delivered")}
    latest = latest_of_long_rows(rows, "transaction_key", LATEST_ORDER, pooled, frequent_keys)
    return _decide(latest, listed, override_log, [*ledger.columns, *DECIDED_COLUMNS, "n_delivered"])


def spending(classified: DataFrame) -> DataFrame:
    """Outflows as positive spend, flagged when the category names a transfer or card payment."""
    return classified.where(F.col("amount") < 0).select(
        "transaction_key", "transaction_date", "category",
        (-F.col("amount")).cast("decimal(18,2)").alias("spend_amount"),
        is_transfer_label("category").alias("is_transfer"),
    )


def deduplicate(classified: DataFrame) -> DataFrame:
    """One row per transaction key: latest date_added, then date, then transaction id.

    Null sorts lowest; remaining columns break ties so the pick is deterministic.
    `n_delivered` counts the rows that carried the key; rows that have a count already bring
    it along, so applying this again changes nothing.
    """
    if "n_delivered" not in classified.columns:
        return latest_per_key(classified, ["transaction_key"], LATEST_ORDER, count_as="n_delivered")
    delivered = classified.groupBy("transaction_key").agg(F.sum("n_delivered").alias("n_delivered"))
    latest = latest_per_key(classified.drop("n_delivered"), ["transaction_key"], LATEST_ORDER).withColumnRenamed("transaction_key", "_key")
    joined = latest.join(delivered, latest["_key"].eqNullSafe(delivered["transaction_key"]))
    return joined.select(*classified.columns)
