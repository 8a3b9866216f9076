"""Dimension tables and review marts read from the gold rows.

All are grouped aggregates over the one-row-per-key gold table, combined
map-side before the shuffle; "latest" picks are struct maxima, not windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import is_blank, sha256_hex
from ledgerline.operators.latest import latest_per_key

CENTS = 2


def _round_sum(col: str) -> F.Column:
    return F.round(F.sum(col), CENTS)


def sorted_top(col: str, n: int = 10) -> F.Column:
    """Distinct non-null values, sorted, first n."""
    return F.slice(F.sort_array(F.collect_set(col)), 1, n)


def balance_identity() -> F.Column:
    return F.coalesce(F.col("account_id"), F.col("account_name"))


def current_balances(history: DataFrame) -> DataFrame:
    """Latest snapshot per account identity; liabilities shown negative."""
    rows = history.withColumn("account_identity", balance_identity())
    latest = latest_per_key(
        rows.drop("source_payload") if "source_payload" in rows.columns else rows,
        ["account_identity"], ["balance_date", "balance_time_utc", "balance_key"],
    )
    signed = F.when(F.col("account_class") == "liability", -F.abs("balance")).otherwise(F.col("balance"))
    return latest.withColumn("signed_balance", signed.cast("decimal(18,2)"))


def net_worth_by_institution(balances: DataFrame, hand_entries: DataFrame) -> DataFrame:
    """What each institution holds and is owed now, from current balances and accounts kept by hand.

    Liabilities count by their size, whichever sign they come with. Every account of another
    class, or of none, is an asset.
    """
    fed = balances.select("institution", "account_class", "balance", F.lit(0).alias("by_hand"), F.col("balance_date").alias("dated"))
    kept = hand_entries.where("kind = 'balance' AND amount IS NOT NULL")
    kept = kept.select("institution", "account_class", F.col("amount").alias("balance"), F.lit(1).alias("by_hand"), F.col("start_date").alias("dated"))
    owed = F.coalesce(F.lower("account_class") == "liability", F.lit(False))

    def total(amount: F.Column) -> F.Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)")

    sums = fed.unionByName(kept).groupBy("institution").agg(
        total(F.when(~owed, F.col("balance"))).alias("assets"), total(F.when(owed, F.abs("balance"))).alias("liabilities"),
        F.count("*").alias("account_count"), F.sum("by_hand").alias("manual_count"), F.min("dated").alias("oldest_balance_date"),
    )
    worth = (F.col("assets") - F.col("liabilities")).cast("decimal(28,2)").alias("net_worth")
    return sums.select("institution", "assets", "liabilities", worth, "account_count", "manual_count", "oldest_balance_date")


def monthly_net_worth(history: DataFrame) -> DataFrame:
    """Month-end net worth from each account's last snapshot inside the month, no carry-forward."""
    rows = history.select(
        F.last_day("balance_date").alias("month"), balance_identity().alias("account_identity"),
        "balance_date", "balance_time_utc", "balance_key", "balance", "account_class",
    )
    last = latest_per_key(rows, ["month", "account_identity"], ["balance_date", "balance_time_utc", "balance_key"])
    is_liab = F.coalesce(F.col("account_class") == "liability", F.lit(False))
    zero = F.lit(0).cast("decimal(18,2)")
    agg = last.groupBy("month").agg(
        F.sum(F.when(~is_liab, F.col("balance")).otherwise(zero)).alias("assets"),
        F.sum(F.when(is_liab, F.abs("balance")).otherwise(zero)).alias("liabilities"),
    )
    return agg.select(
        "month", (F.col("assets") - F.col("liabilities")).cast("decimal(28,2)").alias("net_worth"),
        F.col("assets").cast("decimal(28,2)"), F.col("liabilities").cast("decimal(28,2)"),
    )


def vendors(gold_level: DataFrame) -> DataFrame:
    """Vendor dimension keyed by vendor_id = SHA-256 of the lower-cased vendor name."""
    counts = (
        gold_level.where(F.col("canonical_category").isNotNull() & ~F.col("is_transfer"))
        .groupBy("vendor_id", "canonical_category")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # Most rows first, then the smallest name: the least (-count, name).
    primary = counts.groupBy("vendor_id").agg(
        F.min(F.struct((-F.col("_n")).alias("_k"), F.col("canonical_category").alias("_c"))).alias("_p")
    ).select("vendor_id", F.col("_p._c").alias("primary_category"))
    agg = gold_level.groupBy("vendor_id").agg(
        F.max("vendor_name").alias("vendor_name"),
        sorted_top("canonical_category").alias("observed_categories"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.countDistinct("account_id").alias("account_count"),
        F.countDistinct(F.trunc("transaction_date", "month")).alias("active_months"),
        _round_sum("spend_amount").cast("decimal(28,2)").alias("lifetime_spend"),
        _round_sum("income_amount").cast("decimal(28,2)").alias("lifetime_income"),
        F.round(F.avg(F.when(F.col("spend_amount") != 0, F.col("spend_amount"))), CENTS)
        .cast("decimal(28,2)").alias("average_purchase"),
        F.bool_or(
            (F.col("vendor_inference_source") == "override")
            | F.col("vendor_inference_source").startswith("alias:")
            | F.col("vendor_inference_source").startswith("rule:")
        ).alias("has_curated_identity"),
    )
    return agg.join(primary, "vendor_id", "left").select(
        "vendor_id", "vendor_name", "primary_category", "observed_categories", "first_transaction_date",
        "last_transaction_date", "transaction_count", "account_count", "active_months", "lifetime_spend",
        "lifetime_income", "average_purchase", "has_curated_identity",
    )


def account_key(account_id: str = "account_id", institution: str = "institution",
                account_name: str = "account_name") -> F.Column:
    fallback = sha256_hex(
        F.concat(F.coalesce(F.col(institution), F.lit("")), F.lit("|"), F.coalesce(F.col(account_name), F.lit("")))
    )
    return F.when(~is_blank(account_id), F.col(account_id)).otherwise(fallback)


def accounts(gold_level: DataFrame, current: DataFrame) -> DataFrame:
    """Account dimension: current balances full-outer-joined with transaction activity."""
    act = gold_level.withColumn("account_key", account_key()).groupBy("account_key").agg(
        F.max_by("account_name", F.when(F.col("account_name").isNotNull(), F.col("transaction_date"))).alias("t_name"),
        F.max_by("institution", F.when(F.col("institution").isNotNull(), F.col("transaction_date"))).alias("t_inst"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
        F.count(F.lit(1)).alias("transaction_count"),
        _round_sum("spend_amount").cast("decimal(28,2)").alias("lifetime_spend"),
        _round_sum("income_amount").cast("decimal(28,2)").alias("lifetime_income"),
    ).withColumn("_has_t", F.lit(True))
    bal = current.withColumn("account_key", account_key()).groupBy("account_key").agg(
        F.max(F.struct("balance_date", "balance_time_utc", "account_name", "institution", "signed_balance",
                       "account_type", "account_class")).alias("_b")
    ).select(
        "account_key", F.col("_b.account_name").alias("b_name"), F.col("_b.institution").alias("b_inst"),
        F.col("_b.balance_date").alias("balance_date"), F.col("_b.signed_balance").alias("signed_balance"),
        F.col("_b.account_type").alias("account_type"), F.col("_b.account_class").alias("account_class"),
        F.lit(True).alias("_has_b"),
    )
    j = bal.join(act, "account_key", "full")
    return j.select(
        "account_key",
        F.when(F.col("_has_b"), F.col("b_name")).otherwise(F.col("t_name")).alias("account_name"),
        F.when(F.col("_has_b"), F.col("b_inst")).otherwise(F.col("t_inst")).alias("institution"),
        "balance_date", "signed_balance", "first_transaction_date", "last_transaction_date",
        "transaction_count", "lifetime_spend", "lifetime_income",
        "account_type", "account_class",
        F.coalesce("_has_b", F.lit(False)).alias("has_balance_history"),
        F.coalesce("_has_t", F.lit(False)).alias("has_transactions"),
    )


ACCOUNT_COLUMNS = [
    "account_key", "account_name", "institution", "balance_date", "signed_balance", "first_transaction_date",
    "last_transaction_date", "transaction_count", "lifetime_spend", "lifetime_income",
]


def account_summary(accounts_df: DataFrame) -> DataFrame:
    return accounts_df.select(
        "account_key", "account_type", "account_class", F.col("balance_date").alias("balance_as_of"),
        "signed_balance", "transaction_count", "lifetime_spend", "lifetime_income", "has_balance_history",
        "has_transactions",
    )


def mapping_confidence(method: F.Column) -> F.Column:
    return (
        F.when(method == "override", 1.00)
        .when(method.startswith("alias:"), 0.99)
        .when(method.startswith("rule:"), 0.95)
        .when(method == "normalized_description", 0.50)
        .otherwise(0.10)
        .cast("double")
    )


def vendor_canonical_review(gold_level: DataFrame) -> DataFrame:
    """Observed raw vendor names rolled up to their canonical vendor and mapping method."""
    g = gold_level.groupBy(
        F.col("inferred_vendor_name").alias("observed_vendor_name"),
        F.col("vendor_name").alias("canonical_vendor_name"),
        F.col("vendor_inference_source").alias("mapping_method"),
    ).agg(
        sorted_top("canonical_category").alias("observed_categories"),
        F.count(F.lit(1)).alias("transaction_count"),
        _round_sum("spend_amount").cast("decimal(28,2)").alias("lifetime_spend"),
        F.min("transaction_date").alias("first_seen"),
        F.max("transaction_date").alias("last_seen"),
    )
    m = F.col("mapping_method")
    curated = (m == "override") | m.startswith("alias:") | m.startswith("rule:")
    return g.select(
        "observed_vendor_name", "canonical_vendor_name", "mapping_method",
        mapping_confidence(m).alias("confidence"),
        F.when(curated, "canonicalized").otherwise("needs_review").alias("review_status"),
        "observed_categories", "transaction_count", "lifetime_spend", "first_seen", "last_seen",
    )


def flow_review_queue(gold: DataFrame) -> DataFrame:
    """Gold rows whose flow is needs_review, with the evidence a reviewer needs.

    Ordered by absolute amount descending, then date descending, then key.
    """
    return gold.where(F.col("flow_type") == "needs_review").select(
        "transaction_key", "transaction_date", "vendor_name", "description", "amount", "cash_flow_direction",
        "category", "canonical_category", "category_kind", "flow_type", "flow_reason", "flow_confidence",
        "flow_evidence_aux_type", "flow_evidence_aux_category", "paired_transaction_key", "account_name",
        "institution",
    ).orderBy(F.abs("amount").desc(), F.col("transaction_date").desc(), F.col("transaction_key"))


def duplicate_counts(rows: DataFrame) -> DataFrame:
    """Rows sharing date, account identity, vendor and amount (account fields after backfill)."""
    return rows.groupBy(
        "transaction_date",
        F.coalesce("account_id", "account_name", F.lit("")).alias("account_identity"),
        "vendor_id",
        "amount",
    ).agg(F.count(F.lit(1)).alias("duplicate_count"))


def freshness(gold: DataFrame, as_of: dt.date) -> DataFrame:
    """Per (account name, mask): newest date, days since, rows in the last 30 days."""
    asof = F.lit(as_of).cast("date")
    g = gold.groupBy("account_name", "account_number_masked").agg(
        F.max("transaction_date").alias("latest_transaction"),
        F.count_if(F.col("transaction_date") >= F.date_sub(asof, 30)).alias("txns_last_30d"),
    )
    return g.select(
        "account_name", "account_number_masked", "latest_transaction",
        F.datediff(asof, "latest_transaction").cast("int").alias("days_since_latest"), "txns_last_30d",
    )


def source_freshness(gold: DataFrame, as_of: dt.date, known_states: DataFrame | None = None) -> DataFrame:
    """Freshness with optional known-state labels keyed by account mask."""
    f = freshness(gold, as_of)
    if known_states is None:
        return f.withColumn("known_state", F.lit(None).cast("string"))
    return f.join(known_states.select("account_number_masked", "known_state"), "account_number_masked", "left")


def mirror_health(gold: DataFrame, as_of: dt.date, stale_days: int = 4) -> DataFrame:
    """Exactly one row: newest transaction anywhere and whether the mirror looks stalled."""
    asof = F.lit(as_of).cast("date")
    g = gold.agg(F.max("transaction_date").alias("newest_transaction_anywhere"))
    days = F.datediff(asof, "newest_transaction_anywhere").cast("int")
    return g.select(
        "newest_transaction_anywhere", days.alias("days_since_newest"),
        F.coalesce(days >= stale_days, F.lit(False)).alias("mirror_suspect"),
    )
