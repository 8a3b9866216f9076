"""Saved reports and documented analytics over the classified and gold rows.

Relative windows always take an explicit `as_of`; nothing reads the clock.
Top-k reports end in orderBy().limit(), which Spark plans as a per-partition
top-k followed by a merge of k rows per task (TakeOrderedAndProject), never a
global sort of the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import norm_key
from ledgerline.plans.marts import CENTS, sorted_top

UNCATEGORIZED_LABEL = "Uncategorized"


def _date(d) -> F.Column:
    return F.lit(d).cast("date")


def monthly_spending(spend_rows: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Spend per calendar month and category over the last `months` months, transfers left out."""
    since = F.add_months(_date(as_of), -months)
    rows = spend_rows.where((F.col("transaction_date") >= since) & ~F.col("is_transfer"))
    return rows.groupBy(F.trunc("transaction_date", "month").alias("month"), "category").agg(
        F.round(F.sum("spend_amount"), CENTS).cast("decimal(28,2)").alias("spending"),
        F.count(F.lit(1)).alias("transactions"),
    )


def uncategorized(classified: DataFrame, as_of: dt.date, days: int = 90, top: int = 50) -> DataFrame:
    """Raw merchant texts with the most uncategorised spend in the last `days` days."""
    rows = classified.where(
        (F.col("amount") < 0)
        & (F.col("category") == UNCATEGORIZED_LABEL)
        & (F.col("transaction_date") >= F.date_sub(_date(as_of), days))
        & ~F.lower(F.col("category")).rlike("transfer|credit card payment")
    ).select(F.coalesce("description", "full_description").alias("merchant"), (-F.col("amount")).alias("spend"))
    g = rows.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.round(F.sum("spend"), CENTS).cast("decimal(28,2)").alias("spending"),
        F.round(F.avg("spend"), CENTS).cast("decimal(28,2)").alias("average_spend"),
    )
    return g.orderBy(F.col("spending").desc(), F.col("merchant").asc_nulls_first()).limit(top)


def top_vendors(vendors_df: DataFrame, top: int = 100) -> DataFrame:
    return (
        vendors_df.where(F.col("lifetime_spend") > 0)
        .orderBy(F.col("lifetime_spend").desc(), "vendor_name", "vendor_id")
        .limit(top)
        .select("vendor_id", "vendor_name", "primary_category", "transaction_count", "active_months",
                "lifetime_spend", "average_purchase", "last_transaction_date")
    )


def vendor_review_queue(review: DataFrame, top: int = 250) -> DataFrame:
    return (
        review.where(F.col("review_status") == "needs_review")
        .orderBy(
            F.col("transaction_count").desc(), F.col("lifetime_spend").desc(),
            F.col("observed_vendor_name").asc_nulls_first(), F.col("canonical_vendor_name").asc_nulls_first(),
            F.col("mapping_method").asc_nulls_first(),
        )
        .limit(top)
        .select("observed_vendor_name", "canonical_vendor_name", "mapping_method", "confidence",
                "observed_categories", "transaction_count", "lifetime_spend", "first_seen", "last_seen")
    )


def classification_sources(gold: DataFrame) -> DataFrame:
    """What decided the category of how much spending, largest part first.

    decided_by is the layer that gave the category, all rules as one. settled tells whether
    somebody chose it on purpose, be it for this row, its vendor or its pattern; the rest still
    rests on what the bank or nobody said. main_category is where most of that spending went.
    """
    layer = F.substring_index("classification_source", ":", 1).alias("decided_by")
    parts = gold.where("flow_type = 'expense'").groupBy(layer, "canonical_category").agg(F.sum("flow_expense_amount").alias("amount"), F.count("*").alias("rows"))
    layers = parts.groupBy("decided_by").agg(
        F.sum("amount").cast("decimal(28,2)").alias("spending"), F.sum("rows").alias("expenses"),
        F.max_by("canonical_category", F.struct("amount", "canonical_category")).alias("main_category"),
    )
    share = F.try_divide(F.col("spending").cast("double"), F.sum("spending").over(Window.partitionBy()).cast("double"))  # a row for each layer
    settled = F.col("decided_by").isin("override", "vendor_map", "rule", "aux")
    return layers.select("decided_by", settled.alias("settled"), "spending", share.alias("spending_share"), "expenses", "main_category").orderBy(F.desc("spending"))


def flow_summary(gold: DataFrame) -> DataFrame:
    return gold.groupBy("flow_type").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(F.col("amount") < 0).alias("outflows"),
        F.count_if(F.col("amount") > 0).alias("inflows"),
        F.count_if(F.col("amount") == 0).alias("zero_amounts"),
        F.round(F.sum("amount"), CENTS).cast("decimal(28,2)").alias("signed_total"),
        F.round(F.avg("flow_confidence"), 3).alias("average_confidence"),
    ).orderBy(F.col("transaction_count").desc(), "flow_type")


def spend_by_category(gold_level: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    rows = gold_level.where(
        F.col("transaction_date").between(_date(start), _date(end)) & (F.col("spend_amount") > 0)
    )
    return rows.groupBy("parent_category", "canonical_category").agg(
        F.sum("spend_amount").cast("decimal(28,2)").alias("spend"), F.count(F.lit(1)).alias("transaction_count")
    )


def top_spend_vendor(gold: DataFrame) -> DataFrame:
    """The vendor with the greatest expense total (ties to the smallest name), as a one-row frame."""
    g = gold.where(F.col("flow_type") == "expense").groupBy("vendor_name").agg(
        F.sum("flow_expense_amount").alias("_s")
    )
    return g.agg(F.min(F.struct((-F.col("_s")).alias("_k"), F.col("vendor_name").alias("v"))).alias("_p")).select(
        F.col("_p.v").alias("vendor_name")
    )


def vendor_over_time(gold: DataFrame, as_of: dt.date, vendor: str | None = None, months: int = 12) -> DataFrame:
    """Monthly expense total and count for one resolved vendor over the last `months` months.

    Without a vendor name the vendor with the largest expense total is reported.
    """
    since = F.add_months(_date(as_of), -months)
    rows = gold.where((F.col("flow_type") == "expense") & (F.col("transaction_date") >= since))
    chosen = (
        gold.sparkSession.createDataFrame([(vendor,)], "vendor_name string") if vendor else top_spend_vendor(gold)
    )
    rows = rows.join(F.broadcast(chosen), "vendor_name", "left_semi")
    return rows.groupBy("vendor_name", F.trunc("transaction_date", "month").alias("month")).agg(
        F.round(F.sum("flow_expense_amount"), CENTS).cast("decimal(28,2)").alias("spend"),
        F.count(F.lit(1)).alias("transactions"),
    )


def months_in_range(start: dt.date, end: dt.date) -> int:
    return (end.year - start.year) * 12 + (end.month - start.month) + 1


def income_for_range(
    gold: DataFrame, start: dt.date, end: dt.date, manual_income: DataFrame | None = None
) -> DataFrame:
    """Earned and investment income in [start, end] plus hand-kept income prorated by months.

    Hand-kept income (`monthly_amount` per `source`) is off-feed money, so it is added, not
    netted: monthly_amount x months in range.
    """
    rows = gold.where(
        F.col("flow_type").isin("earned_income", "investment_income")
        & F.col("transaction_date").between(_date(start), _date(end))
    )
    ledger = rows.groupBy(F.col("flow_type").alias("income_source")).agg(
        F.round(F.sum("flow_income_amount"), CENTS).cast("decimal(28,2)").alias("total"),
        F.count(F.lit(1)).alias("transactions"),
    ).withColumn("origin", F.lit("ledger"))
    if manual_income is None:
        return ledger.select("origin", "income_source", "total", "transactions")
    n = months_in_range(start, end)
    manual = manual_income.select(
        F.lit("manual").alias("origin"),
        F.col("source").alias("income_source"),
        F.round(F.col("monthly_amount").cast("decimal(18,2)") * n, CENTS).cast("decimal(28,2)").alias("total"),
        F.lit(None).cast("bigint").alias("transactions"),
    )
    return ledger.select("origin", "income_source", "total", "transactions").unionByName(manual)


def silent_vendors(gold: DataFrame, as_of: dt.date, min_months: int = 6, quiet_days: int = 45) -> DataFrame:
    """Vendors billed in at least `min_months` of the last 12 months and quiet for over `quiet_days`."""
    since = F.add_months(_date(as_of), -12)
    monthly = gold.where((F.col("flow_type") == "expense") & (F.col("transaction_date") >= since)).groupBy(
        "vendor_name", F.trunc("transaction_date", "month").alias("month")
    ).agg(F.avg(F.abs("amount")).alias("avg_amount"), F.max("transaction_date").alias("last_date"))
    g = monthly.groupBy("vendor_name").agg(
        F.count(F.lit(1)).alias("months_billed"),
        F.round(F.avg("avg_amount"), CENTS).cast("decimal(28,2)").alias("typical_amount"),
        F.max("month").alias("last_month_billed"),
        F.datediff(_date(as_of), F.max("last_date")).alias("days_since"),
    )
    return g.where((F.col("months_billed") >= min_months) & (F.col("days_since") > quiet_days))


def income_reliability(gold: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per income source (vendor), months paid out of months in the range; a month with only a reversal is not paid."""
    n = months_in_range(start, end)
    rows = gold.where(
        (F.col("flow_type") == "earned_income") & F.col("transaction_date").between(_date(start), _date(end))
    )
    g = rows.groupBy(F.col("vendor_name").alias("income_source")).agg(
        F.countDistinct(F.when(F.col("amount") > 0, F.trunc("transaction_date", "month"))).alias("months_paid"),
        F.round(F.sum("amount"), CENTS).cast("decimal(28,2)").alias("total"),
    )
    return g.select(
        "income_source", "months_paid", F.lit(n).cast("bigint").alias("months_in_range"),
        (F.col("months_paid") / F.lit(n)).alias("reliability"), "total",
    )


def amortized_spending(gold: DataFrame, schedule: DataFrame) -> DataFrame:
    """Spread scheduled lump payments evenly over their inclusive months.

    `schedule` rows: amortization_id, transaction_key, start_date, end_date, label, enabled.
    Slices are unrounded doubles so they add back up to each payment's spend.
    """
    s = schedule.where(F.col("enabled"))
    j = s.join(gold.select("transaction_key", "flow_expense_amount", "vendor_name"), "transaction_key", "inner")
    start = F.trunc("start_date", "month")
    span = (
        (F.year("end_date") - F.year("start_date")) * 12 + (F.month("end_date") - F.month("start_date")) + 1
    )
    out = j.withColumn("span_months", span).withColumn(
        "month", F.explode(F.sequence(start, F.trunc("end_date", "month"), F.expr("interval 1 month")))
    )
    return out.select(
        "amortization_id", "transaction_key", "label", "vendor_name", "month", "span_months",
        (F.col("flow_expense_amount").cast("double") / F.col("span_months")).alias("amortized_amount"),
        F.col("flow_expense_amount").alias("payment_spend"),
    )


def monthly_cost_tiers(
    gold: DataFrame, schedule: DataFrame, as_of: dt.date, fixed_min_months: int = 10
) -> DataFrame:
    """Monthly cost in three tiers over the last 12 months, reported apart, never summed together.

    fixed: spend of vendors billed in at least `fixed_min_months` of the 12 months (actual cash);
    amortised: scheduled lump payments spread over their months (payments themselves are left out
    of the cash tiers); seasonal: the prior year's spend in the same calendar month on all other
    vendors.
    """
    asof = _date(as_of)
    since = F.add_months(asof, -12)
    expense = gold.where(F.col("flow_type") == "expense").select(
        "transaction_key", "vendor_name", "transaction_date", F.col("flow_expense_amount").alias("spend"),
        F.trunc("transaction_date", "month").alias("month"),
    )
    scheduled = schedule.where(F.col("enabled")).select("transaction_key").distinct()
    cash = expense.join(scheduled, "transaction_key", "left_anti")
    recent = cash.where((F.col("transaction_date") >= since) & (F.col("transaction_date") < asof))
    regular = recent.groupBy("vendor_name").agg(F.countDistinct("month").alias("_m")).where(
        F.col("_m") >= fixed_min_months
    ).select("vendor_name")
    fixed = recent.join(regular, "vendor_name", "left_semi").groupBy("month").agg(
        F.sum("spend").cast("double").alias("amount")
    ).withColumn("tier", F.lit("fixed"))
    prior = cash.where(
        (F.col("transaction_date") >= F.add_months(since, -12)) & (F.col("transaction_date") < since)
    ).join(regular, "vendor_name", "left_anti")
    seasonal = prior.groupBy(F.add_months("month", 12).alias("month")).agg(
        F.sum("spend").cast("double").alias("amount")
    ).withColumn("tier", F.lit("seasonal"))
    amort = amortized_spending(gold, schedule).where((F.col("month") >= since) & (F.col("month") < asof)).groupBy(
        "month"
    ).agg(F.sum("amortized_amount").alias("amount")).withColumn("tier", F.lit("amortized"))
    return fixed.unionByName(amort).unionByName(seasonal).select("month", "tier", "amount")


def runway_scenarios(
    gold: DataFrame, current: DataFrame, scenarios: DataFrame, as_of: dt.date, liquid_types=("checking", "savings",
                                                                                              "investment")
) -> DataFrame:
    """Months of runway per scenario: (liquid balance - reserved tax) / stressed monthly cost.

    liquid = current asset balances on liquid account types; reserved tax = reserve_rate x
    earned income of the last 12 months; monthly cost = mean monthly expense of the last 12
    months, trimmed by `spend_trim` and stressed by `cost_stress`. `scenarios` columns:
    scenario, reserve_rate, spend_trim, cost_stress.
    """
    asof = _date(as_of)
    since = F.add_months(asof, -12)
    liquid = current.where(
        (F.coalesce(F.col("account_class"), F.lit("")) != "liability")
        & F.lower(F.col("account_type")).isin(list(liquid_types))
    ).agg(F.sum("signed_balance").cast("double").alias("liquid_balance"))
    recent = gold.where((F.col("transaction_date") >= since) & (F.col("transaction_date") < asof))
    flows = recent.agg(
        F.sum(F.when(F.col("flow_type") == "earned_income", F.col("amount"))).cast("double").alias("earned_income"),
        (F.sum(F.col("flow_expense_amount")).cast("double") / F.lit(12.0)).alias("monthly_cost"),
    )
    facts = liquid.join(flows, how="inner")
    s = scenarios.join(F.broadcast(facts), how="inner")
    stressed = F.col("monthly_cost") * (1 - F.col("spend_trim")) * (1 + F.col("cost_stress"))
    reserved = F.col("reserve_rate") * F.coalesce(F.col("earned_income"), F.lit(0.0))
    return s.select(
        "scenario", "reserve_rate", "spend_trim", "cost_stress", "liquid_balance",
        reserved.alias("reserved_tax"), stressed.alias("stressed_monthly_cost"),
        ((F.col("liquid_balance") - reserved) / stressed).alias("runway_months"),
    )


def conservation_check(base: DataFrame, evidence: DataFrame) -> DataFrame:
    """One row proving reclassification keeps the row count and total spend."""
    def spend(df: DataFrame) -> F.Column:
        a = F.col("amount")
        return F.sum(F.when((a < 0) & ~F.col("is_transfer"), -a).otherwise(F.lit(0).cast("decimal(18,2)")))

    before = base.agg(F.count(F.lit(1)).alias("rows_before"), spend(base).alias("spend_before"))
    after = evidence.agg(F.count(F.lit(1)).alias("rows_after"), spend(evidence).alias("spend_after"))
    j = before.join(after, how="inner")
    return j.select(
        "rows_before", "rows_after",
        F.col("spend_before").cast("decimal(28,2)"), F.col("spend_after").cast("decimal(28,2)"),
        ((F.col("rows_before") == F.col("rows_after")) & (F.col("spend_before") == F.col("spend_after"))).alias(
            "conserved"
        ),
    )


def category_mappings(category_aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    c = catalog.select(
        "category_id", F.col("category_name").alias("canonical_category"),
        F.col("parent_category").alias("canonical_parent"), "category_kind",
    )
    return category_aliases.join(c, "category_id", "inner").select(
        "source_system", "source_parent_category", "source_category", "canonical_category", "canonical_parent",
        "category_kind", "active",
    )


def vendor_category_candidates(
    gold: DataFrame, matches: DataFrame, vendor_category_map: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Every expense vendor that no map entry, rule or correction categorises, with a proposal.

    `export_category` is the category that most matched export rows of the vendor carry.
    `variant_of` is the mapped vendor whose name, as letters and digits, is the longest proper
    beginning of this vendor's. `share_so_far` is the part of the spend that is covered by
    mapping this vendor and all with more spend. `proposal` says what to do: `use alias`,
    `map as exported`, `map by hand`, or `leave` for vendors seen once.
    """
    open_rows = gold.where(
        (F.col("flow_type") == "expense")
        & F.col("classification_source").isin("source", "aux:reviewed", "uncategorized")
        & ~F.col("vendor_name").startswith("Unresolved Vendor ")
    )
    vendors = open_rows.groupBy("vendor_name").agg(
        F.count("*").alias("transactions"),
        F.sum("flow_expense_amount").cast("decimal(28,2)").alias("spend"),
        F.max("transaction_date").alias("last_seen"),
    )
    names = catalog.where("active AND category_id <> 'unclassified'").select("category_id", "category_name")
    exported = (
        matches.join(gold.select("transaction_key", "vendor_name"), "transaction_key")
        .groupBy("vendor_name", F.col("aux_category_id").alias("category_id")).agg(F.count("*").alias("rows"))
        .join(F.broadcast(names), "category_id")
        .groupBy("vendor_name").agg(F.max_by("category_name", F.struct("rows", "category_name")).alias("export_category"))
    )
    mapped = vendor_category_map.where("enabled").select(
        norm_key("vendor_name").alias("start"), F.col("vendor_name").alias("mapped_name")
    )
    key = norm_key("vendor_name")
    starts = vendors.where(F.length(key) > 1).select(
        "vendor_name", key.alias("key"), F.explode(F.sequence(F.lit(1), F.length(key) - 1)).alias("length")
    )
    variants = starts.withColumn("start", F.expr("left(key, length)")).join(mapped, "start").groupBy("vendor_name").agg(
        F.max_by("mapped_name", F.struct("length", "mapped_name")).alias("variant_of")
    )
    # running sums within bands of similar spend, on top of the sums of the bands above
    band = F.floor(F.log2(F.greatest(F.col("spend").cast("double"), F.lit(1.0))) * 8)
    banded = vendors.withColumn("band", band)
    above = Window.orderBy(F.desc("band"))
    bands = banded.groupBy("band").agg(F.sum("spend").alias("band_spend")).select(
        "band",
        (F.sum("band_spend").over(above) - F.col("band_spend")).alias("spend_above"),
        F.sum("band_spend").over(Window.partitionBy()).alias("all_spend"),
    )
    within = Window.partitionBy("band").orderBy(F.desc("spend"), "vendor_name").rowsBetween(Window.unboundedPreceding, 0)
    shares = banded.join(F.broadcast(bands), "band").withColumn(
        "share_so_far", F.try_divide((F.col("spend_above") + F.sum("spend").over(within)).cast("double"), F.col("all_spend").cast("double"))
    )
    proposal = (
        F.when(F.col("variant_of").isNotNull(), "use alias")
        .when(F.col("transactions") == 1, "leave")
        .when(F.col("export_category").isNotNull(), "map as exported")
        .otherwise("map by hand")
    )
    return shares.join(exported, "vendor_name", "left").join(variants, "vendor_name", "left").select(
        "vendor_name", "transactions", "spend", "share_so_far", "last_seen", "export_category", "variant_of",
        proposal.alias("proposal"),
    )

