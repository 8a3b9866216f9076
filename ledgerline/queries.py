"""Named queries over a folder of ledger tables.

Each function takes a SparkSession and the folder holding the input tables
(`<folder>/<table>.parquet`) and returns a DataFrame; nothing is collected.
Relative windows default to `AS_OF`; every parameter can be passed explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import classify as cl
from ledgerline.plans import forecasts as fc
from ledgerline.plans import ingest
from ledgerline.plans import marts as mt
from ledgerline.plans import messages as ms
from ledgerline.plans import reports as rp
from ledgerline.plans import vendors as vd
from ledgerline.plans.gold import Chain, ModelConfig
from ledgerline.sources.tables import load_tables

# Reporting date the relative windows are measured from.
AS_OF = dt.date(2026, 7, 1)
# Reviewed export categories are trusted up to this date.
REVIEWED_THROUGH = dt.date(2026, 7, 9)


def chain(spark: SparkSession, folder: str, cfg: ModelConfig | None = None) -> Chain:
    return Chain(load_tables(spark, folder), cfg or ModelConfig(reviewed_through=REVIEWED_THROUGH))


def review_chain(spark: SparkSession, folder: str) -> Chain:
    """A chain that also writes the rows to review: flags compare each row with several statistics over all of them."""
    return Chain(load_tables(spark, folder), ModelConfig(reviewed_through=REVIEWED_THROUGH), written=(*Chain.WRITTEN_DEFAULT, "review_rows"))


def build_chain(spark: SparkSession, folder: str) -> Chain:
    """A chain that also writes the ledger and the rows with reviewed categories: a build's counts and tables read both several times."""
    return Chain(load_tables(spark, folder), ModelConfig(reviewed_through=REVIEWED_THROUGH), written=("ledger", *Chain.WRITTEN_DEFAULT, "reviewed"))


# ingest ----------------------------------------------------------------------------------------


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.parsed_dates(load_tables(spark, folder)["ledger_feed"])


def parse_money(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.parsed_amounts(load_tables(spark, folder)["ledger_feed"])


def normalized_feed(spark: SparkSession, folder: str) -> DataFrame:
    return chain(spark, folder).normalized.select(*ingest.NORMALIZED_FEED_COLUMNS)


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.surrogate_keys(chain(spark, folder).normalized)


def account_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.account_coverage(chain(spark, folder).normalized)


def aux_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    return chain(spark, folder).aux_occ.select(*ingest.AUX_OCCURRENCE_COLUMNS)


def gap_filled_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return chain(spark, folder).ledger.select(*ingest.GAP_FILLED_COLUMNS)


def reconcile_missing_in_feed(spark: SparkSession, folder: str) -> DataFrame:
    c = chain(spark, folder)
    return ingest.reconcile_missing_in_feed(c.normalized, c.aux_occ)


def reconcile_missing_in_aux(spark: SparkSession, folder: str) -> DataFrame:
    c = chain(spark, folder)
    return ingest.reconcile_missing_in_aux(c.normalized, c.aux_occ)


def balance_history(spark: SparkSession, folder: str) -> DataFrame:
    return chain(spark, folder).balances.select(*ingest.BALANCE_HISTORY_COLUMNS)


# classification -------------------------------------------------------------------------------


def rule_matches(spark: SparkSession, folder: str) -> DataFrame:
    c = chain(spark, folder)
    return cl.rule_matches(c.ledger, c.t["class_rules"])


def latest_overrides(spark: SparkSession, folder: str) -> DataFrame:
    return cl.latest_overrides(load_tables(spark, folder)["override_log"])


def classified_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return chain(spark, folder).classified.select(
        "transaction_key", "transaction_date", "amount", "category", "subcategory", "classification_source"
    )


def spending(spark: SparkSession, folder: str) -> DataFrame:
    return cl.spending(chain(spark, folder).classified)


def deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    return chain(spark, folder).deduplicated.select(
        "transaction_key", "transaction_date", "date_added", "transaction_id", "n_delivered"
    )


# vendors and categories -----------------------------------------------------------------------


def cleaned_vendors(spark: SparkSession, folder: str) -> DataFrame:
    return vd.cleaned_vendors(load_tables(spark, folder)["ledger_feed"])


def resolved_vendors(spark: SparkSession, folder: str) -> DataFrame:
    return chain(spark, folder).resolved.select(
        "transaction_key", "inferred_vendor_name", "vendor_name", "vendor_inference_source"
    )


def transfer_refund_flags(spark: SparkSession, folder: str) -> DataFrame:
    return vd.transfer_refund_flags(chain(spark, folder).deduplicated).select(
        "transaction_key", "is_transfer", "is_refund"
    )


def canonical_categories(spark: SparkSession, folder: str) -> DataFrame:
    c = chain(spark, folder)
    labels = c.classified.select(F.col("category").alias("source_label")).distinct()
    return vd.label_category_ids(labels, c.t["category_aliases"], c.t["category_catalog"])


def vendor_mapped(spark: SparkSession, folder: str) -> DataFrame:
    return chain(spark, folder).base.select(
        "transaction_key", "vendor_name", "category_id", "canonical_category", "parent_category", "category_kind",
        "classification_source",
    )


# matching, evidence and flow ------------------------------------------------------------------


def cross_source_matches(spark: SparkSession, folder: str) -> DataFrame:
    return chain(spark, folder).cross_matches


def transfer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return chain(spark, folder).transfer_pairs


def evidence_merged(spark: SparkSession, folder: str) -> DataFrame:
    return chain(spark, folder).evidence.select(
        "transaction_key", "category_id", "canonical_category", "parent_category", "category_kind",
        "classification_source", "aux_key", "paired_transaction_key",
    )


def flow_types(spark: SparkSession, folder: str) -> DataFrame:
    return chain(spark, folder).flows.select("transaction_key", "amount", "category_kind", "flow_type")


def flow_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return chain(spark, folder).flows.select("transaction_key", "flow_type", "flow_reason")


def flow_confidences(spark: SparkSession, folder: str) -> DataFrame:
    return chain(spark, folder).flows.select("transaction_key", "flow_type", "flow_confidence")


def flow_overridden(spark: SparkSession, folder: str) -> DataFrame:
    c = chain(spark, folder)
    return c.flow_overrides.join(c.deduplicated.select("transaction_key"), "transaction_key", "left_semi")


def account_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return chain(spark, folder).backfill


def flow_measures(spark: SparkSession, folder: str) -> DataFrame:
    return chain(spark, folder).gold.select(
        "transaction_key", "flow_type", "amount", "flow_expense_amount", "flow_income_amount", "flow_refund_amount",
        "flow_transfer_amount", "flow_investment_activity_amount", "flow_capital_proceeds_amount",
    )


def gold_transactions(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerline.sources.sinks import with_built_at

    return with_built_at(chain(spark, folder).gold.drop("source_payload"))


# balances and marts ---------------------------------------------------------------------------


def current_balances(spark: SparkSession, folder: str) -> DataFrame:
    return mt.current_balances(chain(spark, folder).balances).select(
        "account_identity", "account_name", "account_class", "balance_date", "balance_time_utc", "balance",
        "signed_balance",
    )


def monthly_net_worth(spark: SparkSession, folder: str) -> DataFrame:
    return mt.monthly_net_worth(chain(spark, folder).balances)


def vendors(spark: SparkSession, folder: str) -> DataFrame:
    return mt.vendors(chain(spark, folder).account_level)


def _accounts(c: Chain) -> DataFrame:
    return mt.accounts(c.account_level, mt.current_balances(c.balances))


def accounts(spark: SparkSession, folder: str) -> DataFrame:
    return _accounts(chain(spark, folder)).select(*mt.ACCOUNT_COLUMNS)


def account_summary(spark: SparkSession, folder: str) -> DataFrame:
    return mt.account_summary(_accounts(chain(spark, folder)))


def vendor_canonical_review(spark: SparkSession, folder: str) -> DataFrame:
    return mt.vendor_canonical_review(chain(spark, folder).gold_level)


def flow_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    return mt.flow_review_queue(chain(spark, folder).gold)


def flow_review_report(spark: SparkSession, folder: str) -> DataFrame:
    return mt.flow_review_queue(chain(spark, folder).gold).select(
        "transaction_date", "vendor_name", "amount", "canonical_category", "flow_reason", "flow_evidence_aux_type",
        "flow_evidence_aux_category", "paired_transaction_key", "transaction_key",
    )


def duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    return mt.duplicate_counts(chain(spark, folder).account_level)


def feed_health(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return mt.freshness(chain(spark, folder).account_level, as_of)


def source_freshness(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return mt.source_freshness(chain(spark, folder).account_level, as_of)


def mirror_health(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, stale_days: int = 4) -> DataFrame:
    return mt.mirror_health(chain(spark, folder).gold_level, as_of, stale_days)


# epics -------------------------------------------------------------------------------------------


# reports -------------------------------------------------------------------------------------------


def monthly_spending(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return rp.monthly_spending(cl.spending(chain(spark, folder).classified), as_of)


def uncategorized(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return rp.uncategorized(chain(spark, folder).classified, as_of)


def top_vendors(spark: SparkSession, folder: str) -> DataFrame:
    return rp.top_vendors(vendors(spark, folder))


def vendor_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    return rp.vendor_review_queue(vendor_canonical_review(spark, folder))


def classification_sources(spark: SparkSession, folder: str) -> DataFrame:
    return rp.classification_sources(chain(spark, folder).gold)


def flow_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rp.flow_summary(chain(spark, folder).gold)


def spend_by_category(spark: SparkSession, folder: str, start: dt.date = dt.date(2025, 7, 1),
                      end: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    return rp.spend_by_category(chain(spark, folder).gold_level, start, end)


def vendor_over_time(spark: SparkSession, folder: str, vendor: str | None = None,
                     as_of: dt.date = AS_OF) -> DataFrame:
    return rp.vendor_over_time(chain(spark, folder).gold, as_of, vendor)


def income_for_range(spark: SparkSession, folder: str, start: dt.date = dt.date(2025, 7, 1),
                     end: dt.date = dt.date(2026, 6, 30), manual_income: DataFrame | None = None) -> DataFrame:
    return rp.income_for_range(chain(spark, folder).gold, start, end, manual_income)


def silent_vendors(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return rp.silent_vendors(chain(spark, folder).gold, as_of)


def income_reliability(spark: SparkSession, folder: str, start: dt.date = dt.date(2025, 7, 1),
                       end: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    return rp.income_reliability(chain(spark, folder).gold, start, end)


def conservation_check(spark: SparkSession, folder: str) -> DataFrame:
    c = chain(spark, folder)
    return rp.conservation_check(c.base, vd.transfer_refund_flags(c.evidence.drop("is_transfer", "is_refund")))


def category_mappings(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return rp.category_mappings(t["category_aliases"], t["category_catalog"])


def vendor_category_candidates(spark: SparkSession, folder: str) -> DataFrame:
    c = chain(spark, folder)
    return rp.vendor_category_candidates(c.gold, c.cross_matches, c.t["vendor_category_map"], c.t["category_catalog"])


# review -----------------------------------------------------------------------------------------

REVIEW_VERSION = "v2"
LOOKBACK_DAYS = 60


REVIEW_TABLE_COLUMNS = [
    "transaction_key", "review_version", "reviewed_at", "severity", "is_anomaly", "requires_human_review",
    "rationale", "suggested_category_id",
]


def _merged_reviews(spark: SparkSession, folder: str) -> dict[str, str]:
    from ledgerline import jobs
    from ledgerline.sources.sinks import scratch_path

    t = load_tables(spark, folder)
    return jobs.merge_reviews(spark, scratch_path(spark, "reviews"), t["review_decisions"], t["category_catalog"])


def review_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all decisions into a new review table and read it back."""
    return spark.read.parquet(_merged_reviews(spark, folder)["reviews"]).select(*REVIEW_TABLE_COLUMNS)


def review_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The run log after all decisions were merged in one run."""
    return spark.read.parquet(_merged_reviews(spark, folder)["review_runs"]).drop("run_at")


# governance -------------------------------------------------------------------------------------


# saved-query registry ---------------------------------------------------------------------------

SAVED_QUERIES = {
    "account_summary": account_summary,
    "categories": lambda spark, folder: categories(spark, folder),
    "category_mappings": category_mappings,
    "classification_sources": classification_sources,
    "current_balances": current_balances,
    "flow_review": flow_review_report,
    "flow_summary": flow_summary,
    "monthly_spending": monthly_spending,
    "source_freshness": source_freshness,
    "top_vendors": top_vendors,
    "uncategorized": uncategorized,
    "vendor_category_candidates": vendor_category_candidates,
    "vendor_review_queue": vendor_review_queue,
}

# Row order each saved query is presented in when capped.
SAVED_QUERY_ORDER = {
    "monthly_spending": lambda: [F.col("month").desc(), F.col("spending").desc(), F.col("category").asc_nulls_first()],
}

MAX_ROWS_LIMIT = 500


def run_saved_query(spark: SparkSession, folder: str, name: str, max_rows: int = MAX_ROWS_LIMIT) -> DataFrame:
    """Run a saved query by name, capped at `max_rows` (1..500), flagging whether rows were cut.

    Unknown names and caps out of range are errors. One extra row is fetched to detect the
    cut, so the cap costs a top-(n+1), not a count of the whole result.
    """
    if name not in SAVED_QUERIES:
        raise KeyError(f"unknown saved query: {name!r}")
    if not isinstance(max_rows, int) or not 1 <= max_rows <= MAX_ROWS_LIMIT:
        raise ValueError(f"max_rows must be between 1 and {MAX_ROWS_LIMIT}, got {max_rows!r}")
    df = SAVED_QUERIES[name](spark, folder)
    if name in SAVED_QUERY_ORDER:
        order = SAVED_QUERY_ORDER[name]()
    else:
        order = [F.col(c).asc_nulls_first() for c in df.columns if _sortable(df, c)]
    from pyspark.sql import Window

    head = df.orderBy(*order).limit(max_rows + 1)
    w = Window.orderBy(*order)
    ranked = head.withColumn("_pos", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
    return ranked.where(F.col("_pos") <= max_rows).select(
        *df.columns, (F.col("_n") > max_rows).alias("truncated")
    )


def _sortable(df: DataFrame, c: str) -> bool:
    t = df.schema[c].dataType.typeName()
    return t not in ("array", "map", "struct")


def named_query_capped(spark: SparkSession, folder: str, name: str = "monthly_spending",
                       max_rows: int = 50) -> DataFrame:
    return run_saved_query(spark, folder, name, max_rows)


# jobs and streams over a fresh folder under the shared work folder ------------------------------


def ledger_refresh(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerline import jobs
    from ledgerline.sources.sinks import scratch_path

    return jobs.ledger_refresh(spark, folder, scratch_path(spark, "ledger-refresh"))


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerline import jobs
    from ledgerline.sources.sinks import scratch_path

    return jobs.gold_refresh(spark, folder, scratch_path(spark, "gold-refresh"))


def review_cycle(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerline import jobs
    from ledgerline.sources.sinks import scratch_path

    return jobs.review_cycle(spark, folder, scratch_path(spark, "review-cycle"))


def aux_import(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerline import jobs
    from ledgerline.sources.sinks import scratch_path
    from ledgerline.sources.tables import table_path

    return jobs.import_aux(spark, table_path(folder, "aux_export"), scratch_path(spark, "aux-import"), fmt="parquet")


# Runway scenarios: name, tax reserve rate on earned income, discretionary trim, cost stress.
DEFAULT_SCENARIOS = [
    ("baseline", 0.35, 0.00, 0.00),
    ("high_reserve", 0.40, 0.00, 0.00),
    ("trimmed", 0.35, 0.15, 0.00),
    ("stressed", 0.40, 0.00, 0.20),
]


def runway_scenarios(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                     scenarios: list[tuple[str, float, float, float]] | None = None) -> DataFrame:
    c = chain(spark, folder)
    s = spark.createDataFrame(
        scenarios or DEFAULT_SCENARIOS, "scenario string, reserve_rate double, spend_trim double, cost_stress double"
    )
    return rp.runway_scenarios(c.gold, mt.current_balances(c.balances), s, as_of)


# shows, messages and forecasts ------------------------------------------------------------------

FOLLOWED_ACTS = ("Wren", "Saffron", "Wren & Sons", "Juniper Émigré", "The Tallow Foxes")


def forecast_scores(spark: SparkSession, folder: str) -> DataFrame:
    return fc.scored_forecasts(load_tables(spark, folder)["forecast_snapshots"])


def forecast_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return fc.forecast_revisions(load_tables(spark, folder)["forecast_snapshots"])


def forecast_trends(spark: SparkSession, folder: str) -> DataFrame:
    return fc.forecast_trends(load_tables(spark, folder)["forecast_snapshots"])


def awaiting_reply(spark: SparkSession, folder: str) -> DataFrame:
    return ms.awaiting_reply(load_tables(spark, folder)["messages"])


def conversation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ms.conversation_summary(load_tables(spark, folder)["messages"])


def message_search(spark: SparkSession, folder: str, search_text: str = "20% Café") -> DataFrame:
    return ms.message_search(load_tables(spark, folder)["messages"], search_text)


def merged_inbox(spark: SparkSession, folder: str) -> DataFrame:
    return ms.merged_inbox(load_tables(spark, folder)["messages"])


def message_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return ms.message_contacts(load_tables(spark, folder)["messages"])


# saved listings ---------------------------------------------------------------------------------


def categories(spark: SparkSession, folder: str) -> DataFrame:
    rows = load_tables(spark, folder)["category_catalog"]
    columns = ["category_id", "category_name", "parent_category", "category_kind", "description", "active"]
    return rows.select(*columns).orderBy("category_kind", "parent_category", "category_name")


def vendor_alias_list(spark: SparkSession, folder: str) -> DataFrame:
    rows = load_tables(spark, folder)["vendor_aliases"]
    return rows.select("alias_name", "canonical_vendor_name", "enabled", "notes", "created_at").orderBy("canonical_vendor_name", "alias_name")


def net_worth_today(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return mt.net_worth_by_institution(mt.current_balances(ingest.balance_history(t["balance_feed"])), t["hand_entries"])
