"""Scheduled jobs: hourly ledger refresh, nightly gold rebuild, review cycle, export import.

Every job writes its tables as new versions under a target folder (see
`sources.sinks`): outputs are replaced only after a complete build, readers of
the previous version are never disturbed, and a failed run changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import admin
from ledgerline.plans import marts as mt
from ledgerline.plans import review as rv
from ledgerline.plans.gold import Chain, ModelConfig
from ledgerline.queries import AS_OF, REVIEWED_THROUGH, _epic_links, build_chain, model_validation_counts, review_chain
from ledgerline.plans import epics as ep
from ledgerline.sources import sinks
from ledgerline.sources.tables import AUX_COLUMNS, as_text, load_tables, read_csv_text


class ValidationFailed(RuntimeError):
    """A post-build check failed; nothing was published."""


def _count_rows(spark: SparkSession, path: str, name: str, aux_rows: F.Column) -> DataFrame:
    return spark.read.parquet(path).agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), aux_rows.alias("aux_rows")
    )


def ledger_refresh(spark: SparkSession, folder: str, target: str, built_at=None) -> DataFrame:
    """Type, key and gap-fill the raw feeds; write `transactions` and `balance_history`.

    Raw inputs are read as text. Both tables are partitioned by date, keep the raw row
    as JSON provenance, carry the build time and become current together. Returns one row per table written.
    """
    c = Chain(load_tables(spark, folder), ModelConfig(reviewed_through=REVIEWED_THROUGH), written=(), payload=True)
    paths = sinks.publish(
        spark, target,
        {"transactions": sinks.with_built_at(c.ledger, built_at), "balance_history": sinks.with_built_at(c.balances, built_at)},
        {
            "transactions": {"partition_by": ["transaction_date"], "sort_by": ["account_name", "transaction_key"]},
            "balance_history": {"partition_by": ["balance_date"], "sort_by": ["account_id", "balance_key"]},
        },
    )
    return _count_rows(spark, paths["transactions"], "transactions", F.count_if(F.col("origin") == "aux")).unionByName(
        _count_rows(spark, paths["balance_history"], "balance_history", F.lit(0).cast("bigint"))
    )


def validation_problems(counts: DataFrame) -> DataFrame:
    """Checks over the model_validation row; any returned row fails the build."""
    checks = [
        (F.col("transactions") <= 0, "no ledger rows"),
        (F.col("gold_rows") != F.col("distinct_keys"), "gold rows are not one per key"),
        (F.col("gold_rows") <= 0, "no gold rows"),
        (F.col("epic_transactions") != F.col("matched") + F.col("retained_unlinked"), "epic links do not add up"),
    ]
    parts = [counts.where(cond).select(F.lit(msg).alias("problem")) for cond, msg in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_refresh(spark: SparkSession, folder: str, target: str, as_of: dt.date = AS_OF, built_at=None) -> DataFrame:
    """Rebuild gold and the marts, gated by model validation; stop on failure.

    Gold is written once; every mart is then computed from the stored gold table, not from
    the live chain. Returns one row per table written with its row count.
    """
    c = build_chain(spark, folder)
    counts = model_validation_counts(c, as_of)
    problems = validation_problems(counts).collect()
    if problems:
        raise ValidationFailed("; ".join(r.problem for r in problems))
    gold_path = sinks.write_next_version(
        sinks.with_built_at(c.gold.drop("source_payload"), built_at), f"{target}/gold_transactions",
        partition_by=["transaction_year"], sort_by=["transaction_date", "transaction_key"],
    )
    gold = spark.read.parquet(gold_path)
    marts = {
        "vendors": mt.vendors(gold),
        "accounts": mt.accounts(gold, mt.current_balances(c.balances)),
        "vendor_canonical_review": mt.vendor_canonical_review(gold),
        "flow_review_queue": mt.flow_review_queue(gold),
        "epics": ep.epics(_epic_links(c), as_of),
    }
    written = [("gold_transactions", gold_path)]
    for name, df in marts.items():
        written.append((name, sinks.write_next_version(df, f"{target}/{name}")))
    out = None
    for name, path in written:
        part = spark.read.parquet(path).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        out = part if out is None else out.unionByName(part)
    return out


class ReviewBatchRejected(ValueError):
    """Reviewer decisions broke validation; the review table was not changed."""


def merge_reviews(
    spark: SparkSession, target: str, decisions: DataFrame, catalog: DataFrame, run_at=None, first: DataFrame | None = None
) -> dict[str, str]:
    """Merge reviewer decisions into the review table under `target`; returns the paths of its tables.

    Decisions are checked before the merge. Faulty ones are merged like any other and listed in
    `review_faults`; callers that must not take them in check `review.review_violations` first.
    `reviews` holds the latest decision for each key and version, and `review_runs` gets a summary
    row for each version. The three become current together. `first` is the table to start from
    where none is published.
    """
    at = F.lit(run_at or dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("run_at")
    old = {name: spark.read.parquet(path) for name, path in sinks.published(spark, target).items()}
    faults = rv.review_violations(decisions, catalog).select("*", at)
    reviews = sinks.cut_lineage(rv.review_upsert(old.get("reviews", first), decisions), "reviews")
    tables = {"review_faults": faults, "review_runs": rv.review_run_summary(reviews).select("*", at)}
    added = {name: old[name].unionByName(rows) if name in old else rows for name, rows in tables.items()}
    return sinks.publish(spark, target, {"reviews": reviews, **added})


def review_cycle(
    spark: SparkSession, folder: str, target: str, review_version: str = "v3", as_of: dt.date = AS_OF,
    lookback_days: int = 60, decisions: DataFrame | None = None, run_at=None,
) -> DataFrame:
    """One review run: candidates, flags, auto-clear, decisions, validation, upsert, run log.

    The review table is the one published under `target` (on the first run, the stored review
    decisions). `decisions` are the reviewer's answers for the flagged rows; without them the
    built-in deterministic reviewer answers. The batch is validated before anything is written.
    Returns the run's row in the run log.
    """
    c = review_chain(spark, folder)
    t = c.t
    stored = sinks.published(spark, target).get("reviews")
    current = spark.read.parquet(stored) if stored else rv.review_upsert(None, t["review_decisions"])
    run_ts = run_at or dt.datetime.combine(as_of, dt.time())
    candidates = rv.unreviewed(c.review_rows, current, review_version, as_of, lookback_days)
    flagged = sinks.cut_lineage(rv.anomaly_flags(candidates, c.review_rows), "flagged")
    cleared = rv.auto_clear_decisions(flagged, review_version, run_ts)
    answers = decisions if decisions is not None else rv.judge_anomalies(
        flagged.where(F.size("deterministic_flags") > 0), review_version, run_ts
    )
    asked = flagged.where(F.size("deterministic_flags") > 0).select("transaction_key", F.lit(review_version).alias("review_version"))
    unanswered = rv.answer_problems(asked, answers).limit(20).collect()
    if unanswered:
        raise ReviewBatchRejected(f"answers do not fit the requests, e.g. {unanswered[0].asDict()}")
    batch = cleared.unionByName(answers, allowMissingColumns=True)
    violations = rv.review_violations(batch, t["category_catalog"], c.review_rows).limit(20).collect()
    if violations:
        raise ReviewBatchRejected(f"{len(violations)}+ violations, e.g. {violations[0].asDict()}")
    paths = merge_reviews(spark, target, batch, t["category_catalog"], run_ts, first=current)
    runs = spark.read.parquet(paths["review_runs"])
    return runs.where((F.col("run_at") == F.lit(run_ts).cast("timestamp")) & (F.col("review_version") == review_version))


def import_aux(spark: SparkSession, source: str, target: str, fmt: str = "csv") -> DataFrame:
    """Load a second-export file into its raw table: 13 declared text columns, header skipped.

    The load replaces the previous one by writing a new version; loading the same file
    twice leaves the same table. Returns the loaded table.
    """
    if fmt == "csv":
        raw = read_csv_text(spark, source, AUX_COLUMNS)
    else:
        raw = as_text(spark.read.parquet(source), AUX_COLUMNS)
    path = sinks.write_next_version(raw, f"{target}/aux_export_raw")
    return spark.read.parquet(path)


def apply_lookup_edits(spark: SparkSession, folder: str, target: str, edits: DataFrame, edited_at=None) -> DataFrame:
    """Apply batches of lookup edits (see `admin.EDIT_COLUMNS`), each wholly or not at all.

    The first run starts from the tables in `folder`, later ones from those published under
    `target`. The edited tables and the log of batches become current together. A batch that
    the log holds already is passed over, so a repeated run changes nothing.

    Returns the log's rows of these batches: batch_id, status (applied or refused), line_count,
    problems (line and reason) and edited_at.
    """
    current = load_tables(spark, folder)
    for name, path in sinks.published(spark, target).items():
        current[name] = spark.read.parquet(path)
    log = current["edit_batches"] if "edit_batches" in current else None
    asked = sinks.cut_lineage(edits, "edits")
    new = asked if log is None else asked.join(log.select("batch_id"), "batch_id", "left_anti")
    problems = admin.lookup_edit_problems(new, current["class_rules"], current["category_catalog"])
    listed = problems.groupBy("batch_id").agg(F.sort_array(F.collect_list(F.struct("line_no", "problem"))).alias("problems"))
    at = edited_at or dt.datetime.now(dt.timezone.utc)
    batches = new.groupBy("batch_id").agg(F.count("*").alias("line_count")).join(listed, "batch_id", "left")
    status = F.when(F.col("problems").isNull(), "applied").otherwise("refused").alias("status")
    batches = sinks.cut_lineage(batches.select("batch_id", status, "line_count", "problems", F.lit(at).cast("timestamp").alias("edited_at")), "batches")
    accepted = new.join(batches.where("status = 'applied'").select("batch_id"), "batch_id", "left_semi")
    tables = admin.edited_lookups(accepted, current["class_rules"], current["override_log"], current["vendor_category_map"], at)
    tables["edit_batches"] = batches if log is None else log.unionByName(batches)
    paths = sinks.publish(spark, target, tables)
    return spark.read.parquet(paths["edit_batches"]).join(asked.select("batch_id").distinct(), "batch_id", "left_semi")


def apply_aliases(spark: SparkSession, target: str, aliases: DataFrame, lines: DataFrame, edited_at=None) -> DataFrame:
    """Write `vendor_aliases` anew with a batch of alias lines (see `admin.apply_alias_batch`) and return it.

    One blank line refuses the whole batch, and nothing is written. `aliases` is the table to
    start from where none is published under `target`.
    """
    lines = sinks.cut_lineage(lines, "alias-lines")
    problems = admin.alias_batch_problems(lines).limit(1).collect()
    if problems:
        raise admin.BatchRejected(f"blank alias line: {problems[0].asDict()}")
    stored = sinks.published(spark, target).get("vendor_aliases")
    current = spark.read.parquet(stored) if stored else aliases
    at = edited_at or dt.datetime.now(dt.timezone.utc)
    paths = sinks.publish(spark, target, {"vendor_aliases": admin.apply_alias_batch(current, lines, at)})
    return spark.read.parquet(paths["vendor_aliases"])


def map_vendors(spark: SparkSession, target: str, vendor_map: DataFrame, catalog: DataFrame, lines: DataFrame, edited_at=None) -> DataFrame:
    """Add a batch of vendor-to-category lines to `vendor_category_map`, unless a line is faulty.

    Returns the faulty lines with their reasons; if there are any, nothing is written.
    `vendor_map` is the table to start from where none is published under `target`.
    """
    lines = sinks.cut_lineage(lines, "map-lines")
    refused = sinks.cut_lineage(admin.map_batch_rejects(lines, catalog), "refused-lines")
    if refused.isEmpty():
        stored = sinks.published(spark, target).get("vendor_category_map")
        current = spark.read.parquet(stored) if stored else vendor_map
        at = edited_at or dt.datetime.now(dt.timezone.utc)
        sinks.publish(spark, target, {"vendor_category_map": admin.apply_map_batch(current, lines, at)})
    return refused
