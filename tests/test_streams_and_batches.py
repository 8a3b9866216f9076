"""Tables kept up to date by streams, and batches that are written wholly or not at all. All rows are made up for the tests."""

import datetime as dt

import pytest

from ledgerline import jobs
from ledgerline.plans import admin
from ledgerline.sources import sinks
from ledgerline.sources.tables import  REVIEW_SCHEMA, text_schema

CATALOG = [("food", True), ("food", True), ("gone", False)], "category_id string, active boolean"


def table(spark, columns, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], text_schema(columns))


def review(day, **changed):
    fixed = {"transaction_key": "t1", "review_version": "v1", "reviewed_at": dt.datetime(2026, 6, day), "is_anomaly": False, "severity": "none",
             "anomaly_types": [], "rationale": "usual", "requires_human_review": False, **changed}
    return tuple(fixed.get(name) for name in REVIEW_SCHEMA.names)


def test_merged_reviews_faults_and_run_log(spark):
    target, catalog = sinks.scratch_path(spark, "reviews"), spark.createDataFrame(*CATALOG)
    for day, rows in enumerate([[review(2), review(2)], [review(1, severity="odd"), review(4, transaction_key="t2", requires_human_review=True)]], 1):
        paths = jobs.merge_reviews(spark, target, spark.createDataFrame(rows, REVIEW_SCHEMA), catalog, dt.datetime(2026, 7, day))
    read = {name: spark.read.parquet(path).collect() for name, path in paths.items()}
    assert {(r.transaction_key, r.reviewed_at.day, r.severity) for r in read["reviews"]} == {("t1", 2, "none"), ("t2", 4, "none")}
    assert {(r.run_at.day, r.rule) for r in read["review_faults"]} == {(1, "duplicate_key"), (2, "bad_severity"), (2, "inconsistent")}
    assert {(r.run_at.day, r.reviewed_count, r.human_review_count) for r in read["review_runs"]} == {(1, 1, 0), (2, 2, 1)}


def test_alias_batch_is_written_wholly_or_not_at_all(spark):
    day = dt.datetime(2026, 1, 1)
    aliases = spark.createDataFrame(
        [("acme", "ACME", "Acme", False, "kept", day), ("other", "Other", "Other", False, None, day)],
        "alias_key string, alias_name string, canonical_vendor_name string, enabled boolean, notes string, created_at timestamp",
    )
    target, schema = sinks.scratch_path(spark, "aliases"), "line_order long, alias_name string, canonical_vendor_name string"
    lines = [(1, "Acme!", "First"), (2, "ac-me", "Last"), (3, "New", "New Shop")]
    got = jobs.apply_aliases(spark, target, aliases, spark.createDataFrame(lines, schema), day)
    wanted = {("acme", "ac-me", "Last", True, "kept", day), ("other", "Other", "Other", False, None, day), ("new", "New", "New Shop", True, None, day)}
    assert {tuple(r) for r in got.collect()} == wanted
    with pytest.raises(admin.BatchRejected):
        jobs.apply_aliases(spark, target, aliases, spark.createDataFrame([(1, "x", "X"), (2, " ", "Y")], schema))
    assert {tuple(r) for r in spark.read.parquet(sinks.published(spark, target)["vendor_aliases"]).collect()} == wanted


def test_vendor_lines_are_added_only_if_all_are_sound(spark):
    stored = spark.createDataFrame([], "vendor_name string, category_id string, notes string, enabled boolean, created_at timestamp")
    target, catalog = sinks.scratch_path(spark, "vendor-map"), spark.createDataFrame(*CATALOG)

    def refused(*lines):
        rows = jobs.map_vendors(spark, target, stored, catalog, spark.createDataFrame(lines, "line_no long, vendor_name string, category_id string"))
        return {(r.line_no, r.reason) for r in rows.collect()}

    assert refused((1, "Cafe", "food"), (2, " ", "food"), (3, "Cafe", "gone")) == {(2, "blank_vendor"), (3, "unknown_category")}
    assert sinks.published(spark, target) == {}
    assert refused((1, "Cafe", "food")) == refused((1, "Bar", "food")) == set()
    rows = spark.read.parquet(sinks.published(spark, target)["vendor_category_map"]).collect()
    assert {(r.vendor_name, r.category_id, r.enabled) for r in rows} == {("Cafe", "food", True), ("Bar", "food", True)}
