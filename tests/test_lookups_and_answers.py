"""Edit batches of lookup tables, tables published together, and the check of a reviewer's answers. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import admin
from ledgerline.sources import sinks

AT = dt.datetime(2026, 7, 1)


@pytest.fixture
def folder(spark, tmp_path):
    tables = {
        "class_rules": ([("R1", 5, "(?i)cafe", "Eating out", "kept"), ("R2", 7, "rent", "Rent", None)], "rule_id string, priority long, description_regex string, category string, notes string"),
        "override_log": ([("t0", "vendor", "Old", None, None, AT)], "transaction_key string, override_type string, value string, subcategory string, notes string, created_at timestamp"),
        "vendor_category_map": ([], "vendor_name string, category_id string, notes string, enabled boolean, created_at timestamp"),
        "category_catalog": ([("food", True), ("gone", False)], "category_id string, active boolean"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_a_batch_with_one_faulty_edit_changes_nothing(spark, folder):
    target = sinks.scratch_path(spark, "lookups")

    def apply(*lines):
        return {r.batch_id: (r.status, [tuple(p) for p in r.problems or []]) for r in jobs.apply_lookup_edits(spark, folder, target, spark.createDataFrame(lines, admin.EDIT_COLUMNS), AT).collect()}

    def table(name):
        return sorted(tuple(r) for r in spark.read.parquet(sinks.published(spark, target)[name]).select(*COLUMNS[name]).collect())

    COLUMNS = {"class_rules": ["rule_id", "priority", "category", "notes"], "override_log": ["transaction_key", "override_type", "value"], "vendor_category_map": ["vendor_name", "category_id"]}
    good = [
        ("a", 1, "replace_rule", "R1", None, "Coffee", "(?i)coffee", None), ("a", 2, "replace_rule", "R1", None, "Tea", "tea", 1),
        ("a", 3, "correct", "t1", "category", "", None, None), ("a", 4, "map_vendor", "Cafe", None, "food", None, None),
    ]
    bad = [
        ("b", 1, "correct", "t2", "vendor", "New", None, None), ("b", 2, "replace_rule", "R1", None, "x", "(", None), ("b", 3, "replace_rule", "R9", None, "x", "x", None),
        ("c", 1, "map_vendor", "Cafe", None, "gone", None, None), ("c", 2, "drop", "x", None, None, None, None), ("c", 3, "correct", "t3", "vendor", " ", None, None),
        ("c", 4, "correct", " ", "vendor", "x", None, None), ("c", 5, "correct", "t", "memo", "x", None, None),
    ]
    assert apply(*good, *bad) == {
        "a": ("applied", []), "b": ("refused", [(2, "unreadable pattern"), (3, "unknown rule")]),
        "c": ("refused", [(1, "unknown category"), (2, "unknown action"), (3, "blank value"), (4, "blank target"), (5, "unknown field")]),
    }
    edited = [("R1", 1, "Tea", "kept"), ("R2", 7, "Rent", None)], [("t0", "vendor", "Old"), ("t1", "category", "")], [("Cafe", "food")]
    assert (table("class_rules"), table("override_log"), table("vendor_category_map")) == edited
    assert apply(*good)["a"][0] == "applied"  # known already: not applied again
    assert (table("class_rules"), table("override_log"), table("vendor_category_map")) == edited
    apply(("d", 1, "correct", "t4", "flow", "refund", None, None))
    assert table("override_log") == [*edited[1], ("t4", "flow", "refund")] and table("class_rules") == edited[0]


def test_tables_become_current_together(spark):
    target = sinks.scratch_path(spark, "published")
    one = spark.range(1)
    sinks.publish(spark, target, {"a": one, "b": one})
    before = sinks.published(spark, target)
    broken = one.select(F.raise_error(F.lit("made to fail")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        sinks.publish(spark, target, {"a": spark.range(5), "b": broken})
    assert sinks.published(spark, target) == before
    after = sinks.publish(spark, target, {"a": spark.range(5)})
    assert after["b"] == before["b"] and spark.read.parquet(after["a"]).count() == 5
