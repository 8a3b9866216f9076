"""Stages of the gold chain move each ledger row once and only with what its result needs. Rows are made up for the tests."""

import datetime as dt
import time
from decimal import Decimal

from ledgerline import queries
from ledgerline.functions.text import NON_NAME_CHARS, clean_vendor
from ledgerline.operators.latest import frequent_values
from ledgerline.plans import classify as cl
from ledgerline.plans import ingest
from ledgerline.plans import vendors as vd
from ledgerline.plans.gold import cross_source_matches
from ledgerline.sources.sinks import cut_lineage
from ledgerline.sources.tables import AUX_COLUMNS, text_schema

from .compare import canon
from .conftest import data_dir

LEDGER = """transaction_key string, transaction_date date, description string, full_description string, source_category string,
    amount int, account_name string, transaction_id string, date_added date"""
RULES = """rule_id string, priority int, description_regex string, account_regex string, min_absolute_amount int,
    max_absolute_amount int, direction string, category string, subcategory string, enabled boolean"""
OVERRIDES = "override_type string, transaction_key string, value string, subcategory string, notes string, created_at timestamp"


def _ledger(spark):
    day, later = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    return spark.createDataFrame([
        ("a", day, "Corner Bakery", None, "Food", 5, "Card", "1", day),
        ("a", day, "Night Tavern", None, "Fun", 5, "Card", "1", later),  # the latest row; the bakery rule of the other one counts
        ("b", day, None, "corner bakery 7", None, -900, None, "2", day),
        ("c", day, "Parking", None, "", -3, "Card", "3", None),
        ("d", day, "Parking", None, "Car", -3, "Card", "4", day),
    ], LEDGER)


def _rules(spark):
    return spark.createDataFrame([
        ("R2", 20, "(?i)tavern", None, None, None, None, "Restaurants", None, True),
        ("R1", 10, "(?i)bakery", None, None, 100, "any", "Bread", "fresh", True),
        ("R0", 1, None, None, None, None, None, "All", None, False),
        ("R3", 30, None, "^$", 500, None, "Expense", "Large", None, True),
        ("R4", 5, "(?i)tavern", None, None, None, "sideways", "Never", None, True),
    ], RULES)


def test_latest_rows_are_classified_like_all_rows(spark):
    log = spark.createDataFrame([("category", "d", "Tolls", None, None, dt.datetime(2026, 1, 1))], OVERRIDES)
    rows, rules = _ledger(spark), _rules(spark)
    got = cl.classify_latest(rows, rules, log)
    want = cl.deduplicate(cl.classify(rows, rules, log))
    assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))
    found = {r.transaction_key: (r.description, r.category, r.classification_source, r.n_delivered) for r in got.collect()}
    assert found == {
        "a": ("Night Tavern", "Bread", "rule:R1", 2), "b": (None, "Large", "rule:R3", 1),
        "c": ("Parking", "Uncategorized", "uncategorized", 1), "d": ("Parking", "Tolls", "override", 1),
    }


def test_ledger_rows_are_sorted_only_after_they_are_dealt_out(spark):
    log = spark.createDataFrame([], OVERRIDES)
    plan = cl.classify_latest(_ledger(spark), _rules(spark), log)._jdf.queryExecution().executedPlan().toString()
    before = plan[plan.index("Exchange hashpartitioning(transaction_key"):]
    rows = before[:before.index("full_description#")]
    assert "Sort" in plan and "Sort" not in rows


def test_frequent_keys_are_combined_before(spark):
    rows, log = _ledger(spark), spark.createDataFrame([("category", "d", "Tolls", None, None, dt.datetime(2026, 1, 1))], OVERRIDES)
    many = rows.unionByName(rows).unionByName(rows.where("transaction_key = 'a'"))
    frequent = frequent_values(many, "transaction_key", least=2)
    assert frequent == ["a"] and frequent_values(many, "transaction_key") == frequent_values(many.limit(0), "transaction_key") == []
    got, want = (cl.classify_latest(many, _rules(spark), log, keys) for keys in (frequent, []))
    assert got.schema == want.schema and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert {r.transaction_key: r.n_delivered for r in got.collect()} == {"a": 6, "b": 2, "c": 2, "d": 2}


def test_shuffles_of_written_stages_are_removed(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString(",").split(",") if name.endswith(".data") and "shuffle_" in name}

    before = shuffled()
    written = cut_lineage(spark.range(1000).repartition(3, "id"), "numbers")
    until = time.time() + 20
    while (left := shuffled() - before) and time.time() < until:
        time.sleep(0.2)
    assert not left and written.count() == 1000


def test_vendor_rules_do_not_shuffle_rows(spark):
    rules = spark.createDataFrame([("V1", 1, "(?i)bakery", "Baker", True)], "rule_id string, priority int, description_regex string, vendor_name string, enabled boolean")
    aliases = spark.createDataFrame([], "alias_key string, alias_name string, canonical_vendor_name string, enabled boolean")
    got = vd.resolve_vendors(_ledger(spark), spark.createDataFrame([], OVERRIDES), aliases, rules)
    assert "_text" not in "".join(x for x in got._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange" in x)
    assert [canon(r.vendor_name) for r in got.orderBy("transaction_key", "description").collect()] == ["Baker", "Night Tavern", "Baker", "Parking", "Parking"]


def test_stages_leave_out_raw_rows_and_unused_pairs(spark):
    c = queries.chain(spark, data_dir("sf0.001"))
    assert "source_payload" not in c.base.columns
    assert "paired_transaction_key" not in c.gold_level.columns and "paired_transaction_key" in c.gold.columns


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def _exports(spark, *rows):
    """Export rows of one account from (day, amount, category)."""
    full = [(day, "Shop", amount, "posted", category, "", "false", "", "regular", "Card", "1234", None, "false") for day, amount, category in rows]
    return spark.createDataFrame(full, text_schema(AUX_COLUMNS))


def test_only_missing_exports_are_numbered(spark):
    feed = spark.createDataFrame([("card ", dt.date(2026, 1, d), Decimal(-a)) for d, a in ((1, 5), (31, 6))], "account_name string, transaction_date date, amount decimal(18,2)")
    twice = ("2026-01-20", "5.00", "Food")
    aux = _exports(spark, twice, twice, ("2026-01-05", "5.00", "Food"), ("2026-01-06", "5.00", "Food"), ("2026-02-01", "7.00", "Food"))
    got = ingest.missing_exports(feed, aux)
    want = ingest.aux_occurrences(aux).where("transaction_date IN ('2026-01-20', '2026-01-06')")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) and got.count() == 3
    plan = _plan(got)
    assert plan.index("n_identical") < plan.index("LeftAnti") and "n_identical" not in plan[plan.index("LeftAnti"):]


def test_exports_are_matched_without_numbering(spark):
    base = spark.createDataFrame([("a", dt.date(2026, 1, 1), Decimal(-5), "x1234"), ("b", dt.date(2026, 1, 2), Decimal(-5), "x1234")], "transaction_key string, transaction_date date, amount decimal(18,2), account_number_masked string")
    aux = _exports(spark, ("2026-01-01", "5.00", "Food"), ("2026-01-02", "5.00", "Food"), ("2026-01-02", "5.00", "Food"))
    aliases = spark.createDataFrame([], "active boolean, source_system string, source_parent_category string, source_category string, category_id string")
    got = cross_source_matches(base, aux, aliases)
    key = ingest.number_identical(aux).where("transaction_date = '2026-01-01'").first().aux_key
    assert [(r.transaction_key, r.aux_key) for r in got.collect()] == [("a", key)]
    assert "n_identical" not in _plan(got)


def test_reviews_write_only_what_they_read(spark):
    written = queries.review_chain(spark, data_dir("sf0.001")).review_rows
    assert "Join" not in _plan(written) and "description" not in written.columns


def test_a_build_writes_the_ledger_that_it_reads_often(spark):
    plan = _plan(queries.build_chain(spark, data_dir("sf0.001")).ledger)
    assert "Join" not in plan and "Union" not in plan


def test_counts_by_account_look_for_no_transfer_pairs(spark):
    pairs, folder = "category_kind#", data_dir("sf0.001")

    def steps(query):
        return "".join(line for line in _plan(query(spark, folder)).split("\n") if "Relation" not in line)

    assert pairs in steps(queries.flow_types)
    assert not any(pairs in steps(q) for q in (queries.feed_health, queries.source_freshness, queries.duplicate_counts))


def test_vendor_names_are_cleaned_once_a_row(spark):
    rows = spark.createDataFrame([("SQ * Corner Bakery #123",), ("  42 ",), ("",), (None,)], "description string")
    cleaned = rows.select(clean_vendor("description").alias("vendor"))
    assert [r["vendor"] for r in cleaned.collect()] == ["Corner Bakery", None, None, None]
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(NON_NAME_CHARS) == 1
