"""Properties of the operators on small frames built here, including odd rows."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.parsing import parse_date, parse_money
from ledgerline.functions.text import clean_vendor
from ledgerline.operators.matching import band_join, mutually_unique
from ledgerline.plans import classify as cl
from ledgerline.plans import reports as rp


def test_parse_date_layouts(spark):
    cells = ["2025-03-09", "3/9/25", "03/09/2025", "2025-02-30", "N/A", "13/45/24", "", None, "1/2/69", " 3/9/25"]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in cells], "c string").select(parse_date("c")).collect()]
    assert got == [dt.date(2025, 3, 9), dt.date(2025, 3, 9), dt.date(2025, 3, 9), None, None, None, None, None,
                   dt.date(1969, 1, 2), None]


def test_parse_money_cells(spark):
    cells = ["-$1,234.50", "1,234.50", "(12.00)", "USD 4.10", "--", "", "0.00", "12.345", None]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in cells], "c string").select(parse_money("c")).collect()]
    assert got == [Decimal("-1234.50"), Decimal("1234.50"), None, None, None, None, Decimal("0.00"), None, None]


def test_clean_vendor_steps(spark):
    cells = ["SQ *BLUE BOTTLE #123", "WWW.MARKETWAY.COM/BILL", "at&t  wireless", "PAYPAL *", "Café 42"]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in cells], "c string").select(clean_vendor("c")).collect()]
    assert got == ["Blue Bottle", "Marketway", "At&t Wireless", None, "Caf"]


def test_dedup_is_idempotent(spark):
    rows = [
        ("k1", dt.date(2025, 1, 1), dt.date(2025, 1, 2), "tx1", "a"),
        ("k1", dt.date(2025, 1, 1), dt.date(2025, 1, 5), "tx1", "b"),
        ("k1", dt.date(2025, 1, 1), None, "tx1", "c"),
        ("k2", dt.date(2025, 1, 3), None, None, "d"),
        ("k2", dt.date(2025, 1, 3), None, None, "d"),
    ]
    df = spark.createDataFrame(rows, "transaction_key string, transaction_date date, date_added date, "
                                     "transaction_id string, description string")
    once = cl.deduplicate(df)
    twice = cl.deduplicate(once)
    got = {r.transaction_key: (r.description, r.n_delivered) for r in once.collect()}
    assert got == {"k1": ("b", 3), "k2": ("d", 2)}
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_band_join_finds_each_pair_once(spark):
    left = spark.createDataFrame([(1, "A", dt.date(2025, 1, 10))], "lid int, la string, ld date")
    days = [dt.date(2025, 1, 10) + dt.timedelta(days=k) for k in range(-6, 7)]
    right = spark.createDataFrame([(i, "A", d) for i, d in enumerate(days)], "rid int, ra string, rd date")
    got = band_join(left, right, [("la", "ra")], "ld", "rd", 3).select("rid").collect()
    assert sorted(r.rid for r in got) == [3, 4, 5, 6, 7, 8, 9]
    anti = band_join(right, left, [("ra", "la")], "rd", "ld", 3, how="left_anti").select("rid").collect()
    assert sorted(r.rid for r in anti) == [0, 1, 2, 10, 11, 12]


def test_mutually_unique_is_symmetric(spark):
    cand = spark.createDataFrame([("a", "x"), ("b", "y"), ("b", "z"), ("c", "w"), ("d", "w")], "l string, r string")
    one = {(r.l, r.r) for r in mutually_unique(cand, "l", "r").collect()}
    flipped = {(r.l, r.r) for r in mutually_unique(cand.select("r", "l"), "r", "l").collect()}
    assert one == {("a", "x")} == flipped


def test_amortized_slices_conserve_totals(spark):
    gold = spark.createDataFrame(
        [("t1", Decimal("1000.00"), "V"), ("t2", Decimal("10.00"), "W")],
        "transaction_key string, flow_expense_amount decimal(18,2), vendor_name string",
    )
    sched = spark.createDataFrame(
        [("a1", "t1", dt.date(2025, 11, 15), dt.date(2027, 1, 3), "span", True),
         ("a2", "t2", dt.date(2025, 6, 1), dt.date(2025, 6, 30), "one month", True),
         ("a3", "t2", dt.date(2025, 6, 1), dt.date(2025, 9, 30), "off", False)],
        "amortization_id string, transaction_key string, start_date date, end_date date, label string, enabled boolean",
    )
    out = rp.amortized_spending(gold, sched).groupBy("amortization_id").agg(
        F.sum("amortized_amount").alias("s"), F.count(F.lit(1)).alias("n")
    )
    got = {r.amortization_id: (round(r.s, 6), r.n) for r in out.collect()}
    assert got == {"a1": (1000.0, 15), "a2": (10.0, 1)}
