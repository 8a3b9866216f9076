"""Matches that are unique on both sides, against listing all pairs. Rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.operators.matching import unique_matches
from ledgerline.plans.gold import transfer_pairs

BASE = "transaction_key string, amount int, transaction_date date, account_id string, account_name string, category_kind string"


def _pairs(rows):
    """Each transfer with each opposite row of another account within three days, where both occur once."""
    def account(r):
        return next((v for v in (r[3], r[4]) if v is not None), "")

    found = [
        (x[0], y[0]) for x in rows for y in rows
        if x[5] == "transfer" and x[1] and x[1] == -y[1] and account(x) != account(y) and abs((x[2] - y[2]).days) <= 3
    ]
    left, right = Counter(a for a, _ in found), Counter(b for _, b in found)
    return sorted(p for p in found if left[p[0]] == right[p[1]] == 1)


def test_transfer_pairs_equal_listing_all_pairs(spark):
    chance = random.Random(8)
    for size in (40, 150, 400):
        rows = [
            (f"t{i}", chance.choice([-30, -20, -10, 0, 10, 20, 30]), dt.date(2026, 1, 1) + dt.timedelta(chance.randrange(90)),
             chance.choice(["a", "b", "c", None]), chance.choice(["n", None]), chance.choice(["transfer", "transfer", "expense", None]))
            for i in range(size)
        ]
        got = transfer_pairs(spark.createDataFrame(rows, BASE)).select("transaction_key", "paired_transaction_key").collect()
        assert sorted(map(tuple, got)) == _pairs(rows)
        assert size > 40 or got


def test_many_equal_amounts_on_one_day_give_no_pair_list(spark):
    number = F.col("id")  # 40,000 opposite legs of one amount: 400 million pairs, and one lone pair
    hot = spark.range(40_000).select(
        number.cast("string").alias("transaction_key"), F.when(number % 2 == 0, 100).otherwise(-100).alias("amount"), F.lit(dt.date(2026, 1, 1)).alias("transaction_date"),
        (number % 1000).cast("string").alias("account_id"), F.lit(None).cast("string").alias("account_name"), F.lit("transfer").alias("category_kind"),
    )
    lone = spark.createDataFrame([("x", 7, dt.date(2026, 1, 1), "a", None, "transfer"), ("y", -7, dt.date(2026, 1, 4), "b", None, None)], BASE)
    assert [tuple(r) for r in transfer_pairs(hot.unionByName(lone)).collect()] == [("x", "y")]


def test_unique_matches_need_both_sides_alone(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), ("c", 2), ("d", 3), ("e", None), ("f", 5)], "x string, k int")
    right = spark.createDataFrame([("A", 1), ("B", 2), ("D", 3), ("D2", 3), ("E", None), (None, 5)], "y string, k int")
    assert sorted(tuple(r) for r in unique_matches(left, right, ["k"]).collect()) == [("a", "A"), ("f", None)]
