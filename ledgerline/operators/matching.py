"""Pairing of money movements: near-date band joins and mutually unique matches.

A band join (equal keys, dates at most `days` apart) is planned as an equi-join
on the keys plus a date bucket: one side is copied into the one or two buckets
that its band touches and the residual keeps the exact condition.
Each pair is found exactly once, and the work per probe is bounded by the rows
of one key in one bucket, so a hot key (an everyday account, a round
amount) does not turn into a quadratic comparison over its whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKET = "_band_bucket"
#: Width of a bucket in bands of `days`: wider ones need fewer copies and hold more rows of a key.
_BANDS = 5


def _bucket(date_col: Column, days: int, shift: int = 0) -> Column:
    return F.floor((F.unix_date(date_col) + shift) / F.lit(_BANDS * (days + 1))).cast("int")


def _spread(df: DataFrame, date_col: str, days: int) -> DataFrame:
    return df.withColumn(
        _BUCKET, F.explode(F.sequence(_bucket(F.col(date_col), days, -days), _bucket(F.col(date_col), days, days)))
    )


def _own(df: DataFrame, date_col: str, days: int) -> DataFrame:
    return df.withColumn(_BUCKET, _bucket(F.col(date_col), days))


def band_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    left_date: str,
    right_date: str,
    days: int,
    how: str = "inner",
    extra: Column | None = None,
) -> DataFrame:
    """Join rows whose `on` columns are equal and whose dates are at most `days` apart.

    `on` pairs a left column name with a right column name; the two sides must not share
    other column names. `how` is 'inner', 'left_semi' or 'left_anti'. `extra` is an
    additional residual condition over both sides.
    """
    if how == "inner":
        l_, r_ = _spread(left, left_date, days), _own(right, right_date, days)
    elif how in ("left_semi", "left_anti"):
        l_, r_ = _own(left, left_date, days), _spread(right, right_date, days)
    else:
        raise ValueError(f"unsupported band join type: {how}")
    r_ = r_.withColumnRenamed(_BUCKET, "_band_bucket_r")
    cond = F.col(_BUCKET) == F.col("_band_bucket_r")
    for lc, rc in on:
        cond = cond & (l_[lc] == r_[rc])
    cond = cond & (F.abs(F.datediff(l_[left_date], r_[right_date])) <= days)
    if extra is not None:
        cond = cond & extra
    out = l_.join(r_, cond, how)
    return out.drop(_BUCKET, "_band_bucket_r")


def mutually_unique(candidates: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Keep candidate rows whose left key and right key each occur in exactly one candidate.

    Counts are grouped aggregates (combined map-side), not windows, so a key with many
    candidates never has to be buffered in one task.
    """
    lone_left = (
        candidates.groupBy(left_key).agg(F.count(F.lit(1)).alias("_n")).where("_n = 1").select(left_key)
    )
    lone_right = (
        candidates.groupBy(right_key).agg(F.count(F.lit(1)).alias("_n")).where("_n = 1").select(right_key)
    )
    return candidates.join(lone_left, left_key, "left_semi").join(lone_right, right_key, "left_semi")


def unique_matches(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Join rows that are alone with their values of `on` on both sides.

    Rows are counted by key before they are joined, so a key with many rows on each side, such as
    a round amount, gives no list of pairs. Null keys match nothing.
    """
    def alone(df: DataFrame) -> DataFrame:
        rest = [c for c in df.columns if c not in on]
        rows = df.groupBy(*on).agg(F.count("*").alias("_n"), *[F.any_value(c).alias(c) for c in rest])
        return rows.where("_n = 1").drop("_n")

    return alone(left).join(alone(right), on).drop(*on)


def lone_partners(left: DataFrame, right: DataFrame, days: int) -> DataFrame:
    """The partner of each left row that has exactly one: the same amount, up to `days` apart, on another account.

    Both sides have the columns key, amount, date and account (never null). Returns key and partner.

    Partners are counted, not listed. For each amount and day the right rows are counted in all
    and by account; the difference is what a row of that account can pair with. Where one row is
    left, it is the one with the least or the greatest account of that day.
    """
    day = ["amount", "date"]
    ends = [F.min(F.struct("account", "key")).alias("first"), F.max(F.struct("account", "key")).alias("last")]
    totals = right.groupBy(*day).agg(F.count("*").alias("all"), *ends)
    own = right.groupBy(*day, "account").agg(F.count("*").alias("own"))
    places = left.select("amount", "account", F.col("date").alias("at")).distinct()
    near = places.withColumn("date", F.explode(F.expr(f"sequence(at - {days}, at + {days})")))
    others = F.col("all") - F.coalesce("own", F.lit(0))
    other = F.when(F.col("last.account") != F.col("account"), F.col("last.key")).otherwise(F.col("first.key"))
    found = near.join(totals, day).join(own, [*day, "account"], "left").where(others > 0)
    single = found.groupBy("amount", "account", "at").agg(F.sum(others).alias("n"), F.max(other).alias("partner")).where("n = 1")
    rows = left.select("key", "amount", "account", F.col("date").alias("at"))
    return rows.join(single, ["amount", "account", "at"]).select("key", "partner")
