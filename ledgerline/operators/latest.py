"""Latest-row-per-key and upsert on append-only tables.

Every "latest wins" read is a grouped max over a struct whose leading fields are
the ordering columns. That is an ordinary aggregate: Spark combines it map-side
before the shuffle, so a key holding a third of all rows costs one partial
aggregate per task instead of a sort of its whole group, and no window buffers
a hot partition.

That combining sorts the rows of each task before the shuffle, and they are sorted again after
it. For long rows whose keys seldom repeat, `latest_of_long_rows` saves the first sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(xs: Sequence[str | Column]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    lowest: bool = False,
    count_as: str | None = None,
    pooled: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per key: the row greatest (or least) by `order`, remaining columns as tie-breaks.

    Nulls in ordering columns sort lowest. Every column of the winning row is kept, in the
    input's column order; rows tied on all columns are identical, so the result is
    deterministic. `count_as` adds the number of input rows per key. Columns in `pooled` do not
    come from that row: they are aggregates over all rows of the key.
    """
    pooled = pooled or {}
    rest = [c for c in df.columns if c not in keys and c not in order and c not in pooled]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    pick = F.min(packed) if lowest else F.max(packed)
    aggs = [pick.alias("_win"), *[value.alias(c) for c, value in pooled.items()]]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    g = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(c) if c in keys or c in pooled else F.col(f"_win.{c}").alias(c) for c in df.columns]
    if count_as:
        cols.append(F.col(count_as))
    return g.select(*cols)


def frequent_values(df: DataFrame, column: str, least: int = 100_000) -> list:
    """The values of a column that more than `least` rows and more than a thousandth of all rows hold.

    Counts are estimates with a bounded error, made in one pass without a shuffle.
    """
    found = df.agg(F.count("*").alias("rows"), F.expr(f"approx_top_k({column}, 1000, 20000)").alias("top")).first()
    return [value["item"] for value in found["top"] or [] if value["count"] > max(least, found["rows"] / 1000)]


def latest_of_long_rows(df: DataFrame, key: str, order: Sequence[str], pooled: dict[str, Column], frequent: Sequence = ()) -> DataFrame:
    """The same as `latest_per_key`, for rows that are long and mostly alone with their key.

    Rows are dealt out by key as they are and sorted only then. The number of parts is given, as
    Spark would otherwise join small ones to parts that may be too large to sort in memory. Only
    rows of the `frequent` keys are combined before, so that no task gets all of them. Each aggregate in `pooled` must give the same when it is applied to its own results.
    """
    if frequent:
        often = F.coalesce(F.col(key).isin(*frequent), F.lit(False))
        df = df.where(~often).unionByName(latest_per_key(df.where(often), [key], order, pooled=pooled))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return latest_per_key(df.repartition(parts, key), [key], order, pooled=pooled)


def upsert(
    current: DataFrame | None,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Merge `incoming` into `current` on `keys`; the greatest row by `order` wins.

    Because the winner is a max, applying the same rows twice, or in any batch split
    and arrival order, gives the same table.
    """
    both = incoming if current is None else current.unionByName(incoming, allowMissingColumns=True)
    return latest_per_key(both, keys, order)
