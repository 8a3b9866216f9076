"""Numbering the rows of a whole table in a given order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.sinks import cut_lineage


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add the column `name` (bigint): the place of each row, from 1, in the order of the whole table.

    A window without a partition would sort everything in one task. Here tasks sort ranges of the
    order, and the sizes of the ranges before give the first place of each. Sorted rows are
    written first: the ranges come from a sample and could differ if they were made again.
    """
    rank = F.monotonically_increasing_id()  # the number of the task's range in the bits from 33 on, the row in the others
    ranges = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, rank), "numbered")
    part = F.shiftright(name, 33).alias("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each task only
    starts = ranges.groupBy(part).agg(F.count("*").alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    placed = ranges.withColumn("_part", part).join(F.broadcast(starts), "_part")
    place = F.col("_before") + F.col(name).bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.withColumn(name, place).select(*df.columns, name)
