"""Weather forecasts over time: how good a day looks, and how that changes from capture to capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A score must move by more than this to count as better or worse.
MOVE = 3


def day_score() -> Column:
    """How pleasant a day is forecast: 100 less penalties for heat or cold, rain and wind. Unknown values cost nothing."""
    off = F.coalesce("feels_high", "t_high") - 76
    gusts = F.greatest(F.col("wind_max") - 15, F.lit(0.0))
    costs = [0.04 * off * off, 0.15 * F.col("precip_prob"), 8 * F.col("precip_in"), 0.4 * gusts]
    score = F.lit(100.0)
    for cost in costs:
        score -= F.coalesce(cost, F.lit(0.0))
    return score


def scored_forecasts(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("snapshot_id", "location", "captured_at", "target_date", day_score().alias("score"))


def standing_scores(snapshots: DataFrame) -> DataFrame:
    """One score for each location, capture and day: that of the forecast written last."""
    return scored_forecasts(snapshots).groupBy("location", "captured_at", "target_date").agg(F.max_by("score", "snapshot_id").alias("score"))


def forecast_revisions(snapshots: DataFrame, move: float = MOVE) -> DataFrame:
    """Forecasts that differ clearly from the location's capture just before.

    Captures are put in order once for each location, not once for each day; a day that the
    capture before lacks has no revision.
    """
    scores = standing_scores(snapshots)
    order = Window.partitionBy("location").orderBy("captured_at")
    captures = scores.select("location", "captured_at").distinct().withColumn("previous_captured_at", F.lag("captured_at").over(order))
    before = scores.select("location", F.col("captured_at").alias("previous_captured_at"), "target_date", F.col("score").alias("previous_score"))
    both = scores.join(captures.where("previous_captured_at IS NOT NULL"), ["location", "captured_at"]).join(before, ["location", "previous_captured_at", "target_date"])
    both = both.withColumn("delta", F.round(F.col("score") - F.col("previous_score"), 6)).where(F.abs("delta") > move)
    return both.select(
        "location", "captured_at", "target_date", "previous_captured_at", "score", "previous_score", "delta",
        F.when(F.col("delta") > 0, "better").otherwise("worse").alias("verdict"),
    )


def forecast_trends(snapshots: DataFrame, move: float = MOVE, least_moves: int = 2) -> DataFrame:
    """Days whose forecast has moved the same way at each of the last captures, up to the newest one."""
    day = Window.partitionBy("location", "target_date").orderBy("captured_at")
    delta = F.round(F.col("score") - F.lag("score").over(day), 6)
    moves = standing_scores(snapshots).select(
        "location", "target_date", "captured_at", "score", F.lag("captured_at").over(day).alias("from_at"), F.lag("score").over(day).alias("from_score"),
        F.when(delta > move, "better").when(delta < -move, "worse").otherwise("flat").alias("direction"),
    )
    back = Window.partitionBy("location", "target_date").orderBy(F.desc("captured_at"))
    newest = F.first("direction").over(back)
    breaks = moves.withColumn("broken", (F.col("direction") != newest) | F.col("from_at").isNull())
    run = breaks.withColumn("breaks", F.sum(F.col("broken").cast("int")).over(back)).where("breaks = 0 AND direction <> 'flat'")
    trends = run.groupBy("location", "target_date", "direction").agg(
        (F.count("*") + 1).alias("snapshot_count"), F.min("from_at").alias("first_captured_at"), F.max("captured_at").alias("last_captured_at"),
        F.min_by("from_score", "captured_at").alias("first_score"), F.max_by("score", "captured_at").alias("last_score"),
    )
    return trends.where(F.col("snapshot_count") > least_moves)
