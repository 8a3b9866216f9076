"""Session settings the ledger jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every ledger job relies on: UTC calendar, adaptive execution for skewed keys
# and small outputs, Arrow for the few pandas hand-offs.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  app_name: str = "ledgerline") -> SparkSession:
    """A local session for development runs and tests."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for k, v in JOB_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    b = b.config("spark.driver.memory", "16g")
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
