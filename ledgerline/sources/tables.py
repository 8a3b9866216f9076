"""Readers for the ledger's input tables.

Raw feeds are read with every column as text: a bad cell must turn into a null
downstream, never stop the load. Lookup tables are read as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the primary bank feed, all text.
FEED_COLUMNS = [
    "date", "description", "full_description", "category", "amount", "account", "account_no",
    "institution", "month", "week", "transaction_id", "account_id", "check_number", "date_added",
    "categorized_by", "source",
]

# Columns of the second export, all text.
AUX_COLUMNS = [
    "transaction_date", "name", "amount", "status", "category", "parent_category", "excluded", "tags",
    "transaction_type", "account_name", "account_mask", "note", "recurring",
]

# Columns of the raw balance snapshots, all text.
BALANCE_COLUMNS = [
    "date", "time", "account", "account_no", "institution", "balance", "month", "week", "account_id",
    "balance_id", "type", "class", "source",
]

RAW_TABLES = {"ledger_feed": FEED_COLUMNS, "aux_export": AUX_COLUMNS, "balance_feed": BALANCE_COLUMNS}

LEDGER_TABLES = [
    "ledger_feed", "aux_export", "balance_feed", "override_log", "review_decisions", "class_rules",
    "vendor_rules", "vendor_aliases", "vendor_category_map", "category_catalog", "category_aliases",
    "epic_definitions",
]

# Declared layout of reviewer decisions delivered as newline-delimited JSON.
REVIEW_SCHEMA = T.StructType([
    T.StructField("transaction_key", T.StringType()),
    T.StructField("review_version", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("reviewed_at", T.TimestampType()),
    T.StructField("review_method", T.StringType()),
    T.StructField("deterministic_flags", T.ArrayType(T.StringType())),
    T.StructField("is_anomaly", T.BooleanType()),
    T.StructField("severity", T.StringType()),
    T.StructField("anomaly_types", T.ArrayType(T.StringType())),
    T.StructField("rationale", T.StringType()),
    T.StructField("suggested_flow_type", T.StringType()),
    T.StructField("suggested_category_id", T.StringType()),
    T.StructField("suggested_vendor_name", T.StringType()),
    T.StructField("requires_human_review", T.BooleanType()),
    T.StructField("model", T.StringType()),
    T.StructField("response_id", T.StringType()),
    T.StructField("prompt_version", T.StringType()),
])


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project the named columns as text; a column the source lacks becomes null text."""
    present = set(df.columns)
    return df.select(
        *[(F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c) for c in columns]
    )


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; the raw feeds are projected to their declared text columns."""
    df = spark.read.parquet(table_path(base_dir, name))
    if name in RAW_TABLES:
        return as_text(df, RAW_TABLES[name])
    return df


class Tables(dict):
    """Lazy name -> DataFrame map over a folder of Parquet tables."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__()
        self.spark = spark
        self.base_dir = base_dir

    def __missing__(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.base_dir, name)
        self[name] = df
        return df


def load_tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV file with a header line as declared text columns; quoted newlines and blank cells are kept."""
    return (
        spark.read.schema(text_schema(columns))
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
        .na.fill("")
    )


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read reviewer decisions (NDJSON) with the declared schema; malformed lines fail the load."""
    return spark.read.schema(REVIEW_SCHEMA).option("mode", "FAILFAST").json(path)


def read_batch_tsv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a tab-separated batch file: blank and '#' lines skipped, no quoting.

    Returns the named columns plus `line_order`, increasing in file order, so 'last line
    wins' can be decided after a distributed read without funnelling lines through one task.
    """
    lines = spark.read.text(path).withColumn("line_order", F.monotonically_increasing_id())
    kept = lines.where((F.trim("value") != "") & ~F.col("value").startswith("#"))
    parts = F.split("value", "\t")
    return kept.select("line_order", *[F.get(parts, i).alias(c) for i, c in enumerate(columns)])
