"""From raw documents to encoded training text, in stages that are each written before the next.

Every stage takes (spark, documents, folder of tables) and returns documents with the same
columns, the last one their pieces. Rows with null texts and empty tables are fine at any stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.decontaminate import contaminated_documents
from ledgerline.llm.language_id import UNKNOWN, identify_languages, train_language_model
from ledgerline.llm.line_dedup import remove_duplicate_lines
from ledgerline.llm.near_dedup import near_duplicates
from ledgerline.llm.piece_encoding import encode_documents
from ledgerline.sources.sinks import cut_lineage


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in any language: null texts and texts without a letter.

    A text with letters stays even if its language is unknown, as all are in a table without labels.
    """
    found = identify_languages(documents, train_language_model(documents))
    unknown = found.where(F.col("lang_pred") == UNKNOWN).select("doc_id", F.lit(True).alias("unknown")).distinct()
    known = documents.join(unknown, "doc_id", "left").where(F.col("unknown").isNull() | F.col("text").rlike(r"\p{L}"))
    return known.select(*documents.columns)


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Take out lines that an earlier line repeats, and documents of which nothing is left."""
    cleaned = remove_duplicate_lines(documents)
    cut = F.col("removed_lines").isNotNull()
    cleaned = cleaned.where(~cut | (F.trim("text") != ""))
    return cleaned.withColumn("n_chars", F.when(cut, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*documents.columns)


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group, and one row of each id."""
    decisions = near_duplicates(documents).where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.bool_and("kept").alias("kept"))
    rows = documents.join(decisions, "doc_id", "left").where("doc_id IS NULL OR kept")
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id")))
    return rows.where("doc_id IS NULL OR copy = 1").select(*documents.columns)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    leaks = contaminated_documents(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return documents.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*documents.columns)


def encode_pieces(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The piece ids of each document."""
    return encode_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents table, each on the written result of the one before."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = cut_lineage(stage(spark, documents, folder), name)
    return documents
