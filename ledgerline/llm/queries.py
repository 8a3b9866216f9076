"""The text-corpus operators as queries over a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.chat_format import format_chats, read_chats, read_turns
from ledgerline.llm.decontaminate import contaminated_documents
from ledgerline.llm.embedding_dedup import embedding_duplicates
from ledgerline.llm.language_id import identify_languages, train_language_model
from ledgerline.llm.line_dedup import remove_duplicate_lines
from ledgerline.llm.near_dedup import near_duplicates
from ledgerline.llm.passage_dedup import repeated_passages
from ledgerline.llm.quality_model import score_quality, train_quality_model
from ledgerline.llm.ranked_search import index_documents, search
from ledgerline.llm.token_files import token_index
from ledgerline.llm.warc import page_id, read_archives, write_archives
from ledgerline.llm.whitening import fit_whitening, identity_error, usable_vectors, whiten
from ledgerline.sources.sinks import cut_lineage

_WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: every third one, by the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that has not seen the held-out ones."""
    documents = _table(spark, folder, "documents")
    model = train_language_model(documents.where(~held_out()))
    found = identify_languages(documents, model)
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "spans")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return embedding_duplicates(_table(spark, folder, "embeddings"), cosine=0.98)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read each document's place and checksum from them."""
    return token_index(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with 85 of 100 shingles of five words in common."""
    return near_duplicates(_table(spark, folder, "documents"), percent=85)


def chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records (conv_id, turn, record as JSON), read them back and describe each one."""
    chats = format_chats(read_turns(records, order_col="turn"))
    back = read_chats(chats).join(chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars")), "conv_id")
    turns = F.expr("array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')")
    learned = F.array_join("loss_texts", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as web archives and describe each record as read back from them."""
    back = read_archives(write_archives(_table(spark, folder, "pages")))
    return back.select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_id("refers_to").alias("refers_to")
    )


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages that an earlier one has, and their texts without these."""
    return repeated_passages(_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one up to one word."""
    return remove_duplicate_lines(_table(spark, folder, "documents")).select("doc_id", "text", "removed_lines")


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """Embeddings as fixed-point numbers, whitened: a row for each vector and component.

    deviation is the squared distance from the mean, times the squared number of vectors, as an
    exact integer; null where that exceeds 64 bits. explained is the component's share of the
    whole variance.
    """
    entry = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + F.lit(1_000_000).cast("long"))
    rows = usable_vectors(_table(spark, folder, "embeddings")).select("vec_id", entry.alias("entries"))
    model = fit_whitening(rows, "entries", components)
    if model is None:
        return spark.createDataFrame([], _WHITENED)
    from_mean = F.zip_with("entries", F.lit(model.sums), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n).cast("long")), s.cast("long")))
    deviation = F.aggregate(from_mean, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    error = identity_error(rows, model, "entries")
    found = whiten(rows, model, "entries").select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    explained = F.lit((model.eigenvalues / model.total).tolist())
    return found.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that has not seen the held-out fifth.

    A document is taken for good from a score of 0.3 on: it is dropped only on clear evidence.
    """
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_quality_model(documents, labels.where(~held))
    scored = score_quality(documents.select("doc_id", "text"), model).drop("text")
    return scored.select("doc_id", F.coalesce(held, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    index = cut_lineage(index_documents(_table(spark, folder, "documents")), "search-index")
    return search(index, _table(spark, folder, "benchmark"), k=50)
