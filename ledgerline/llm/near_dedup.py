"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Each document is a set of word shingles. Its signature holds CHUNKS * CHUNK_VALUES 16-bit
MinHash values, each of which two documents share with a chance equal to their Jaccard
similarity. The signature is cut into CHUNKS chunks. If two signatures differ in at most
2 * CHUNKS - 1 values, then by the pigeonhole principle some chunk differs in at most one.
So each document is indexed under each chunk with each of its values left out in turn, and all
pairs within that distance meet under some key. At a similarity of 0.85 about one pair in
8,000 has no common key; above it, fewer.

Documents that meet form candidate clusters, and within a cluster every two documents are
compared on their full shingle sets. Documents with equal sets are compared as one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components, pair_up_blocks, smallest_linked
from ledgerline.llm.joins import small_side
from ledgerline.llm.words import hash_words, mix, shingle_sets, slices
from ledgerline.sources.sinks import cut_lineage

CHUNKS = 6
CHUNK_VALUES = 6


def near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    block_rows: int = 600,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of percent / 100 or more.

    Returns one row per input row: the id, n_shingles (distinct shingles), component_id (the
    smallest id reachable over links) and kept (true where that is the id itself).
    A text with fewer than shingle_words words is one shingle. Null texts and texts without
    words have an empty set and link with nothing. Rows that repeat an id are one document,
    which links wherever one of its texts does. Rows with a null id link with nothing and are
    kept. Other columns are ignored. An empty table gives an empty result.

    block_rows bounds how many shingle sets one task compares at a time.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = cut_lineage(
        rows.mapInArrow(_sign(shingle_words), "id long, n_shingles long, set_id binary, keys array<long>"), "signatures"
    )
    linkable = signed.where("id IS NOT NULL AND n_shingles > 0")
    sets = linkable.groupBy("set_id").agg(F.min("id").alias("first_id"), F.any_value("keys").alias("keys"))
    members = small_side(cut_lineage(pair_up_blocks(_candidate_clusters(sets), ["cluster"], "id", block_rows), "members"))
    full = rows.join(members, "id").mapInArrow(
        _shingle(shingle_words), "cluster long, first int, second int, block int, id long, shingles binary"
    )
    similar = full.groupBy("cluster", "first", "second").applyInArrow(_link(percent), "a long, b long")
    equal = linkable.join(sets.select("set_id", "first_id"), "set_id").where("id <> first_id").select("id", "first_id")
    components = connected_components(similar.union(equal))
    return signed.join(components, "id", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.expr("component_id IS NULL OR component_id = id").alias("kept"),
    )


def _candidate_clusters(sets: DataFrame) -> DataFrame:
    """Ids (one for each distinct set) with the cluster of all those they meet under some key."""
    keyed = sets.select("first_id", F.explode("keys").alias("key"))
    met = keyed.groupBy("key").agg(F.min("first_id").alias("low"), F.max("first_id").alias("high")).where("low < high")
    clusters = connected_components(keyed.join(met, "key").select(F.col("first_id").alias("a"), F.col("low").alias("b")))
    return cut_lineage(clusters.withColumnRenamed("component_id", "cluster"), "clusters")


def _sign(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    values = CHUNKS * CHUNK_VALUES
    turns = mix(np.arange(1, values + 1, dtype=np.uint64)) | np.uint64(1)
    kept = ~np.eye(CHUNK_VALUES, dtype=bool)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, bounds = shingle_sets(hash_words(part.column("text")), shingle_words)
                sizes = np.diff(bounds)
                some = np.flatnonzero(sizes)
                digest, least = np.zeros((len(sizes), 2), np.uint64), np.zeros((len(sizes), values), np.uint64)
                if len(some):
                    digest[some, 0] = np.add.reduceat(mix(shingles), bounds[some])
                    digest[some, 1] = np.bitwise_xor.reduceat(shingles, bounds[some])
                    for k in range(values):
                        least[some, k] = np.minimum.reduceat(shingles * turns[k], bounds[some])
                chunks = (mix(least) & np.uint64(0xFFFF)).reshape(-1, CHUNKS, 1, CHUNK_VALUES)
                places = turns.reshape(1, CHUNKS, 1, CHUNK_VALUES)
                # one key for each chunk and value left out; the place left out is part of the key
                keys = mix((((chunks + np.uint64(1)) * places) * kept).sum(axis=3) + places[:, :, 0] * np.uint64(3))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array(sizes),
                        pa.array([row.tobytes() for row in digest], pa.binary()),
                        pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1).view(np.int64)), values).cast(pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "set_id", "keys"],
                )

    return sign


def _shingle(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    columns = ["cluster", "first", "second", "block", "id"]

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, bounds = shingle_sets(hash_words(part.column("text")), shingle_words)
                sets = [values[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), pa.array(sets, pa.binary())], [*columns, "shingles"])

    return shingle


def common_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of the intersections of every two of the sets (arrays of distinct values)."""
    sizes = [len(s) for s in sets]
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[place] > 1
    owner, place = owner[shared], np.cumsum(times > 1)[place[shared]] - 1
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, columns):
        a, b = np.searchsorted(place, [start, start + columns])
        has = np.zeros((len(sets), min(columns, int(place[-1]) + 1 - start)), np.float32)
        has[owner[a:b], place[a:b] - start] = 1
        total += has @ has.T
    np.fill_diagonal(total, sizes)
    return total.astype(np.int64)


def _link(percent: int) -> Callable[[pa.Table], pa.Table]:
    def link(group: pa.Table) -> pa.Table:
        ids, block = group.column("id").to_numpy(), group.column("block").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, block = ids[order], block[order]
        texts = group.column("shingles").to_pylist()
        both = common_counts([np.frombuffer(texts[i], np.uint64) for i in order])
        sizes = np.diag(both)
        near = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
        if group.column("first")[0] != group.column("second")[0]:
            near &= block[:, None] != block[None, :]
        left, right = np.nonzero(np.triu(near, 1))
        root = smallest_linked(len(ids), left, right)
        moved = root != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})

    return link
