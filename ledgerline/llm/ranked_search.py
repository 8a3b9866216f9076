"""Ranked full-text search: the best documents for each of many queries, by Block-Max MaxScore.

Tasks index the documents in shards. A shard has a list of postings for each term: the documents
that hold it, by ascending id, and how often. Lists are compressed in blocks, each with its best
pairs of frequency and document length, from which the highest score in the block follows
whatever the statistics of the whole corpus.

A query runs in each shard by itself. Once k documents are found, the worst of them sets a
threshold. Terms whose highest scores together stay below it cannot bring in a document: their
lists are only looked up for documents that the other lists found, and a block of theirs is
decompressed only if its highest score could still lift one of these over the threshold. The k
best of each shard are merged at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.joins import small_side
from ledgerline.llm.words import ALPHANUMERIC, hash_words, slices
from ledgerline.sources.sinks import cut_lineage

BLOCK = 128
#: Documents of a shard that are scored at a time.
WINDOW = 4096
NO_ID = np.iinfo(np.int64).min
#: A row for each list, and one without a term for each shard with the ids and lengths of its documents.
_INDEX = "shard long, term long, documents int, blocks binary, tops binary, postings binary, ids binary, lengths binary"


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers from 0 on in 7 bits a byte, the last byte of each with its high bit set, and where each ends."""
    sizes = np.ones(len(values), np.int64)
    for bits in range(7, 64, 7):
        longer = values >> bits > 0
        if not longer.any():
            break
        sizes += longer
    ends = np.cumsum(sizes)
    data = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    for k in range(int(sizes.max(initial=0))):
        has = sizes > k
        data[(ends - sizes)[has] + k] = (values[has] >> (7 * k)) & 127
    data[ends - 1] |= 128
    return data, ends


def unpack(data: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(data & 128)
    starts = np.append(0, ends + 1)[: len(ends)]
    place = np.arange(len(data)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << (7 * place), starts) if len(ends) else np.zeros(0, np.int64)


def index_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard_bytes: int = 1 << 24) -> DataFrame:
    """Index whole texts; other columns are ignored. Write the result, then search it.

    A term is a run of letters, digits and characters beyond ASCII, with A-Z in lower case. A
    null text has none. A shard holds about shard_bytes of text, so its size does not depend on
    the corpus.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                held.append(_count_terms(part))
                size += part.column("text").nbytes
                if size >= shard_bytes:
                    yield from _shard(shard, held)
                    shard, held, size = shard + 1, [], 0
        if held:
            yield from _shard(shard, held)

    return rows.mapInArrow(index, _INDEX)


def _count_terms(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Ids and lengths of documents, then for each of their distinct terms: its hash, its document and its count."""
    words = hash_words(part.column("text"), members=ALPHANUMERIC)
    order = np.argsort(words.hashes, kind="stable")
    terms, owner = words.hashes[order], np.repeat(np.arange(len(part)), words.counts)[order]
    new = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])])) if len(terms) else np.zeros(0, int)
    return part.column("id").fill_null(int(NO_ID)).to_numpy(), words.counts, terms[new], owner[new], np.diff(np.append(new, len(terms)))


def _shard(shard: int, held: list[tuple[np.ndarray, ...]], rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """The index rows of one shard."""
    before = np.cumsum([0, *(len(ids) for ids, *_ in held)])
    ids, lengths, terms, counts = (np.concatenate([part[k] for part in held]) for k in (0, 1, 2, 4))
    by_id = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[by_id] = np.arange(len(ids))
    owner = place[np.concatenate([part[3] + start for part, start in zip(held, before, strict=False)])]
    order = np.lexsort((owner, terms))
    terms, owner, counts = terms[order], owner[order], counts[order]
    ids, lengths = ids[by_id], lengths[by_id].astype(np.int32)
    yield pa.RecordBatch.from_pylist(
        [{"shard": shard, "ids": ids.tobytes(), "lengths": lengths.tobytes()}], schema=_ARROW
    )
    if not len(terms):
        return
    lists = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]]))
    sizes = np.diff(np.append(lists, len(terms)))
    in_list = np.arange(len(terms)) - np.repeat(lists, sizes)
    first = in_list % BLOCK == 0
    block = np.cumsum(first) - 1
    blocks = np.flatnonzero(first)
    gaps = np.where(first, 0, np.diff(owner, prepend=0))
    packed, ends = pack(np.stack([gaps, counts], axis=1).ravel())
    ends = ends[1::2][np.append(blocks[1:], len(terms)) - 1]  # of blocks
    tops, top_ends = _best_pairs(block, counts, lengths[owner], len(blocks))
    list_of_block = np.searchsorted(lists, blocks, "right") - 1
    last_block = np.searchsorted(list_of_block, np.arange(len(lists)), "right")
    first_block = np.concatenate([[0], last_block[:-1]])
    byte_start, top_start = (np.concatenate([[0], e])[first_block] for e in (ends, top_ends))
    heads = np.stack([owner[blocks], ends - byte_start[list_of_block], top_ends - top_start[list_of_block]], axis=1).astype(np.int32)
    for a in range(0, len(lists), rows):
        b = min(len(lists), a + rows)
        nothing = pa.nulls(b - a, pa.binary())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(b - a, shard)),
                pa.array(terms[lists[a:b]].view(np.int64)),
                pa.array(sizes[a:b].astype(np.int32)),
                _cut(heads, first_block[a:b], last_block[a:b]),
                _cut(tops, top_start[a:b], top_ends[last_block[a:b] - 1]),
                _cut(packed, byte_start[a:b], ends[last_block[a:b] - 1]),
                nothing,
                nothing,
            ],
            schema=_ARROW,
        )


_ARROW = pa.schema([("shard", pa.int64()), ("term", pa.int64()), ("documents", pa.int32()), *((c, pa.binary()) for c in ("blocks", "tops", "postings", "ids", "lengths"))])


def _cut(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of values[start:end] for neighbouring runs."""
    width = values.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    offsets = ((np.append(starts, ends[-1]) - starts[0]) * width).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values[starts[0] : ends[-1]].tobytes())])


def _best_pairs(block: np.ndarray, counts: np.ndarray, lengths: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """For each block, the pairs of count and length that no other pair beats in both, and where they end.

    Scores rise with the count and fall with the length, so the highest one is among these.
    """
    order = np.lexsort((lengths, -counts, block))
    own, span = block[order], int(lengths.max()) + 1
    ranked = lengths[order] - own * np.int64(span)  # lower in each later block
    lowest = np.minimum.accumulate(ranked)
    best = np.concatenate([[True], ranked[1:] < lowest[:-1]])
    return np.stack([counts[order][best], lengths[order][best]], axis=1).astype(np.int32), np.searchsorted(own[best], np.arange(blocks), "right")


@dataclass
class Postings:
    """One term's list in a shard. highest has the best score of each block, bound that of the list."""

    firsts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    weight: int
    highest: np.ndarray
    bound: int
    read: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def block(self, k: int, penalties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents of one block and what the term adds to their scores; kept, as other queries share the term."""
        if k not in self.read:
            gaps, counts = unpack(self.data[self.ends[k - 1] if k else 0 : self.ends[k]]).reshape(-1, 2).T
            documents = self.firsts[k] + np.cumsum(gaps)
            self.read[k] = documents, self.weight * term_scores(counts, penalties[documents])
        return self.read[k]


def term_scores(counts: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """How much each occurrence count tells, in a document with the given length penalty; without the term's weight."""
    return 1_000_000_000 * counts.astype(np.int64) // (1000 * counts.astype(np.int64) + 20 * penalties)


def length_penalties(lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """100 for a document of average length; half of it grows with the length."""
    return 50 + 50 * lengths.astype(np.int64) * documents // max(1, terms)


def best_documents(lists: list[Postings], penalties: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k documents of a shard with the highest scores above 0, and these; among equal ones the first documents."""
    lists = sorted((p for p in lists if p.bound > 0), key=lambda p: p.bound)
    below = np.cumsum([0, *(p.bound for p in lists)])  # what the lists before each one can add together
    found, scores, threshold = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for low in range(0, len(penalties), WINDOW):
        high = min(len(penalties), low + WINDOW)
        essential = int(np.searchsorted(below[1:], threshold, "right"))
        window = np.zeros(high - low, np.int64)
        for postings in lists[essential:]:
            start = max(0, int(np.searchsorted(postings.firsts, low, "right")) - 1)
            for b in range(start, int(np.searchsorted(postings.firsts, high))):
                documents, added = postings.block(b, penalties)
                a, z = np.searchsorted(documents, (low, high))
                window[documents[a:z] - low] += added[a:z]
        candidates = np.flatnonzero(window)
        for i in range(essential - 1, -1, -1):
            postings = lists[i]
            candidates = candidates[window[candidates] + below[i + 1] > threshold]
            blocks = np.searchsorted(postings.firsts, candidates + low, "right") - 1
            reach = np.where(blocks >= 0, postings.highest[blocks], 0)
            possible = window[candidates] + reach + below[i] > threshold
            candidates, blocks = candidates[possible], blocks[possible]
            for b in np.unique(blocks[blocks >= 0]):
                documents, added = postings.block(int(b), penalties)
                own = candidates[blocks == b]
                at = np.minimum(np.searchsorted(documents, own + low), len(documents) - 1)
                held = documents[at] == own + low
                window[own[held]] += added[at[held]]
        candidates = candidates[window[candidates] > threshold]
        found, scores = np.concatenate([found, candidates + low]), np.concatenate([scores, window[candidates]])
        if len(found) > k:
            best = np.sort(np.lexsort((found, -scores))[:k])
            found, scores = found[best], scores[best]
        if len(found) == k:
            threshold = int(scores.min())
    return found, scores


def search(
    index: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "item_id", text_col: str = "text", result_id: str = "doc_id", most_queries: int = 5000
) -> DataFrame:
    """Find the k best documents for each query text: id_col, rank from 1, result_id and score.

    index is a written result of index_documents. A term's weight is 1000 times the logarithm of
    how rare it is. Queries that share an id are one query with the terms of all of them; a query
    without terms finds nothing. Queries go in blocks of about most_queries, each sent to all
    tasks. Documents that repeat an id are ranked one by one, and a null id comes first.
    """
    own = queries.select(F.col(id_col).alias("query"), F.col(text_col).cast("string").alias("text"))
    kind = own.schema["query"].dataType.simpleString()
    words = cut_lineage(own.mapInArrow(_query_terms, f"query {kind}, term long").distinct(), "query-terms")
    total = index.where("term IS NULL").select("lengths").mapInArrow(_add_lengths, "n long, terms long")
    n, terms = total.agg(F.sum("n"), F.sum("terms")).first()
    found = None
    blocks = 1 + words.select("query").distinct().count() // most_queries
    for block in range(blocks):
        asked = words.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block)
        part = _search_block(index, asked, k, n or 0, terms or 0)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("document"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(id_col), "rank", F.col("document").alias(result_id), "score")


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = hash_words(part.column("text"), members=ALPHANUMERIC)
            owner = np.repeat(np.arange(len(part)), words.counts)
            yield pa.RecordBatch.from_arrays([part.column("query").take(pa.array(owner)), pa.array(words.hashes.view(np.int64))], ["query", "term"])


def _add_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = np.concatenate([np.zeros(0, np.int32), *(np.frombuffer(b.as_py(), np.int32) for b in batch.column("lengths"))])
        yield pa.RecordBatch.from_pydict({"n": [int((lengths > 0).sum())], "terms": [int(lengths.sum(dtype=np.int64))]})


def _search_block(index: DataFrame, asked: DataFrame, k: int, n: int, terms: int) -> DataFrame:
    """The k best documents of each shard for each query: query, document and score."""
    lists = cut_lineage(index.join(small_side(asked.select("term").distinct()), "term", "left_semi"), "lists")
    rarity = F.floor(1000 * F.log((2.0 * F.lit(n) + 2) / (2.0 * F.sum("documents") + 1)))
    lists = lists.join(lists.groupBy("term").agg(rarity.alias("weight")), "term")
    shards = lists.unionByName(index.where("term IS NULL").withColumn("weight", F.lit(None).cast("long")))
    pairs = asked.toArrow().sort_by("query").combine_chunks()
    names = pairs.column("query").combine_chunks()
    starts = np.flatnonzero(np.concatenate([[True], _differ(names)])) if len(names) else np.zeros(0, int)
    shared = asked.sparkSession.sparkContext.broadcast((names.take(pa.array(starts)), np.split(pairs.column("term").to_numpy(), starts[1:])))
    kind = asked.schema["query"].dataType.simpleString()

    def run(shard: pa.Table) -> pa.Table:
        names, wanted = shared.value
        rows = {row["term"]: row for row in shard.to_pylist()}
        ids = np.frombuffer(rows[None]["ids"], np.int64)
        penalties = length_penalties(np.frombuffer(rows[None]["lengths"], np.int32), n, terms)
        lists = {term: _read_list(row, n, terms) for term, row in rows.items() if term is not None}
        found = [best_documents([lists[t] for t in own if t in lists], penalties, k) for own in wanted]
        documents = ids[np.concatenate([np.zeros(0, int), *(d for d, _ in found)])]
        query = np.repeat(np.arange(len(found)), [len(d) for d, _ in found])
        scores = np.concatenate([np.zeros(0, int), *(s for _, s in found)])
        return pa.table({"query": names.take(pa.array(query)), "document": pa.array(documents, mask=documents == NO_ID), "score": scores})

    return shards.groupBy("shard").applyInArrow(run, f"query {kind}, document long, score long")


def _differ(names: pa.Array) -> np.ndarray:
    """Whether each value differs from the one before it; nulls are equal."""
    codes = names.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return codes[1:] != codes[:-1]


def _read_list(row: dict, n: int, terms: int) -> Postings:
    firsts, ends, top_ends = np.frombuffer(row["blocks"], np.int32).reshape(-1, 3).astype(np.int64).T
    counts, lengths = np.frombuffer(row["tops"], np.int32).reshape(-1, 2).T
    highest = row["weight"] * np.maximum.reduceat(term_scores(counts, length_penalties(lengths, n, terms)), np.append(0, top_ends[:-1]))
    return Postings(firsts, ends, np.frombuffer(row["postings"], np.uint8), row["weight"], highest, int(highest.max()))
