"""Remove passages that repeat an earlier passage of the corpus.

Lines are cut into sentences, and each is hashed in lower case without punctuation at its ends
and with single spaces. Of all sentences with one hash, that of the smallest document id and
place is the first. A run of neighbouring sentences that are not first, and that hold min_words
words or more, is a repeated passage.

So is every run of min_words words that stands earlier, wherever in a sentence it begins and
ends. Such a window of words is marked by the least hash of the shorter runs in it, which
neighbouring windows mostly share. Only windows whose mark several documents have are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.joins import small_side
from ledgerline.llm.words import Words, hash_runs, hash_words, mix, slices
from ledgerline.sources.sinks import cut_lineage

#: A line break, or a sentence with the marks and spaces after it. Matches cover a text wholly.
UNIT = r"\n+|[^\n.!?]+[.!?]*[^\S\n]*|[.!?]+[^\S\n]*"


def repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 30) -> DataFrame:
    """Documents that repeat passages, with the places of these and the text without them.

    Returns id_col, passages (an array of start, end and words: characters from start to before
    end of the given text, and the number of words) and text_col without the passages. Documents
    without repeated passages, with a null text or with a null id are not returned. A passage
    that a document repeats within itself goes too. In scripts without spaces between words, each
    character counts as a word. Rows that repeat an id are one document to
    all others: the sentences at its places are all first if one is. Other columns are ignored.
    """
    rows = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    units = F.regexp_extract_all("text", F.lit(UNIT), F.lit(0))
    placed = rows.select("id", F.posexplode(units).alias("place", "unit")).where(r"unit RLIKE '[^\\s.!?]'")
    plain = F.trim(F.regexp_replace(F.regexp_replace(F.lower("unit"), r"[.!?]+\s*$", ""), r"\s+", " "))
    first = placed.groupBy(F.xxhash64(plain).alias("hash")).agg(F.min(F.struct("id", "place")).alias("at"))
    own = first.groupBy(F.col("at.id").alias("id")).agg(F.collect_set("at.place").alias("own"))
    runs = rows.join(own, "id", "left").withColumn("units", units).withColumn("passages", F.expr(_RUNS))
    runs = runs.select("id", "text", F.expr(f"filter(passages, p -> p.words >= {min_words})").alias("passages"))
    kind = rows.schema["id"].dataType.simpleString()
    return (
        runs.join(_shared_windows(rows, min_words), "id", "left")
        .mapInArrow(_add_windows(min_words), f"id {kind}, text string, passages array<struct<start: int, end: int, words: int>>")
        .select(F.col("id").alias(id_col), "passages", F.expr(_REST).alias(text_col))
    )


#: Folds the sentences into runs that are not first. Line breaks neither end a run nor begin one.
_RUNS = r"""
aggregate(
    transform(units, (unit, i) -> struct(
        length(unit) AS size,
        IF(unit RLIKE '[^\\s.!?]', size(split(trim(unit), '\\s+')), 0) AS words,
        array_contains(coalesce(own, array()), i) AS first)),
    struct(array(struct(0 AS start, 0 AS end, 0 AS words)) AS runs, 0 AS at, 0 AS start, 0 AS end, 0 AS words),
    (s, u) -> CASE
        WHEN u.first THEN struct(
            IF(s.words > 0, array_append(s.runs, struct(s.start AS start, s.end AS end, s.words AS words)), s.runs) AS runs,
            s.at + u.size AS at, 0 AS start, 0 AS end, 0 AS words)
        WHEN u.words = 0 THEN struct(s.runs AS runs, s.at + u.size AS at, s.start AS start, s.end AS end, s.words AS words)
        ELSE struct(s.runs AS runs, s.at + u.size AS at, IF(s.words = 0, s.at, s.start) AS start,
            s.at + u.size AS end, s.words + u.words AS words)
        END,
    s -> IF(s.words > 0, array_append(s.runs, struct(s.start AS start, s.end AS end, s.words AS words)), s.runs))
"""

_REST = """
concat(
    array_join(transform(passages, (p, i) ->
        substring(text, 1 + IF(i = 0, 0, passages[i - 1].end), p.start - IF(i = 0, 0, passages[i - 1].end))), ''),
    substring(text, 1 + element_at(passages, -1).end))
"""


def _shared_windows(rows: DataFrame, size: int) -> DataFrame:
    """For each document that shares marks with others: these marks, and the windows that it has first."""
    kind = rows.schema["id"].dataType.simpleString()
    marks = cut_lineage(rows.mapInArrow(_marks(size), f"id {kind}, mark long"), "marks")
    shared = marks.groupBy("mark").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high")
    shared = small_side(cut_lineage(shared.select("mark"), "shared-marks"))
    marked = cut_lineage(marks.join(shared, "mark").groupBy("id").agg(F.collect_set("mark").alias("marks")), "marked-documents")
    windows = rows.join(marked, "id").mapInArrow(_candidates(size), f"id {kind}, window long")
    first = windows.groupBy("window").agg(F.min("id").alias("id")).groupBy("id").agg(F.collect_list("window").alias("first"))
    return marked.join(first, "id", "left")


def _windows(texts: pa.Array, size: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of the texts, and of each window of size words its first word, text, hash and mark."""
    words = hash_words(pc.utf8_lower(texts), part_unspaced=True)  # the number of characters stays
    owner = np.repeat(np.arange(len(texts)), words.counts)
    hashes = hash_runs(words.hashes, size)
    short = max(1, size // 2)
    marks, width = hash_runs(words.hashes, short), 1
    while width < size - short + 1:
        step = min(width, size - short + 1 - width)
        marks, width = np.minimum(marks[:-step], marks[step:]), width + step
    starts = np.flatnonzero(owner[: len(hashes)] == owner[size - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    return words, starts, owner[starts], hashes[starts], marks[starts]


def _marks(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, _, owner, _, marks = _windows(part.column("text"), size)
                new = np.ones(len(marks), bool)
                new[1:] = (marks[1:] != marks[:-1]) | (owner[1:] != owner[:-1])
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(owner[new])), pa.array(marks[new].view(np.int64))], ["id", "mark"])

    return find


def _candidates(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, _, owner, hashes, marks = _windows(part.column("text"), size)
                found = np.isin(marks, _values(part.column("marks"))[0])
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(owner[found])), pa.array(hashes[found].view(np.int64))], ["id", "window"])

    return find


def _values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of arrays, and the row of each."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)


def _add_windows(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join the passages of each text with its windows that stand earlier; texts without either go."""

    def keys(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        return hashes + mix(owner.astype(np.uint64) + np.uint64(1))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, starts, owner, hashes, marks = _windows(part.column("text"), size)
                own = keys(hashes, owner)
                repeated = np.isin(marks, _values(part.column("marks"))[0]) & ~np.isin(own, keys(*_values(part.column("first"))))
                _, first, same = np.unique(own, return_index=True, return_inverse=True)
                repeated |= starts - starts[first[same]] >= size  # within the text, and not over its own first place
                yield _passages(part, words, starts[repeated], size)

    return add


def _passages(part: pa.RecordBatch, words: Words, starts: np.ndarray, size: int) -> pa.RecordBatch:
    """The texts with passages, each joined from those given and from the windows at starts."""
    n = len(words.hashes)
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(starts + size, minlength=n + 1)
    inside = np.cumsum(depth)[:n] > 0
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[words.bounds[:-1][words.counts > 0]] = after[words.bounds[1:][words.counts > 0] - 1] = False
    begins, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
    # places in characters, each text from 0; spaces after a passage belong to it, line breaks do not
    characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    solid = np.append(np.flatnonzero((words.data != 32) & (words.data != 9)), len(words.data))
    owner = np.searchsorted(words.bounds, begins, side="right") - 1
    stops = np.minimum(solid[np.searchsorted(solid, words.ends[ends])], words.offsets[owner + 1])
    origin = characters[words.offsets[owner]]
    found: dict[int, list[tuple[int, int]]] = {}
    for text, start, end in zip(owner.tolist(), (characters[words.starts[begins]] - origin).tolist(), (characters[stops] - origin).tolist(), strict=True):
        found.setdefault(text, []).append((start, end))
    for text, given in enumerate(part.column("passages").to_pylist()):
        if given:
            found.setdefault(text, []).extend((p["start"], p["end"]) for p in given)
    kept, passages = sorted(found), []
    for text in kept:
        joined: list[list[int]] = []
        for start, end in sorted(found[text]):
            if joined and start <= joined[-1][1]:
                joined[-1][1] = max(end, joined[-1][1])
            else:
                joined.append([start, end])
        places = characters[words.starts[words.bounds[text] : words.bounds[text + 1]]] - characters[words.offsets[text]]
        counts = np.diff(np.searchsorted(places, joined), axis=1)[:, 0].tolist()
        passages.append([{"start": start, "end": end, "words": count} for (start, end), count in zip(joined, counts, strict=True)])
    rows = pa.array(kept, pa.int64())
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32())]))
    return pa.RecordBatch.from_arrays([part.column("id").take(rows), part.column("text").take(rows), pa.array(passages, kind)], ["id", "text", "passages"])
