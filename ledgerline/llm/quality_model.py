"""Text quality by supervised subword embeddings.

Words, pairs of neighbouring words and runs of characters are hashed into buckets. Each bucket
has a learned vector; a text is the mean of the vectors of all its features, and a softmax over
it gives the probability of each of the two labels. Vectors and output weights are trained by
stochastic gradient descent, one text at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import hash_spans, hash_words, slices
from ledgerline.sources.sinks import cut_lineage

BUCKETS = 1 << 17
#: Lengths of the character runs.
RUNS = (1, 2, 4)


@dataclass(frozen=True)
class QualityModel:
    """evidence of each bucket for label 1 against 0: output weights times vector. A text's log odds are its mean plus bias."""

    evidence: np.ndarray
    bias: float


def _buckets(hashes: np.ndarray, kind: int) -> np.ndarray:
    """The bucket of each hash, apart for each kind of feature."""
    return ((hashes * np.uint64(2 * kind + 0x9E3779B97F4A7C15)) >> np.uint64(64 - 17)).astype(np.int32)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all features of whole texts, and the number of the text that each belongs to.

    Case counts in character runs but not in words. A pair of words is hashed by the difference of
    the two, so that a word said twice in a row gives the same feature whatever the word.
    """
    words = hash_words(texts)
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    same = owner[1:] == owner[:-1]
    found = [_buckets(words.hashes, 0), _buckets((words.hashes[1:] - words.hashes[:-1])[same], len(RUNS) + 1)]
    owners = [owner, owner[1:][same]]
    starts = np.append(np.flatnonzero((words.data & 0xC0) != 0x80), len(words.data))  # of characters
    text = np.repeat(np.arange(len(words.counts)), np.diff(np.searchsorted(starts, words.offsets)))
    for kind, size in enumerate(RUNS, 1):
        first, last, own = starts[:-size], starts[size:], text[: max(0, len(text) - size + 1)]
        if size > 1:
            inside = own == text[size - 1 :]
            first, last, own = first[inside], last[inside], own[inside]
        found.append(_buckets(hash_spans(words.data, first, last), kind))
        owners.append(own)
    return np.concatenate(found), np.concatenate(owners)


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct buckets of each text with their counts, ascending."""
    for batch in batches:
        for part in slices(batch, "text", 1 << 18):
            buckets, owner = text_features(part.column("text"))
            keys, counts = np.unique(owner * BUCKETS + buckets, return_counts=True)
            offsets = np.searchsorted(keys, np.arange(len(part) + 1) * BUCKETS).astype(np.int32)
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32))) for values in (keys % BUCKETS, counts)]
            yield pa.RecordBatch.from_arrays([part.column("label"), part.column("place"), *lists], ["label", "place", "buckets", "counts"])


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    most_documents: int = 3000,
    most_features: int = 20_000_000,
) -> QualityModel:
    """Learn from a sample of labelled documents, whose labels are 0 or 1; others are ignored.

    The sample has at most most_documents documents, by the hash of their ids, and ends earlier
    where their features (distinct buckets, at most one for each character and word) exceed
    most_features: these are held in memory, 8 bytes each. An id with several labels counts with
    each. Without labelled documents all texts get an even score.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = known.join(documents.select(F.col(id_col).alias("id")).distinct(), "id", "left_semi")
    sample = cut_lineage(known.withColumn("place", F.xxhash64("id")).orderBy("place", "label").limit(most_documents), "labelled")
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    features = texts.join(F.broadcast(sample), "id").select("text", "label", "place").mapInArrow(
        _feature_counts, "label int, place long, buckets array<int>, counts array<int>"
    )
    rows, held = [], 0
    for row in cut_lineage(features, "features").orderBy("place", "label").toLocalIterator():
        held += len(row["buckets"])
        if held > most_features:
            break
        rows.append((np.array(row["buckets"], np.int32), np.array(row["counts"], np.float32), row["label"]))
    return _descend(rows)


def _descend(rows: list[tuple[np.ndarray, np.ndarray, int]], size: int = 8, updates: int = 9000, rate: float = 2.0) -> QualityModel:
    """Stochastic gradient descent with a falling rate, in whole passes over the sample. The bias is fixed at the labels' shares, so that texts without features get these."""
    random = np.random.default_rng(0)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    weights = np.zeros((size, 2), np.float32)
    ones = sum(label for _, _, label in rows)
    bias = np.log([len(rows) - ones + 1, ones + 1]).astype(np.float32)
    passes = -(-updates // max(1, len(rows)))
    order = np.concatenate([random.permutation(len(rows)) for _ in range(passes)]) if rows else []
    for step, i in enumerate(order):
        buckets, counts, label = rows[i]
        if not len(buckets):
            continue
        share, own = counts / counts.sum(), vectors[buckets]
        mean = share @ own
        odds = mean @ weights + bias
        error = np.exp(odds - odds.max())
        error /= error.sum()
        error[label] -= 1
        error *= rate * (1 - step / len(order))
        vectors[buckets] = own - np.outer(share, weights @ error)
        weights -= np.outer(mean, error)
    return QualityModel(vectors @ (weights[:, 1] - weights[:, 0]), float(bias[1] - bias[0]))


def score_quality(documents: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability of label 1 as score_col (double, 0 to 1), from whole texts.

    Null texts, and texts without any character, get the share of label 1 among the sample.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = [c for c in documents.columns if c != score_col]
    rows = documents.select(*names, F.col(text_col).cast("string").alias("text to score"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*names).schema)
    return rows.mapInArrow(_score(shared, names, score_col), f"{kinds}, `{score_col}` double")


def _score(shared, names: list[str], score_col: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch, "text to score", 1 << 18):
                buckets, owner = text_features(part.column("text to score"))
                total = np.bincount(owner, model.evidence[buckets], len(part))
                odds = total / np.maximum(np.bincount(owner, minlength=len(part)), 1) + model.bias
                columns = [part.column(name) for name in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(1 / (1 + np.exp(-odds)))], [*names, score_col])

    return score
