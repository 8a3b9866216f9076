"""Find benchmark passages in training texts, also with some words replaced.

Each window of SPAN words is hashed under a few masks, which ignore the words in fixed places.
Windows of a document and of a benchmark item that agree in all other places have a common hash
and give the alignment of the two. The texts are then compared word by word along it. Items shorter
than a window are looked up as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.joins import small_side
from ledgerline.llm.words import Words, hash_words, mix, slices
from ledgerline.sources.sinks import cut_lineage

#: Places that count are 1. Each mask leaves out other places, so that one replaced word in any
#: place, and most pairs of them, are missed by at least one mask.
MASKS = ("1111110000", "0000111111", "1101010110", "1011001101")
SPAN = 10
#: Shorter items are common phrases, which clean texts have as well.
SHORTEST = 5
#: The filter of benchmark hashes has 2 ** FILTER_BITS bits (8 MB), however large the benchmark.
FILTER_BITS = 26


def contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_words: int = 13,
    mismatch_cost: int = 4,
) -> DataFrame:
    """Overlaps of documents with benchmark items, one row for each pair of them.

    An overlap is a stretch of equal length in both texts that scores best when a common word
    counts 1 and a replaced one -mismatch_cost; with 4, four words in five at least are equal.
    Pairs whose best stretch scores min_words or more, or two thirds of the words of a short item,
    are returned: id_col, item_col, word_start
    (place of the stretch in the document, in words from 0), words (its length) and equal_words.
    Case is ignored for A-Z. Null and empty texts, and rows with a null id overlap
    with nothing. Items of SHORTEST to SPAN - 1 words are found where a document has them word for
    word, and shorter ones are not looked for. Of items with equal words, the smallest id stands for all.
    Rows that repeat a document id give one row with their best overlap. Other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    items = items.where("item IS NOT NULL").mapInArrow(_item_words, "item long, words array<long>")
    items = cut_lineage(items.groupBy("words").agg(F.min("item").alias("item")), "benchmark")
    seeds = cut_lineage(items.mapInArrow(_item_seeds, "item long, place int, seed long"), "benchmark-seeds")
    present = documents.sparkSession.sparkContext.broadcast(_filter(seeds))
    sizes = items.select(F.size("words").alias("size")).where(F.col("size").between(SHORTEST, SPAN - 1)).distinct().collect()
    masks = [*MASKS, *("1" * row["size"] for row in sizes)]
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.where("id IS NOT NULL")
    hits = rows.mapInArrow(_find(present, masks), "id long, place int, seed long").join(seeds.withColumnRenamed("place", "item_place"), "seed")
    aligned = hits.groupBy("id", "item").agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts"))
    suspects = aligned.join(items, "item").groupBy("id").agg(F.collect_list(F.struct("item", "words", "shifts")).alias("items"))
    overlaps = rows.join(small_side(cut_lineage(suspects, "suspects")), "id").mapInArrow(
        _compare(min_words, mismatch_cost), "id long, item long, equal_words int, words int, word_start int"
    )
    best = overlaps.groupBy("id", "item").agg(F.max(F.struct("equal_words", "words", "word_start")).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.word_start", "best.words", "best.equal_words")


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = hash_words(batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(words.bounds, pa.int32()), pa.array(words.hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("item"), lists], ["item", "words"])


def window_seeds(hashes: np.ndarray, bounds: np.ndarray, masks: Sequence[str] = MASKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each mask and window inside one text: the text, the place in it and the seed hash."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    texts, places, seeds = [], [], []
    for mask in masks:
        count = max(0, len(hashes) - len(mask) + 1)
        inside = np.flatnonzero(owner[:count] == owner[len(owner) - count :])
        factors = mix(np.arange(1, len(mask) + 1, dtype=np.uint64) + np.uint64(int(mask, 2) << 8)) | np.uint64(1)
        total = np.zeros(count, np.uint64)
        for k in (k for k, used in enumerate(mask) if used == "1"):
            total += hashes[k : k + count] * factors[k]
        texts.append(owner[inside])
        places.append(inside - bounds[texts[-1]])
        seeds.append(mix(total[inside]))
    return np.concatenate(texts), np.concatenate(places), np.concatenate(seeds)


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("words")
        hashes = lists.flatten().to_numpy().view(np.uint64)
        bounds = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
        for masks in (MASKS, *(["1" * size] for size in range(SHORTEST, SPAN))):
            text, place, seeds = window_seeds(hashes, bounds, masks)
            own = (np.diff(bounds)[text] == len(masks[0])) | (len(masks[0]) == SPAN)  # a short mask is for items of just its length
            items = batch.column("item").take(pa.array(text[own]))
            yield pa.RecordBatch.from_arrays([items, pa.array(place[own], pa.int32()), pa.array(seeds[own].view(np.int64))], ["item", "place", "seed"])


def _filter(seeds: DataFrame) -> np.ndarray:
    """Bits that are set for the last FILTER_BITS bits of each seed."""
    place = F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1)
    cells = seeds.groupBy(F.shiftright(place, 6).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, int(seed & 63)))").alias("bits"))
    found = cells.toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[found["cell"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return bits.view(np.uint64)


def _find(present, masks: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Windows of documents whose seed may be one of the benchmark's."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = present.value
        for batch in batches:
            for part in slices(batch, "text"):
                words: Words = hash_words(part.column("text"))
                text, place, seeds = window_seeds(words.hashes, words.bounds, masks)
                cell = (seeds & np.uint64((1 << FILTER_BITS) - 1)) >> np.uint64(6)
                hit = np.flatnonzero((bits[cell] >> (seeds & np.uint64(63))) & np.uint64(1))
                ids = part.column("id").take(pa.array(text[hit]))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(place[hit], pa.int32()), pa.array(seeds[hit].view(np.int64))], ["id", "place", "seed"]
                )

    return find


def best_stretch(equal: np.ndarray, mismatch_cost: int) -> tuple[int, int, int]:
    """Score, start and end of the stretch where equal words outweigh the others most."""
    sums = np.concatenate([[0], np.cumsum(np.where(equal, 1, -mismatch_cost))])
    gains = sums - np.minimum.accumulate(sums)
    end = int(gains.argmax())
    start = end - int(np.argmin(sums[end::-1]))
    return int(gains[end]), start, end


def _compare(min_words: int, mismatch_cost: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            words = hash_words(batch.column("text"))
            for i, (own, items) in enumerate(zip(batch.column("id").to_pylist(), batch.column("items"), strict=True)):
                text = words.hashes[words.bounds[i] : words.bounds[i + 1]].view(np.int64)
                for item in items.as_py():
                    other = np.array(item["words"], np.int64)
                    needed = min(min_words, 2 * len(other) // 3)
                    for shift in item["shifts"]:
                        first, last = max(0, -shift), min(len(other), len(text) - shift)
                        equal = text[first + shift : last + shift] == other[first:last]
                        score, start, end = best_stretch(equal, mismatch_cost)
                        if score >= needed:
                            rows.append((own, item["item"], int(equal[start:end].sum()), end - start, first + shift + start))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 5, [pa.int64()] * 2 + [pa.int32()] * 3, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "item", "equal_words", "words", "word_start"])

    return compare
