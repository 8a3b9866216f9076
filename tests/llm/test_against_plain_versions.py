"""Text operators on random texts, held against plain versions that try everything. All texts are made up for the tests."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import language_id, line_dedup
from ledgerline.llm.decontaminate import contaminated_documents
from ledgerline.llm.line_dedup import duplicate_lines


def one_word_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_lines_that_repeat_an_earlier_one(spark):
    draw = random.Random(5)
    lines = [[draw.choice("ab") for _ in range(draw.randint(7, 10))] for _ in range(160)]
    texts = [(i, "\n".join(" ".join(line) for line in lines[i * 4 : i * 4 + 4])) for i in range(40)]
    gone = {i for i, line in enumerate(lines) if any(line == other or min(len(line), len(other)) >= 8 and one_word_apart(line, other) for other in lines[:i])}
    found = duplicate_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id * 4 + n for r in found for n in r.removed_lines} == gone


def test_overlaps_with_benchmark_items(spark):
    draw = random.Random(6)

    def words(n):
        return [f"w{draw.randrange(5000)}" for _ in range(n)]

    items = [words(n) for n in (3, 5, 7, 9, 10, 12, 16, 30, 40)]
    texts, wanted = [words(50) for _ in range(10)] + [[]], set()
    for i, item in enumerate(items):
        for replaced in (0, 1):
            copy = list(item)
            if replaced:
                copy[len(copy) // 2] = "other"
            if len(item) >= (16 if replaced else 5):
                wanted.add((len(texts), i))
            texts.append(words(20) + copy + words(draw.randrange(9)))
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = contaminated_documents(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= wanted
    assert all(r.doc_id > 10 and (r.doc_id - 11) // 2 == r.item_id for r in found)
    assert all(r.word_start == 20 and r.words == len(items[r.item_id]) for r in found if (r.doc_id - 11) % 2 == 0)


def test_labels_are_the_best_of_all_ways(monkeypatch):
    draw = np.random.default_rng(7)
    sizes = [0, 1, 3, 7, 6, 0, 8]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    for block, penalty in itertools.product((2, 3, 100), (0.5, 2.0)):
        monkeypatch.setattr(language_id, "BLOCK_WORDS", block)
        scores = draw.normal(size=(bounds[-1], 3)).astype(np.float32)
        labels = language_id.label_words(scores, bounds, penalty)
        for a, b in zip(bounds, bounds[1:], strict=False):
            ways = itertools.product(range(3), repeat=int(b - a))
            best = max(ways, key=lambda way: sum(scores[a + i, k] for i, k in enumerate(way)) - penalty * sum(x != y for x, y in itertools.pairwise(way)))
            assert tuple(labels[a:b]) == best


def test_lines_are_chosen_before_they_are_split_into_words(spark):
    rows = [(1, 0, "a b c d e f g h"), (2, 0, "a b c d x e f g h"), (3, 0, "a b c d e f g y")]  # made up for the test
    texts = spark.createDataFrame(rows, "id long, line_no int, text string")
    words = texts.select("id", "line_no", line_dedup._words(F.col("text")).alias("words"))
    lines = words.select("id", "line_no", F.xxhash64("words").alias("line"), line_dedup._half_hashes("words").alias("halves"))
    found = line_dedup._one_word_apart(lines, texts)
    assert found.count() == 2
    plan = found._jdf.queryExecution().optimizedPlan().toString().split("\n")
    semi = next(i for i, step in enumerate(plan) if "LeftSemi" in step)
    depths = [len(step) - len(step.lstrip(" :+-")) for step in plan]
    below = [step for step, _ in itertools.takewhile(lambda x: x[1] > depths[semi], zip(plan[semi + 1:], depths[semi + 1:]))]
    assert below and not any("posexplode" in step for step in below)
