"""Ranked search against a plain scan of all documents, on texts made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm.ranked_search import index_documents, pack, search, unpack
from ledgerline.sources.sinks import cut_lineage

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(documents, queries, k):
    """Score every document for every query."""
    counts = [(i, Counter(_terms(text))) for i, text in documents]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    terms = {}
    for i, text in queries:
        terms.setdefault(i, set()).update(_terms(text))
    found = []
    for item, asked in terms.items():
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in asked if t in c)
            scores.append((-score, i))
        found += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(found)


def _found(spark, documents, queries, k, most_queries=5000, **options):
    table = spark.createDataFrame([(i, t, 0) for i, t in documents], "doc_id long, text string, term int")
    index = cut_lineage(index_documents(table, **options), "index")
    asked = spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id long, text string, score int")
    return sorted(tuple(r) for r in search(index, asked, k, most_queries=most_queries).collect())


@pytest.mark.parametrize(("shard_bytes", "most_queries"), [(3000, 10), (1 << 24, 5000)])
def test_search_equals_a_plain_scan(spark, shard_bytes, most_queries):
    rng = np.random.default_rng(5)
    words = np.array([f"W{i:x}é" if i % 7 == 0 else f"w{i}" for i in range(400)])
    share = 1 / np.arange(1, 401)

    def text(n):
        return " ".join(rng.choice(words, n, p=share / share.sum()))

    documents = [(i, text(rng.integers(0, 60))) for i in rng.permutation(6000).tolist()]
    documents += [(10_000 + i, documents[0][1]) for i in range(200)] + [(20_000, text(30_000)), (20_001, None), (20_002, ""), (20_003, "... -")]
    queries = [(i, text(12)) for i in range(30)] + [(30, "w1"), (31, None), (32, "unknown"), (33, documents[0][1]), (33, "w5"), (34, documents[0][1])]
    assert _found(spark, documents, queries, 10, most_queries, shard_bytes=shard_bytes) == plain_search(documents, queries, 10)


def test_empty_tables(spark):
    assert _found(spark, [], [(1, "a")], 5) == []
    assert _found(spark, [(1, "a")], [], 5) == []
    assert _found(spark, [(1, None)], [(1, "a")], 5) == []


def test_packed_numbers_read_back():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**40])
    assert unpack(pack(values)[0]).tolist() == values.tolist() and len(unpack(pack(values[:0])[0])) == 0
