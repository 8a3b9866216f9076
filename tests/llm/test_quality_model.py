"""The quality model on texts made up for the tests: plain sentences against shouting, symbols and stuck words."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm.quality_model import score_quality, text_features, train_quality_model


def _texts(rng, n):
    syllables = ["ka", "lo", "mi", "ren", "tu", "sal", "pe", "dor"]
    for i in range(n):
        words = ["".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(rng.integers(5, 60))]
        bad = i % 4 == 0
        if bad:
            words = [[w.upper() + "!!" for w in words], [w + "###" for w in words], words[:1] * len(words)][rng.integers(3)]
        yield " ".join(words), int(not bad)


def test_held_out_texts_get_their_label(spark):
    rows = [(i, text, label) for i, (text, label) in enumerate(_texts(np.random.default_rng(6), 1200))]
    documents = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(2000, None, "x"), (2001, "", None)], "doc_id long, text string, label string")
    labels = [(i, label, 0) for i, _, label in rows if i % 3] + [(0, None, 1), (3, 7, 1), (9999, 1, 1), (1, rows[1][2], 0)]
    model = train_quality_model(documents, spark.createDataFrame(labels, "doc_id long, quality int, place int"), most_documents=600)
    got = {r.doc_id: r for r in score_quality(documents, model, score_col="text").collect()}
    right = [(got[i].text >= 0.5) == label for i, _, label in rows if i % 3 == 0]
    assert np.mean(right) > 0.97 and got[0].label == "x" and len(got) == 1202
    assert got[2000].text == got[2001].text == pytest.approx(0.75, abs=0.05)


def test_without_labels_scores_are_even(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = train_quality_model(documents, none)
    assert [r.score for r in score_quality(documents, model).collect()] == [0.5, 0.5]
    assert score_quality(documents.limit(0), model).collect() == []
    assert train_quality_model(documents.limit(0), none).bias == 0


def test_features_do_not_cross_texts():
    apart = [text_features(pa.array([t]))[0].tolist() for t in ("ab é", "", "é x x")]
    buckets, owner = text_features(pa.array(["ab é", None, "é x x"]))
    assert [sorted(buckets[owner == i].tolist()) for i in range(3)] == [sorted(a) for a in apart]
