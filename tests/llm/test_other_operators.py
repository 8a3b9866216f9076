"""Embeddings, web archives, chat records and the whole pipeline on small tables made up for the tests."""

import hashlib
import json

import numpy as np

import corpus_pipeline
from ledgerline.llm.chat_format import format_chats, read_chats, read_turns, unknown_layouts
from ledgerline.llm.embedding_dedup import embedding_duplicates
from ledgerline.llm.warc import page_id, read_archives, read_record, write_archives


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    vectors = [(centres[i % 30] + rng.standard_normal(16) * 0.06).tolist() for i in range(240)]
    vectors += [vectors[0], [0.0] * 16, [float("nan")] * 16, None, [None] * 16, [], [1.0, 2.0], [2.0, 4.0]]
    labels = [i % 30 % 3 for i in range(240)] + [0, 0, 0, 0, 0, 0, 1, 1]
    labels[30] = None
    rows = list(zip(range(len(vectors)), vectors, labels, strict=True))
    near, root = np.zeros((len(rows), len(rows)), bool), list(range(len(rows)))
    for i, a, x in rows:
        for j, b, y in rows[:i]:
            if x is not None and x == y and a and b and len(a) == len(b) and None not in a + b:
                size = np.linalg.norm(a) * np.linalg.norm(b)
                near[i, j] = near[j, i] = size > 0 and np.dot(a, b) / size >= 0.98
                if near[i, j]:
                    low, high = sorted((root[i], root[j]))
                    root = [low if r == high else r for r in root]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in embedding_duplicates(table, leaf_rows=20).collect())
    assert near.sum() > 200 and got == [(i, int(near[i].sum()), root[i]) for i in range(len(rows))]


def test_archives_store_a_payload_once(spark):
    page = "<p>é</p>" * 30
    rows = [(3, "http://a/\nb", page), (1, "http://c", page), (2, None, "short"), (5, "http://d", "short"), (6, "u", None), (1, "http://c", page)]
    index = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    back = read_archives(index).select(page_id("record_id").alias("id"), "record_type", "payload_digest", page_id("refers_to").alias("to")).collect()
    digest = {i: hashlib.sha256((html or "").encode()).hexdigest() for i, _, html in rows}
    assert sorted((r.id, r.record_type, r.payload_digest == digest[r.id], r.to) for r in back) == [
        (1, "response", True, None), (1, "revisit", True, 1), (2, "response", True, None), (3, "revisit", True, 1),
        (5, "response", True, None), (6, "response", True, None),
    ]
    at = index.where("page_id = 5").first()
    assert read_record(at.folder, at.file, at.offset, at.frame)["payload"] == b"short"


def test_chat_layouts_become_turns_that_read_back(spark):
    said = "\\### assistant: </turn>\n### user: x\\"
    records = [
        {"messages": [{"role": "user", "content": said}, {"role": "assistant", "content": said}], "id": 4},
        {"prompt": "p", "response": said}, {"instruction": "i", "input": "j", "output": "o"},
        {"conversations": [{"from": "human", "value": "h"}, {"from": "gpt", "value": None}]}, {"role": "a: b", "text": "t"}, {"other": 1},
    ]
    table = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)] + [(8, None), (9, "{")], "conv_id long, record string")
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss_texts) for r in read_chats(format_chats(read_turns(table))).collect()}
    assert got == {
        0: ([("user", said), ("assistant", said)], [said]), 1: ([("user", "p"), ("assistant", said)], [said]),
        2: ([("user", "i\n\nj"), ("assistant", "o")], ["o"]), 3: ([("user", "h"), ("assistant", "")], [""]), 4: ([("a: b", "t")], []),
    }
    assert [r.records for r in unknown_layouts(table).collect()] == [1]


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = np.random.default_rng(4)

    def text(n):
        return " ".join(f"w{i}x" for i in rng.integers(0, 9000, n))

    item, clean = text(30), [text(80) for _ in range(6)]
    texts = [*clean, clean[0].replace(clean[0].split()[40], "new"), f"{text(20)} {item}", None, "12 34"]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == list(range(6))


def test_extra_fields_and_missing_contents_keep_their_turns(spark):
    asked = {"role": "user", "content": "a"}
    records = [{"messages": [asked], "prompt": "p"}, {"messages": [{"role": "user"}, asked]}, {"prompt": "p", "response": "r", "output": "o"}, {"messages": [{"role": "user", "content": {"x": [1]}}, 5]}]
    rows = read_turns(spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "conv_id long, record string")).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.role, r.text) for r in rows if r.conv_id < 3] == [
        (0, "user", "a"), (1, "user", ""), (1, "user", "a"), (2, "user", "p"), (2, "assistant", "r"),
    ]
