"""The text operators on small corpora, against plain Python versions and round trips.

All texts are made up for the tests.
"""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from ledgerline.llm.components import connected_components
from ledgerline.llm.decontaminate import contaminated_documents
from ledgerline.llm.language_id import identify_languages, train_language_model
from ledgerline.llm.line_dedup import duplicate_lines, remove_duplicate_lines
from ledgerline.llm.near_dedup import near_duplicates
from ledgerline.llm.passage_dedup import repeated_passages
from ledgerline.llm.token_files import EliasFano, read_document, token_index, write_token_files

ODD = [None, "", " ", "\n\n", "one", "Zwei\tWörter", "🙂 ok", "x" * 700, "a  b   c d é", "<unk> </s> \\"]


def documents(spark, texts, start=0):
    """Texts as a table that also has columns with the names that the operators use inside."""
    rows = [(i + start, t, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, row long")


def words(rng, count, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (140, 101), (None, 3)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 31)} | {i: 100 for i in range(100, 141)}


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = list(ODD)
    for _ in range(12):
        base = words(rng, 120)
        for _ in range(5):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [texts[-1].upper(), "one"]

    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = near_duplicates(documents(spark, texts), percent=85, block_rows=3).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == [
        (i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)
    ]


def test_lines_one_word_apart(spark):
    line = "the quick brown fox jumps over the lazy dog"
    texts = [line, f"{line}\nshort line", line.replace("fox", "cat"), f"new {line}", line.replace("lazy ", ""), "the quick brown fox jumps over a very lazy dog", *ODD]
    found = {r.doc_id: r.removed_lines for r in duplicate_lines(documents(spark, texts)).collect()}
    assert found == {1: [0], 2: [0], 3: [0], 4: [0]}
    cleaned = {r.doc_id: r.text for r in remove_duplicate_lines(documents(spark, texts)).collect()}
    assert cleaned[1] == "short line" and cleaned[2] == "" and [cleaned[i + 6] for i in range(len(ODD))] == ODD


def test_short_lines_and_lines_without_spaces_repeat_exactly(spark):
    texts = ["Licensed as given.\n\n吾輩は猫である。名前はまだ無い。", "licensed  as given.\n\nLicensed as shown.", "吾輩は猫である。名前はまだ無い。\n \n吾輩は犬である。"]
    found = {r.doc_id: r.removed_lines for r in duplicate_lines(documents(spark, texts)).collect()}
    assert found == {1: [0], 2: [0]}


def test_repeated_passages_keep_offsets(spark):
    rng = random.Random(5)
    passage = " ".join(words(rng, 30)) + ". " + " ".join(words(rng, 30)) + "!"
    texts = [f"First one here. {passage}", f"Another start. {passage} And an end.", "Nothing of that kind.", *ODD]
    got = repeated_passages(documents(spark, texts)).collect()
    assert [(r.doc_id, r.text) for r in got] == [(1, "Another start. And an end.")]
    assert texts[1][got[0].passages[0].start : got[0].passages[0].end].strip() == passage


def test_repeats_that_begin_and_end_inside_sentences(spark):
    rng = random.Random(7)
    shared = " ".join(words(rng, 29, 9000)) + ". É " + " ".join(words(rng, 25, 9000))
    unspaced = "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(45))
    texts = [f"One {shared} more.\n始{unspaced}終", f"Ü two {shared.lower()} others.\nkept", f"別{unspaced}後", "again " * 100, " ".join(shared.split()[:29])]
    got = {r.doc_id: r for r in repeated_passages(documents(spark, texts)).collect()}
    assert {i: r.text for i, r in got.items()} == {1: "Ü two others.\nkept", 2: "別後", 3: "again " * 30}
    assert [tuple(p) for p in got[1].passages] == [(6, 7 + len(shared), 55)]


def test_benchmark_passages_with_replaced_words(spark):
    rng = random.Random(6)
    item = words(rng, 40, 5000)
    changed = [w if i % 13 != 6 else "other" for i, w in enumerate(item)]
    texts = [" ".join(words(rng, 50) + item), " ".join(changed + words(rng, 9)), " ".join(words(rng, 200)), " ".join(item[:8]), *ODD]
    benchmark = spark.createDataFrame([(4, " ".join(item)), (9, " ".join(item)), (5, None), (6, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.word_start, r.equal_words) for r in contaminated_documents(documents(spark, texts), benchmark).collect()}
    assert got == {(0, 4, 50, 40), (1, 4, 0, 37)}


def test_short_benchmark_items_are_found(spark):
    rng = random.Random(3)
    items = [words(rng, n, 10**6) for n in (12, 16, 10)]
    changed = [*items[1][:8], "other", *items[1][9:]]
    texts = [" ".join([*words(rng, 30), *item, *words(rng, 30)]) for item in (items[0], changed, items[2], items[0][:6])]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated_documents(documents(spark, texts), benchmark).collect()} == {(0, 0), (1, 1), (2, 2)}


def test_signs_and_digits_are_no_letters(spark):
    rows = [(i, "the house and the garden", "en") for i in range(5)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["3 \u00d7 4", "\u0663\u0664", "\u00e9", "\u0a97\u0ac1", "a"]
    got = {r.doc_id: r.lang_pred for r in identify_languages(documents(spark, texts), model).collect()}
    assert got == {0: "und", 1: "und", 2: "en", 3: "en", 4: "en"}


def test_languages_and_spans(spark):
    english, german = "the house and the garden of that old man were there ", "das haus und der garten von dem alten mann waren nicht dort "
    rows = [(i, text * 5, lang) for i in range(20) for text, lang in ((english, "en"), (german, "de"))]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    got = {r.doc_id: r for r in identify_languages(documents(spark, [english, german, english * 3 + german * 2, None, "12 !"]), model).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["en", "de", "en", "und", "und"]
    assert [s.lang for s in got[2].spans] == ["en", "de"] and 0.5 < got[2].score < 1 and got[3].score == 0


def test_texts_stay_when_no_language_is_labelled(spark):
    rows = [(1, "the house and the garden", None), (2, "12 !", None), (3, None, None), (4, "日本語", None)]
    kept = keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_token_files_read_back(spark, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    model, start, want = Tokenizer.from_file(path), 0, []
    for i, text in enumerate(ODD):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_index(documents(spark, ODD), path, 1).collect())) == want
    file = write_token_files(documents(spark, ODD[4:5]), path, 1).first()
    assert read_document(file.folder, file.file, 0).tolist() == [*model.encode("one", add_special_tokens=False).ids, 1]


def test_elias_fano_selects_every_value():
    values = np.cumsum(np.random.default_rng(1).integers(0, 900, 2000))
    coded = EliasFano.encode(values)
    assert (coded.values() == values).all() and all(coded.select(i) == values[i] for i in range(0, 2000, 37))
