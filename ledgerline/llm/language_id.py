"""Language of texts by word, with spans for texts in several languages.

A model learns, from labelled texts, how likely each three bytes in a row are in each language,
and which scripts a language is written in. The script of a word narrows down its languages.
Then the Viterbi algorithm labels the words of a text so that the sum of word scores, less a
penalty for each change of language, is greatest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.token_files import take_runs
from ledgerline.llm.words import Words, hash_words, slices

UNKNOWN = "und"
#: First code points of ranges of one script, from the Unicode blocks; None is no letter's script.
SCRIPTS = [
    (0x0000, None), (0x0041, "Latin"), (0x005B, None), (0x0061, "Latin"), (0x007B, None), (0x00C0, "Latin"),
    (0x0250, None), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0700, None), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, None),
    (0x0B80, "Tamil"), (0x0C00, None), (0x0E00, "Thai"), (0x0E80, None), (0x10A0, "Georgian"), (0x1100, "Hangul"),
    (0x1200, None), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, None), (0x3040, "Kana"), (0x3100, None),
    (0x3400, "Han"), (0xA000, None), (0xAC00, "Hangul"), (0xD7B0, None), (0xF900, "Han"), (0xFB00, None),
]
GRAMS = 1 << 15
_ASCII_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
#: Words of long texts are labelled in blocks of this length.
BLOCK_WORDS = 4096
NONE = -1e4


@dataclass
class LanguageModel:
    """scores: for hashed three bytes and language, the log-likelihood less its mean over languages.

    uses: for script and language, whether the language is written in it.
    """

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray


@dataclass
class Vocabulary:
    """The distinct words of a batch: place says which one each word is."""

    place: np.ndarray
    sizes: np.ndarray
    script: np.ndarray
    owner: np.ndarray
    grams: np.ndarray


def _script_names() -> list[str | None]:
    return [None, *sorted({name for _, name in SCRIPTS if name})]


def vocabulary(words: Words) -> Vocabulary:
    """Grams and scripts of the distinct words; a gram is three bytes, spaces around the word included."""
    _, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, sizes = words.starts[first], (words.ends - words.starts)[first]
    data, _ = take_runs(words.data, starts, sizes, np.arange(len(first)))
    data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    word = np.repeat(np.arange(len(first)), sizes)
    padded = np.full(len(data) + 2 * len(first) + 2, 32, np.uint32)
    padded[np.arange(len(data)) + 2 * word + 1] = data
    owner = np.repeat(np.arange(len(first)), sizes)
    at = np.arange(len(data)) + 2 * word
    grams = (padded[at] | padded[at + 1] << np.uint32(8) | padded[at + 2] << np.uint32(16)) * np.uint32(0x9E3779B1) >> np.uint32(17)
    wide = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    b, c, d = wide[lead], wide[lead + 1] & 63, wide[lead + 2] & 63
    points = np.select([b < 0x80, b < 0xE0, b < 0xF0], [b, (b & 31) << 6 | c, (b & 15) << 12 | c << 6 | d], SCRIPTS[-1][0])
    names = _script_names()
    kinds = np.array([names.index(name) for _, name in SCRIPTS])
    kinds = kinds[np.searchsorted([start for start, _ in SCRIPTS], points, "right") - 1]
    script = np.zeros(len(first), np.int64)
    np.maximum.at(script, word[lead], kinds)
    return Vocabulary(place, sizes, script, owner, grams)


def train_language_model(
    documents: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id", sample_rows: int = 20_000
) -> LanguageModel:
    """Learn from labelled texts: about sample_rows of them, chosen by a hash of id_col.

    Rows with a null text or language are ignored. Without any labelled row the model has no
    languages, and all texts are of unknown language.
    """
    labelled = documents.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    share = min(1.0, sample_rows / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(1_000_000 * share) + 1)
    counts = sample.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    counts = counts.mapInArrow(_count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    column = counts["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(np.int64)
    gram = counts["gram"].to_numpy(np.int64)
    table = np.zeros((GRAMS + len(_script_names()), len(languages)))
    table[gram, column] = counts["n"]
    seen = table[:GRAMS] + 0.5
    likely = np.log(seen / seen.sum(axis=0))
    scripts = table[GRAMS:]
    uses = scripts > 0.01 * scripts.sum(axis=0)
    uses[0] = True
    return LanguageModel(languages, (likely - likely.mean(axis=1, keepdims=True)).astype(np.float32), uses)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Times of each gram in each language; scripts of words count as grams after the last one."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = hash_words(part.column("text"))
            known = vocabulary(words)
            names, lang = np.unique(part.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            lang = np.repeat(lang, words.counts)
            for i, name in enumerate(names):
                times = np.bincount(known.place[lang == i], minlength=len(known.sizes))
                counts = np.bincount(known.grams, times[known.owner], GRAMS)
                counts = np.concatenate([counts, np.bincount(known.script, times, len(_script_names()))])
                grams = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict(
                    {"lang": [str(name)] * len(grams), "gram": pa.array(grams, pa.int32()), "n": pa.array(counts[grams].astype(np.int64))}
                )


def label_words(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word, text by text, when each change of language costs the penalty.

    Long texts are cut into blocks, and all blocks go forward together, one word at a time. What a
    block gains from each language before it is found first, so that the labels are those of the
    whole text in one go.
    """
    cuts = [np.arange(a, b, BLOCK_WORDS) for a, b in zip(bounds, bounds[1:], strict=False)]
    starts = np.concatenate([*cuts, np.zeros(0, np.int64)]).astype(np.int64)
    sizes = np.diff(np.append(starts, bounds[-1]))
    follows = np.flatnonzero(~np.isin(starts, bounds))  # blocks that go on with the text of the block before
    languages = scores.shape[1]
    state = np.zeros((len(starts), languages))
    if len(follows):
        alone = np.where(np.eye(languages, dtype=bool), 0.0, -np.inf)
        gains = _forward(scores, starts[follows - 1], sizes[follows - 1], np.repeat(alone[None], len(follows), axis=0), penalty)
        for block, gain in zip(follows, gains, strict=True):
            reached = (state[block - 1][:, None] + gain).max(axis=0)
            state[block] = reached - reached.max()
    stays, best = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int64)
    last = _forward(scores, starts, sizes, state, penalty, stays, best).argmax(axis=1)
    if len(follows):
        before = _backward(starts[follows], sizes[follows], np.tile(np.arange(languages), (len(follows), 1)), stays, best)
        for block, origin in zip(follows[::-1], before[::-1], strict=True):
            last[block - 1] = origin[last[block]]
    labels = np.zeros(len(scores), np.int64)
    _backward(starts, sizes, last[:, None], stays, best, labels)
    return labels


def _by_length(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks from the longest to the shortest, and how many of them have a word in each place."""
    order = np.argsort(-sizes, kind="stable")
    longest = int(sizes.max(initial=0))
    return order, np.searchsorted(-sizes[order], -np.arange(longest), "left")


def _forward(scores, starts, sizes, state, penalty, stays=None, best=None) -> np.ndarray:
    """The sums that end in each language after each block, from those before it.

    stays and best, if given, take down for each word whether a language is kept, and which one a
    change comes from.
    """
    order, going = _by_length(sizes)
    state, starts = state[order], starts[order]
    for t, n in enumerate(going):
        rows, past = starts[:n] + t, state[:n]
        top = past.max(axis=-1, keepdims=True)
        if stays is not None:
            best[rows], stays[rows] = past.argmax(axis=-1), past >= top - penalty
        state[:n] = np.maximum(past, top - penalty) + scores[rows].reshape(n, *[1] * (past.ndim - 2), -1)
    out = np.empty_like(state)
    out[order] = state
    return out


def _backward(starts, sizes, last, stays, best, labels=None) -> np.ndarray:
    """The languages before each block on the best ways to the languages in last; labels takes down those on the first way."""
    order, going = _by_length(sizes)
    now, starts = last[order], starts[order]
    for t in range(len(going) - 1, -1, -1):
        rows, own = (starts[: going[t]] + t)[:, None], now[: going[t]]
        if labels is not None:
            labels[rows[:, 0]] = own[:, 0]
        now[: going[t]] = np.where(stays[rows, own], own, best[rows])
    out = np.empty_like(now)
    out[order] = now
    return out


def identify_languages(
    documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", penalty: float = 12.0
) -> DataFrame:
    """The main language of each whole text, and its spans of one language.

    Returns one row per input row: id_col, lang_pred (that of most letters), score (its share of
    the letters, 0 to 1) and spans (lang, first_word and words, in order). Texts that are null or
    have no letter are `und`, with score 0 and no spans. Only id_col and text_col are read.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(
        _identify(shared, penalty),
        f"id {kind}, lang_pred string, score double, spans array<struct<lang: string, first_word: int, words: int>>",
    )
    return found.withColumnRenamed("id", id_col)


def _identify(shared, penalty: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        count = len(model.languages)
        for batch in batches:
            for part in slices(batch, "text", 1 << 21):
                words = hash_words(part.column("text"))
                known = vocabulary(words)
                scores = np.zeros((len(known.sizes), max(1, count)), np.float32)
                for i in range(count):
                    scores[:, i] = np.bincount(known.owner, model.scores[known.grams, i], len(known.sizes))
                    scores[~model.uses[known.script, i], i] = NONE
                scores[known.script == 0] = 0
                labels = label_words(scores[known.place], words.bounds, penalty)
                texts = np.repeat(np.arange(part.num_rows), words.counts)
                letters = np.where(known.script > 0, known.sizes, 0)[known.place]
                shares = np.bincount(texts * max(1, count) + labels, letters, part.num_rows * max(1, count)).reshape(part.num_rows, -1)
                total = shares.sum(axis=1)
                lettered = total > 0
                plain = np.flatnonzero(_ASCII_LETTER[words.data])
                unsure = np.diff(np.searchsorted(plain, words.offsets)) == 0
                for i in np.flatnonzero(unsure & (words.counts > 0)):  # scripts also have digits and signs, and not all scripts are listed
                    lettered[i] = any(map(str.isalpha, part.column("text")[i].as_py()))
                lettered &= count > 0
                main = np.where(lettered, shares.argmax(axis=1), count)
                score = np.where(lettered, shares.max(axis=1) / np.maximum(total, 1), 0.0)
                new = np.flatnonzero(np.diff(labels, prepend=-1) | np.diff(texts, prepend=-1))
                new = new[lettered[texts[new]]]
                stop = np.minimum(np.append(new[1:], len(labels)), words.bounds[texts[new] + 1]) if len(new) else new
                spans = pa.StructArray.from_arrays(
                    [
                        pa.array(names[labels[new]], pa.string()),
                        pa.array(new - words.bounds[texts[new]], pa.int32()),
                        pa.array(stop - new, pa.int32()),
                    ],
                    ["lang", "first_word", "words"],
                )
                bounds = pa.array(np.searchsorted(texts[new], np.arange(part.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(names[main], pa.string()), pa.array(score), pa.ListArray.from_arrays(bounds, spans)],
                    ["id", "lang_pred", "score", "spans"],
                )

    return identify
