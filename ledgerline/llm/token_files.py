"""Token ids of a corpus in binary files, with document boundaries in Elias-Fano code.

A file holds the ids of its documents one after another, 2 or 4 bytes each, then the document
ids, then the ends of the documents as an Elias-Fano sequence, then a footer with the places of
these parts. An end takes about 2 + log2(ids / documents) bits, against 64 in a table of
offsets. Samples of the upper bits find the end of any document without reading the others.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.files import create_file, open_file
from ledgerline.llm.words import hash_words, slices
from ledgerline.sources.sinks import cut_lineage, scratch_path

NO_ID = np.iinfo(np.int64).min
SAMPLE = 256


@dataclass
class EliasFano:
    """A non-decreasing sequence: low bits side by side, high bits as a unary bit string."""

    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, low_bits, np.packbits(bits.astype(np.uint8)).tobytes(), np.packbits(high).tobytes(), ones[::SAMPLE].tobytes())

    def values(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8)))
        return self._join(np.arange(self.count), ones)

    def select(self, index: int) -> int:
        """One value: from the nearest sample before it, count set bits up to it."""
        start = int(np.frombuffer(self.samples, np.int64)[index // SAMPLE])
        left, byte = index % SAMPLE, start // 8
        size = 64
        while True:
            ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high[byte : byte + size], np.uint8))) + 8 * byte
            ones = ones[ones >= start]
            if len(ones) > left:
                return int(self._join(np.array([index]), ones[left : left + 1])[0])
            size *= 4

    def _join(self, index: np.ndarray, ones: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return ones - index
        first, last = int(index[0]) * self.low_bits, (int(index[-1]) + 1) * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low[first // 8 : -(-last // 8)], np.uint8))
        bits = bits[first % 8 : first % 8 + last - first].reshape(-1, self.low_bits).astype(np.int64)
        return ((ones - index) << self.low_bits) + bits @ (1 << np.arange(self.low_bits))


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and joins nothing across it.

    Such a tokenizer gives a word the same ids wherever it stands, so the ids of words are kept
    once they are known: keys holds the sorted hashes of words, and the ids of word i are
    ids[starts[i]:starts[i] + sizes[i]]. With more than most_words, only those of the texts at
    hand stay.
    """

    def __init__(self, path: str, most_words: int = 1_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process for each core
        self.tokenizer = Tokenizer.from_file(path)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if suffix and piece.endswith(suffix)]] = True
        self.most_words = most_words
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts = self.sizes = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of each text."""
        words = hash_words(texts, fold_case=False)
        keys, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        new = np.flatnonzero(~self._known(keys))
        data = words.data.tobytes()
        spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
        self._learn(keys[new], [data[a:b].decode() for a, b in spans])
        at = np.searchsorted(self.keys, keys)
        ids, counts = take_runs(self.ids, self.starts[at], self.sizes[at], place)
        ends = np.concatenate([[0], np.cumsum(counts)])[words.bounds]
        if len(self.keys) > self.most_words:
            self.ids, self.sizes = take_runs(self.ids, self.starts[at], self.sizes[at], np.arange(len(at)))
            self.keys, self.starts = keys, np.cumsum(self.sizes) - self.sizes
        return ids, np.diff(ends)

    def _known(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids, sizes = self._encode_words(words)
        starts = np.cumsum(sizes) - sizes + len(self.ids)
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys, self.ids = keys[order], np.concatenate([self.ids, ids])
        self.starts, self.sizes = np.concatenate([self.starts, starts])[order], np.concatenate([self.sizes, sizes])[order]

    def _encode_words(self, words: list[str], group: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and the number of each.

        Words of letters go in groups, which is faster. Each word has at least one id that ends
        a word; if a group has as many of these as words, they part it. Otherwise, and for other
        words, each is encoded alone.
        """
        sizes = np.zeros(len(words), np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        plain = [i for i, word in enumerate(words) if word.isalpha()]
        alone = [i for i, word in enumerate(words) if not word.isalpha()]
        groups = [plain[i : i + group] for i in range(0, len(plain), group)]
        joined = self.tokenizer.encode_batch_fast([" ".join([words[i] for i in g]) for g in groups], add_special_tokens=False)
        for members, encoding in zip(groups, joined, strict=True):
            ids = np.array(encoding.ids, np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(members):
                sizes[members] = np.diff(ends, prepend=0)
                found.append((np.array(members), ids))
            else:
                alone += members
        single = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in alone], add_special_tokens=False)]
        sizes[alone] = list(map(len, single))
        found.append((np.array(alone, np.int64), np.fromiter(chain.from_iterable(single), np.uint32)))
        order = np.concatenate([members for members, _ in found])
        starts = np.zeros(len(words), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return take_runs(np.concatenate([ids for _, ids in found]), starts, sizes, np.arange(len(words)))[0], sizes


def take_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs values[starts[p]:starts[p] + sizes[p]] for each p in place, joined, and their sizes."""
    counts = sizes[place]
    shift = starts[place] - (np.cumsum(counts) - counts)
    return values[np.repeat(shift, counts) + np.arange(counts.sum())], counts


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One for each Python process, so that words stay known from task to task."""
    return WordEncoder(path)


def write_token_files(
    documents: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None
) -> DataFrame:
    """Encode whole texts and write their ids to files in ascending order of the document id.

    end_id follows each document. A null text counts as empty. Rows with a null id come first;
    rows that repeat an id are written one after another. Other columns are ignored.
    Returns the table of files in order: folder, file, start (ids in the files before it),
    n_ids and n_documents. An empty table gives no files. folder must be shared by the cluster;
    by default a new one is taken in the session's work folder.
    """
    folder = folder or scratch_path(documents.sparkSession, "tokens")
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = rows.repartitionByRange(parts, "id").sortWithinPartitions("id").mapInArrow(
        _write(folder, tokenizer_path, end_id), "part int, file string, n_ids long, n_documents long"
    )
    files = cut_lineage(files, "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select(
        F.lit(folder).alias("folder"), "file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids", "n_documents"
    )


def read_token_files(files: DataFrame) -> DataFrame:
    """Read token files: doc_id, start, n_tokens and ids (little-endian unsigned 32-bit integers).

    start counts the ids of all documents before it.
    """
    return files.repartition(max(1, files.count())).mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary")


def _write(folder: str, tokenizer_path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        width = np.uint16 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32
        part = TaskContext.get().partitionId()
        out, doc_ids, counts = None, [], []
        for batch in batches:
            for texts in slices(batch, "text", 1 << 21):
                if out is None:
                    out, name = create_file(folder, f"{part:06d}")
                ids, sizes = encoder.encode(texts.column("text"))
                out.write(np.insert(ids, np.cumsum(sizes), end_id).astype(width).tobytes())
                doc_ids.append(texts.column("id").fill_null(int(NO_ID)).to_numpy())
                counts.append(sizes + 1)
        if out is None:
            return
        ends = np.cumsum(np.concatenate(counts))
        coded = EliasFano.encode(ends)
        blocks = [np.concatenate(doc_ids).tobytes(), coded.low, coded.high, coded.samples]
        footer = {"width": width().itemsize, "ids": int(ends[-1]), "count": coded.count, "low_bits": coded.low_bits, "blocks": [len(b) for b in blocks]}
        tail = json.dumps(footer).encode()
        out.write(b"".join([*blocks, tail, len(tail).to_bytes(4, "little")]))
        out.close()
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [name], "n_ids": [int(ends[-1])], "n_documents": [len(ends)]})

    return write


def _open(folder: str, name: str):
    """An open token file with its footer, document ids and ends."""
    file = open_file(folder, name)
    size = file.size()
    file.seek(size - 4)
    tail = int.from_bytes(file.read(4), "little")
    file.seek(size - 4 - tail)
    footer = json.loads(file.read(tail))
    file.seek(footer["ids"] * footer["width"])
    doc_ids, low, high, samples = (file.read(n) for n in footer["blocks"])
    return file, footer, np.frombuffer(doc_ids, np.int64), EliasFano(footer["count"], footer["low_bits"], low, high, samples)


def read_document(folder: str, name: str, index: int) -> np.ndarray:
    """The ids of one document, by its place in a file."""
    file, footer, _, ends = _open(folder, name)
    start, end = ends.select(index - 1) if index else 0, ends.select(index)
    file.seek(start * footer["width"])
    return np.frombuffer(file.read((end - start) * footer["width"]), np.dtype(f"<u{footer['width']}")).astype(np.uint32)


def _read(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            file, footer, doc_ids, coded = _open(row["folder"], row["file"])
            ends = np.concatenate([[0], coded.values()])
            file.seek(0)
            done = 0
            while done < len(doc_ids):  # as many documents at a time as hold about `most` ids
                stop = max(done + 1, int(np.searchsorted(ends, ends[done] + most, "right")) - 1)
                ids = file.read(int(ends[stop] - ends[done]) * footer["width"])
                ids = np.frombuffer(ids, np.dtype(f"<u{footer['width']}")).astype("<u4")
                offsets = 4 * (ends[done : stop + 1] - ends[done])
                binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), stop - done, [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                own = doc_ids[done:stop]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(own, mask=own == NO_ID),
                        pa.array(ends[done:stop] + row["start"]),
                        pa.array(np.diff(ends[done : stop + 1])),
                        binary.cast(pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )
                done = stop


def token_index(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write a corpus as token files and read from them where each document starts.

    Returns doc_id, start, n_tokens and ids_crc32 (of the ids as little-endian 32-bit integers).
    """
    back = read_token_files(write_token_files(documents, tokenizer_path, end_id))
    return back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
