"""Words and word shingles of whole texts as 64-bit hashes, a batch of texts at a time.

A word is a run of characters other than space and the controls 9 to 13, unless the caller names
other ones, with A-Z in lower case. Batches come as Arrow string arrays; the work is done on their bytes, so that its cost
is a few array operations a byte and no Python object is made for a word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: For each byte, whether it belongs to a word: all but space and the controls 9 to 13.
UNSPACED = np.ones(256, bool)
UNSPACED[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

#: Words of more bytes are hashed one by one: the sums of powers below can agree for long regular patterns.
_LONG = 64
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of an odd base modulo 2**64, and of its inverse.

    The first ones are kept from call to call; a longer run is made for its caller alone.
    """

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    @staticmethod
    def _make(n: int) -> np.ndarray:
        steps = np.full((2, n), [[_BASE], [pow(_BASE, -1, _MASK + 1)]], np.uint64)
        steps[:, 0] = 1
        return np.cumprod(steps, axis=1, dtype=np.uint64)

    def reach(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > _BLOCK + _LONG:
            up, down = self._make(n)
            return up, down
        if len(self.up) < n:
            self.up, self.down = self._make(_BLOCK + _LONG)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass
class Words:
    """Word hashes of a batch: those of text i are hashes[bounds[i]:bounds[i + 1]].

    starts and ends are byte positions in data, where text i lies at
    offsets[i]:offsets[i + 1].
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets that part them; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Places of the characters (three bytes each) of scripts that put no spaces between words.

    These are Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
    """
    first, second = data[:-2], data[1:-1]
    southern = (first == 0xE0) & (second >= 0xB8) | (first == 0xE1) & ((second >= 0x80) & (second <= 0x82) | (second >= 0x9E) & (second <= 0x9F))
    return np.flatnonzero((first >= 0xE3) & (first <= 0xE9) | southern)


def fold_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; other bytes stay."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span; starts ascend.

    Work goes block by block, so that its memory does not grow with a very long text.
    """
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(data) + _BLOCK, _BLOCK))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        if a == b:
            continue
        low = k * _BLOCK
        block = data[low : low + _BLOCK + _LONG]
        up, down = _POWERS.reach(len(block))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((block.astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
        own = starts[a:b] - low
        hashes[a:b] = mix((sums[np.minimum(ends[a:b] - low, own + _LONG)] - sums[own]) * down[own])
    for i in np.flatnonzero(ends - starts > _LONG):
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]].tobytes())
    return hashes


def hash_words(texts: pa.Array, fold_case: bool = True, part_unspaced: bool = False, members: np.ndarray = UNSPACED) -> Words:
    """Hash each word of each text, with A-Z as a-z unless fold_case is off.

    members tells for each byte whether it belongs to a word. With part_unspaced, each character of a script without spaces between words is a word.
    """
    data, offsets = text_bytes(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none, data, offsets)
    inside = members[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    if part_unspaced:
        alone = _unspaced(data)
        edge[alone] = edge[alone + 3] = True
    before = np.empty(n, bool)
    before[0], before[1:] = False, inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty(n, bool)
    after[-1], after[:-1] = False, inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    hashes = hash_spans(fold_ascii(data) if fold_case else data, starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets)


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each run of size neighbouring values."""
    up, down = _POWERS.reach(len(hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:-1], dtype=np.uint64)])
    return mix((sums[size:] - sums[:-size]) * down[: max(0, len(sums) - size)])


def shingle_sets(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ascending, and the bounds between the texts.

    A text with fewer words than size has its whole word sequence as its one shingle; a text
    without words has none.
    """
    h, bounds, counts = words.hashes, words.bounds, words.counts
    texts = np.arange(len(counts))
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(max(0, len(h) - size + 1), np.uint64)
    for k in range(size):
        total += h[k : k + len(total)] * factors[k]
    owner = np.repeat(texts, counts)
    full = owner[: len(total)] == owner[size - 1 :] if len(total) else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        has = counts[short] > k
        whole[has] += h[bounds[short[has]] + k] * factors[k]
    whole += counts[short].astype(np.uint64)
    values = mix(np.concatenate([total[full], whole]))
    owners = np.concatenate([owner[: len(total)][full], short])
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    return values[new], np.searchsorted(owners[new], np.arange(len(counts) + 1))


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about size bytes of the text column, one row at least.

    After the last part, free memory goes back to the system: Spark keeps its Python processes
    from task to task, and what they hold adds up beside the executor's own memory.
    """
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(lengths)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only the GNU library has it
        trim(0)
