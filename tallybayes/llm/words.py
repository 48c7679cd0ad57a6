"""Words of a text column as numpy arrays: one pass over an Arrow batch, no Python per word.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. A word is identified by a 64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
#: Words hashed at once, which bounds the memory that a very long text needs.
BLOCK_WORDS = 1 << 13

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, seed: int) -> np.ndarray:
    """`n` fixed pseudo-random 64-bit numbers."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * _ODD)


@dataclass
class Words:
    """Words of all texts of a batch, in order; text i has words first[i]:first[i + 1]."""

    data: np.ndarray  # bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # behind the last byte of each word
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each text begins and ends; a null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_IS_SPACE[data], out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    ends = inside[:-1] & (~inside[1:] | begins[1:])
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def hash_words(words: Words, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word; with `lower`, A-Z count as a-z."""
    value = seeds(256, 1)
    if lower:
        value[65:91] = value[97:123]
    value[list(SPACES)] = 0  # so that spaces behind a word add nothing
    out = np.empty(len(words), np.uint64)
    for a in range(0, len(words), BLOCK_WORDS):
        start = words.start[a : a + BLOCK_WORDS]
        stop = int(words.end[min(a + BLOCK_WORDS, len(words)) - 1])
        size = np.diff(start, append=stop)
        place = np.arange(stop - start[0], dtype=np.int32) - np.repeat(
            (start - start[0]).astype(np.int32), size
        )
        factor = seeds(int(size.max()), 2) | np.uint64(1)
        letters = value[words.data[start[0] : stop]]
        letters *= factor[place]
        out[a : a + BLOCK_WORDS] = np.add.reduceat(letters, start - start[0])
    return mix(out)


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words, text by text, and where each text's runs begin.

    A text of fewer words has its whole sequence as its only run; a text without words has none.
    """
    count = np.diff(first)
    runs = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begin[-1]) - np.repeat(begin[:-1] - first[:-1], runs)
    last = np.repeat(first[1:], runs)
    out = np.zeros(len(at), np.uint64)
    for k, factor in enumerate(seeds(width, 3) | np.uint64(1)):
        here = at + k
        there = here < last
        out += np.where(there, hashes[np.where(there, here, 0)] * factor, np.uint64(0)) if len(hashes) else 0
    return mix(out), begin


def small_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that one holds about `size` bytes of text, or a single longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch[column])[1][1:]
        row = 0
        while row < len(ends):
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(row, stop - row)
            row = stop
