"""Words of many texts at once, as NumPy arrays over one byte buffer.

Operators that must look at every word of a corpus work on Arrow batches with
these helpers instead of a Python loop per word.  Word and window hashes are
64-bit polynomial hashes over prefix sums: a word costs the same wherever it
stands, and a window of any length costs as much as a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\v\f\r"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Words:
    """Words of a run of texts: byte positions in ``data`` and the text each belongs to."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    per_text: np.ndarray


def text_slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of at most ``most_bytes`` (one longer text stands alone)."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    total = np.concatenate([[0], np.cumsum(sizes)])
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(total, total[at] + most_bytes, "right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset at which each text starts; null is empty."""
    column = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


@lru_cache
def _separator_table(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Find the words of every text: runs of bytes that are not separators."""
    data, at = utf8_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none, np.zeros(len(at) - 1, np.int64))
    inside = _separator_table(separators)[data]
    filled = at[:-1][at[1:] > at[:-1]]
    before = np.concatenate([[False], inside[:-1]])
    before[filled] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]])
    after[filled[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    text = np.searchsorted(at, starts, "right") - 1
    return Words(data, starts, ends, text, np.bincount(text, minlength=len(at) - 1))


def join_words(words: Words, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The (kept) words one after another with one space between, and where each begins and ends."""
    from_, to = (words.starts, words.ends) if keep is None else (words.starts[keep], words.ends[keep])
    if not len(from_):
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint8), none, none
    lengths = to - from_
    ends = np.cumsum(lengths + 1) - 1
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[from_] += 1
    edge[to] -= 1
    joined = np.full(ends[-1] + 1, ord(" "), np.uint8)
    letters = np.ones(len(joined), bool)
    letters[ends] = False
    joined[letters] = words.data[np.cumsum(edge[:-1], dtype=np.int8).view(bool)]
    return joined, ends - lengths, ends


@lru_cache(maxsize=4)
def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return powers(_BASE), powers(_INVERSE)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions 0 to n."""
    up, down = _power_tables(1 << max(16, int(n).bit_length()))
    return up[:n + 1], down[:n + 1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _powers(len(values))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * down[starts])


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range; equal bytes give equal hashes wherever they stand."""
    return _range_hashes(_BYTE_VALUES[data], starts, ends)


def window_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each range of words, from the words' own hashes."""
    return _range_hashes(hashes, starts, ends)
