"""Document fingerprints that tell versions apart passage by passage.

A text's passages (paragraphs, cut about every eight words at words that their
own content picks) are hashed into the cells of an invertible Bloom lookup table,
which is the fingerprint.  Subtracting two tables cancels what the versions share;
peeling cells that hold a single digest recovers the passages that differ.  If
cells stay mixed, the difference is too large for the tables and meets in larger
ones, made from the fingerprints alone: the texts aren't needed again.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.llm.words import byte_hashes, mix, split_words, text_slices, window_hashes

FIRST_THIRD = 4
_ROOM = 1.4  # cells per digest; three cells a digest can be peeled above 1.23 in large tables
_CUT = np.uint64(8)  # one word in so many ends a passage inside a paragraph
_CHECK = np.uint64(0x5851F42D4C957F2D)
_CHECK_BITS = np.uint64(0xFFFFFFFF)
_CELL = np.dtype([("count", "i1"), ("digest", "<u8"), ("check", "<u4")])
_LINE_FEED = 10


def passage_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 64-bit digests of each text's passages, and the text each belongs to, in order of the texts."""
    words = split_words(texts)
    if not len(words.starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = byte_hashes(words.data, words.starts, words.ends)
    breaks = np.concatenate([[0], np.cumsum(words.data == _LINE_FEED)])
    last = np.append(words.text[1:] != words.text[:-1], True)
    last[:-1] |= breaks[words.starts[1:]] > breaks[words.ends[:-1]]
    last |= hashes % _CUT == 0
    ends = np.flatnonzero(last) + 1
    starts = np.concatenate([[0], ends[:-1]])
    digests, owner = window_hashes(hashes, starts, ends), words.text[starts]
    order = np.lexsort((digests, owner))
    digests, owner = digests[order], owner[order]
    new = np.append(True, (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1]))
    return digests[new], owner[new]


class Tables:
    """Lookup tables of many texts: per cell the count and the sums of digests and of their checks.

    Each text has three parts of ``thirds`` cells, a power of two times FIRST_THIRD.
    """

    def __init__(self, thirds: np.ndarray):
        self.thirds = thirds
        self.starts = np.concatenate([[0], np.cumsum(3 * thirds)])
        self.count = np.zeros(self.starts[-1], np.int64)
        self.digest = np.zeros(self.starts[-1], np.uint64)
        self.check = np.zeros(self.starts[-1], np.uint64)

    def _put(self, at: np.ndarray, count: np.ndarray, digest: np.ndarray, check: np.ndarray) -> None:
        np.add.at(self.count, at, count)
        np.add.at(self.digest, at, digest)
        np.add.at(self.check, at, check)

    def add(self, digests: np.ndarray, owner: np.ndarray, sign: np.ndarray | int = 1) -> None:
        """Put each digest in one cell of each third of its text's table, or take it out (sign -1)."""
        signs = np.broadcast_to(np.asarray(sign, np.int64), digests.shape)
        factor = signs.astype(np.uint64)
        checks, third = mix(digests ^ _CHECK) * factor, self.thirds[owner]
        for part in range(3):
            place = (mix(digests + np.uint64(part + 1)) % third.astype(np.uint64)).astype(np.int64)
            self._put(self.starts[owner] + part * third + place, signs, digests * factor, checks)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.thirds)), 3 * self.thirds)

    def folded(self, thirds: np.ndarray) -> Tables:
        """The same tables with fewer cells, as if the digests had been put there."""
        small, owner = Tables(thirds), self.owners()
        part, place = np.divmod(np.arange(len(owner)) - self.starts[owner], self.thirds[owner])
        small._put(small.starts[owner] + part * thirds[owner] + place % thirds[owner], self.count, self.digest, self.check)
        return small

    def __sub__(self, other: Tables) -> Tables:
        rest = Tables(self.thirds)
        rest.count, rest.digest, rest.check = self.count - other.count, self.digest - other.digest, self.check - other.check
        return rest

    def passages(self) -> np.ndarray:
        """Number of digests in each text's table."""
        return np.add.reduceat(self.count, self.starts[:-1]) // 3 if len(self.thirds) else np.zeros(0, np.int64)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Take out all digests that can be told: digests, their texts and signs, and which texts came out whole."""
        found, owners = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))], self.owners()
        single = np.flatnonzero(np.abs(self.count) == 1)
        while len(single):
            sign = self.count[single]
            factor = sign.astype(np.uint64)
            digests = self.digest[single] * factor
            pure = (mix(digests ^ _CHECK) * factor - self.check[single]) & _CHECK_BITS == 0
            digests, sign, owner = digests[pure], sign[pure], owners[single[pure]]
            order = np.lexsort((digests, owner))
            digests, sign, owner = digests[order], sign[order], owner[order]
            new = np.append(True, (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1]))[:len(digests)]
            if not new.any() or len(found) > len(owners):
                break
            found.append((digests[new], owner[new], sign[new]))
            self.add(digests[new], owner[new], -sign[new])
            single = np.flatnonzero(np.abs(self.count) == 1)
        left = (self.count != 0) | (self.digest != 0) | (self.check & _CHECK_BITS != 0)
        whole = np.bincount(owners[left], minlength=len(self.thirds)) == 0
        return *(np.concatenate(x) for x in zip(*found)), whole

    def as_text(self) -> list[str]:
        """Each table as printable text, cell by cell."""
        cells = np.empty(len(self.count), _CELL)
        cells["count"], cells["digest"], cells["check"] = self.count, self.digest, self.check & _CHECK_BITS
        return [base64.b64encode(cells[a:b].tobytes()).decode("ascii") for a, b in zip(self.starts[:-1], self.starts[1:])]

    @staticmethod
    def from_text(prints: Sequence[str]) -> Tables:
        parts = [base64.b64decode(p) for p in prints]
        tables = Tables(np.array([len(p) // (3 * _CELL.itemsize) for p in parts], np.int64))
        cells = np.frombuffer(b"".join(parts), _CELL)
        tables.count, tables.digest, tables.check = (cells[c].astype(t) for c, t in (
            ("count", np.int64), ("digest", np.uint64), ("check", np.uint64)))
        return tables


def _resolved(digests: np.ndarray, owner: np.ndarray, sign: np.ndarray, thirds: np.ndarray) -> Iterator[tuple]:
    """Put signed digests in tables and peel them, in twice as large ones for as long as some stay mixed.

    Yields the texts that came out whole, their tables, and the digests, texts and signs recovered from them.
    """
    open_ = np.arange(len(thirds))
    while len(open_):
        number = np.full(len(thirds), -1)
        number[open_] = np.arange(len(open_))
        mine = number[owner] >= 0
        tables = Tables(thirds[open_])
        tables.add(digests[mine], number[owner[mine]], sign[mine])
        found, text, signs, whole = deepcopy(tables).peel()
        yield open_, tables, whole, (found[whole[text]], open_[text[whole[text]]], signs[whole[text]])
        open_, thirds = open_[~whole], thirds * 2


def fingerprint_texts(texts: pa.Array) -> list[str]:
    """A fingerprint per text; equal texts have equal ones, and texts without words the one of an empty table.

    A table is as large as it must be for all its digests to be recovered from it.
    """
    digests, owner = passage_digests(texts)
    size = np.bincount(owner, minlength=len(texts)) * _ROOM / (3 * FIRST_THIRD)
    thirds = FIRST_THIRD * 2 ** np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64)
    prints = [""] * len(texts)
    for rows, tables, whole, _ in _resolved(digests, owner, np.ones(len(owner), np.int64), thirds):
        for row, done, text in zip(rows.tolist(), whole.tolist(), tables.as_text()):
            if done:
                prints[row] = text
    return prints


def differing_passages(left: Sequence[str], right: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Digests that only one of two fingerprints has: digest, pair, sign (1: left only, -1: right only).

    The last result is the number of passages of both versions of each pair.
    The tables are subtracted at the smaller one's size.  Where that is too small for
    the difference, both tables' own digests are recovered and meet in larger ones.
    """
    a, b = Tables.from_text(left), Tables.from_text(right)
    total = a.passages() + b.passages()
    size = np.minimum(a.thirds, b.thirds)
    digests, pair, sign, whole = (a.folded(size) - b.folded(size)).peel()
    found = [(digests[whole[pair]], pair[whole[pair]], sign[whole[pair]])]
    rest = np.flatnonzero(~whole)
    if len(rest):
        own = [Tables.from_text([prints[i] for i in rest]).peel() for prints in (left, right)]
        both = [np.concatenate(x) for x in zip(*[(d, text, s * side) for (d, text, s, _), side in zip(own, (1, -1))])]
        for _, _, _, (digests, pair, sign) in _resolved(*both, 2 * np.maximum(a.thirds, b.thirds)[rest]):
            found.append((digests, rest[pair], sign))
    return *(np.concatenate(x) for x in zip(*found)), total


def likeness(left: Sequence[str], right: Sequence[str]) -> np.ndarray:
    """Share of passages that two fingerprints have in common, from 0 to 1; 1 if neither has any."""
    _, pair, _, total = differing_passages(left, right)
    different = np.bincount(pair, minlength=len(left))
    return np.where(total > 0, 1 - different / np.maximum(total, 1), 1.0)


def compare_versions(rows: DataFrame, text_col: str, versions: dict[str, str], keep: list[str]) -> DataFrame:
    """Fingerprint a text and compare it with other versions in the same row.

    Returns the ``keep`` columns, ``fingerprint``, and for each name of ``versions``
    (name to text column) ``<name>_fingerprint`` and ``near_<name>``.  Null texts are
    empty; repeated rows give repeated results.
    """
    kept = rows.select(*keep).schema
    count = len(versions)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(len(keep))):
                part = batch.slice(at, len(texts))
                own = fingerprint_texts(texts)
                columns = [*part.columns[:len(keep)], pa.array(own, pa.string())]
                for version in part.columns[len(keep) + 1:]:
                    other = fingerprint_texts(version)
                    columns += [pa.array(other, pa.string()), pa.array(likeness(own, other))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = kept.add("fingerprint", "string")
    for name in versions:
        schema = schema.add(f"{name}_fingerprint", "string").add(f"near_{name}", "double")
    names = schema.fieldNames()
    assert len(names) == len(keep) + 1 + 2 * count
    texts = [F.col(c).cast("string").alias(f"__text{i}") for i, c in enumerate([text_col, *versions.values()])]
    return rows.select(*keep, *texts).mapInArrow(compare, schema)
