"""Token counts of whole texts from a finite-state version of a byte-level BPE tokenizer.

The tokenizer's split pattern is compiled into a transducer over twelve
character classes whose transitions mark where pieces begin.  A text is cut
into chunks; each chunk becomes a map from entry state to exit state, the maps
are composed in a parallel prefix scan, and every chunk then knows the state it
starts in.  The pieces' token counts come from the tokenizer, once per distinct
piece: merges inside a piece depend on the whole piece, so a pure transducer
would need a state per vocabulary entry and more.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from civicframe.llm.words import mix, text_slices, window_hashes
from civicframe.sources.tables import read_table

TOKEN_LIMIT = 1024

# Character classes: letters that can follow an apostrophe in a contraction stand apart.
(_LETTER, _STMD, _R, _V, _L, _E, _NUMBER, _SPACE, _WHITE, _APOSTROPHE, _SYMBOL, _END) = range(12)
# States: a piece just ended; in a run of letters, numbers, symbols; after a space or other white space;
# after an apostrophe that begins a piece, alone or followed by r, v or l.
(_DONE, _IN_LETTERS, _IN_NUMBERS, _IN_SYMBOLS, _AFTER_SPACE, _AFTER_WHITE, _QUOTE, _QUOTE_R, _QUOTE_V,
 _QUOTE_L) = range(10)
_HERE, _BEFORE = 1, 2  # a piece begins at this character, at the one before

_WHITE_POINTS = [*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_CHUNK = 256


def _step(state: int, char: int) -> tuple[int, int]:
    """Next state and marks for one character, by the pattern
    's|'t|'re|'ve|'m|'ll|'d| ?letters| ?numbers| ?symbols|white space(?!other)|white space."""
    pending = {_QUOTE_R: _E, _QUOTE_V: _E, _QUOTE_L: _L}
    if state in pending:
        if char == pending[state]:
            return _DONE, 0
        after, marks = _step(_IN_LETTERS, char)  # the letter wasn't part of a contraction
        return after, marks | _BEFORE
    if char == _END:
        return _DONE, _HERE
    if char in (_SPACE, _WHITE):
        return (_AFTER_SPACE if char == _SPACE else _AFTER_WHITE), 0 if state in (_AFTER_SPACE, _AFTER_WHITE) else _HERE
    if state == _QUOTE and char in (_STMD, _R, _V, _L):
        return {_STMD: _DONE, _R: _QUOTE_R, _V: _QUOTE_V, _L: _QUOTE_L}[char], 0
    run = _IN_LETTERS if char <= _E else _IN_NUMBERS if char == _NUMBER else _IN_SYMBOLS
    if state == _AFTER_SPACE:
        return run, _BEFORE
    if state == run or state == _QUOTE and run == _IN_SYMBOLS:
        return run, 0
    marks = _HERE | (_BEFORE if state == _AFTER_WHITE else 0)
    return (_QUOTE if char == _APOSTROPHE else run), marks


_TABLE = [[_step(state, char) for char in range(12)] for state in range(10)]
_NEXT = np.array([after for row in _TABLE for after, _ in row], np.uint8)
_MARKS = np.array([marks for row in _TABLE for _, marks in row], np.uint8)


def _matching(pattern: str) -> np.ndarray:
    """Code points that a pattern of the tokenizer library matches; letters and numbers all stand below 0x40000."""
    points = np.array([c for c in range(0x40000) if not 0xD800 <= c < 0xE000])
    runs = Split(Regex(f"{pattern}+"), "removed", invert=True).pre_tokenize_str("".join(map(chr, points.tolist())))
    return np.concatenate([points[start:end] for _, (start, end) in runs])


@lru_cache
def _classes() -> np.ndarray:
    """Class of every code point; the entry after the last one marks the end of a text.

    Letters and numbers are those of the tokenizer library, whose Unicode version may differ from Python's.
    """
    table = np.full(0x110001, _SYMBOL, np.uint8)
    table[-1] = _END
    table[_matching(r"\p{L}")] = _LETTER
    table[_matching(r"\p{N}")] = _NUMBER
    table[_WHITE_POINTS] = _WHITE
    for letters, kind in (("stmd", _STMD), ("r", _R), ("v", _V), ("l", _L), ("e", _E), (" ", _SPACE), ("'", _APOSTROPHE)):
        table[[ord(c) for c in letters]] = kind
    return table


def piece_starts(points: np.ndarray) -> np.ndarray:
    """Where pieces begin in a run of code points; texts end with the end mark 0x110000."""
    count = -(-len(points) // _CHUNK)
    padded = np.full(count * _CHUNK, _END, np.uint8)
    padded[:len(points)] = _classes()[points]
    columns = np.ascontiguousarray(padded.reshape(count, _CHUNK).T)

    maps = np.repeat(np.arange(10, dtype=np.uint8)[:, None], count, axis=1)
    for column in columns:
        maps = _NEXT[maps * np.uint8(12) + column]
    shift = 1
    while shift < count:
        maps[:, shift:] = np.take_along_axis(maps[:, shift:], maps[:, :-shift].astype(np.intp), axis=0)
        shift *= 2

    state = np.concatenate([[_DONE], maps[_DONE, :-1]]).astype(np.uint8)
    marks = np.empty_like(columns)
    for i, column in enumerate(columns):
        at = state * np.uint8(12) + column
        marks[i], state = _MARKS[at], _NEXT[at]
    marks = marks.T.ravel()[:len(points)]
    begins = (marks & _HERE).astype(bool)
    begins[:-1] |= marks[1:] >= _BEFORE
    return np.flatnonzero(begins)


class TokenCounter:
    """Counts tokens of texts and remembers the counts of the pieces it has met; emptied when full."""

    def __init__(self, definition: str, most_pieces: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        parts = json.loads(definition)
        split = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("only byte-level tokenizers with the standard split pattern are supported")
        self._encode = Tokenizer.from_str(definition).encode_batch_fast
        self._special = [token["content"] for token in parts["added_tokens"]]
        self._counts: dict[int, int] = {}
        self._most = most_pieces

    def _segments(self, text: str) -> list[str]:
        """The text between special tokens; each of those is one token."""
        parts = [text]
        for special in self._special:
            if special in text:
                parts = [x for part in parts for x in part.split(special)]
        return parts

    def count(self, texts: list[str | None]) -> np.ndarray:
        segments = [self._segments(text or "") for text in texts]
        per_text = np.array([len(s) for s in segments])
        totals = per_text - 1
        flat = [part for parts in segments for part in parts]
        points = np.full(sum(map(len, flat)) + len(flat), 0x110000, np.uint32)
        ends = np.cumsum([len(part) + 1 for part in flat])
        inside = np.ones(len(points), bool)
        inside[ends - 1] = False
        points[inside] = np.frombuffer("".join(flat).encode("utf-32-le", "surrogatepass"), np.uint32)

        starts = piece_starts(points)
        until = np.append(starts[1:], len(points))
        real = inside[starts]
        starts, until = starts[real], until[real]
        hashes = window_hashes(mix(points.astype(np.uint64) + np.uint64(1)), starts, until)
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._counts) > self._most:
            self._counts.clear()
        keys = distinct.tolist()
        new = [i for i, key in enumerate(keys) if key not in self._counts]
        pieces = [points[starts[first[i]]:until[first[i]]].tobytes().decode("utf-32-le", "replace") for i in new]
        for i, encoded in zip(new, self._encode(pieces, add_special_tokens=False)):
            self._counts[keys[i]] = len(encoded.ids)
        counts = np.array([self._counts[key] for key in keys], np.int64)[place]
        owner = np.repeat(np.arange(len(texts)), per_text)[np.searchsorted(ends, starts, "right")]
        return totals + np.bincount(owner, weights=counts, minlength=len(texts)).astype(np.int64)


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text", keep: list[str] | None = None,
                 name: str = "n_tokens") -> DataFrame:
    """``keep`` columns (all by default) and the number of tokens of each whole text; 0 for null and empty.

    Counts equal the tokenizer's own, without begin and end tokens; strings of
    special tokens inside a text count as those tokens.
    """
    with open(tokenizer_path, encoding="utf-8") as source:
        definition = source.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)
        for batch in batches:
            for at, texts in text_slices(batch.column(batch.num_columns - 1), 2 << 20):
                rows = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(counter.count(texts.to_pylist()))],
                                                 names=[*rows.schema.names[:-1], name])

    kept = docs.select(*(docs.columns if keep is None else keep))
    return docs.select(*kept.columns, F.col(text_col).cast("string").alias("__text")).mapInArrow(
        count, kept.schema.add(name, "long"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
