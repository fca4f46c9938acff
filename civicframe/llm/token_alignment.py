"""Which tokens of two tokenizers cover the same text, and how regularly.

Each tokenizer cuts a text into tokens, which are byte ranges.  The ranges of
both are sorted by start, and a running maximum of their ends shows where no
token reaches over: there the text falls into groups.  Inside a group every two
overlapping tokens are linked.  How often two token ids are linked in the whole
corpus tells regular translations from accidents.

Neither tokenizer merges across a single space between words, so a word has the
same groups wherever it stands, and each part of the corpus aligns its distinct
words once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicframe.llm.arrays import pack, ranges, unpack
from civicframe.llm.words import byte_hashes, text_slices, utf8_bytes
from civicframe.session import saved
from civicframe.sources.tables import read_table

_PART_BYTES = 1 << 19
_SPACE = ord(" ")
# White space, and first bytes that white space beyond ASCII can have: next to these a space may belong to a run.
_BLANK_BEFORE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
_BLANK_AFTER = _BLANK_BEFORE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_NUMBERS = ("n_a", "n_b", "n_groups", "n_links")


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write a printable byte as its own letter and the others as letters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def word_starts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where words begin in texts that begin at ``at``: at each text and at each single space between words."""
    begins = np.zeros(len(data), bool)
    begins[1:-1] = (data[1:-1] == _SPACE) & ~_BLANK_BEFORE[data[:-2]] & ~_BLANK_AFTER[data[2:]]
    begins[at[:-1][at[1:] > at[:-1]]] = True
    return np.flatnonzero(begins)


@dataclass
class Aligned:
    """Groups and links of some words.

    ``counts`` has a row for each of ``_NUMBERS``; ``links`` holds the words' links one
    after another, the a id in the high half and the b id in the low one; ``whole``
    is false for words that a tokenizer doesn't give back.
    """

    counts: np.ndarray
    whole: np.ndarray
    groups: list[str]
    links: np.ndarray

    @staticmethod
    def none() -> Aligned:
        return Aligned(np.zeros((len(_NUMBERS), 0), np.int64), np.zeros(0, bool), [], np.zeros(0, np.int64))

    def followed_by(self, other: Aligned) -> Aligned:
        return Aligned(np.concatenate([self.counts, other.counts], axis=1), np.append(self.whole, other.whole),
                       self.groups + other.groups, np.append(self.links, other.links))

    def take(self, places: np.ndarray) -> Aligned:
        n_links = self.counts[-1]
        links = self.links[ranges((np.cumsum(n_links) - n_links)[places], n_links[places])]
        return Aligned(self.counts[:, places], self.whole[places], [self.groups[i] for i in places.tolist()], links)


class TokenAligner:
    """Aligns a byte-level tokenizer (a) with a sentence-piece one (b) and remembers the words it has met.

    The memory is emptied when it is full.
    """

    def __init__(self, byte_level: str, pieces: bytes, most_words: int = 200_000):
        self._most = most_words
        self._places: dict[int, int] = {}
        self._known = Aligned.none()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a = Tokenizer.from_str(byte_level)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters, words = _byte_of_letter(), {i: word for word, i in self._a.get_vocab().items()}
        special = {i for i, token in self._a.get_added_tokens_decoder().items() if token.special}
        self._a_bytes = [b"" if i in special or i not in words else bytes(letters[c] for c in words[i])
                         for i in range(max(words) + 1)]
        self._b_bytes = [bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
                         for i in range(self._b.get_piece_size()) for piece in [self._b.id_to_piece(i)]]
        self._sizes = [np.array([len(t) for t in table]) for table in (self._a_bytes, self._b_bytes)]
        self._names = [[f"{i}{end}" for i in range(len(table)) for end in ends]
                       for table, ends in ((self._a_bytes, ",|"), (self._b_bytes, ",;"))]

    def look_up(self, hashes: np.ndarray, word_at: Callable[[int], bytes]) -> Aligned:
        """Groups and links of distinct words, given by their hashes; ``word_at`` returns the bytes of a new one."""
        if len(self._places) > self._most:
            self._places, self._known = {}, Aligned.none()
        keys = hashes.tolist()
        new = [i for i, key in enumerate(keys) if key not in self._places]
        if new:
            self._places.update(zip([keys[i] for i in new], range(len(self._places), len(self._places) + len(new))))
            self._known = self._known.followed_by(self.align([word_at(i) for i in new]))
        return self._known.take(np.array([self._places[key] for key in keys], np.int64))

    def align(self, words: list[bytes]) -> Aligned:
        """Groups and links of words that begin with a space; none where the tokens' bytes aren't the word's."""
        texts = [w[1:].decode("utf-8", "replace") for w in words]
        # In small runs: the library keeps about a kilobyte for each word of a run.
        ids = [[e.ids for run in batched(texts, 4096)
                for e in self._a.encode_batch_fast([" " + t for t in run], add_special_tokens=False)],
               self._b.encode(texts, num_threads=1)]
        whole = np.ones(len(words), bool)
        for tokens, table in zip(ids, (self._a_bytes, self._b_bytes)):
            whole &= [b"".join(map(table.__getitem__, found)) == word for found, word in zip(tokens, words)]
        for i in np.flatnonzero(~whole):
            ids[0][i], ids[1][i] = [], []

        base = np.cumsum([0, *map(len, words)])
        flat, word, starts, ends, per_word = [], [], [], [], []
        for tokens, sizes in zip(ids, self._sizes):
            count = np.fromiter(map(len, tokens), np.int64, len(tokens))
            found = np.fromiter(chain.from_iterable(tokens), np.int64, count.sum())
            owner = np.repeat(np.arange(len(words)), count)
            end = np.cumsum(sizes[found])
            first = np.concatenate([[0], end])[np.cumsum(count) - count]
            end += (base[:-1] - first)[owner]
            for column, value in zip((flat, word, starts, ends, per_word), (found, owner, end - sizes[found], end, count)):
                column.append(value)

        kind = np.repeat([0, 1], [len(flat[0]), len(flat[1])])
        start, end, owner = np.concatenate(starts), np.concatenate(ends), np.concatenate(word)
        order = np.lexsort((kind, start))
        reach = np.maximum.accumulate(end[order])
        breaks = np.append(True, start[order][1:] >= reach[:-1])[:len(order)]
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(breaks) - 1
        n_groups = np.bincount(owner[order][breaks], minlength=len(words))

        # Tokens of a group in order, a before b; the last one of each kind ends its list.
        order = np.lexsort((start, kind, group))
        side = (2 * group + kind)[order]
        last = np.append(side[1:] != side[:-1], True)[:len(order)]
        keys = 2 * np.concatenate(flat)[order] + last
        names = [self._names[k][key] for k, key in zip(kind[order].tolist(), keys.tolist())]
        until = np.cumsum(per_word[0] + per_word[1]).tolist()
        groups = ["".join(names[i:j]) for i, j in zip([0, *until], until)]

        low = np.searchsorted(ends[1], starts[0], "right")
        count = np.searchsorted(starts[1], ends[0], "left") - low
        links = np.repeat(flat[0], count) << 32 | flat[1][ranges(low, count)]
        n_links = np.bincount(word[0], weights=count, minlength=len(words)).astype(np.int64)
        return Aligned(np.array([*per_word, n_groups, n_links]), whole, groups, links)


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> TokenAligner:
    return TokenAligner(byte_level, pieces)


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of each run of values; runs end at ``ends``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])


def _part(aligner: TokenAligner, ids: pa.Array, texts: pa.Array) -> tuple[pa.Array, ...]:
    """One part of the corpus: its documents, their words, the words' links and the distinct pairs among those."""
    texts = pc.fill_null(texts, "")
    data, at = utf8_bytes(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")))
    starts = word_starts(data, at)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    hashes, first, word = np.unique(byte_hashes(data, starts, ends), return_index=True, return_inverse=True)
    content = data.tobytes()
    found = aligner.look_up(hashes, lambda i: content[starts[first[i]]:ends[first[i]]])
    n_links = found.counts[-1]

    until = np.searchsorted(starts, at[1:])
    broken = _sums(~found.whole[word], until) > 0
    numbers = [np.where(broken, 0, _sums(count[word], until)) for count in found.counts]
    words = word.tolist()
    digests = ["" if b or i == j else hashlib.sha256("".join(map(found.groups.__getitem__, words[i:j]))[:-1].encode())
               .hexdigest() for b, i, j in zip(broken.tolist(), [0, *until.tolist()], until.tolist())]
    documents = pa.StructArray.from_arrays([ids, *map(pa.array, numbers), pa.array(digests)],
                                           ["id", *_NUMBERS, "groups_sha256"])

    sizes = np.diff(np.concatenate([[0], until]))
    kept = np.repeat(~broken, sizes)
    pairs, link = np.unique(found.links, return_inverse=True)
    times = np.repeat(np.bincount(word[kept], minlength=len(first)), n_links)
    linked = np.bincount(link, weights=times, minlength=len(pairs)).astype(np.int64)
    return (pa.ListArray.from_arrays([0, len(documents)], documents),
            *(pa.array([pack(x)]) for x in (np.where(broken, 0, sizes), word[kept], n_links, link)),
            pa.array([pairs], pa.list_(pa.int64())), pa.array([linked], pa.list_(pa.int64())))


def align_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per document, how its tokens by two tokenizers fit together.

    Both encode a space and the text, without special tokens.  ``n_a`` and ``n_b``
    are the tokens, ``n_groups`` the shortest stretches at whose ends tokens of both
    end, ``n_links`` the overlapping pairs.  A pair's count is the number of links
    of its two ids in the corpus: ``count_sum`` adds the counts of a document's
    links, and ``n_best`` says how many of them hold the highest count of their b id.
    ``groups_sha256`` is the digest of the groups as text (``a1,a2|b1;a3|b2``).

    Texts that are null or empty, or that a tokenizer doesn't give back byte by
    byte, have no tokens: zeros and an empty digest.  Repeated rows each count.
    """
    with open(byte_level_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
        definitions = a.read(), b.read()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string"))
    documents = (f"array<struct<id:{rows.schema['id'].dataType.simpleString()},"
                 + ",".join(f"{name}:bigint" for name in _NUMBERS) + ",groups_sha256:string>>")
    names = ["documents", "sizes", "words", "n_links", "links", "pairs", "linked"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1), _PART_BYTES):
                ids = batch.column(0).slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([*_part(_aligner(*definitions), ids, texts)], names=names)

    parts = saved(rows.mapInArrow(align, f"documents {documents}, sizes binary, words binary, n_links binary, "
                                         "links binary, pairs array<bigint>, linked array<bigint>")
                  .withColumn("part", F.monotonically_increasing_id()), "aligned")
    pairs = parts.select("part", F.posexplode(F.arrays_zip("pairs", "linked")).alias("place", "of")).select(
        "part", "place", F.col("of.pairs").alias("pair"), F.col("of.linked").alias("linked"))
    totals = saved(pairs.groupBy("pair").agg(F.sum("linked").alias("total"))
                   .withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)), "pair-counts")
    most = F.broadcast(totals.groupBy("b").agg(F.max("total").alias("most")))  # as many rows as b has token ids
    judged = totals.join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    answers = (pairs.join(judged, "pair").groupBy("part")
               .agg(F.sort_array(F.collect_list(F.struct("place", "total", "best"))).alias("answers"))
               .select("part", "answers.total", "answers.best"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found, *numbers, total, best = (column[row] for column in batch.columns)
                sizes, words, n_links, links = (unpack(x.as_py()) for x in numbers)
                until, ends = np.cumsum(sizes), np.cumsum(n_links)
                sums = [_sums(_sums(x.values.to_numpy(zero_copy_only=False).astype(np.int64)[links], ends)[words], until)
                        if len(links) else np.zeros(len(sizes), np.int64) for x in (best, total)]
                yield pa.RecordBatch.from_arrays([*found.values.flatten(), *map(pa.array, sums)],
                                                 names=["id", *_NUMBERS, "groups_sha256", "n_best", "count_sum"])

    kinds = parts.schema["documents"].dataType.elementType.add("n_best", "long").add("count_sum", "long")
    return (parts.select("part", *names[:5]).join(answers, "part", "left").drop("part").mapInArrow(finish, kinds)
            .select(F.col("id").alias(id_col), *_NUMBERS, "n_best", "count_sum", "groups_sha256"))


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document's byte-level tokens and sentence pieces fit together."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                        os.path.join(folder, "piece_bpe_32k.model"))
