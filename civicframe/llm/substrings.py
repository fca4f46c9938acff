"""Remove passages that stand more than once in a corpus, down to the word.

A repeated window of ``2 n - 1`` words contains, wherever it stands, a whole
block of n words that begins at a multiple of n.  So every text is indexed by
its non-overlapping blocks of n words, and every rolling window of n words of
every text looks for an equal block.  Around the hits, whole windows are
compared exactly; runs of repeated windows are the maximal repeats.

Windows travel between tasks as packed arrays, one row per batch of texts and
hash bucket, so the shuffles move a few bytes per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.llm.words import Words, byte_hashes, join_words, split_words, text_slices, window_hashes
from civicframe.session import saved
from civicframe.sources.tables import read_table

WINDOW_WORDS = 35

_SLICE_BYTES = 4 << 20
_BUCKET_BYTES = 12 << 20
_PACKED = "bucket int, places binary, hashes binary, anchors binary"


def _word_places(words: Words) -> np.ndarray:
    """Each word's position in its own text."""
    return np.arange(len(words.starts)) - (np.cumsum(words.per_text) - words.per_text)[words.text]


def _pack(keys: np.ndarray, places: np.ndarray, hashes: np.ndarray, anchors: np.ndarray, buckets: int,
          kind: type) -> Iterator[pa.RecordBatch]:
    """Rows of windows by hash bucket; keys repeat and places ascend, so their differences pack well."""
    bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    numbers, first = np.unique(bucket[order], return_index=True)
    columns: tuple[list, ...] = ([], [], [], [])
    for number, chosen in zip(numbers.tolist(), np.split(order, first[1:])):
        where = (np.diff(keys[chosen], prepend=np.int64(0)).tobytes()
                 + np.diff(places[chosen], prepend=np.int64(0)).astype(np.int32).tobytes())
        for column, value in zip(columns, (number, zstandard.compress(where, 1), hashes[chosen].astype(kind).tobytes(),
                                           np.packbits(anchors[chosen]).tobytes())):
            column.append(value)
    if len(numbers):
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *[pa.array(c, pa.binary()) for c in columns[1:]]],
                                         ["bucket", "places", "hashes", "anchors"])


def _unpack(rows: pa.Table, kind: type) -> tuple[np.ndarray, ...]:
    """Keys, places, hashes and anchor marks of all windows of a bucket."""
    parts: list[tuple] = []
    for where, hashes, anchors in zip(*(rows[c].to_pylist() for c in ("places", "hashes", "anchors"))):
        values = np.frombuffer(hashes, kind)
        data = zstandard.decompress(where)
        parts.append((np.cumsum(np.frombuffer(data, np.int64, len(values))),
                      np.cumsum(np.frombuffer(data, np.int32, len(values), 8 * len(values))), values,
                      np.unpackbits(np.frombuffer(anchors, np.uint8), count=len(values)).astype(bool)))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _places_table(keys: np.ndarray, places: np.ndarray) -> pa.Table:
    return pa.table({"key": pa.array(keys, pa.int64()), "place": pa.array(places, pa.int32())})


def _block_windows(batches: Iterator[pa.RecordBatch], block: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Every rolling window of ``block`` words; those at multiples of ``block`` are the index."""
    for batch in batches:
        for at, texts in text_slices(batch.column(1), _SLICE_BYTES):
            words = split_words(texts)
            place = _word_places(words)
            starts = np.flatnonzero(words.per_text[words.text] - place >= block)
            hashes = window_hashes(byte_hashes(words.data, words.starts, words.ends), starts, starts + block)
            keys = batch.column(0).slice(at, len(texts)).to_numpy()[words.text[starts]]
            yield from _pack(keys, place[starts], hashes, place[starts] % block == 0, buckets, np.uint32)


def _find_blocks(rows: pa.Table) -> pa.Table:
    """Windows that equal an index block elsewhere, and blocks that equal another window."""
    keys, places, hashes, anchors = _unpack(rows, np.uint32)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    group = np.cumsum(new) - 1
    sizes = np.bincount(group)
    indexed = np.bincount(group, weights=anchors[order]) > 0
    hit = order[((sizes > 1) & indexed)[group]]
    return _places_table(keys[hit], places[hit])


def _near_hits(words: int, hits: np.ndarray, block: int, window: int) -> np.ndarray:
    """Starts of the windows that contain a hit block."""
    count = words - window + 1
    if count <= 0 or not len(hits):
        return np.zeros(0, np.int64)
    edge = np.zeros(count + 1, np.int64)
    np.add.at(edge, np.clip(hits - (window - block), 0, count), 1)
    np.add.at(edge, np.clip(hits + 1, 0, count), -1)
    return np.flatnonzero(np.cumsum(edge[:-1]) > 0)


def _lists(column: pa.Array) -> list[np.ndarray]:
    """The number lists of a column; null is empty."""
    sizes = np.asarray(pc.fill_null(pc.list_value_length(column), 0), np.int64)
    return np.split(column.flatten().to_numpy().astype(np.int64), np.cumsum(sizes)[:-1])


def _unpacked_texts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Runs of rows with the words of their packed texts (second column)."""
    for at in range(0, len(batch), 100):
        part = batch.slice(at, 100)
        texts = pa.array([zstandard.decompress(x) for x in part.column(1).to_pylist()], pa.large_binary())
        for start, some in text_slices(texts, _SLICE_BYTES):
            yield part.slice(start, len(some)), split_words(some)


def _candidate_windows(batches: Iterator[pa.RecordBatch], block: int, window: int,
                       buckets: int) -> Iterator[pa.RecordBatch]:
    """Whole windows around the hits, for exact comparison."""
    for batch in batches:
        for part, words in _unpacked_texts(batch):
            first = np.cumsum(words.per_text) - words.per_text
            starts = [_near_hits(n, hits, block, window) for n, hits in zip(words.per_text.tolist(), _lists(part.column(2)))]
            places = np.concatenate(starts)
            owner = np.repeat(np.arange(len(starts)), [len(s) for s in starts])
            at = places + first[owner]
            hashes = window_hashes(byte_hashes(words.data, words.starts, words.ends), at, at + window)
            yield from _pack(part.column(0).to_numpy()[owner], places, hashes, np.zeros(len(at), bool), buckets, np.uint64)


def _find_single(rows: pa.Table) -> pa.Table:
    """Windows whose words stand nowhere else."""
    keys, places, hashes, _ = _unpack(rows, np.uint64)
    _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
    single = first[counts == 1]
    return _places_table(keys[single], places[single])


def _digest_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word count and digest of each whole text, and the text itself, packed for the way."""
    packer = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        for at, texts in text_slices(batch.column(1), _SLICE_BYTES):
            words = split_words(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(texts)), batch.column(2).slice(at, len(texts)), pa.array(words.per_text),
                 pa.array(_digests(words, np.ones(len(words.starts), bool)), pa.string()),
                 pa.array([packer.compress((t or "").encode()) for t in texts.to_pylist()], pa.binary())],
                ["key", "id", "n_words", "kept_sha256", "packed"])


def _digests(words: Words, keep: np.ndarray) -> list[str]:
    """SHA-256 of each text's kept words, joined by one space."""
    joined, starts, ends = join_words(words, keep)
    last = np.cumsum(np.bincount(words.text[keep], minlength=len(words.per_text)))
    data, digests, before = joined.tobytes(), [], 0
    for until in last.tolist():
        digests.append(hashlib.sha256(data[starts[before]:ends[until - 1]] if until > before else b"").hexdigest())
        before = until
    return digests


def _remove_repeats(batches: Iterator[pa.RecordBatch], block: int, window: int,
                    with_text: bool) -> Iterator[pa.RecordBatch]:
    """Drop the words covered by windows around hits, unless a window stands nowhere else."""
    for batch in batches:
        for part, words in _unpacked_texts(batch):
            keep, at = np.ones(len(words.starts), bool), 0
            for n, hits, single in zip(words.per_text.tolist(), _lists(part.column(2)), _lists(part.column(3))):
                repeated = np.setdiff1d(_near_hits(n, hits, block, window), single, assume_unique=False)
                edge = np.zeros(n + 1, np.int64)
                edge[repeated] += 1
                edge[repeated + window] -= 1
                keep[at:at + n] = np.cumsum(edge[:-1]) == 0
                at += n
            removed = words.per_text - np.bincount(words.text[keep], minlength=len(words.per_text))
            columns = [part.column(0), pa.array(words.per_text), pa.array(removed),
                       pa.array(_digests(words, keep), pa.string())]
            if with_text:
                columns.append(pa.array(_kept_texts(words, keep), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "kept_sha256", "kept"][:len(columns)])


def _kept_texts(words: Words, keep: np.ndarray) -> list[str]:
    joined, starts, ends = join_words(words, keep)
    last = np.cumsum(np.bincount(words.text[keep], minlength=len(words.per_text))).tolist()
    data = joined.tobytes()
    return [data[starts[a]:ends[b - 1]].decode("utf-8", "replace") if b > a else "" for a, b in zip([0, *last], last)]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS, with_text: bool = False) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts anywhere else.

    Windows are judged on the input, the same text included, all places of a
    repeated passage alike.  Returns ``id_col`` (whole numbers), ``n_words``,
    ``n_removed`` and ``kept_sha256``, the digest of the kept words joined by one
    space; ``with_text`` adds them as ``kept``.  Null texts have no words, and texts
    shorter than a window lose none.  Every row is judged by its own text, also where
    ids are null or shared.
    """
    block = (window + 1) // 2
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    sizes = rows.groupBy("id").agg(F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes"))
    size = sizes.agg(F.sum("bytes").alias("bytes"),
                     F.max(F.col("id").isNull() | (F.col("rows") > 1)).alias("shared")).first()
    buckets = int((size.bytes or 0) // _BUCKET_BYTES + 1)
    # Ids pack better than hashes, so they are the rows' keys where each has its own.  Rows equal in id and text
    # may share a key: their windows repeat at the same places.
    rows = rows.select((F.xxhash64("id", "text") if size.shared else F.col("id")).alias("key"), "text", "id")
    place = "key bigint, place int"

    blocks = rows.select("key", "text").mapInArrow(lambda batches: _block_windows(batches, block, buckets), _PACKED)
    hits = blocks.groupBy("bucket").applyInArrow(_find_blocks, place).groupBy("key").agg(F.collect_set("place").alias("hits"))
    texts = rows.mapInArrow(_digest_texts, "key bigint, id bigint, n_words bigint, kept_sha256 string, packed binary")
    found = F.col("hits").isNotNull() | F.lit(with_text)
    judged = saved(texts.join(hits, "key", "left").select(
        "key", "id", "n_words", "kept_sha256", F.when(found, F.col("packed")).alias("packed"), "hits"), "texts")

    suspects = judged.filter(found)
    windows = suspects.select("key", "packed", "hits").mapInArrow(
        lambda batches: _candidate_windows(batches, block, window, buckets), _PACKED)
    single = (windows.groupBy("bucket").applyInArrow(_find_single, place)
              .groupBy("key").agg(F.collect_set("place").alias("single")))
    schema = "id bigint, n_words bigint, n_removed bigint, kept_sha256 string" + ", kept string" * with_text
    cut = suspects.join(single, "key", "left").select("id", "packed", "hits", "single").mapInArrow(
        lambda batches: _remove_repeats(batches, block, window, with_text), schema)
    whole = judged.filter(~found).select("id", "n_words", F.lit(0).cast("bigint").alias("n_removed"), "kept_sha256")
    result = cut if with_text else cut.unionByName(whole)
    return result.withColumnRenamed("id", id_col)


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document keeps once passages found more than once are gone."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents"))
