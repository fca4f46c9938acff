"""Token ids on disk: independent zstandard frames behind a seek table.

A file holds frames of whole documents in id order.  Its end lists every frame
(position, size, checksum) and document (frame, place, length), so a reader
decompresses only the frames of the documents it wants.  Between frames stand
skippable frames, so any zstandard tool can decompress a file as a whole.

    frame | skip(1 byte) | frame | skip(1 byte) | ... | skip(seek table, its size, "TOKS", line feed)

Spark's text writer puts the files in place: one row per frame, committed like
any other output of a job.  The line feed it adds after each row is the content
of the skippable frame that ends the row.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicframe.llm.words import byte_hashes, split_words, text_slices
from civicframe.session import saved, scratch_path
from civicframe.sources.tables import read_table

FILE_TEXT_BYTES = 32 << 20
FRAME_BYTES = 1 << 20
END_ID = 2

_SKIP = struct.Struct("<II")
_SKIP_MAGIC, _TABLE_MAGIC = 0x184D2A50, 0x184D2A5E
_TAIL = struct.Struct("<I4s")
_TAIL_NAME = b"TOKS"
_FRAMES = np.dtype([("at", "<u8"), ("size", "<u4"), ("crc32", "<u4")])
_DOCUMENTS = np.dtype([("id", "<i8"), ("frame", "<u4"), ("at", "<u4"), ("tokens", "<u4")])
_NO_ID = -2**63


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


class WordEncoder:
    """Encodes texts word by word and remembers the words.

    For tokenizers that drop white space and never merge across it, the ids of a
    text are those of its words in order.  The memory is emptied when it is full.
    """

    def __init__(self, definition: str, most_words: int = 1_000_000):
        self._encode = _tokenizer(definition).encode_batch_fast
        self._most = most_words
        self._forget()

    def _forget(self) -> None:
        self._words = np.zeros(0, np.uint64)  # hashes in ascending order
        self._at = np.zeros(0, np.int64)
        self._count = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        # In small runs: the library keeps about a kilobyte for each word of a run.
        found = [e.ids for run in batched(words, 8192) for e in self._encode(run, add_special_tokens=False)]
        count = np.fromiter(map(len, found), np.int64, len(found))
        at = len(self._ids) + np.cumsum(count) - count
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), np.uint32, count.sum())])
        merged = np.concatenate([self._words, hashes])
        order = np.argsort(merged, kind="stable")
        self._words = merged[order]
        self._at = np.concatenate([self._at, at])[order]
        self._count = np.concatenate([self._count, count])[order]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        words = split_words(texts, b" \n")
        hashes, first, place = np.unique(byte_hashes(words.data, words.starts, words.ends), return_index=True,
                                         return_inverse=True)
        if len(self._words) > self._most:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self._words, assume_unique=True))
        if len(new):
            data = words.data.tobytes()
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            self._learn(hashes[new], [data[s:e].decode("utf-8", "replace") for s, e in spans])
        known = np.searchsorted(self._words, hashes)
        count = self._count[known][place]
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = self._ids[np.arange(ends[-1]) + np.repeat(self._at[known][place] - ends[:-1], count)]
        at = 0
        for end in ends[np.cumsum(words.per_text)].tolist():
            yield ids[at:end]
            at = end


@lru_cache(maxsize=1)
def _word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, so that a task knows the words of those before it."""
    return WordEncoder(definition)


def _write_frames(batches: Iterator[pa.RecordBatch], definition: str, end: bytes) -> Iterator[pa.RecordBatch]:
    encoder = _word_encoder(definition)
    packer = zstandard.ZstdCompressor(level=3, write_checksum=True)
    frames: list[tuple] = []
    documents: list[tuple] = []
    pending: list[bytes] = []
    size = position = 0

    def row(data: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["frame"])

    def frame() -> pa.RecordBatch:
        nonlocal size, position
        packed = packer.compress(b"".join(pending))
        frames.append((position, len(packed), zlib.crc32(packed)))
        position += len(packed) + _SKIP.size + 1
        pending.clear()
        size = 0
        return row(packed + _SKIP.pack(_SKIP_MAGIC, 1))

    for batch in batches:
        for at, texts in text_slices(batch.column(1)):
            ids = batch.column(0).slice(at, len(texts)).to_pylist()
            for doc, found in zip(ids, encoder.encode(texts)):
                tokens = found.astype("<u4", copy=False).tobytes() + end
                documents.append((_NO_ID if doc is None else doc, len(frames), size // 4, len(tokens) // 4))
                pending.append(tokens)
                size += len(tokens)
                if size >= FRAME_BYTES:
                    yield frame()
    if pending:
        yield frame()
    if documents:
        number = TaskContext.get().partitionId()
        table = zstandard.compress(struct.pack("<II", number, len(frames)) + np.array(frames, _FRAMES).tobytes()
                                   + np.array(documents, _DOCUMENTS).tobytes())
        yield row(_SKIP.pack(_TABLE_MAGIC, len(table) + _TAIL.size + 1) + table + _TAIL.pack(len(table), _TAIL_NAME))


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``folder`` in ascending id order.

    The tokenizer's definition is read once and travels with the tasks.  Ids must
    be whole numbers; rows without one come first.  A null or empty text is its
    end id alone, and an empty table gives no document.
    """
    with open(tokenizer_path, encoding="utf-8") as source:
        definition = source.read()
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    keys = [F.col("id"), F.xxhash64("text")]
    ordered = rows.repartitionByRange(total // FILE_TEXT_BYTES + 1, *keys).sortWithinPartitions(*keys)
    end = struct.pack("<I", end_id)
    frames = ordered.mapInArrow(lambda batches: _write_frames(batches, definition, end), "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("compression", "none").text(folder)


def read_seek_table(content: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    """A file's number, its frames and its documents."""
    size, name = _TAIL.unpack_from(content, len(content) - 1 - _TAIL.size)
    if name != _TAIL_NAME:
        raise ValueError("not a token file, or cut short")
    end = len(content) - 1 - _TAIL.size
    table = zstandard.decompress(content[end - size:end])
    number, frames = struct.unpack_from("<II", table)
    split = 8 + frames * _FRAMES.itemsize
    return number, np.frombuffer(table[8:split], _FRAMES), np.frombuffer(table[split:], _DOCUMENTS)


def read_documents(content: bytes, wanted: Iterable[int] | None = None) -> Iterator[tuple[int, int, int | None, bytes]]:
    """File number, place in the file, id and ids of the wanted documents (all by default).

    Only frames that hold a wanted document are decompressed; each is checked
    against its checksum first.
    """
    number, frames, documents = read_seek_table(content)
    places = np.cumsum(documents["tokens"], dtype=np.int64) - documents["tokens"]
    chosen = np.arange(len(documents)) if wanted is None else np.flatnonzero(np.isin(documents["id"], list(wanted)))
    opened, data = None, b""
    unpacker = zstandard.ZstdDecompressor()
    for i in chosen:
        doc, frame, at, tokens = documents[i].tolist()
        if frame != opened:
            start, size, checksum = frames[frame].tolist()
            packed = content[start:start + size]
            if zlib.crc32(packed) != checksum:
                raise ValueError(f"frame {frame} of token file {number} is damaged")
            opened, data = frame, unpacker.decompress(packed)
        yield number, int(places[i]), None if doc == _NO_ID else doc, data[4 * at:4 * (at + tokens)]


def read_token_files(spark: SparkSession, folder: str, wanted: list[int] | None = None) -> DataFrame:
    """Documents of a folder of token files: ``file``, ``place``, ``doc_id`` and ``ids``.

    ``place`` counts the ids before the document in its file; ``ids`` are
    little-endian unsigned 32-bit numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("file", pa.int64()), ("place", pa.int64()), ("doc_id", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            for content in batch.column(0):
                rows: list[tuple] = []
                for row in read_documents(content.as_py(), wanted) if len(content.as_py()) else ():
                    rows.append(row)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)],
                                                         schema=kinds)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)],
                                                     schema=kinds)

    return (spark.read.format("binaryFile").load(folder).select("content")
            .mapInArrow(read, "file bigint, place bigint, doc_id bigint, ids binary"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a folder: ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    rows = saved(read_token_files(spark, folder).select(
        "file", "place", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32")), "token-index")
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("file")) - F.col("total")
    return rows.join(saved(files.select("file", before.alias("before")), "token-offsets"), "file").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def write_and_index(docs: DataFrame, tokenizer_path: str | None = None, folder: str | None = None) -> DataFrame:
    """Write the documents' token files and return their index as read back from them."""
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "tokens")
    write_token_files(docs, folder, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_index(spark, folder)


def tokenised_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document in the corpus's token files."""
    return write_and_index(read_table(spark, tables_dir, "documents"))
