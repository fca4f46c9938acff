"""Near-duplicate documents by SimHash: word-shingle fingerprints, pigeonhole blocks, Hamming distance.

Python computes the fingerprints in Arrow batches; everything after that is
joins and aggregates over 64-bit numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.llm.components import connected_components
from civicframe.llm.words import join_words, split_words, text_slices
from civicframe.session import saved
from civicframe.sources.tables import read_table

SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Blocks a fingerprint is cut into: first for all fingerprints, then, finer, for those in crowded buckets.
BLOCKS = (7, 12)
CROWDED = 2000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of every text, and the number of shingles per text."""
    words = split_words(texts)
    count = len(words.starts)
    if not count:
        return np.zeros(0, np.uint64), words.per_text
    joined, starts, ends = join_words(words)
    spaced = _LOWER[joined].tobytes()

    last = np.cumsum(words.per_text)
    place = np.arange(count) - (last - words.per_text)[words.text]
    first = np.flatnonzero((place == 0) | (place <= words.per_text[words.text] - size))
    until = np.minimum(first + size, last[words.text[first]]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(spaced[s:e], SEED) for s, e in zip(starts[first].tolist(), ends[until].tolist())),
                         np.uint64, len(first))
    return hashes, np.bincount(words.text[first], minlength=len(words.per_text))


def _majority_bits(hashes: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """For each text, the bits set in over half of its hashes."""
    result = np.zeros(len(per_text), np.uint64)
    filled = np.flatnonzero(per_text)
    if not len(filled):
        return result
    sizes = per_text[filled]
    begin = np.cumsum(sizes) - sizes
    place = np.arange(len(hashes)) - np.repeat(begin, sizes)
    # Eight bits are counted at once, one per byte; a byte holds the count of at most 255 hashes.
    runs = np.flatnonzero(place % 255 == 0)
    run_of_text = np.searchsorted(runs, begin)
    for bit in range(8):
        spread = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        counts = np.add.reduceat(spread, runs).view(np.uint8).reshape(-1, 8)
        totals = np.add.reduceat(counts.astype(np.int64), run_of_text, axis=0)
        for byte in range(8):
            on = (2 * totals[:, byte] > sizes).astype(np.uint64)
            result[filled] |= on << np.uint64(8 * byte + bit)
    return result


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One 64-bit SimHash per document: columns ``id_col`` and ``fingerprint`` (long).

    Letters A-Z are lower-cased, words are runs of bytes other than ASCII white
    space, and every shingle counts, repeats included.  A text with fewer words
    than a shingle is one shingle; a text with none (null, empty) gets zero.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for at, part in text_slices(texts):
                bits = _majority_bits(*_shingle_hashes(part, shingle_words))
                yield pa.RecordBatch.from_arrays([ids.slice(at, len(part)), pa.array(bits.view(np.int64))],
                                                 ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"id {kind}, fingerprint bigint").withColumnRenamed("id", id_col)


def _block_masks(blocks: int, agree: int) -> list[int]:
    """Bit masks of every choice of ``agree`` out of ``blocks`` even blocks of 64 bits, as signed numbers."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    return [int(np.uint64(sum(chosen)).astype(np.int64)) for chosen in combinations(parts, agree)]


def _distance(a: str, b: str) -> F.Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints with at most ``max_distance`` differing bits.

    ``prints`` has one distinct ``fingerprint`` per row.  Of b blocks, a close
    pair shares at least b - max_distance whole ones, so each choice of that
    many blocks is a join key.  Inside a bucket the links are a star around its
    smallest member plus the pairs that the star doesn't connect.  Members of
    buckets beyond ``CROWDED`` rows are dealt anew by finer blocks, which any
    close pair among them shares as well.
    """
    found = None
    for blocks in BLOCKS:
        masks = F.array(*[F.lit(m) for m in _block_masks(blocks, blocks - max_distance)])
        rows = prints.select("fingerprint", F.explode(masks).alias("mask")).select(
            "fingerprint", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("bucket"))
        bucket = Window.partitionBy("bucket")
        members = saved(rows.select("*", F.count("*").over(bucket).alias("size"), F.min("fingerprint").over(bucket).alias("low"),
                                    F.max("fingerprint").over(bucket).alias("high")).filter("size > 1"), "members")
        most = CROWDED if blocks != BLOCKS[-1] else 2**62
        twos, members = members.filter("size = 2 and fingerprint = low"), members.filter("size > 2")
        left = members.filter(F.col("size") <= most).withColumn("near", _distance("fingerprint", "low") <= max_distance)
        right = left.select("bucket", F.col("fingerprint").alias("other"), F.col("near").alias("other_near"))
        pairs = left.join(right, "bucket").filter(
            (F.col("fingerprint") < F.col("other")) & (_distance("fingerprint", "other") <= max_distance)
            & ((F.col("fingerprint") == F.col("low")) | ~(F.col("near") & F.col("other_near"))))
        links = (twos.filter(_distance("low", "high") <= max_distance).select(F.col("low").alias("a"), F.col("high").alias("b"))
                 .unionByName(pairs.select(F.col("fingerprint").alias("a"), F.col("other").alias("b"))))
        found = links if found is None else found.unionByName(links)
        prints = members.filter(F.col("size") > most).select("fingerprint").distinct()
        if prints.isEmpty():
            break
    return found


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``id_col``, ``fingerprint`` (long) and
    ``component_id``, the smallest id of the group.  Equal texts share a
    fingerprint and so a group, all empty texts included; only distinct
    fingerprints are compared.  Rows with a null id get their group's id, which
    is null when no member has one.
    """
    ids = saved(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    prints = saved(ids.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"), F.count("*").alias("copies")),
                   "prints")
    labels = saved(connected_components(close_pairs(prints.select("fingerprint"), max_distance)), "labels")
    linked = labels.withColumnRenamed("node", "fingerprint").join(prints, "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(smallest, "component").select("fingerprint", "component_id")
    groups = (prints.join(linked, "fingerprint", "left")
              .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"), "copies"))
    # Fewer than 1,000 fingerprints can each hold over a thousandth of the rows.  That bounds the broadcast,
    # and the copies of one text needn't meet in one task.
    rows = prints.agg(F.sum("copies")).first()[0] or 0
    popular = F.broadcast(groups.filter(F.col("copies") * 1000 > rows))
    others = ids.join(popular, "fingerprint", "left_anti").join(groups, "fingerprint")
    return ids.join(popular, "fingerprint").unionByName(others).select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep exactly one row of each group, with all its columns: the one with the smallest id, null last.

    Among rows that share this id a hash of the text decides, and among rows
    equal in both their other columns.
    """
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"),
                   F.xxhash64(F.col(text_col).cast("string")).alias("text_hash"))
    groups = near_duplicates(docs.select(key.alias("__row"), F.col(text_col)), "__row", text_col, shingle_words, max_distance)
    first = F.col("__row") == F.col("component_id")
    copies = saved(groups.groupBy("__row", first.alias("first")).agg(F.count("*").alias("rows"))
                   .filter(~F.col("first") | (F.col("rows") > 1)).select("__row", "first"), "copies")
    # A list of copies grows with the corpus, so it isn't broadcast.
    kept = docs.join(copies.hint("merge"), key == F.col("__row"), "left_anti")
    repeated = copies.filter("first")
    if repeated.isEmpty():
        return kept
    row = F.struct(*docs.columns)
    one_each = (docs.join(repeated, key == F.col("__row"), "left_semi").groupBy(key.alias("__row"))
                .agg(F.min_by(row, F.to_json(row)).alias("doc")).select("doc.*"))
    return kept.unionByName(one_each)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
