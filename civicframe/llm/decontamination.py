"""Find benchmark items that leaked into training documents.

A leak is an item most of whose five-word shingles stand in one document,
however long the document is.  Items are grouped by size; the size sets how
many of an item's smallest shingle hashes must be looked up so that no leak can
miss them all.  Documents that hold one of these are then compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.session import saved
from civicframe.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8


def shingle_hashes(text: str, size: int = SHINGLE_WORDS) -> Column:
    """Distinct hashes of the word shingles of a text, ignoring case and punctuation.

    A text with fewer words than a shingle is one shingle; null and texts
    without letters or digits have none.
    """
    words = F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.array_distinct(F.flatten(F.transform(F.array(words), lambda w: F.when(
        F.size(w) > 0, F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - size + 1, F.lit(1))),
                                   lambda i: F.xxhash64(F.slice(w, i, size)))))))


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart by id and text, so that each is searched by itself even where ids are null or shared."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def _leaks(docs: DataFrame, items: DataFrame, id_col: str, item_col: str, text_col: str, min_containment: float,
           shingle_words: int) -> DataFrame:
    """The result of ``leaked_items`` with the ``key`` of each document's row."""
    sets = saved(items.select(F.col(item_col).alias("item"),
                              F.array_sort(shingle_hashes(text_col, shingle_words)).alias("hashes"))
                 .filter(F.size("hashes") > 0).withColumn("item_key", F.xxhash64("item", "hashes")), "items")
    # An item of n shingles misses at most n - ceil(c n) of them in a document that leaks it.
    size = F.size("hashes")
    required = F.ceil(size * F.lit(min_containment) - 1e-9).cast("int")
    probes = sets.select(F.explode(F.slice("hashes", 1, size - required + 1)).alias("hash")).distinct()
    texts = docs.select(_row_key(id_col, text_col).alias("key"), F.col(id_col).alias("doc"), F.col(text_col))
    shingles = texts.select("key", F.explode(shingle_hashes(text_col, shingle_words)).alias("hash"))
    suspects = saved(shingles.join(saved(probes, "probes"), "hash", "left_semi").select("key").distinct(), "suspects")

    full = (texts.join(suspects, "key", "left_semi")
            .select("key", "doc", F.explode(shingle_hashes(text_col, shingle_words)).alias("hash")))
    wanted = saved(sets.select("item_key", "item", size.alias("item_shingles"), required.alias("required"),
                               F.explode("hashes").alias("hash")).distinct(), "item-shingles")
    return (full.distinct().join(wanted, "hash").groupBy("key", "doc", "item_key", "item")
            .agg(F.count("*").alias("shared"), F.max("item_shingles").alias("item_shingles"),
                 F.max("required").alias("required"))
            .filter("shared >= required")
            .select("key", F.col("doc").alias(id_col), F.col("item").alias(item_col), "shared", "item_shingles",
                    (F.col("shared") / F.col("item_shingles")).alias("containment")))


def leaked_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
                 text_col: str = "text", min_containment: float = MIN_CONTAINMENT,
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every pair of a document and an item with at least ``min_containment`` of the item's shingles in it.

    Returns ``id_col``, ``item_col``, ``shared`` and ``item_shingles`` (counts) and
    ``containment``.  Items without words match nothing, and items of fewer words
    than a shingle are found only in documents that consist of them alone.  Every
    row is searched by its own text, also where ids are null or shared; rows equal
    in id and text are reported once.
    """
    return _leaks(docs, items, id_col, item_col, text_col, min_containment, shingle_words).drop("key")


def drop_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
               text_col: str = "text", min_containment: float = MIN_CONTAINMENT,
               shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Keep the rows whose own text holds no benchmark item."""
    found = _leaks(docs, items, id_col, item_col, text_col, min_containment, shingle_words)
    leaks = saved(found.select(F.col("key").alias("__leak")).distinct(), "leaks")
    return docs.join(leaks, _row_key(id_col, text_col) == F.col("__leak"), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the share of each item that is there."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
