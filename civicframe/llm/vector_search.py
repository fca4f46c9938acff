"""Exact nearest vectors by inner product, scored one dimension at a time.

A vector is a sparse row of whole-number weights.  Candidates are kept as
posting lists: for each dimension the rows with a weight there.  Every query
row scatters its weighted postings into a dense array of scores, one per
candidate of a tile; the best of each tile are selected by partition and then
merged.  All candidates are scored, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.session import saved
from civicframe.sources.tables import read_table

SCALE = 1024
RESULTS = 10
QUERY_SHARE = 100  # one vector in so many is a query

_TILE_ROWS = 4096
_BLOCK_ROWS = 128
_PARTS = {"keys": np.int64, "ids": np.int64, "starts": np.int64, "rows": np.int32, "weights": np.int64}


@dataclass
class Postings:
    """Weights of some vectors by dimension: ``starts`` delimits each dimension's rows and weights."""

    keys: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    def at(self, dimension: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[dimension], self.starts[dimension + 1])
        return self.rows[part], self.weights[part]


def invert(keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray, weights: np.ndarray) -> Postings:
    """Posting lists of vectors given one after another; zero weights are left out."""
    row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    dimension = np.arange(len(weights)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    filled = np.flatnonzero(weights)
    order = filled[np.argsort(dimension[filled], kind="stable")]
    starts = np.searchsorted(dimension[order], np.arange(sizes.max(initial=0) + 1))
    return Postings(keys, ids, starts, row[order], weights[order])


def score_all(queries: Postings, tile: Postings) -> np.ndarray:
    """Inner product of every query with every row of the tile."""
    scores = np.zeros((len(queries.ids), len(tile.ids)), np.int64)
    for dimension in range(min(len(queries.starts), len(tile.starts)) - 1):
        asking, weights = queries.at(dimension)
        rows, values = tile.at(dimension)
        if len(asking) == len(queries.ids) and len(rows) == len(tile.ids):
            scores += weights[:, None] * values
        elif len(asking) and len(rows):
            scores[np.ix_(asking, rows)] += weights[:, None] * values
    return scores


def best_of_tile(queries: Postings, tile: Postings, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, tile row and score of each query's ``count`` best rows, its own left out; ties to smaller ids."""
    scores = score_all(queries, tile)
    own = queries.keys[:, None] == tile.keys
    scores[own] = np.iinfo(np.int64).min
    wanted = ~own
    if len(tile.ids) > count:
        least = np.partition(scores, -count, axis=1)[:, -count]
        wanted &= scores >= least[:, None]
    query, row = np.nonzero(wanted)
    order = np.lexsort((tile.ids[row], -scores[query, row], query))
    query, row = query[order], row[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < count], row[rank < count], scores[query, row][rank < count]


def _packed(vectors: DataFrame, most_rows: int, prefix: str) -> DataFrame:
    """Vectors as posting lists of at most ``most_rows`` rows each."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, most_rows):
                keys, ids, weights = batch.slice(at, most_rows).columns
                lists = invert(keys.to_numpy(), ids.to_numpy(), pc.list_value_length(weights).to_numpy(),
                               weights.flatten().to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([getattr(lists, name).astype(kind).tobytes()]) for name, kind in _PARTS.items()],
                    names=[prefix + name for name in _PARTS])

    return vectors.select("key", "id", "weights").mapInArrow(pack, ", ".join(f"{prefix}{name} binary" for name in _PARTS))


def _unpacked(row: dict[str, bytes], prefix: str) -> Postings:
    return Postings(**{name: np.frombuffer(row[prefix + name], kind) for name, kind in _PARTS.items()})


def whole_weights(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; null for a vector with a missing or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = RESULTS, scale: int = SCALE,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` picks, the ``count`` other rows with the highest inner product.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (long, over the
    components times ``scale`` rounded down; sums must fit 64 bits).  Ties go to
    the smaller id.  Rows without an id or vector, or with a missing or non-finite
    component, take no part.  A shorter vector counts as zero beyond its end.
    Repeated rows are vectors of their own: each is found, and each asks if
    it is a query.

    Tiles of candidates meet blocks of queries, never single rows, and no row
    is shuffled for it; Spark broadcasts the blocks only while they are small.
    """
    rows = vectors.select(F.monotonically_increasing_id().alias("key"), F.col(id_col).cast("bigint").alias("id"),
                          whole_weights(F.col(vector_col), scale).alias("weights"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = saved(rows.filter(F.col("id").isNotNull() & F.col("weights").isNotNull()), "vectors")
    asking = rows.filter("asks")
    blocks = _packed(asking.coalesce(asking.count() // _BLOCK_ROWS + 1), _BLOCK_ROWS, "query_")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries, tile = _unpacked(row, "query_"), _unpacked(row, "tile_")
                query, found, scores = best_of_tile(queries, tile, count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (queries.keys[query], queries.ids[query], tile.ids[found], scores)],
                    names=["key", "query_id", "vec_id", "score"])

    best = (_packed(rows, _TILE_ROWS, "tile_").crossJoin(saved(blocks, "query-blocks"))
            .mapInArrow(search, "key bigint, query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % QUERY_SHARE == 0)
