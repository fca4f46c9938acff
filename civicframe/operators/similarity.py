"""The most similar rows of a table among those with a lower value."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.operators.ranking import top_k_per_group
from civicframe.session import saved

BLOCK_ROWS = 512


def scaled_traits(df: DataFrame, traits: Sequence[str]) -> list:
    """The traits that vary, each divided by its standard deviation over the table; missing ones are NaN."""
    spread = df.agg(*[F.when(F.min(t) < F.max(t), F.stddev_pop(t)).alias(t) for t in traits]).first()
    return [F.coalesce(F.col(t) / spread[t], F.lit(float("nan"))) for t in traits if spread[t]]


def distances(a: np.ndarray, b: np.ndarray, at_least: int) -> np.ndarray:
    """Root of the mean squared difference over the traits both rows have; infinite where these are too few."""
    total, shared = np.zeros((len(a), len(b))), np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        gap = x[:, None] - y[None, :]
        both = ~np.isnan(gap)
        total += np.where(both, gap, 0) ** 2
        shared += both
    return np.where(shared >= at_least, np.round(np.sqrt(total / np.maximum(shared, 1)), 9), np.inf)


def similar_below(df: DataFrame, keys: Sequence[str], traits: Sequence[str], value: str, k: int = 5,
                  at_least: int = 3) -> DataFrame:
    """For every row, the ``k`` nearest rows by traits whose ``value`` is strictly lower.

    Returns the keys, ``rank``, the other row's keys as ``other_<key>`` and ``distance``;
    equal distances rank by the other row's keys.  Rows that share fewer than
    ``at_least`` traits aren't compared, nor are rows without a value.

    Rows are ordered by value and compared block by block, a block only with those
    that reach below its highest value; each pair of blocks passes on k rows per row.
    """
    scaled = scaled_traits(df, traits)
    rows = df.where(F.col(value).isNotNull()).select(
        *keys, F.col(value).cast("double").alias("value"), F.array(*scaled).cast("array<double>").alias("traits"))
    ordered = rows.repartitionByRange("value").sortWithinPartitions("value").withColumn(
        "block", F.floor(F.monotonically_increasing_id() / BLOCK_ROWS))
    entry = F.struct(*keys, "value", "traits")
    blocks = saved(ordered.groupBy("block").agg(
        F.sort_array(F.collect_list(entry)).alias("rows"), F.min("value").alias("low"), F.max("value").alias("high")), "blocks")

    def side(name: str) -> DataFrame:
        return blocks.select(F.col("low").alias(f"{name}_low"), F.col("high").alias(f"{name}_high"), *[
            F.col(f"rows.{c}").alias(f"{name}_{c}") for c in [*keys, "value"]], F.flatten("rows.traits").alias(f"{name}_traits"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.to_dict("records"):
                own, other = np.asarray(pair["own_value"]), np.asarray(pair["other_value"])
                gap = distances(np.reshape(pair["own_traits"], (len(own), -1)), np.reshape(pair["other_traits"], (len(other), -1)),
                                at_least)
                gap[other[None, :] >= own[:, None]] = np.inf
                best = np.argsort(gap, axis=1, kind="stable")[:, :k]  # rows of a block stand in key order
                row, place = np.nonzero(np.isfinite(np.take_along_axis(gap, best, axis=1)))
                column = best[row, place]
                yield pd.DataFrame({**{c: np.asarray(pair[f"own_{c}"])[row] for c in keys},
                                    **{f"other_{c}": np.asarray(pair[f"other_{c}"])[column] for c in keys},
                                    "distance": gap[row, column]})

    kinds = {c: df.schema[c].dataType.simpleString() for c in keys}
    schema = ", ".join([f"{c} {kind}" for c, kind in kinds.items()] + [f"other_{c} {kind}" for c, kind in kinds.items()])
    pairs = side("own").join(side("other"), F.col("other_low") < F.col("own_high"))
    found = pairs.mapInPandas(compare, f"{schema}, distance double")
    return top_k_per_group(found, keys, [F.col("distance"), *[F.col(f"other_{c}") for c in keys]], k).withColumn(
        "rank", F.col("rank").cast("int"))
