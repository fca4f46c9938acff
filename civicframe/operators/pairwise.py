"""Correlations of all pairs of many series, as products of matrices."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.session import saved

BLOCK_SERIES = 256


@dataclass
class Series:
    """Some series one after another: the place of each value's series, its day and the value."""

    count: int
    owner: np.ndarray
    days: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(days: pa.ListArray, values: pa.ListArray) -> Series:
        owner = np.repeat(np.arange(len(days)), pc.list_value_length(days).to_numpy())
        return Series(len(days), owner, days.flatten().to_numpy(), values.flatten().to_numpy())

    def by_day(self, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each series' values less their mean, 0 where there is none, and a mask of the values."""
        mean = np.bincount(self.owner, self.values, self.count) / np.maximum(1, np.bincount(self.owner, minlength=self.count))
        values, mask = np.zeros((self.count, len(days))), np.zeros((self.count, len(days)))
        at = np.searchsorted(days, self.days)
        values[self.owner, at], mask[self.owner, at] = self.values - mean[self.owner], 1
        return values, mask


def correlate_blocks(a: Series, b: Series) -> tuple[np.ndarray, np.ndarray]:
    """Shared days and Pearson r of every series of ``a`` with every one of ``b``, over exactly their shared days."""
    days = np.union1d(a.days, b.days)
    (x, in_x), (y, in_y) = a.by_day(days), b.by_day(days)
    n = in_x @ in_y.T
    size = np.maximum(n, 1)
    sum_x, sum_y = x @ in_y.T, in_x @ y.T
    square_x, square_y = (x * x) @ in_y.T, in_x @ (y * y).T
    spread_x, spread_y = square_x - sum_x**2 / size, square_y - sum_y**2 / size
    # Sums leave a rounding error where a series is constant, so near zero the values themselves decide.
    constant = n < 2
    for i, j in zip(*np.nonzero(~constant & ((spread_x <= 1e-9 * square_x) | (spread_y <= 1e-9 * square_y)))):
        shared = (in_x[i] * in_y[j]) > 0
        constant[i, j] = np.ptp(x[i, shared]) == 0 or np.ptp(y[j, shared]) == 0
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.clip((x @ y.T - sum_x * sum_y / size) / np.sqrt(spread_x * spread_y), -1, 1)
    return n.astype(np.int64), np.where(constant, np.nan, r)


def series_correlations(df: DataFrame, series: str, day: str, value: str) -> DataFrame:
    """Pearson r of every two series over the days on which both have a value.

    Returns ``<series>_a`` <= ``<series>_b``, ``n_days`` and ``r``, each series also with
    itself.  r is null below two shared days or where either series is constant over
    them.  A series has one row per day.

    Series are gathered in blocks of some hundred, and every two blocks are compared
    by a few matrix products; the days of one series must fit in memory.
    """
    point = F.struct(F.unix_date(day).alias("day"), F.col(value).cast("double").alias("value"))
    whole = saved(df.groupBy(F.col(series).alias("name")).agg(
        F.collect_list(F.when(F.col(value).isNotNull(), point)).alias("points")), "series")
    count = whole.count() // BLOCK_SERIES + 1
    columns = ["names", "days", "values"]
    blocks = saved(whole.groupBy(F.pmod(F.xxhash64("name"), F.lit(count)).alias("block")).agg(
        F.collect_list("name").alias("names"), F.collect_list("points.day").alias("days"),
        F.collect_list("points.value").alias("values")), "series-blocks")
    left, right = (blocks.select(*[F.col(c).alias(f"{c}_{side}") for c in ["block", *columns]]) for side in "ab")

    def correlate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                same, names_a, days_a, values_a, names_b, days_b, values_b = (column[i] for column in batch.columns)
                n, r = correlate_blocks(Series.of(days_a.values, values_a.values), Series.of(days_b.values, values_b.values))
                if same.as_py():  # each pair once; a varying series correlates with itself exactly
                    own = np.arange(len(n))
                    r[own, own] = np.where(np.isnan(r[own, own]), np.nan, 1.0)
                    row, column = np.triu_indices(len(n))
                else:
                    row, column = np.indices(n.shape).reshape(2, -1)
                yield pa.RecordBatch.from_arrays([names_a.values.take(pa.array(row)), names_b.values.take(pa.array(column)),
                                                  pa.array(n[row, column]), pa.array(r[row, column])],
                                                 names=["a", "b", "n_days", "r"])

    kind = df.schema[series].dataType.simpleString()
    found = left.join(right, F.col("block_a") <= F.col("block_b")).select(
        (F.col("block_a") == F.col("block_b")).alias("same"), *[f"{c}_{side}" for side in "ab" for c in columns]).mapInArrow(
        correlate, f"a {kind}, b {kind}, n_days bigint, r double")
    return found.select(F.least("a", "b").alias(f"{series}_a"), F.greatest("a", "b").alias(f"{series}_b"), "n_days",
                        F.nanvl("r", F.lit(None).cast("double")).alias("r"))
