"""Top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (which must break ties).

    Planned as a per-partition group limit before the shuffle, so only k rows
    per group and task travel.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
              .where(F.col(rank_name) <= k))
