"""Small helpers for keyed joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null keys match each other; keeps one copy of the keys."""
    if not keys:
        raise ValueError("at least one key is required")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond: Column = reduce(lambda a, b: a & b,
                          [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])
