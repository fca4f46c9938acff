"""Choosing, renaming and combining columns of tables whose layout varies."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Names of the numeric columns in table order, without the excluded ones."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def conformed_names(header: Sequence[str], names: Mapping[str, str]) -> list[str]:
    """Header names without surrounding blanks, and renamed where ``names`` knows them."""
    found = [names.get(name.strip(), name.strip()) for name in header]
    twice = {name for name in found if found.count(name) > 1}
    if twice:
        raise ValueError(f"several columns would be named {sorted(twice)}")
    return found


def conform_columns(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Trim the column names and rename them by ``names``; other columns keep their trimmed name."""
    return df.toDF(*conformed_names(df.columns, names))


def present_columns(df: DataFrame, wanted: Sequence[str]) -> list[str]:
    """Those of the ``wanted`` columns that the table has, in the order wanted."""
    return [name for name in wanted if name in df.columns]


def first_present(df: DataFrame, target: str, candidates: Sequence[str]) -> DataFrame:
    """Set ``target`` to the first non-null of the candidate columns and drop the other candidates.

    Candidates that the table lacks are skipped; without any, ``target`` is null.
    """
    found = present_columns(df, candidates)
    value = F.coalesce(*[F.col(f"`{name}`") for name in found]) if found else F.lit(None).cast("string")
    return df.withColumn(target, value).drop(*[name for name in found if name != target])


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """The rows for which ``condition`` on columns that ``df`` computes holds.

    A plain filter moves below the columns' computation and repeats their
    expressions wherever it uses them; long ones, such as parsed instants, then
    take several times as long.  This one reads the computed values.
    """
    kept = F.explode(F.when(condition, F.array(F.lit(True)))).alias("_kept")
    return df.select("*", kept).drop("_kept")
