"""Keyed tables kept as numbered snapshots: ``<path>/version=<n>/``.

A merge reads the latest snapshot, combines it with new rows and writes the
next snapshot; nothing is deleted, and re-running a merge on the same input
writes a snapshot with the same rows.  Readers take the latest snapshot.

A large table is partitioned, e.g. by day, and a merge writes only the
partitions it touches; readers then take each partition's newest snapshot.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"/version=([0-9]+)/")


def _versions(spark: SparkSession, path: str) -> list[int]:
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []  # no table yet
    return sorted({int(m.group(1)) for f in files for m in [_VERSION.search(f)] if m})


def read_latest(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The latest snapshot, or None when the table has none yet."""
    versions = _versions(spark, path)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{path}/version={versions[-1]}")


def read_newest_parts(spark: SparkSession, path: str, part: str) -> DataFrame | None:
    """Per value of the partition column ``part``, the rows of its newest snapshot; None without a table.

    The newest numbers come from folder names, and joining them prunes the older folders.
    """
    if not _versions(spark, path):
        return None
    rows = spark.read.parquet(path)
    newest = rows.groupBy(part).agg(F.max("version").alias("version"))
    return rows.join(newest, [part, "version"]).drop("version")


def write_next(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as the next snapshot and return its number."""
    spark = df.sparkSession
    versions = _versions(spark, path)
    nxt = versions[-1] + 1 if versions else 0
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/version={nxt}")
    return nxt


def add_distinct(rows: DataFrame, path: str) -> None:
    """Add rows to a snapshot table that keeps each row once, so adding the same rows again changes nothing."""
    current = read_latest(rows.sparkSession, path)
    write_next((rows if current is None else current.unionByName(rows)).distinct(), path)
