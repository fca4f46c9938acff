"""Shared plumbing of the jobs: validation and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicframe.session import scratch_path


class ValidationError(ValueError):
    """Raised when input data breaks a rule a job relies on."""


def require_rows(df: DataFrame, message: str) -> DataFrame:
    """Fail with ``message`` when ``df`` has no row (a limit-1 probe, not a count)."""
    if df.isEmpty():
        raise ValidationError(message)
    return df


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """Where a job writes: the given folder, else a fresh one below the checkpoint root."""
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, job)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  cluster_by: list[str] | None = None) -> None:
    """Write Parquet, optionally partitioned into ``col=value`` folders.

    A partitioned write is range-partitioned on the partition columns (then
    ``cluster_by``) first: each task writes one contiguous range of folder
    values, so the file count is about tasks + folders rather than their
    product, and rows of one large folder still spread over many tasks.
    """
    if partition_by:
        df = df.repartitionByRange(*partition_by, *(cluster_by or []))
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
