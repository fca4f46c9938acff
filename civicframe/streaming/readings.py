"""Streaming ingestion of sensor records into the typed reading table.

Each micro-batch is typed, deduplicated and site-enriched on its own and
written to ``readings/batch_id=<n>/day=<UTC day>/``; invalid instants go to
``quarantine/batch_id=<n>/``.  The reading table is read by keeping, per
(device, instant), the record that arrived last (then the largest id), so a
record arriving weeks late still wins and a repeated record changes nothing.
No streaming state grows with the table, and a replayed batch overwrites its
own folder, so a restart from the checkpoint neither loses nor doubles rows.

With ``hourly=True`` every batch also recomputes the hourly aggregates of the
(device, hour) pairs it touched, from all readings of the touched days, into
``hourly/batch_id=<n>/``; the hourly table keeps the newest batch per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from civicframe.functions.dates import utc_hour, utc_instant
from civicframe.plans.sensors import DEVICE, READING_COLUMNS, ingest_by_time, latest_records, quarantined

RAW_SCHEMA = StructType([
    StructField("reading_id", LongType()), StructField("device_id", StringType()),
    StructField("messdatum", StringType()), StructField("empfangen_am", TimestampType()),
    StructField("lufttemperatur", StringType()), StructField("relative_luftfeuchtigkeit", StringType()),
    StructField("niederschlag", StringType()), StructField("luftdruck", StringType()),
    StructField("plz", StringType()), StructField("strasse", StringType())])


def _hourly_measures(t: Column) -> list[Column]:
    return [F.count(F.lit(1)).alias("n_readings"), F.count(t).alias("n_temperature"),
            F.avg(t).alias("mean_temperature"), F.min(t).alias("min_temperature"), F.max(t).alias("max_temperature")]


def hourly_aggregates(readings: DataFrame) -> DataFrame:
    return readings.groupBy("device_id", utc_hour(F.col("measured_at")).alias("hour_start")).agg(
        *_hourly_measures(F.col("temperature")))


def amended_hours(rows: DataFrame, batch_id: int) -> DataFrame:
    """The hourly aggregates of each (device, hour) that has a record of the batch.

    ``rows`` are the stored records of all batches up to this one.  They are
    dealt out by device and hour once, for finding the latest records as well
    as for the aggregates.
    """
    by_hour = rows.select(DEVICE, utc_hour(F.col("measured_at")).alias("hour_start"), "measured_at", "received_at",
                          "reading_id", "temperature", "batch_id").repartition(DEVICE, "hour_start")
    latest = by_hour.groupBy("measured_at", DEVICE, "hour_start").agg(
        F.max(F.struct("received_at", "reading_id", "temperature")).alias("_w"), F.max("batch_id").alias("_batch"))
    hours = latest.groupBy(DEVICE, "hour_start").agg(
        *_hourly_measures(F.col("_w.temperature")), F.max("_batch").alias("_batch"))
    return hours.where(F.col("_batch") == batch_id).drop("_batch")


def read_readings_table(spark: SparkSession, table_dir: str, upto_batch: int | None = None,
                        days: list | None = None, columns: list[str] = READING_COLUMNS) -> DataFrame:
    rows = spark.read.parquet(f"{table_dir}/readings")
    if upto_batch is not None:
        rows = rows.where(F.col("batch_id") <= upto_batch)
    if days is not None:
        rows = rows.where(F.col("day").isin(days))
    return latest_records(rows, columns)


def read_hourly_table(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = spark.read.parquet(f"{table_dir}/hourly")
    cols = ["n_readings", "n_temperature", "mean_temperature", "min_temperature", "max_temperature"]
    best = rows.groupBy("device_id", "hour_start").agg(
        F.max(F.struct("batch_id", *cols)).alias("_h"))
    return best.select("device_id", "hour_start", *[F.col("_h").getField(c).alias(c) for c in cols])


def start_readings_stream(spark: SparkSession, landing_dir: str, sites: DataFrame, table_dir: str,
                          checkpoint_dir: str, hourly: bool = True, files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the ingestion stream over Parquet files landing in ``landing_dir``.

    A batch takes all files that have landed since the last one, or some at a
    time: each batch writes its days and reads them again for the hourly table,
    so one batch per file would make large deliveries slow.
    """
    table_dir = table_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        # Instants take long to parse, and the quarantine, the layout by time and the readings all need them.
        timed = batch.withColumn("measured_at", utc_instant(F.col("messdatum"))).persist()
        try:
            invalid = quarantined(timed, F.col("measured_at")).drop("measured_at")
            invalid.write.mode("overwrite").parquet(f"{table_dir}/quarantine/batch_id={batch_id}")
            fresh = ingest_by_time(timed, sites, F.col("measured_at"))
            fresh.write.mode("overwrite").partitionBy("day").parquet(f"{table_dir}/readings/batch_id={batch_id}")
        finally:
            timed.unpersist()
        if hourly:
            # A batch without a valid instant leaves no file to take the schema from.
            written = spark.read.schema(fresh.schema).parquet(f"{table_dir}/readings/batch_id={batch_id}")
            days = [r[0] for r in written.select("day").distinct().collect()]
            rows = (spark.read.parquet(f"{table_dir}/readings").where(
                        (F.col("batch_id") <= batch_id) & F.col("day").isin(days))
                    if days else written.withColumn("batch_id", F.lit(batch_id)))
            amended_hours(rows, batch_id).write.mode("overwrite").parquet(f"{table_dir}/hourly/batch_id={batch_id}")

    stream = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    writer = stream.parquet(landing_dir).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
