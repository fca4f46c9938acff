"""Network outages: hours in which several sensors of one city are silent at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.functions.dates import utc_hour
from civicframe.sources.tables import read_table


def silent_hours(signals: DataFrame, sites: DataFrame, at_least: int = 2) -> DataFrame:
    """Hours per city with at least ``at_least`` silent devices, beside the devices in service.

    A device is in service from the hour of its first signal to that of its last,
    and silent in those of these hours without one.  A city's devices in service
    are a running sum of starts and ends, so no device is spread over its hours.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    sent = (signals.where(F.col("gesendet_am").isNotNull())
            .select("device_id", utc_hour(F.col("gesendet_am")).alias("hour_start")).distinct()
            .join(sites.select("device_id", "ort"), "device_id"))
    service = sent.groupBy("ort", "device_id").agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last"))
    changes = service.select("ort", F.inline(F.array(
        F.struct(F.col("first").alias("hour_start"), F.lit(1).alias("change")),
        F.struct((F.col("last") + hour).alias("hour_start"), F.lit(-1).alias("change")))))
    heard = sent.groupBy("ort", "hour_start").agg(F.count(F.lit(1)).alias("n_heard"))
    hours = service.groupBy("ort").agg(F.min("first").alias("first"), F.max("last").alias("last")).select(
        "ort", F.explode(F.sequence("first", "last", hour)).alias("hour_start"))
    rows = (hours.join(changes.groupBy("ort", "hour_start").agg(F.sum("change").alias("change")), ["ort", "hour_start"], "left")
            .join(heard, ["ort", "hour_start"], "left"))
    in_service = F.coalesce(F.sum("change").over(Window.partitionBy("ort").orderBy("hour_start")), F.lit(0))
    rows = rows.withColumn("n_in_service", in_service).withColumn(
        "n_silent", F.col("n_in_service") - F.coalesce("n_heard", F.lit(0)))
    return rows.where(F.col("n_silent") >= at_least).select(
        "ort", "hour_start", "n_silent", "n_in_service", (F.col("n_silent") / F.col("n_in_service")).alias("silent_share"))


def outage_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which at least two sensors of a city are silent; a share near 1 points to the network."""
    return silent_hours(read_table(spark, tables_dir, "sensor_signals"), read_table(spark, tables_dir, "sensor_sites"))
