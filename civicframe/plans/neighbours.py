"""Sensors against those around them: a lasting difference is a fault that a device's own history can't show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.functions.dates import utc_hour
from civicframe.operators.geo import pairs_within_km
from civicframe.plans.sensors import DEVICE, site_registry_clean, usual_temperatures
from civicframe.session import saved

YEAR_SECONDS = 365 * 86_400


def neighbour_bias(readings: DataFrame, sites: DataFrame, km: float = 2.0) -> DataFrame:
    """How far each device's hourly means lie from the median of its neighbours' means.

    ``bias`` is the median of these deviations and ``drift_per_year`` the slope of
    their trend; devices without an hour in common with a neighbour are left out.
    Readings are dealt out once, by hour: means, neighbours and medians of an hour
    then meet where they are, so many neighbours don't mean many rows to move.
    """
    pairs = saved(pairs_within_km(sites, DEVICE, "lat", "lon", km), "neighbours")
    placed = pairs.select(DEVICE).distinct()
    hourly = readings.join(placed, DEVICE, "left_semi").select(
        F.col(DEVICE).alias("source"), utc_hour(F.col("measured_at")).alias("hour"), "temperature").repartition(
        "hour").groupBy("hour", "source").agg(F.avg("temperature").alias("mean"))
    # Each device's mean goes to its neighbours and to itself.
    targets = saved(pairs.select(DEVICE, F.col("neighbour").alias("source")).unionByName(
        placed.select(DEVICE, F.col(DEVICE).alias("source"))), "neighbours-and-self")
    own = F.col("source") == F.col(DEVICE)
    met = hourly.join(targets, "source").groupBy("hour", DEVICE).agg(
        F.max(F.when(own, F.col("mean"))).alias("mean"), F.median(F.when(~own, F.col("mean"))).alias("near"),
        F.collect_list(F.when(~own, F.col("source"))).alias("neighbours"))
    hours = saved(met.select(DEVICE, "hour", (F.col("mean") - F.col("near")).alias("deviation"), "neighbours").where(
        F.col("deviation").isNotNull()), "hourly-deviations")
    years = F.unix_timestamp("hour") / YEAR_SECONDS
    scores = hours.groupBy(DEVICE).agg(
        F.count(F.lit(1)).alias("n_hours"), F.median("deviation").alias("bias"),
        F.when(F.count(F.lit(1)) > 1, F.regr_slope("deviation", years)).alias("drift_per_year"))
    counts = hours.select(DEVICE, F.explode("neighbours").alias("neighbour")).distinct().groupBy(DEVICE).agg(
        F.count(F.lit(1)).alias("n_neighbours"))
    return scores.join(counts, DEVICE).select(DEVICE, "n_neighbours", "n_hours", "bias", "drift_per_year")


def sensor_neighbour_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that read too warm, too cold or drift, judged by the sensors within 2 km."""
    return neighbour_bias(usual_temperatures(spark, tables_dir), site_registry_clean(spark, tables_dir))
