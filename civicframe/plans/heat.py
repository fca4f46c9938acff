"""Heat waves: runs of days that are hot for their city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.functions.dates import utc_day
from civicframe.operators.stats import exact_quantiles
from civicframe.plans.sensors import DEVICE, usual_temperatures
from civicframe.session import saved
from civicframe.sources.tables import read_table


def city_highs(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Per city and UTC day, the mean of its devices' highest temperatures; every device counts once."""
    highs = readings.groupBy(DEVICE, utc_day(F.col("measured_at")).alias("day")).agg(F.max("temperature").alias("high"))
    return highs.join(sites.select(DEVICE, "ort"), DEVICE).groupBy("ort", "day").agg(F.round(F.avg("high"), 6).alias("high"))


def hot_runs(days: DataFrame, share: float = 0.9, least_days: int = 3) -> DataFrame:
    """Longest runs of consecutive dates above the city's ``share`` quantile, of at least ``least_days`` days."""
    threshold = exact_quantiles(days, ["ort"], "high", {"threshold": share}).select("ort", "threshold")
    hot = days.join(threshold, "ort").where(F.col("high") > F.col("threshold"))
    # Consecutive dates less their place in the order give the same date.
    place = F.row_number().over(Window.partitionBy("ort").orderBy("day"))
    runs = hot.withColumn("run", F.date_sub("day", place)).groupBy("ort", "run").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count(F.lit(1)).alias("n_days"),
        F.first("threshold").alias("threshold"), F.max("high").alias("peak"))
    return runs.where(F.col("n_days") >= least_days).drop("run")


def heat_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's heat waves: at least three days in a row hotter than nine in ten of its days."""
    days = city_highs(usual_temperatures(spark, tables_dir), read_table(spark, tables_dir, "sensor_sites"))
    return hot_runs(saved(days, "city-highs"))
