"""Reports that combine the jobs' tables: severity, outages, weekly figures, service gaps and crime rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.functions.dates import utc_day
from civicframe.operators.series import previous_value
from civicframe.plans import accidents, daily, housing, population, sensors
from civicframe.session import saved

RUNNING_COUNTERS = [*daily.CUMULATIVE, "abstriche_gesamt"]


def accident_severity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severely injured and killed as shares of all casualties, per area and year; null without casualties."""
    totals = accidents.accident_yearly_totals(spark, tables_dir)
    severe, fatal, everyone = F.col("schwerverletzte"), F.col("getoetete"), F.col("personen_insgesamt")
    return totals.select("gebiet", "year", *accidents.MEASURES,
                         population.ratio(severe, everyone).alias("severe_share"),
                         population.ratio(fatal, everyone).alias("fatal_share"),
                         population.ratio(severe + fatal, everyone).alias("severe_fatal_share"))


def measurement_gaps(readings: DataFrame, longer_than_hours: float = 6.0) -> DataFrame:
    """Times longer than the threshold between consecutive measurements of a device.

    Measurements are first reduced to the earliest and latest of each stretch as
    long as the threshold: within one, none can be further apart than that.  So
    only devices and stretches are put in order, however many readings there are.
    """
    length = max(1, int(longer_than_hours * 3_600_000_000))
    at = F.unix_micros("measured_at")
    stretches = readings.groupBy((at - F.pmod(at, F.lit(length))).alias("_stretch"), sensors.DEVICE).agg(
        F.min("measured_at").alias("gap_end"), F.max("measured_at").alias("_latest"))
    stretches = saved(stretches.select(sensors.DEVICE, "gap_end", "_latest"), "measured-stretches")
    pairs = previous_value(stretches, [sensors.DEVICE], "gap_end", "_latest", utc_day(F.col("gap_end")), out="gap_start")
    hours = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 3_600_000_000
    return pairs.withColumn("gap_hours", hours).where(F.col("gap_hours") > longer_than_hours).select(
        sensors.DEVICE, utc_day(F.col("gap_start")).alias("day"), "gap_start", "gap_end", "gap_hours")


def sensor_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages: every gap of more than six hours in a device's measurements."""
    return measurement_gaps(sensors.readings_ingest(spark, tables_dir))


def weekly_rollup(clean: DataFrame) -> DataFrame:
    """Total and mean per region, week (from Monday) and indicator.

    A running counter counts by its growth since the last earlier value, any
    other indicator by its value; missing days are neither filled nor scaled.
    """
    earlier = Window.partitionBy(daily.REGION).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    values = [F.struct(F.lit(m).alias("indicator"), (
        F.col(m) - F.last(m, ignorenulls=True).over(earlier) if m in RUNNING_COUNTERS else F.col(m)).alias("value"))
        for m in daily.MEASURES]
    days = clean.select(daily.REGION, F.trunc("date", "week").alias("week_start"), F.array(*values).alias("values"))
    return days.select(daily.REGION, "week_start", F.inline("values")).groupBy(
        daily.REGION, "week_start", "indicator").agg(
        F.count("value").alias("n_days"), F.sum("value").alias("total"), F.avg("value").alias("mean"))


def daily_weekly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly totals and means of the cleaned daily indicators."""
    return weekly_rollup(daily.daily_reports_clean(spark, tables_dir))


def district_service_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Districts with fewer services per resident than their city's median and a rising migration share."""
    coverage = population.coverage_table(spark, tables_dir)
    medians = coverage.groupBy("stadt").agg(F.median("service_per_10k").alias("city_median"))
    panel = population.population(spark, tables_dir).select(
        *population.DISTRICT, F.col("jahr").alias("_jahr"),
        population.ratio(F.col("mit_migration"), F.col("einwohner")).alias("_share"))
    before = (panel.join(coverage.select(*population.DISTRICT, "jahr"), population.DISTRICT)
              .where(F.col("_jahr") < F.col("jahr")).groupBy(*population.DISTRICT)
              .agg(F.max(F.struct("_jahr", "_share"))["_share"].alias("prev_share")))
    rows = coverage.join(medians, "stadt").join(before, population.DISTRICT)
    return rows.where((F.col("service_per_10k") < F.col("city_median"))
                      & (F.col("migration_share") > F.col("prev_share"))).select(
        "stadt", "stadtteil_nr", "stadtteil", "einwohner", "service_per_10k", "city_median", "prev_share",
        "migration_share")


def crime_rate_per_100k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded crimes per 100,000 residents for every report that states a total."""
    residents = population.migration_share_by_year(spark, tables_dir).select(
        "stadt", "jahr", F.col("pop_total").alias("einwohner"))
    rate = population.ratio(F.col("total_crimes"), F.col("einwohner")) * 100_000
    return housing.crime_totals_from_reports(spark, tables_dir).join(residents, ["stadt", "jahr"], "left").select(
        "dokument", "stadt", "jahr", "total_crimes", "einwohner", rate.alias("crimes_per_100k"))
