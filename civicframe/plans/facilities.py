"""Public facilities: category counts, coverage gaps and co-location by borough.

Facilities come from several source files stacked into one table; the
source file's stem is the facility category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.functions.geo import lat_lon
from civicframe.operators.keys import null_safe_join
from civicframe.operators.stats import null_profile, pearson
from civicframe.plans.common import output_dir, write_parquet
from civicframe.sources.tables import read_table

BOROUGH = ["ort", "stadtbezirk"]
# Categories compared by the accessibility ratio.
BARRIER_FREE = "toiletten-barrierefrei"
ALL_TOILETS = "toiletten"


def facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stacked facility table with its category and parsed coordinates."""
    raw = read_table(spark, tables_dir, "facilities")
    lat, lon = lat_lon(F.col("geokoordinate"))
    return raw.select("*", F.col("quelle").alias("kategorie"), lat.alias("lat"), lon.alias("lon"))


def category_counts(fac: DataFrame) -> DataFrame:
    g = fac.groupBy("ort", "kategorie").agg(F.count(F.lit(1)).alias("anzahl"))
    w = Window.partitionBy("ort").orderBy(F.col("anzahl").desc(), F.col("kategorie"))
    return g.select("ort", "kategorie", "anzahl", F.row_number().over(w).cast("int").alias("rank"))


def facility_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_counts(facilities(spark, tables_dir))


def categories(fac: DataFrame) -> list[str]:
    """The categories occurring anywhere in the table, one per source file."""
    found = fac.select("kategorie").where(F.col("kategorie").isNotNull()).distinct().collect()
    return sorted(r[0] for r in found)


def with_categories(rows: DataFrame, cats: list[str]) -> DataFrame:
    """Each row once per category."""
    return rows.select("*", F.explode(F.array(*[F.lit(c) for c in cats]).cast("array<string>")).alias("kategorie"))


def district_counts(fac: DataFrame, cats: list[str]) -> DataFrame:
    """Facilities per occurring borough and category, zero included; names compare as exact text."""
    located = fac.where(F.col("stadtbezirk").isNotNull())
    grid = with_categories(located.select(*BOROUGH).distinct(), cats)
    counts = located.groupBy(*BOROUGH, "kategorie").agg(F.count(F.lit(1)).alias("anzahl"))
    return null_safe_join(grid, counts, [*BOROUGH, "kategorie"], "left").select(
        *BOROUGH, "kategorie", F.coalesce("anzahl", F.lit(0)).cast("long").alias("anzahl"))


def facility_district_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    fac = facilities(spark, tables_dir)
    return district_counts(fac, categories(fac))


def category_ratio(counts: DataFrame) -> DataFrame:
    g = counts.groupBy(*BOROUGH).agg(
        F.sum(F.when(F.col("kategorie") == BARRIER_FREE, F.col("anzahl"))).cast("long").alias("barrierefrei"),
        F.sum(F.when(F.col("kategorie") == ALL_TOILETS, F.col("anzahl"))).cast("long").alias("toiletten"))
    kept = g.where(F.col("barrierefrei").isNotNull() & F.col("toiletten").isNotNull() & (F.col("toiletten") != 0))
    return kept.select(*BOROUGH, "barrierefrei", "toiletten",
                       (F.col("barrierefrei") / F.col("toiletten")).alias("ratio"))


def facility_category_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_ratio(facility_district_counts(spark, tables_dir))


def co_location(counts: DataFrame) -> DataFrame:
    """Pearson r between the counts of two categories over a city's boroughs, for every pair."""
    first = counts.select(*BOROUGH, F.col("kategorie").alias("kategorie_a"), F.col("anzahl").cast("double").alias("_a"))
    second = counts.select(*BOROUGH, F.col("kategorie").alias("kategorie_b"), F.col("anzahl").cast("double").alias("_b"))
    pairs = null_safe_join(first, second, BOROUGH).where(F.col("kategorie_a") <= F.col("kategorie_b"))
    n, r = pearson(F.col("_a"), F.col("_b"))
    grouped = pairs.groupBy("ort", "kategorie_a", "kategorie_b").agg(n.cast("long").alias("n_boroughs"), r.alias("r"))
    itself = (F.col("kategorie_a") == F.col("kategorie_b")) & F.col("r").isNotNull()
    return grouped.withColumn("r", F.when(itself, F.lit(1.0)).otherwise(F.col("r")))


def facility_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    fac = facilities(spark, tables_dir)
    return null_profile(fac, ["ort"], ["stadtbezirk", "statistischer_bezirk", "lat", "lon"])


def run_facility_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the stacked table, category counts, null shares, borough counts and the
    toilet ratio; returns the co-location correlations."""
    fac = facilities(spark, tables_dir)
    cats = categories(fac)
    target = output_dir(spark, "facility-mix", out_dir)
    write_parquet(fac, f"{target}/facilities")
    fac = spark.read.parquet(f"{target}/facilities")
    write_parquet(category_counts(fac), f"{target}/category_counts")
    write_parquet(null_profile(fac, ["ort"], ["stadtbezirk", "statistischer_bezirk", "lat", "lon"]),
                  f"{target}/null_profile")
    write_parquet(district_counts(fac, cats), f"{target}/district_counts")
    write_parquet(category_ratio(spark.read.parquet(f"{target}/district_counts")), f"{target}/category_ratio")
    write_parquet(co_location(spark.read.parquet(f"{target}/district_counts")), f"{target}/co_location")
    return spark.read.parquet(f"{target}/co_location")


def facility_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_facility_job(spark, tables_dir)
