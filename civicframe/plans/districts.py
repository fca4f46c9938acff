"""City districts: one profile from all sources, related traits, cheaper alternatives, facilities per resident,
climate, and which sources know a district.

Sources name districts differently: by number, by a code such as '011', or by
name.  Each is aggregated to one row per district first, so no join adds, drops
or multiplies a district.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.functions.text import recode
from civicframe.operators.columns import numeric_columns
from civicframe.operators.geo import points_in_areas
from civicframe.operators.similarity import similar_below
from civicframe.operators.stats import correlation_matrix
from civicframe.plans import facilities, housing, population, schools, sensors
from civicframe.plans.common import output_dir, write_parquet
from civicframe.session import saved
from civicframe.sources.tables import read_table

DISTRICT = population.DISTRICT
# The workbook sheet that holds a city's foreign residents of one year.
FOREIGN_SHEET = "%s_%d_Tab5"
CATEGORY_NAMES = {"toiletten": "Toiletten", "toiletten-barrierefrei": "Toiletten (barrierefrei)"}


def district_number(code: Column) -> Column:
    """A district code as a number: '011' is 11; null where it is none."""
    return code.try_cast("long")

# ---------------------------------------------------------------- profile


def foreign_residents(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = housing.nationality_top3_share(spark, tables_dir)
    return rows.groupBy("blatt", district_number(F.col("stadtteil_code")).alias("stadtteil_nr")).agg(
        F.sum("ausl_total").alias("_foreign"))


def latest_pupils(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = population.latest_period(schools.school_composition(spark, tables_dir), "schuljahr")
    return latest.groupBy("stadt", F.col("district_code").alias("stadtteil_nr")).agg(
        F.sum("total_students").cast("long").alias("pupils"), F.sum("nichtdeutsch").alias("_non_german"))


def facility_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "facilities").groupBy(
        F.col("ort").alias("stadt"), district_number(F.col("statistischer_bezirk_nr")).alias("stadtteil_nr")).agg(
        F.count(F.lit(1)).alias("_facilities"))


def district_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per district of the latest year: residents, services, foreign residents, pupils,
    facilities and the median land value.  A value without a match is null; facilities are then 0."""
    medians = housing.district_land_value_median(spark, tables_dir).select(
        F.col("gena").alias("stadt"), F.col("ortst").alias("stadtteil"), F.col("median_brw").alias("median_land_value"))
    rows = (population.coverage_table(spark, tables_dir)
            .withColumn("blatt", F.format_string(FOREIGN_SHEET, "stadt", "jahr"))
            .join(foreign_residents(spark, tables_dir), ["blatt", "stadtteil_nr"], "left")
            .join(latest_pupils(spark, tables_dir), DISTRICT, "left")
            .join(facility_totals(spark, tables_dir), DISTRICT, "left")
            .join(medians, ["stadt", "stadtteil"], "left"))
    return rows.select(
        *DISTRICT, "stadtteil", "jahr", "einwohner", "migration_share", "service_per_10k",
        population.ratio(F.col("_foreign"), F.col("einwohner")).alias("foreign_share"), "pupils",
        population.ratio(F.col("_non_german"), F.col("pupils")).alias("non_german_pupil_share"),
        F.coalesce("_facilities", F.lit(0)).cast("long").alias("n_facilities"), "median_land_value")


def trait_correlation(profile: DataFrame) -> DataFrame:
    """Pearson correlation over a city's districts between every two numeric columns of the profile."""
    traits = numeric_columns(profile, exclude=["stadtteil_nr", "jahr"])
    return correlation_matrix(profile, ["stadt"], sorted(traits))


def district_trait_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trait_correlation(district_profile(spark, tables_dir))


def run_profile_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the profile and the correlations between its columns; returns the profile."""
    target = output_dir(spark, "district-profile", out_dir)
    write_parquet(district_profile(spark, tables_dir), f"{target}/profile")
    profile = spark.read.parquet(f"{target}/profile")
    write_parquet(trait_correlation(profile), f"{target}/trait_correlation")
    return profile

# ---------------------------------------------------------------- cheaper alternatives

TRAITS = ["migration_share", "service_per_10k", "foreign_share", "non_german_pupil_share", "facilities_per_resident"]


def alternatives(profile: DataFrame) -> DataFrame:
    """The five districts most like each district, in any city, whose land is cheaper."""
    priced = profile.where(F.col("median_land_value").isNotNull()).withColumn(
        "facilities_per_resident", population.ratio(F.col("n_facilities"), F.col("einwohner")))
    found = similar_below(priced, DISTRICT, TRAITS, "median_land_value")
    own = priced.select(*DISTRICT, F.col("median_land_value").alias("land_value"))
    other = priced.select(F.col("stadt").alias("other_stadt"), F.col("stadtteil_nr").alias("other_stadtteil_nr"),
                          F.col("stadtteil").alias("other_stadtteil"), F.col("median_land_value").alias("other_land_value"))
    return found.join(own, DISTRICT).join(other, ["other_stadt", "other_stadtteil_nr"]).select(
        *DISTRICT, "rank", "other_stadt", F.col("other_stadtteil_nr").alias("other_nr"), "other_stadtteil", "distance",
        "land_value", "other_land_value")


def affordable_alternatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every district, the most similar ones with cheaper land, to support housing decisions."""
    return alternatives(saved(district_profile(spark, tables_dir), "district-profile"))

# ---------------------------------------------------------------- sources


def key_audit(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows of each source per city and district number, and all names in use.

    Each source has the columns stadt, stadtteil_nr and stadtteil.  Rows without a
    number stand together under a null one, so a source's counts add up to its rows.
    """
    named = [rows.select(F.lit(source).alias("source"), *DISTRICT, "stadtteil") for source, rows in sources.items()]
    counts = reduce(DataFrame.unionByName, named).groupBy(*DISTRICT, "source").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("stadtteil").alias("names"))
    return counts.groupBy(*DISTRICT).agg(
        F.count(F.lit(1)).cast("int").alias("n_sources"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("source", "n")))).alias("rows_by_source"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("names"))


def district_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sources know each district, and under which names, so that joins don't lose rows unseen."""
    sheet = "^(.*)_[0-9]+_Tab5$"
    foreign = housing.nationality_top3_share(spark, tables_dir).where(F.col("blatt").rlike(sheet))
    columns = {
        "school_counts": (schools.school_composition(spark, tables_dir), "stadt", "district_code", "district_name"),
        "facilities": (read_table(spark, tables_dir, "facilities"), "ort", "statistischer_bezirk_nr", "statistischer_bezirk"),
        "sheet_cells": (foreign.withColumn("stadt", F.regexp_extract("blatt", sheet, 1)), "stadt", "stadtteil_code",
                        "stadtteil_name")}
    sources = {name: read_table(spark, tables_dir, name) for name in ("population_panel", "service_sites", "district_areas")}
    for name, (rows, city, number, label) in columns.items():
        sources[name] = rows.select(F.col(city).alias("stadt"), district_number(F.col(number)).alias("stadtteil_nr"),
                                    F.col(label).alias("stadtteil"))
    return key_audit(sources)

# ---------------------------------------------------------------- facilities per resident


def representation(districts: DataFrame, fac: DataFrame, names: dict[str, str],
                   default: str | None = None) -> DataFrame:
    """Facilities per resident in each district and category against the city's own rate.

    ``names`` recodes source names to categories; others become ``default``,
    or keep their name without one.  A district without residents is left out.
    """
    named = fac.withColumn("kategorie", recode(F.col("quelle"), names, default))
    counts = named.groupBy(F.col("ort").alias("stadt"), "kategorie",
                           district_number(F.col("statistischer_bezirk_nr")).alias("stadtteil_nr")).agg(
        F.count(F.lit(1)).alias("_n"))
    peopled = districts.where(F.col("einwohner") > 0).select(*DISTRICT, "einwohner")
    grid = facilities.with_categories(peopled, facilities.categories(named))
    rows = grid.join(counts, [*DISTRICT, "kategorie"], "left").withColumn(
        "anzahl", F.coalesce("_n", F.lit(0)).cast("long"))
    city = Window.partitionBy("stadt", "kategorie")
    own = F.col("anzahl") / F.col("einwohner") * population.PER_RESIDENTS
    whole = F.sum("anzahl").over(city) / F.sum("einwohner").over(city) * population.PER_RESIDENTS
    return rows.select(*DISTRICT, "kategorie", "anzahl", own.alias("per_10k"), whole.alias("city_per_10k")).withColumn(
        "representation", population.ratio(F.col("per_10k"), F.col("city_per_10k")))


def facility_representation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which facility categories a district has more (above 1) or fewer of than its city, per resident."""
    return representation(population.coverage_table(spark, tables_dir), read_table(spark, tables_dir, "facilities"),
                          CATEGORY_NAMES)

# ---------------------------------------------------------------- climate


def district_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature of the sensors inside each district, beside its residents and services.

    Sensors are placed by their coordinates; every sensor weighs the same.
    """
    areas = read_table(spark, tables_dir, "district_areas")
    devices = sensors.usual_temperatures(spark, tables_dir).groupBy(sensors.DEVICE).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("temperature").alias("_mean"))
    sites = sensors.site_registry_clean(spark, tables_dir).select(sensors.DEVICE, "lat", "lon")
    inside = points_in_areas(sites, sensors.DEVICE, areas, DISTRICT, "grenze")
    climate = inside.join(devices, sensors.DEVICE).groupBy(*DISTRICT).agg(
        F.count(F.lit(1)).alias("_devices"), F.sum("_n").alias("_readings"), F.avg("_mean").alias("mean_temperature"))
    coverage = population.coverage_table(spark, tables_dir).select(
        *DISTRICT, "einwohner", "migration_share", "service_per_10k")
    return areas.select(*DISTRICT, "stadtteil").join(climate, DISTRICT, "left").join(coverage, DISTRICT, "left").select(
        *DISTRICT, "stadtteil", F.coalesce("_devices", F.lit(0)).cast("long").alias("n_devices"),
        F.coalesce("_readings", F.lit(0)).cast("long").alias("n_readings"), "mean_temperature", "einwohner",
        "migration_share", "service_per_10k")
