"""Population and integration services: shares, coverage, proximity and a model.

Population counts come per district and year; services are a registry of
sites with coordinates and a type.  Districts are matched by (city, district
number), never by name, because names differ in case and footnote marks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from civicframe.operators.bootstrap import line_band
from civicframe.operators.forecast import line_fit
from civicframe.operators.geo import nearest_neighbour_km
from civicframe.operators.ranking import top_k_per_group
from civicframe.operators.models import (fit_forest, leaf_tables, mean_abs_ranking, not_null,
                                         predict_forest, regression_scores, tree_attributions)
from civicframe.operators.stats import box_stats
from civicframe.plans.common import ValidationError, output_dir, write_parquet
from civicframe.session import cut_lineage, scratch_path
from civicframe.sources.delimited import read_delimited, write_delimited
from civicframe.sources.tables import read_table

DISTRICT = ["stadt", "stadtteil_nr"]
PER_RESIDENTS = 10_000


def population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The population panel with exact repeated rows counted once."""
    return read_table(spark, tables_dir, "population_panel").distinct()


def ratio(num, den) -> F.Column:
    """num / den as a double; null when either is null or den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def migration_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City share of residents with a migration background: a ratio of sums."""
    g = population(spark, tables_dir).groupBy("stadt", "jahr").agg(
        F.coalesce(F.sum("einwohner"), F.lit(0)).cast("long").alias("pop_total"),
        F.coalesce(F.sum("mit_migration"), F.lit(0)).cast("long").alias("pop_migration"))
    return g.select("stadt", "jahr", "pop_total", "pop_migration",
                    ratio(F.col("pop_migration"), F.col("pop_total")).alias("migration_share"))


def latest_period(df: DataFrame, period: str) -> DataFrame:
    """All rows at the table-wide latest period (a semi join to a one-row max)."""
    latest = df.agg(F.max(period).alias("_latest"))
    return df.join(F.broadcast(latest), F.col(period) == F.col("_latest"), "left_semi")


def services_per_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site count and per-type counts per (city, district number).

    Sites without a district number count nowhere.  Aggregated before any
    join, so the join carries one row per district.
    """
    sites = read_table(spark, tables_dir, "service_sites").where(F.col("stadtteil_nr").isNotNull())
    per_type = sites.groupBy(*DISTRICT, "angebotstyp").agg(F.count(F.lit(1)).alias("_n"))
    return per_type.groupBy(*DISTRICT).agg(
        F.sum("_n").cast("long").alias("service_count"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("angebotstyp", "_n")))).alias("type_counts"))


def with_services(panel: DataFrame, services: DataFrame) -> DataFrame:
    joined = panel.join(services, DISTRICT, "left")
    count = F.coalesce(F.col("service_count"), F.lit(0)).cast("long")
    return joined.withColumn("service_count", count).withColumn(
        "service_per_10k", F.when(F.col("einwohner") != 0,
                                  count / F.col("einwohner") * F.lit(PER_RESIDENTS)))


def coverage_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = latest_period(population(spark, tables_dir), "jahr")
    latest = latest.withColumn("migration_share", ratio(F.col("mit_migration"), F.col("einwohner")))
    out = with_services(latest, services_per_district(spark, tables_dir))
    return out.select("stadt", "stadtteil_nr", "stadtteil", "jahr", "einwohner", "mit_migration",
                      "migration_share", "service_count", "type_counts", "service_per_10k")


def top_districts_history(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Full share history of each city's k most populous districts in the latest year."""
    panel = population(spark, tables_dir)
    latest = latest_period(panel, "jahr")
    top = top_k_per_group(latest, ["stadt"],
                          [F.col("einwohner").desc_nulls_last(), F.col("stadtteil_nr").asc()], k)
    kept = top.select(*DISTRICT, F.col("rank").cast("int"))
    hist = panel.join(kept, DISTRICT)
    return hist.select("stadt", "stadtteil_nr", "rank", "jahr", "stadtteil",
                       ratio(F.col("mit_migration"), F.col("einwohner")).alias("migration_share"))


def district_share_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district and year: previous year's total, share and migrants, and growth."""
    panel = population(spark, tables_dir).withColumn(
        "migration_share", ratio(F.col("mit_migration"), F.col("einwohner")))
    w = Window.partitionBy(*DISTRICT).orderBy("jahr")
    lagged = panel.select(
        "*", F.lag("einwohner").over(w).alias("prev_total"),
        F.lag("migration_share").over(w).alias("prev_share"),
        F.lag("mit_migration").over(w).alias("prev_migration"))
    lagged = lagged.where(F.col("prev_total").isNotNull() & F.col("prev_share").isNotNull())
    lagged = lagged.withColumn("growth_total", ratio(F.col("einwohner") - F.col("prev_total"),
                                                      F.col("prev_total")))
    out = with_services(lagged, services_per_district(spark, tables_dir))
    return out.select("stadt", "stadtteil_nr", "jahr", "einwohner", "migration_share", "prev_total",
                      "prev_share", "prev_migration", "growth_total", "service_count", "service_per_10k")


def share_trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line of migration share on service density across a city's districts (latest year)."""
    cov = coverage_table(spark, tables_dir)
    return line_fit(cov, ["stadt"], "service_per_10k", "migration_share")


def share_trend_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's trend line at 100 service densities, with the band that holds 95% of resampled lines."""
    return line_band(coverage_table(spark, tables_dir), ["stadt"], "service_per_10k", "migration_share", ["stadtteil_nr"])


def nearest_service_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    sites = read_table(spark, tables_dir, "service_sites").where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    nearest = nearest_neighbour_km(sites, "angebot_id", "lat", "lon")
    return sites.select("angebot_id", "angebotstyp", "stadt").join(nearest, "angebot_id")


def service_distance_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    nearest = nearest_service_distance(spark, tables_dir).where(F.col("nearest_km").isNotNull())
    return box_stats(nearest, ["angebotstyp"], "nearest_km")


def service_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean position per city and type, plus 'ALL' per city, in one grouping pass."""
    sites = read_table(spark, tables_dir, "service_sites").where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    g = sites.rollup("stadt", "angebotstyp").agg(
        F.grouping("stadt").alias("_gs"), F.grouping("angebotstyp").alias("_gt"),
        F.count(F.lit(1)).alias("n_sites"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
    return g.where(F.col("_gs") == 0).select(
        "stadt", F.when(F.col("_gt") == 1, F.lit("ALL")).otherwise(F.col("angebotstyp")).alias("angebotstyp"),
        "n_sites", "lat", "lon")


# 8-byte prefix of the MD5 digest, read as an unsigned integer, below 0.2 * 2^64.
TEST_THRESHOLD_HEX = "3333333333333333"


def holdout_split(df: DataFrame, key_cols: list[str], seed: int = 42, test_hex: str = TEST_THRESHOLD_HEX) -> F.Column:
    """'test' or 'train' from an MD5 of the seed and the row key: repeatable, partition-free.

    The key text is ``'<seed>:' + key values joined by ':'``; a row is test
    when the first 16 hex digits of its digest, as an unsigned number, are
    below 0.2 · 2^64 (an exact comparison of fixed-width hex).
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in key_cols])
    return F.when(F.substring(F.md5(text), 1, 16) <= F.lit(test_hex), F.lit("test")).otherwise(F.lit("train"))


def panel_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = district_share_growth(spark, tables_dir)
    return rows.select("stadt", "stadtteil_nr", "jahr",
                       holdout_split(rows, ["stadt", "stadtteil_nr", "jahr"]).alias("split"))


# ---------------------------------------------------------------- share model

MODEL_FEATURES = ["jahr", "prev_total", "prev_share", "prev_migration", "growth_total",
                  "service_count", "service_per_10k"]
MODEL_LABEL = "migration_share"
MODEL_KEY = ["stadt", "stadtteil_nr", "jahr"]


def model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows with their hold-out split; rows with a null feature or label are left out."""
    rows = district_share_growth(spark, tables_dir)
    rows = rows.withColumn("split", holdout_split(rows, MODEL_KEY))
    return rows.where(not_null(MODEL_FEATURES + [MODEL_LABEL]))


class ShareForest(NamedTuple):
    """A fitted forest, the folder it is saved in and the rows it was made from."""

    model: PipelineModel
    path: str
    rows: DataFrame


def share_forest(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> ShareForest:
    """Fit and save the share forest; a job that needs it more than once passes it on."""
    rows = cut_lineage(model_rows(spark, tables_dir))
    model = fit_forest(rows.where(F.col("split") == "train"), MODEL_FEATURES, MODEL_LABEL,
                       trees=300, depth=8, seed=42)
    path = f"{output_dir(spark, 'share-forest', model_dir)}/forest"
    model.write().overwrite().save(path)
    return ShareForest(model, path, rows)


def holdout_predictions(forest: ShareForest) -> DataFrame:
    """Actual and predicted share per test row."""
    test = forest.rows.where(F.col("split") == "test")
    pred = predict_forest(forest.model, test, MODEL_FEATURES)
    return pred.select(*MODEL_KEY, F.col(MODEL_LABEL).alias("actual"), "predicted")


def share_forest_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hold-out predictions of the share forest; writes its MAE and R² as ``forest_scores``."""
    predictions = cut_lineage(holdout_predictions(share_forest(spark, tables_dir)))
    write_parquet(regression_scores(predictions, [], "actual", "predicted"),
                  f"{output_dir(spark, 'share-forest', out_dir)}/forest_scores")
    return predictions


def attributions(forest: ShareForest) -> DataFrame:
    """Per training row and feature, the forest's path-dependent Shapley value."""
    tables = leaf_tables(forest.rows.sparkSession, forest.path, len(MODEL_FEATURES))
    train = forest.rows.where(F.col("split") == "train")
    return tree_attributions(train, MODEL_KEY, MODEL_FEATURES, tables)


def forest_attributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attributions(share_forest(spark, tables_dir))


def attribution_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_abs_ranking(forest_attributions(spark, tables_dir))


# ---------------------------------------------------------------- the whole job


def run_service_coverage_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes shares by year, coverage (highest share first), history, trend fit,
    nearest distances, forest scores and the attribution summary; returns coverage."""
    coverage = coverage_table(spark, tables_dir)
    target = output_dir(spark, "service-coverage", out_dir)
    write_parquet(migration_share_by_year(spark, tables_dir), f"{target}/migration_share_by_year")
    write_parquet(coverage.orderBy(F.col("migration_share").desc_nulls_last(), *DISTRICT),
                  f"{target}/coverage")
    write_parquet(top_districts_history(spark, tables_dir), f"{target}/top_districts_history")
    written = spark.read.parquet(f"{target}/coverage")
    write_parquet(line_fit(written, ["stadt"], "service_per_10k", "migration_share"), f"{target}/share_trend_fit")
    write_parquet(nearest_service_distance(spark, tables_dir), f"{target}/nearest_service_distance")
    forest = share_forest(spark, tables_dir)
    write_parquet(regression_scores(holdout_predictions(forest), [], "actual", "predicted"), f"{target}/forest_scores")
    write_parquet(mean_abs_ranking(attributions(forest)), f"{target}/attribution_summary")
    return spark.read.parquet(f"{target}/coverage")


def service_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_service_coverage_job(spark, tables_dir)


# ---------------------------------------------------------------- delimited round trip

PANEL_SCHEMA = StructType([
    StructField("jahr", LongType()), StructField("stadt", StringType()), StructField("stadtteil_nr", LongType()),
    StructField("stadtteil", StringType()), StructField("einwohner", LongType()),
    StructField("mit_migration", LongType()), StructField("ohne_migration", LongType())])


def panel_roundtrip(spark: SparkSession, panel: DataFrame, folder: str) -> DataFrame:
    """Write the panel as ';'-separated UTF-8 files, read it back under the explicit
    schema, and fail unless every row comes back as often as it went out."""
    write_delimited(panel.select(*PANEL_SCHEMA.fieldNames()), folder, sep=";")
    back = read_delimited(spark, folder, PANEL_SCHEMA, sep=";")
    out = panel.select(*PANEL_SCHEMA.fieldNames())
    if not (out.exceptAll(back).isEmpty() and back.exceptAll(out).isEmpty()):
        raise ValidationError(f"delimited round trip through {folder} changed rows")
    return back


def delimited_files_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = scratch_path(spark, "panel-roundtrip")
    return panel_roundtrip(spark, read_table(spark, tables_dir, "population_panel"), folder)
