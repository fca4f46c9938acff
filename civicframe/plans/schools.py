"""Primary schools: pupils per district, composition shares and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.functions.numbers import count_or_zero
from civicframe.functions.text import code_and_name
from civicframe.operators.ranking import top_k_per_group
from civicframe.operators.stats import describe
from civicframe.plans.common import output_dir, write_parquet
from civicframe.sources.delimited import write_delimited
from civicframe.sources.tables import read_table

COUNTS = ["maennlich", "weiblich", "deutsch", "nichtdeutsch"]


def share(part, total) -> F.Column:
    """part / total; 0 when both are 0, null when only the total is 0."""
    return (F.when(total != 0, part / total)
             .when((total == 0) & (part == 0), F.lit(0.0)))


def compose_schools(raw: DataFrame) -> DataFrame:
    code, name = code_and_name(F.col("stadtteil"))
    counts = [count_or_zero(F.col(c)).alias(c) for c in COUNTS]
    typed = raw.select("schuljahr", "stadt", "stadtteil", code.alias("district_code"),
                       name.alias("district_name"), *counts)
    total = F.col("maennlich") + F.col("weiblich")
    return typed.select(
        "*", total.alias("total_students"),
        share(F.col("maennlich"), total).alias("male_share"),
        share(F.col("nichtdeutsch"), total).alias("non_german_share"))


def school_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compose_schools(read_table(spark, tables_dir, "school_counts"))


def top_districts(composition: DataFrame, k: int = 10) -> DataFrame:
    """Per school year and city, the k largest and the k most non-German districts."""
    ranked = []
    for ranking in ("total_students", "non_german_share"):
        value = F.col(ranking).cast("double")
        rows = composition.select("schuljahr", "stadt", "stadtteil", "district_code",
                                  "district_name", value.alias("value"))
        top = top_k_per_group(rows, ["schuljahr", "stadt"],
                              [F.col("value").desc_nulls_last(), F.col("district_code").asc_nulls_last(),
                               F.col("district_name").asc_nulls_last(), F.col("stadtteil").asc_nulls_last()],
                              k)
        ranked.append(top.select("schuljahr", "stadt", F.lit(ranking).alias("ranking"),
                                 F.col("rank").cast("int"), "stadtteil", "district_name", "value"))
    return ranked[0].unionByName(ranked[1])


def school_top_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_districts(school_composition(spark, tables_dir))


def run_school_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the cleaned table, summary statistics and the rankings; returns the table."""
    composition = school_composition(spark, tables_dir)
    target = output_dir(spark, "schools", out_dir)
    write_parquet(composition, f"{target}/cleaned")
    composition = spark.read.parquet(f"{target}/cleaned")
    stats = describe(composition, ["schuljahr", "stadt"], ["total_students", *COUNTS])
    write_delimited(stats, f"{target}/summary_stats", sep=",")
    write_parquet(top_districts(composition), f"{target}/top_districts")
    return composition
