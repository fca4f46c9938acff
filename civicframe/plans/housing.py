"""Housing: land values, nationality concentration, crime and backlog trends.

Inputs are landed as they arrive from their sources: map-service pages as
JSON payloads, a workbook as cells, crime reports as page texts, and a
housing-supply table as German-formatted text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.functions.numbers import german_decimal
from civicframe.functions.text import strip
from civicframe.operators.forecast import linear_forecast
from civicframe.operators.ranking import top_k_per_group
from civicframe.operators.stats import approx_quantiles, exact_quantiles
from civicframe.plans.common import output_dir, require_rows, write_parquet
from civicframe.sources.cells import cell_numbers, header_columns, labelled_rows
from civicframe.sources.documents import first_match, leading_text
from civicframe.sources.pages import flatten_features, latest_fetch
from civicframe.sources.report import json_sections, write_json_report
from civicframe.sources.tables import read_table

# ---------------------------------------------------------------- land values


def land_value_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per price-zone feature of the latest fetch of each page."""
    pages = latest_fetch(read_table(spark, tables_dir, "land_value_pages"),
                         ["layer_id", "gena_filter", "seite"], "abgerufen_am", "seiten_id")
    zones = flatten_features(pages, "payload", ["layer_id", "gena_filter", "seite"],
                             ["GENA", "ORTST", "PLZ", "BRWZNR"], "BRW")
    return zones.where(F.col("brw").isNotNull()).select(
        "layer_id", "gena_filter", "seite", "feature_index", "gena", "ortst", "plz", "brwznr", "brw")


def run_zone_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the zone table and returns it; fails when no page holds a priced zone."""
    path = f"{output_dir(spark, 'land-values', out_dir)}/zones"
    write_parquet(land_value_zones(spark, tables_dir), path)
    return require_rows(spark.read.parquet(path), "no land-value zone with a price in the landed pages")


def district_medians(zones: DataFrame) -> DataFrame:
    named = zones.where(F.col("gena").isNotNull() & F.col("ortst").isNotNull())
    return exact_quantiles(named, ["gena", "ortst"], "brw", {"median_brw": 0.5}, count_name="n_zones")


def municipality_medians(zones: DataFrame) -> DataFrame:
    return exact_quantiles(zones.where(F.col("gena").isNotNull()), ["gena"], "brw", {"median_brw": 0.5},
                           count_name="n_zones")


def district_land_value_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return district_medians(land_value_zones(spark, tables_dir))


def municipality_land_value_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return municipality_medians(land_value_zones(spark, tables_dir))


def approx_land_value_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District medians from a mergeable quantile sketch (within 1% of rank)."""
    zones = land_value_zones(spark, tables_dir).where(F.col("gena").isNotNull() & F.col("ortst").isNotNull())
    return approx_quantiles(zones, ["gena", "ortst"], "brw", {"median_brw": 0.5}, accuracy=1000,
                            count_name="n_zones")


def cheapest_areas(districts: DataFrame, municipalities: DataFrame, k: int = 5) -> DataFrame:
    """The k cheapest districts per municipality and the k cheapest municipalities."""
    d = top_k_per_group(districts, ["gena"], [F.col("median_brw").asc(), F.col("ortst").asc()], k)
    d = d.select(F.lit("district").alias("level"), "gena", F.col("rank").cast("int"),
                 F.col("ortst").alias("name"), "median_brw")
    # A single global top-k: each task keeps its k best rows before one small merge.
    m = top_k_per_group(municipalities.withColumn("_all", F.lit(0)), ["_all"],
                        [F.col("median_brw").asc(), F.col("gena").asc()], k)
    m = m.select(F.lit("municipality").alias("level"), "gena", F.col("rank").cast("int"),
                 F.col("gena").alias("name"), "median_brw")
    return d.unionByName(m)


def cheapest_land_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cheapest_areas(district_land_value_median(spark, tables_dir),
                          municipality_land_value_median(spark, tables_dir))

# ---------------------------------------------------------------- nationalities


SHEET_WIDTH = 31  # columns 0..30 of the foreign-residents sheets
DISTRICT_LABEL = r"^[0-9]{3}\s"


def nationality_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per sheet, district and nationality from the workbook cells."""
    cells = read_table(spark, tables_dir, "sheet_cells")
    headers = header_columns(cells, "blatt", "zeile", "spalte", "wert", header_row=4,
                             first_col=3, last_col=SHEET_WIDTH - 1, skip_word="darunter")
    rows = labelled_rows(cells, "blatt", "zeile", "spalte", "wert", first_row=5,
                         label_pattern=DISTRICT_LABEL)
    tokens = F.split(strip(F.col("_label")), r"\s+")
    rows = rows.select("blatt", "zeile", tokens[0].alias("stadtteil_code"),
                       F.array_join(F.slice(tokens, 2, F.size(tokens)), " ").alias("stadtteil_name"))
    totals = cells.where(F.col("spalte") == 1).select("blatt", "zeile", cell_numbers(cells, "wert").alias("ausl_total"))
    rows = rows.join(totals, ["blatt", "zeile"]).where(F.col("ausl_total").isNotNull())
    # The grid of kept rows and kept columns: at most SHEET_WIDTH columns per sheet.
    grid = rows.join(headers, ["blatt"])
    body = cells.where(F.col("zeile") >= 5).select("blatt", "zeile", F.col("spalte").alias("_col"),
                                                   cell_numbers(cells, "wert").alias("count"))
    out = grid.join(body, ["blatt", "zeile", "_col"], "left")
    return out.select("blatt", "stadtteil_code", "stadtteil_name", "ausl_total",
                      F.col("_name").alias("nationality"), "count")


def top_share(records: DataFrame, n: int = 3) -> DataFrame:
    """Share of the n largest nationality groups per district, and the largest group."""
    share = F.try_divide(F.col("count").cast("double"), F.col("ausl_total").cast("double"))
    entries = F.when(F.col("count").isNotNull() & share.isNotNull(),
                     F.struct((-share).alias("neg"), F.col("nationality").alias("nat"), share.alias("s")))
    grouped = records.groupBy("blatt", "stadtteil_code", "stadtteil_name").agg(
        F.max("ausl_total").alias("ausl_total"),
        F.array_sort(F.collect_list(entries)).alias("_e"))
    top = F.slice("_e", 1, n)
    total = F.aggregate(top, F.lit(0.0), lambda acc, e: acc + e["s"])
    return grouped.select(
        "blatt", "stadtteil_code", "stadtteil_name", "ausl_total",
        F.when((F.size("_e") > 0) & (F.col("ausl_total") != 0), total).alias("top3_share"),
        F.when(F.size("_e") > 0, F.col("_e")[0]["nat"]).alias("top_nationality"))


def nationality_top3_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_share(nationality_records(spark, tables_dir))

# ---------------------------------------------------------------- crime


CRIME_TOTAL = r"(?i)insgesamt\s+([0-9.]+)\s+Straftaten"


def crime_totals_from_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report's stated yearly total, searched in its first ten pages."""
    pages = read_table(spark, tables_dir, "report_pages")
    docs = leading_text(pages, ["dokument"], "seite", "text", max_pages=10, carry=["stadt", "jahr"])
    run = first_match(F.col("text"), CRIME_TOTAL)
    total = F.replace(run, F.lit("."), F.lit("")).try_cast("double")
    return docs.where(run.isNotNull()).select("dokument", "stadt", "jahr", total.alias("total_crimes"))


def crime_trend(totals: DataFrame) -> DataFrame:
    return linear_forecast(totals, ["stadt"], "jahr", "total_crimes", ahead=2)


def crime_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crime_trend(crime_totals_from_reports(spark, tables_dir))

# ---------------------------------------------------------------- supply


def housing_supply_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "housing_supply")
    typed = raw.select(
        "stadt", strip(F.col("jahr")).try_cast("long").alias("year"),
        german_decimal(F.col("wohnungsbestand")).alias("housing_stock"),
        german_decimal(F.col("bauueberhang")).alias("construction_backlog"),
        german_decimal(F.col("durchschnittliche_wohnflaeche")).alias("avg_area_sqm"))
    return typed.dropna(subset=["year", "housing_stock", "construction_backlog", "avg_area_sqm"])


def backlog_trend(supply: DataFrame) -> DataFrame:
    return linear_forecast(supply, ["stadt"], "year", "construction_backlog", ahead=2)


def backlog_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backlog_trend(housing_supply_clean(spark, tables_dir))

# ---------------------------------------------------------------- report


def affordability_sections(districts: DataFrame, municipalities: DataFrame, records: DataFrame, crimes: DataFrame,
                           supply: DataFrame) -> DataFrame:
    """The housing report's sections, one row each, records as JSON arrays."""
    cheapest = cheapest_areas(districts, municipalities)
    highest = Window.partitionBy("blatt").orderBy(F.col("top3_share").desc(), "stadtteil_code", "stadtteil_name")
    concentration = (top_share(records).where(F.col("top3_share").isNotNull())
                     .withColumn("rank", F.row_number().over(highest)))
    return json_sections({
        "cheapest_districts": (cheapest.where("level = 'district'"), ["gena", "rank"]),
        "cheapest_municipalities": (cheapest.where("level = 'municipality'"), ["rank"]),
        "municipality_medians": (municipalities, ["gena"]),
        "nationality_concentration": (concentration, ["blatt", "rank"]),
        "crime_forecast": (crime_trend(crimes), ["stadt", "year"]),
        "backlog_forecast": (backlog_trend(supply), ["stadt", "year"]),
    })


def run_affordability_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the zone table, medians, nationality records and the JSON report."""
    target = output_dir(spark, "affordability", out_dir)

    def written(df: DataFrame, name: str) -> DataFrame:
        write_parquet(df, f"{target}/{name}")
        return spark.read.parquet(f"{target}/{name}")

    zones = run_zone_job(spark, tables_dir, target)
    sections = written(affordability_sections(
        written(district_medians(zones), "district_medians"),
        written(municipality_medians(zones), "municipality_medians"),
        written(nationality_records(spark, tables_dir), "nationality_records"),
        written(crime_totals_from_reports(spark, tables_dir), "crime_totals"),
        written(housing_supply_clean(spark, tables_dir), "housing_supply")), "report_sections")
    write_json_report(sections, f"{target}/report.json")
    return sections


def affordability_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_affordability_job(spark, tables_dir)

