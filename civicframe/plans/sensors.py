"""Street climate sensors: typed readings, anomalies, current values and trust scores.

Raw records arrive in delivery order: instants as text with or without
offsets, measures as text, repeats and late re-sends.  One burst-mode device
can send a large share of all rows, so every per-device statistic here is
computed without gathering a device's rows into one task: medians by
bucketed exact ranking, previous-row differences per (device, day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.functions.dates import utc_day, utc_instant
from civicframe.functions.geo import lat_lon
from civicframe.functions.numbers import plain_decimal
from civicframe.functions.text import landuse_class
from civicframe.operators.columns import where_computed
from civicframe.operators.geo import hexbin_cells
from civicframe.operators.series import previous_value
from civicframe.operators.stats import approx_quantiles, box_stats, exact_quantiles, null_profile
from civicframe.plans.common import output_dir, write_parquet
from civicframe.session import saved
from civicframe.sources.delimited import write_delimited
from civicframe.sources.tables import read_table
from civicframe.sources.versioned import add_distinct, read_latest, read_newest_parts, write_next

DEVICE = "device_id"
MEASURES = {"temperature": "lufttemperatur", "humidity": "relative_luftfeuchtigkeit",
            "precipitation": "niederschlag", "pressure": "luftdruck"}
READING_COLUMNS = ["reading_id", "device_id", "measured_at", "received_at", "temperature", "humidity",
                   "precipitation", "pressure", "plz", "strasse", "lat", "lon", "landuse"]
SCORED_COLUMNS = [DEVICE, "measured_at", "temperature"]
Z_FACTOR = 0.6745
Z_THRESHOLD = 3.5

# ---------------------------------------------------------------- sites


def clean_sites(sites: DataFrame) -> DataFrame:
    lat, lon = lat_lon(F.col("standort"))
    return sites.select(DEVICE, lat.alias("lat"), lon.alias("lon"), "plz", "strasse",
                        landuse_class(F.col("strasse")).alias("landuse"))


def site_registry_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_sites(read_table(spark, tables_dir, "sensor_sites"))

# ---------------------------------------------------------------- readings


def typed_records(raw: DataFrame, instant: Column | None = None) -> DataFrame:
    """Raw records with a UTC instant (null when invalid) and double measures.

    ``instant`` names the parsed instants where ``raw`` has them already.
    """
    measured_at = utc_instant(F.col("messdatum")) if instant is None else instant
    return raw.select("reading_id", DEVICE, measured_at.alias("measured_at"),
                      F.col("empfangen_am").alias("received_at"),
                      *[plain_decimal(F.col(src)).alias(dst) for dst, src in MEASURES.items()],
                      F.col("plz").alias("_row_plz"), F.col("strasse").alias("_row_strasse"))


def records_by_time(raw: DataFrame, instant: Column | None = None) -> DataFrame:
    """Typed records with a valid instant, each task holding one stretch of time.

    Winning records can then be found, and written into folders by day, without
    dealing the rows out again.  Measures are parsed afterwards, as finding the
    stretches reads the rows once more.  ``instant`` is as in ``typed_records``.
    """
    measured_at = utc_instant(F.col("messdatum")) if instant is None else instant
    timed = where_computed(raw.withColumn("measured_at", measured_at), F.col("measured_at").isNotNull())
    return typed_records(timed.repartitionByRange("measured_at", DEVICE), F.col("measured_at"))


def winning_records(typed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One record per (device, instant): the latest arrival, then the largest id.

    With ``columns``, measures and addresses behind the last one of them are
    left out: they decide only between records that are equal up to there.

    A grouped max of a struct: partially aggregated before the shuffle.
    Records with an invalid instant form one group per device and are dropped
    after the aggregate, by a flag the aggregate computes; a filter on the
    instant itself would be pushed below the aggregate and parse every
    instant a second time.
    """
    payload = ["reading_id", "temperature", "humidity", "precipitation", "pressure", "_row_plz", "_row_strasse"]
    if columns is not None:
        payload = payload[:max([i for i, c in enumerate(payload) if c in columns], default=0) + 1]
    best = typed.groupBy("measured_at", DEVICE).agg(F.max(F.struct("received_at", *payload)).alias("_w"),
                                                   F.max(F.col("measured_at").isNotNull()).alias("_valid"))
    best = best.where(F.col("_valid"))
    return best.select(DEVICE, "measured_at", *[F.col("_w").getField(c).alias(c)
                                                for c in ["received_at", *payload]])


def enrich(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Site fields win over the record's own; devices absent from sites keep nulls."""
    site = clean_sites(sites).select(DEVICE, F.col("plz").alias("_site_plz"),
                                     F.col("strasse").alias("_site_strasse"), "lat", "lon",
                                     F.col("landuse").alias("_site_landuse"))
    joined = records.join(site, DEVICE, "left")
    plz = F.coalesce(F.col("_site_plz"), F.col("_row_plz"))
    strasse = F.coalesce(F.col("_site_strasse"), F.col("_row_strasse"))
    # A site's street is classified once, not for each of its records.
    landuse = F.when(F.col("_site_strasse").isNotNull(), F.col("_site_landuse")).otherwise(
        landuse_class(F.col("_row_strasse")))
    return joined.select("reading_id", DEVICE, "measured_at", "received_at", *MEASURES,
                         plz.alias("plz"), strasse.alias("strasse"), "lat", "lon",
                         landuse.alias("landuse"))


def ingest(raw: DataFrame, sites: DataFrame, columns: Sequence[str] = READING_COLUMNS) -> DataFrame:
    """The given columns of the typed readings; measures that aren't asked for aren't moved either."""
    if set(columns) <= {DEVICE, "measured_at", "received_at", "reading_id", *MEASURES}:
        return winning_records(typed_records(raw), columns).select(*columns)
    return enrich(winning_records(typed_records(raw)), sites).select(*columns)


def ingest_by_time(raw: DataFrame, sites: DataFrame, instant: Column | None = None) -> DataFrame:
    """The rows of ``ingest`` with their UTC day, laid out for writing into folders by day."""
    records = winning_records(records_by_time(raw, instant))
    return enrich(records, sites).withColumn("day", utc_day(F.col("measured_at")))


def readings_ingest(spark: SparkSession, tables_dir: str, columns: Sequence[str] = READING_COLUMNS) -> DataFrame:
    return ingest(read_table(spark, tables_dir, "sensor_readings"), read_table(spark, tables_dir, "sensor_sites"),
                  columns)


def quarantined(raw: DataFrame, instant: Column | None = None) -> DataFrame:
    """Raw records whose instant is invalid, with the reason; ``instant`` is as in ``typed_records``."""
    parsed = raw.withColumn("_instant", utc_instant(F.col("messdatum")) if instant is None else instant)
    return where_computed(parsed, F.col("_instant").isNull()).drop("_instant").withColumn(
        "reason", F.when(F.col("messdatum").isNull(), "missing instant").otherwise("invalid instant"))


def latest_records(rows: DataFrame, columns: list[str] = READING_COLUMNS) -> DataFrame:
    """The given columns of the record that arrived last, then has the largest id, per (device, instant)."""
    rest = [c for c in columns if c not in (DEVICE, "measured_at", "received_at", "reading_id")]
    best = rows.groupBy("measured_at", DEVICE).agg(F.max(F.struct("received_at", "reading_id", *rest)).alias("_w"))
    return best.select(*[F.col("_w").getField(c).alias(c) if c not in (DEVICE, "measured_at") else F.col(c)
                         for c in columns])


def merge_readings(spark: SparkSession, raw: DataFrame, sites: DataFrame, table_path: str,
                   quarantine_path: str | None = None) -> DataFrame:
    """Merge newly arrived records into the typed reading table by device and instant.

    The table is partitioned by UTC measurement day and only the days with new
    records are written again; re-running on the same input gives the same rows.
    """
    if quarantine_path:
        add_distinct(quarantined(raw), quarantine_path)
    fresh = ingest_by_time(raw, sites)
    current = read_newest_parts(spark, table_path, "day")
    if current is None:
        if typed_records(raw).where(F.col("measured_at").isNotNull()).isEmpty():
            return fresh.select(*READING_COLUMNS)
        write_next(fresh, table_path, ["day"])
    else:
        incoming = saved(fresh, "incoming-readings")
        if not incoming.isEmpty():
            touched = current.join(incoming.select("day").distinct(), "day", "left_semi")
            merged = latest_records(touched.unionByName(incoming)).withColumn("day", utc_day(F.col("measured_at")))
            write_next(merged.repartitionByRange("day", DEVICE, "measured_at"), table_path, ["day"])
    return read_newest_parts(spark, table_path, "day").select(*READING_COLUMNS)


def arrived_since(raw: DataFrame, table: DataFrame | None) -> DataFrame:
    """Raw records that arrived since the last one merged into ``table``.

    Records received at that very instant count again, which a merge by key
    doesn't mind; so do records without an arrival time.
    """
    last = table.agg(F.max("received_at")).first()[0] if table is not None else None
    if last is None:
        return raw
    return raw.where(F.col("empfangen_am").isNull() | (F.col("empfangen_am") >= F.lit(last)))


def run_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merges the records that arrived since the last run into the ``readings`` table, partitioned by UTC
    day, and invalid instants into ``quarantine``; returns the table."""
    target = output_dir(spark, "readings-ingest", out_dir)
    raw = arrived_since(read_table(spark, tables_dir, "sensor_readings"),
                        read_newest_parts(spark, f"{target}/readings", "day"))
    return merge_readings(spark, raw, read_table(spark, tables_dir, "sensor_sites"),
                          f"{target}/readings", f"{target}/quarantine")


def readings_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["temperature", "humidity", "precipitation", "pressure", "plz", "strasse", "lat", "lon"]
    return null_profile(readings_ingest(spark, tables_dir), [], cols)


def device_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = readings_ingest(spark, tables_dir)
    t = F.col("temperature")
    return r.groupBy(DEVICE, utc_day(F.col("measured_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.count(t).alias("n_temperature"),
        F.min(t).alias("min_temperature"), F.avg(t).alias("mean_temperature"),
        F.max(t).alias("max_temperature"), F.avg("humidity").alias("mean_humidity"),
        F.sum("precipitation").alias("total_precipitation"))

# ---------------------------------------------------------------- anomalies


def robust_scores(readings: DataFrame, approximate: bool = False) -> DataFrame:
    """Robust z-score of each reading's temperature within its device.

    z = 0.6745 (t - median) / MAD; 0 on every row of a device whose MAD is 0;
    null without a temperature otherwise.  Anomalous when |z| >= 3.5.
    """
    if approximate:
        med = approx_quantiles(readings, [DEVICE], "temperature", {"_med": 0.5}, count_name="_n")
        dev = readings.join(med.select(DEVICE, "_med"), DEVICE, "left")
        dev = dev.withColumn("_absdev", F.abs(F.col("temperature") - F.col("_med")))
        mad = approx_quantiles(dev, [DEVICE], "_absdev", {"_mad": 0.5}, count_name="_n")
    else:
        # Both exact passes run over (device, temperature) counts, which are far
        # fewer than the readings: temperatures repeat.
        counted = readings.where(F.col("temperature").isNotNull()).groupBy(DEVICE, "temperature").agg(
            F.count(F.lit(1)).alias("_copies"))
        counted = saved(counted, "temperature-counts")
        med = exact_quantiles(counted, [DEVICE], "temperature", {"_med": 0.5}, count_name="_n", weight="_copies")
        devs = counted.join(med.select(DEVICE, "_med"), DEVICE).select(
            DEVICE, F.abs(F.col("temperature") - F.col("_med")).alias("_absdev"), "_copies")
        mad = exact_quantiles(devs, [DEVICE], "_absdev", {"_mad": 0.5}, count_name="_n", weight="_copies")
    # One row per device; as a table its size is known when the join below is planned.
    centre = saved(med.select(DEVICE, "_med").join(mad.select(DEVICE, "_mad"), DEVICE, "left"), "device-centres")
    scored = readings.join(centre, DEVICE, "left")
    z = (F.when(F.col("_mad") == 0, F.lit(0.0))
          .when(F.col("temperature").isNotNull(),
                F.lit(Z_FACTOR) * (F.col("temperature") - F.col("_med")) / F.col("_mad")))
    return scored.select(*readings.columns, z.alias("zscore")).withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("zscore")) >= Z_THRESHOLD, F.lit(False)))


def stored_readings(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """The given columns of the typed readings, written once to the checkpoint folder.

    The scoring steps read them several times (median, deviations, MAD,
    differences); parsing and deduplicating the raw feed once is cheaper.
    """
    return saved(readings_ingest(spark, tables_dir, columns), "typed-readings")


def temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = robust_scores(stored_readings(spark, tables_dir, SCORED_COLUMNS))
    return scored.select(DEVICE, "measured_at", "temperature", "zscore", "is_anomaly")


def usual_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings with a temperature that isn't anomalous."""
    return temperature_anomalies(spark, tables_dir).where(F.col("temperature").isNotNull() & ~F.col("is_anomaly"))


def heat_island_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per city, day and land use, and how much warmer built-up places are than green ones.

    Each device counts once a day with its own mean, however often it measures.
    """
    sites = read_table(spark, tables_dir, "sensor_sites").select(
        DEVICE, "ort", landuse_class(F.col("strasse")).alias("landuse"))
    daily = usual_temperatures(spark, tables_dir).groupBy(DEVICE, utc_day(F.col("measured_at")).alias("day")).agg(
        F.avg("temperature").alias("_mean"))
    means = [F.avg(F.when(F.col("landuse") == use, F.col("_mean"))).alias(use) for use in ("urban", "green", "water")]
    return daily.join(sites, DEVICE).groupBy("ort", "day").agg(F.count(F.lit(1)).alias("n_devices"), *means).withColumn(
        "heat_island", F.col("urban") - F.col("green"))


def postcode_anomaly_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = stored_readings(spark, tables_dir, [DEVICE, "temperature", "plz"])
    scored = robust_scores(readings).where(F.col("plz").isNotNull())
    g = scored.groupBy("plz").agg(F.count(F.lit(1)).alias("n_readings"),
                                  F.count_if("is_anomaly").alias("n_anomalies"),
                                  F.count_distinct(DEVICE).alias("n_devices"))
    return g.select("plz", "n_readings", "n_anomalies",
                    (F.col("n_anomalies") / F.col("n_readings")).alias("anomaly_rate"), "n_devices")

# ---------------------------------------------------------------- trust scores


def quality_scores(scored: DataFrame, approximate: bool = False) -> DataFrame:
    """Missing, flat, noisy and outlying shares per device combined into a trust score."""
    diffs = previous_value(scored, [DEVICE], "measured_at", "temperature", utc_day(F.col("measured_at")),
                           out="_prev")
    diffs = diffs.withColumn("_absd", F.abs(F.col("temperature") - F.col("_prev")))
    # Differences repeat, so one pass over the readings leaves few rows for both the counts and the median.
    counted = diffs.groupBy(DEVICE, "_absd").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("temperature").alias("_temps"),
        F.count_if("is_anomaly").alias("_anomalies"))
    if approximate:
        noise = approx_quantiles(diffs, [DEVICE], "_absd", {"_noise": 0.5}, count_name="_nd")
    else:
        counted = saved(counted, "difference-counts")
        noise = exact_quantiles(counted, [DEVICE], "_absd", {"_noise": 0.5}, count_name="_nd", weight="_rows")
    flat = F.col("_absd").isNull() | (F.col("_absd") == 0)
    per_device = counted.groupBy(DEVICE).agg(
        F.sum("_rows").alias("n_readings"), F.sum("_temps").alias("_n_temp"),
        F.sum(F.col("_rows") - F.col("_temps")).alias("_missing"),
        F.sum(F.when(flat, F.col("_rows")).otherwise(0)).alias("_flat"), F.sum("_anomalies").alias("_outliers"))
    out = per_device.join(noise.select(DEVICE, "_noise"), DEVICE, "left")
    n = F.col("n_readings")
    missing = F.col("_missing") / n
    flat = F.col("_flat") / n
    outlier = F.col("_outliers") / n
    noise_score = F.when(F.col("_n_temp") == 0, F.lit(0.0)).otherwise(F.col("_noise"))
    capped = F.when(noise_score > 5, F.lit(5.0)).otherwise(noise_score)
    raw_trust = F.lit(100.0) - 40 * missing - 30 * flat - 20 * outlier - 2 * capped
    trust = F.when(noise_score.isNotNull(), F.when(raw_trust < 0, F.lit(0.0)).otherwise(raw_trust))
    return out.select(DEVICE, "n_readings", missing.alias("missing_rate"), flat.alias("flatline_rate"),
                      noise_score.alias("noise_score"), outlier.alias("outlier_rate"), trust.alias("trust_score"))


def sensor_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_sensor_job(spark, tables_dir)


def sensor_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_scores(robust_scores(stored_readings(spark, tables_dir, SCORED_COLUMNS)))


def approx_sensor_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trust scores with sketch medians: cheap for devices with tens of millions of rows."""
    scored = robust_scores(stored_readings(spark, tables_dir, SCORED_COLUMNS), approximate=True)
    return quality_scores(scored, approximate=True)


def run_sensor_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes typed readings with land use and anomaly flags (by UTC day) and the
    scores, least trusted first, as a delimited file; returns the scores."""
    target = output_dir(spark, "sensor-health", out_dir)
    readings = stored_readings(spark, tables_dir, READING_COLUMNS)
    scored = robust_scores(readings).withColumn("day", utc_day(F.col("measured_at")))
    write_parquet(scored, f"{target}/readings", ["day"], cluster_by=[DEVICE, "measured_at"])
    scored = spark.read.parquet(f"{target}/readings").drop("day")
    scores = quality_scores(scored)
    write_parquet(scores, f"{target}/scores")
    scores = spark.read.parquet(f"{target}/scores")
    write_delimited(scores.orderBy(F.col("trust_score").asc_nulls_first(), DEVICE), f"{target}/scores_csv",
                    sep=",", files=1)
    return scores

# ---------------------------------------------------------------- current values


def current_of(readings: DataFrame) -> DataFrame:
    """Per device, the reading with the latest instant (then arrival, then id)."""
    rest = [c for c in READING_COLUMNS if c not in (DEVICE, "measured_at", "received_at", "reading_id")]
    best = readings.groupBy(DEVICE).agg(
        F.max(F.struct("measured_at", "received_at", "reading_id", *rest)).alias("_c"))
    return best.select(DEVICE, *[F.col("_c").getField(c).alias(c)
                                 for c in ["reading_id", "measured_at", "received_at", *rest]])


def current_records(typed: DataFrame) -> DataFrame:
    """Per device, its current record straight from the typed ones: a single grouped max.

    The order is that of ``winning_records`` below the instant, so no
    deduplication by instant is needed first.  Null instants sort lowest.
    """
    rest = [c for c in typed.columns if c not in (DEVICE, "measured_at", "received_at", "reading_id")]
    order = ["measured_at", "received_at", "reading_id", *rest]
    best = typed.groupBy(DEVICE).agg(F.max(F.struct(*order)).alias("_c"))
    return best.select(DEVICE, *[F.col("_c").getField(c).alias(c) for c in order]).where(
        F.col("measured_at").isNotNull())


def current_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's current reading with the fields of its site."""
    current = enrich(current_records(typed_records(read_table(spark, tables_dir, "sensor_readings"))),
                     read_table(spark, tables_dir, "sensor_sites"))
    return current.select(DEVICE, *[c for c in READING_COLUMNS if c != DEVICE])


def upsert_current(spark: SparkSession, readings: DataFrame, table_path: str) -> DataFrame:
    """Merge readings into the current-values table; an older measurement never wins."""
    current = read_latest(spark, table_path)
    merged = current_of(readings if current is None else current.unionByName(current_of(readings)))
    write_next(merged, table_path)
    return read_latest(spark, table_path)


def run_current_values_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merges the devices' current readings into the ``current`` table and returns it."""
    target = output_dir(spark, "current-readings", out_dir)
    return upsert_current(spark, current_readings(spark, tables_dir), f"{target}/current")


def postcode_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_readings(spark, tables_dir).where(
        F.col("plz").isNotNull() & F.col("temperature").isNotNull())
    return cur.groupBy("plz").agg(F.count(F.lit(1)).alias("n_devices"),
                                  F.avg("temperature").alias("mean_temperature"))


def landuse_temperature_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_readings(spark, tables_dir).where(F.col("temperature").isNotNull())
    box = box_stats(cur, ["landuse"], "temperature")
    # Comparing classes needs at least two of them; the box table has one row per class.
    classes = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    return box.withColumn("_classes", classes).where(F.col("_classes") >= 2).drop("_classes")


def temperature_hexbin(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_readings(spark, tables_dir).where(
        F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("temperature").isNotNull())
    cells = hexbin_cells(cur, "lon", "lat", gridsize=25)
    return cells.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("n_points"),
                                                 F.avg("temperature").alias("mean_temperature"))
