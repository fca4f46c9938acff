"""Rows that are rare in delivered tables but must not change or break a job's result."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from civicframe.operators.forecast import line_fit
from civicframe.operators.series import lagged_correlation
from civicframe.operators.stats import correlation_matrix
from civicframe.plans import daily, facilities, sensors
from civicframe.session import scratch_path
from civicframe.sources.versioned import read_latest
from civicframe.streaming import readings


def test_constant_columns_have_no_correlation(spark):
    rows = spark.range(0, 196, 1, 4).select(F.lit("s").alias("k"), "id", F.lit(1.1).alias("flat"),
                                            F.sin("id").alias("wave"))
    found = {(r.column_a, r.column_b): r.r for r in correlation_matrix(rows, ["k"], ["flat", "wave"]).collect()}
    assert found["flat", "wave"] is None and found["flat", "flat"] is None and found["wave", "wave"] == 1.0
    assert {r.r for r in lagged_correlation(rows, ["k"], "id", [("wave", "flat")], 2).collect()} == {None}
    fit = line_fit(rows, ["k"], "flat", "wave").first()
    assert fit.slope is None and fit.r2 is None
    assert line_fit(rows, ["k"], "wave", "flat").first().r2 is None


def test_quarantine_keeps_null_dates_and_reruns_change_nothing(spark, small_tables):
    raw = spark.read.parquet(f"{small_tables}/daily_reports.parquet")
    table = scratch_path(spark, "daily")
    for _ in range(2):
        daily.merge_reports_into(spark, raw, table, f"{table}-bad")
    bad = raw.where(daily.day_first_date(F.col("datum")).isNull())
    assert bad.where("datum is null").count() > 0
    assert read_latest(spark, f"{table}-bad").count() == bad.distinct().count()


def test_categories_that_differ_in_case_stay_apart(spark):
    fac = spark.createDataFrame([("O", "1", "kita"), ("O", "1", "Kita"), ("O", "2", "Kita"), ("O", None, "Bad")],
                                "ort string, stadtbezirk string, kategorie string")
    counts = facilities.district_counts(fac, facilities.categories(fac))
    found = {(r.stadtbezirk, r.kategorie): r.anzahl for r in counts.collect()}
    assert found == {("1", "kita"): 1, ("1", "Kita"): 1, ("1", "Bad"): 0,
                     ("2", "kita"): 0, ("2", "Kita"): 1, ("2", "Bad"): 0}
    pairs = {(r.kategorie_a, r.kategorie_b): (r.n_boroughs, r.r) for r in facilities.co_location(counts).collect()}
    assert len(pairs) == 6 and pairs["kita", "kita"] == (2, 1.0) and pairs["Kita", "kita"] == (2, None)


def test_stream_survives_a_batch_without_valid_instants(spark, small_tables):
    folder = scratch_path(spark, f"landing-{uuid.uuid4().hex}")
    raw = spark.read.schema(readings.RAW_SCHEMA).parquet(f"{small_tables}/sensor_readings.parquet").limit(5)
    raw.withColumn("messdatum", F.lit("ungueltig")).coalesce(1).write.parquet(folder)
    sites = spark.read.parquet(f"{small_tables}/sensor_sites.parquet")
    stream = readings.start_readings_stream(spark, folder, sites, f"{folder}-table", f"{folder}-state")
    stream.awaitTermination(120)
    assert stream.exception() is None
    assert spark.read.parquet(f"{folder}-table/quarantine").count() == 5


def test_files_that_landed_together_are_one_batch(spark, small_tables):
    folder = scratch_path(spark, "landing")
    raw = spark.read.schema(readings.RAW_SCHEMA).parquet(f"{small_tables}/sensor_readings.parquet")
    raw.repartition(3).write.parquet(folder)
    sites = spark.read.parquet(f"{small_tables}/sensor_sites.parquet")
    readings.start_readings_stream(spark, folder, sites, f"{folder}-table", f"{folder}-state").awaitTermination()
    assert [r.batch_id for r in spark.read.parquet(f"{folder}-table/readings").select("batch_id").distinct().collect()] == [0]
    hours = readings.read_hourly_table(spark, f"{folder}-table")
    expected = readings.hourly_aggregates(sensors.ingest(raw, sites)).select(*hours.columns)
    assert hours.count() == expected.count() and hours.select("device_id", "hour_start", "n_readings").exceptAll(
        expected.select("device_id", "hour_start", "n_readings")).isEmpty()


def test_a_batch_amends_its_hours_with_one_shuffle(spark, capsys):
    """The readings are made up: batch 1 corrects one, adds one, and brings one that an earlier arrival outdoes."""
    rows = [("a", "2024-05-01 10:05:00", "2024-05-01 10:06:00", 1, 10.0, 0),
            ("a", "2024-05-01 10:25:00", "2024-05-01 10:26:00", 2, 20.0, 0),
            ("a", "2024-05-01 11:05:00", "2024-05-01 11:06:00", 3, 30.0, 0),
            ("b", "2024-05-01 10:05:00", "2024-05-03 10:06:00", 4, 40.0, 0),
            ("a", "2024-05-01 10:05:00", "2024-05-02 10:06:00", 5, 12.0, 1),
            ("a", "2024-05-01 10:45:00", "2024-05-02 10:06:00", 6, None, 1),
            ("b", "2024-05-01 10:05:00", "2024-05-02 10:06:00", 7, 41.0, 1)]
    stored = spark.createDataFrame(rows, "device_id string, measured_at string, received_at string, "
                                         "reading_id long, temperature double, batch_id int")
    stored = stored.withColumns({c: F.col(c).cast("timestamp") for c in ("measured_at", "received_at")})
    hours = readings.amended_hours(stored, 1)
    hours.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    found = sorted((r.device_id, r.hour_start.hour, *r[2:]) for r in hours.collect())
    assert [(d, *rest) for d, _, *rest in found] == [("a", 3, 2, 16.0, 12.0, 20.0), ("b", 1, 1, 40.0, 40.0, 40.0)]


def test_quarantine_parses_each_instant_once(spark, capsys):
    """The instants are made up; a filter that repeats their parsing names the pattern several times."""
    rows = [(1, "2024-05-01T10:00:00Z"), (2, "ungueltig"), (3, None)]
    bad = sensors.quarantined(spark.createDataFrame(rows, "id int, messdatum string"))
    assert sorted(bad.collect()) == [(2, "ungueltig", "invalid instant"), (3, None, "missing instant")]
    bad.explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter" in line]
    assert not any("RLIKE" in line for line in filters)


def test_trust_scores_read_the_readings_once(spark, small_tables):
    scored = sensors.robust_scores(sensors.stored_readings(spark, small_tables, sensors.SCORED_COLUMNS))
    files = sensors.quality_scores(scored).inputFiles()
    assert files and all("/difference-counts-" in file for file in files)
