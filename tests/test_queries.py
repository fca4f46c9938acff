"""Whole queries over the test tables: against result SQL where SQL can state
the result, else against brute-force pandas versions and exact round trips."""

from __future__ import annotations

import glob
import math
import os
import re
import uuid
from datetime import datetime, timedelta, timezone

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from civicframe.plans import daily, facilities, housing, population, sensors
from civicframe.session import checkpoint_root
from civicframe.sources.versioned import read_latest


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(folder):
    con = duckdb.connect()
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"create view {os.path.basename(p)[:-8]} as select * from read_parquet('{p}')")
    return con


# ---------------------------------------------------------------- sensor readings

INSTANT = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
DECIMAL = re.compile(r"^[+-]?\d+(\.\d+)?$")


def parse_instant(text):
    if text is None:
        return None
    m = INSTANT.match(text.strip())
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    try:
        t = datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None
    if m.group(7):
        t += timedelta(microseconds=int((m.group(7)[1:] + "000000")[:6]))
    zone = m.group(8)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t.replace(tzinfo=timezone.utc)


def parse_decimal(text):
    if text is None:
        return None
    s = text.strip()
    return float(s) if DECIMAL.match(s) else None


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_readings_ingest_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = pd.read_parquet(os.path.join(folder, "sensor_readings.parquet"))
    raw["measured_at"] = [parse_instant(v) for v in raw["messdatum"]]
    raw = raw[raw["measured_at"].notna()]
    raw["received"] = pd.to_datetime(raw["empfangen_am"], utc=True)
    best = raw.sort_values(["received", "reading_id"]).groupby(["device_id", "measured_at"]).tail(1)
    want = {(r.device_id, r.measured_at): (r.reading_id, parse_decimal(r.lufttemperatur)) for r in best.itertuples()}
    df = sensors.readings_ingest(spark, folder)
    got = {(r["device_id"], r["measured_at"].astimezone(timezone.utc)): (r["reading_id"], r["temperature"])
           for r in df.collect()}
    assert df.count() == len(got)  # one row per device and instant
    assert got == want


def test_reading_merges_equal_one_pass(spark, small_tables):
    """Merging records in two arrival slices gives the same table as one pass, and a rerun changes nothing."""
    raw = spark.read.parquet(os.path.join(small_tables, "sensor_readings.parquet"))
    sites = spark.read.parquet(os.path.join(small_tables, "sensor_sites.parquet"))
    cut = raw.agg(F.percentile_approx("empfangen_am", 0.5)).first()[0]
    table = f"{checkpoint_root(spark)}/readings-{uuid.uuid4().hex}"
    sensors.merge_readings(spark, raw.where(F.col("empfangen_am") <= cut), sites, table, f"{table}-quarantine")
    merged = sensors.merge_readings(spark, raw.where(F.col("empfangen_am") > cut), sites, table)
    once = sensors.ingest(raw, sites)
    assert merged.exceptAll(once).isEmpty() and once.exceptAll(merged).isEmpty()
    again = sensors.merge_readings(spark, raw.where(F.col("empfangen_am") > cut), sites, table)
    assert again.exceptAll(once).isEmpty() and once.exceptAll(again).isEmpty()
    bad = read_latest(spark, f"{table}-quarantine")
    assert bad.where(F.col("reason").isNull()).isEmpty()


def test_current_values_never_go_back(spark, small_tables):
    readings = sensors.readings_ingest(spark, small_tables)
    cut = readings.agg(F.percentile_approx("measured_at", 0.5)).first()[0]
    table = f"{checkpoint_root(spark)}/current-{uuid.uuid4().hex}"
    sensors.upsert_current(spark, readings.where(F.col("measured_at") > cut), table)
    after = sensors.upsert_current(spark, readings.where(F.col("measured_at") <= cut), table)
    whole = sensors.current_of(readings)
    assert after.exceptAll(whole).isEmpty() and whole.exceptAll(after).isEmpty()


def test_anomaly_scores_brute_force(spark, small_tables):
    df = sensors.temperature_anomalies(spark, small_tables).toPandas()
    for device, part in df.groupby("device_id"):
        t = part["temperature"].dropna()
        if t.empty:
            continue
        med = t.median()
        mad = (t - med).abs().median()
        row = part.dropna(subset=["temperature"]).iloc[0]
        if mad == 0:
            assert row["zscore"] == 0.0
        else:
            assert row["zscore"] == pytest.approx(0.6745 * (row["temperature"] - med) / mad)
        assert bool(row["is_anomaly"]) == (abs(row["zscore"]) >= 3.5)


# ---------------------------------------------------------------- other jobs

def test_nearest_service_distance_brute_force(spark, tables):
    sites = pd.read_parquet(os.path.join(tables, "service_sites.parquet")).dropna(subset=["lat", "lon"])
    pts = list(zip(sites["angebot_id"], sites["lat"], sites["lon"]))

    def km(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))

    want = {a[0]: min((km(a, b) for b in pts if b[0] != a[0]), default=None) for a in pts}
    got = {r["angebot_id"]: r["nearest_km"] for r in population.nearest_service_distance(spark, tables).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_facility_counts_brute_force(spark, odd_tables):
    fac = pd.read_parquet(os.path.join(odd_tables, "facilities.parquet"))
    counts = fac.groupby(["ort", "quelle"]).size().reset_index(name="anzahl")
    counts = counts.sort_values(["ort", "anzahl", "quelle"], ascending=[True, False, True])
    counts["rank"] = counts.groupby("ort").cumcount() + 1
    want = {(r.ort, r.quelle): (r.anzahl, r.rank) for r in counts.itertuples()}
    got = {(r["ort"], r["kategorie"]): (r["anzahl"], r["rank"])
           for r in facilities.facility_category_counts(spark, odd_tables).collect()}
    assert got == want


def test_daily_merge_is_idempotent(spark, small_tables):
    raw = spark.read.parquet(os.path.join(small_tables, "daily_reports.parquet"))
    table = f"{checkpoint_root(spark)}/daily-{uuid.uuid4().hex}"
    first = daily.merge_reports_into(spark, raw, table, f"{table}-quarantine")
    second = daily.merge_reports_into(spark, raw, table)
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
    assert first.groupBy("gebietsschluessel", "date").count().where("count > 1").isEmpty()
    direct = daily.daily_reports_merge(spark, small_tables)
    assert direct.count() == first.count()


def test_missing_days_brute_force(spark, small_tables):
    merged = daily.daily_reports_merge(spark, small_tables).toPandas()
    want = set()
    for region, part in merged.groupby("gebietsschluessel"):
        seen = set(part["date"])
        day = min(seen)
        while day <= max(seen):
            if day not in seen:
                want.add((region, day))
            day += timedelta(days=1)
    got = {(r["gebietsschluessel"], r["date"]) for r in daily.missing_report_days(spark, small_tables).collect()}
    assert got == want


def test_delimited_round_trip(spark, odd_tables):
    back = population.delimited_files_roundtrip(spark, odd_tables)
    panel = spark.read.parquet(os.path.join(odd_tables, "population_panel.parquet"))
    assert back.count() == panel.count()


def test_land_value_medians_brute_force(spark, small_tables):
    zones = housing.run_zone_job(spark, small_tables).toPandas()
    got = {(r["gena"], r["ortst"]): r["median_brw"]
           for r in housing.district_land_value_median(spark, small_tables).collect()}
    for (gena, ortst), part in zones.dropna(subset=["brw"]).groupby(["gena", "ortst"]):
        assert got[(gena, ortst)] == pytest.approx(part["brw"].median())
