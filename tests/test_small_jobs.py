"""Jobs over a few made-up rows whose results are worked out by hand or by a plain loop."""

from __future__ import annotations

import itertools
import json
import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicframe.operators.geo import hexbin_cells
from civicframe.operators.series import ordered, pct_change, rolling_mean, series_features
from civicframe.plans import daily, facilities, housing, population, schools, sensors
from civicframe.session import scratch_path

PANEL = "jahr long, stadt string, stadtteil_nr long, stadtteil string, einwohner long, mit_migration long, " \
        "ohne_migration long"
SITES = "angebot_id long, lat double, lon double, angebotstyp string, name string, traeger string, stadt string, " \
        "stadtteil string, stadtteil_nr long"
READINGS = "reading_id long, device_id string, messdatum string, empfangen_am timestamp, lufttemperatur string, " \
           "relative_luftfeuchtigkeit string, niederschlag string, luftdruck string, plz string, strasse string"
DEVICES = "device_id string, standort string, strasse string, plz string"


def landed(spark, **tables):
    """A folder holding the given (rows, schema) pairs as landed tables."""
    folder = scratch_path(spark, "landed")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def near(value):
    return pytest.approx(value, rel=1e-9)


# ---------------------------------------------------------------- population and services


@pytest.fixture(scope="module")
def city(spark):
    panel = [(2020, "A", 1, "Nord", 1000, 100, 900), (2021, "A", 1, "Nord", 1100, 165, 935),
             (2020, "A", 2, "Süd", 500, 250, 250), (2021, "A", 2, "Süd", 400, 240, 160),
             (2021, "A", 2, "Süd", 400, 240, 160),  # a repeated row counts once
             (2020, "B", 1, "Ost", 0, 0, 0)]
    sites = [(1, 51.0, 6.0, "Beratung", "a", "t", "A", "Nord", 1), (2, 53.0, 8.0, "Beratung", "b", "t", "A", "Nord", 1),
             (3, 52.0, 10.0, "Sprachkurs", "c", "t", "A", "Nord", 1), (4, 1.0, 1.0, "Beratung", "d", "t", "A", "?", None)]
    return landed(spark, population_panel=(panel, PANEL), service_sites=(sites, SITES))


def test_share_is_a_ratio_of_sums(spark, city):
    rows = {(r["stadt"], r["jahr"]): r for r in population.migration_share_by_year(spark, city).collect()}
    assert rows["A", 2020]["migration_share"] == near(350 / 1500)
    assert rows["A", 2021]["migration_share"] == near(405 / 1500)
    assert rows["B", 2020]["migration_share"] is None


def test_coverage_takes_the_latest_year_and_counts_missing_services_as_none(spark, city):
    rows = {(r.stadt, r.stadtteil_nr): r for r in population.coverage_table(spark, city).collect()}
    assert {r.jahr for k, r in rows.items() if k[0] == "A"} == {2021}
    north, south = rows["A", 1], rows["A", 2]
    assert north.service_count == 3 and north.type_counts == {"Beratung": 2, "Sprachkurs": 1}
    assert north.service_per_10k == near(3 / 1100 * 10_000)
    assert south.service_count == 0 and south.service_per_10k == 0.0


def test_history_of_the_largest_districts(spark, city):
    rows = population.top_districts_history(spark, city, k=1).where("stadt = 'A'").collect()
    assert sorted((r.stadtteil_nr, r.jahr, r["rank"], r.migration_share) for r in rows) == [
        (1, 2020, 1, 0.1), (1, 2021, 1, 0.15)]


def test_growth_starts_with_the_second_year(spark, city):
    rows = {r.stadtteil_nr: r for r in population.district_share_growth(spark, city).where("stadt = 'A'").collect()}
    assert {r.jahr for r in rows.values()} == {2021} and rows.keys() == {1, 2}
    assert rows[1].growth_total == near(0.1) and rows[1].prev_share == near(0.1) and rows[1].prev_migration == 100
    assert rows[2].growth_total == near(-0.2)


def test_centroids_per_type_and_city(spark, city):
    rows = {r.angebotstyp: r for r in population.service_centroids(spark, city).where("stadt = 'A'").collect()}
    assert (rows["Sprachkurs"].n_sites, rows["Sprachkurs"].lat, rows["Sprachkurs"].lon) == (1, 52.0, 10.0)
    assert rows["ALL"].n_sites == 4 and rows["ALL"].lat == near((51 + 53 + 52 + 1) / 4)


def test_holdout_split_follows_the_digest_of_the_key(spark):
    import hashlib
    rows = spark.range(500).select(F.lit("A").alias("city"), "id")
    got = {r.id: r.split for r in rows.select("id", population.holdout_split(rows, ["city", "id"]).alias("split")).collect()}
    want = {i: "test" if int(hashlib.md5(f"42:A:{i}".encode()).hexdigest()[:16], 16) < 0.2 * 2 ** 64 else "train"
            for i in range(500)}
    assert got == want and 60 < list(got.values()).count("test") < 140

# ---------------------------------------------------------------- models

# ---------------------------------------------------------------- daily series


def test_features_count_rows_not_days(spark):
    days = [date(2021, 1, 1) + timedelta(days=2 * i) for i in range(5)]
    df = spark.createDataFrame([("r", d, x) for d, x in zip(days, [1.0, 2.0, None, 0.0, 8.0])], "k string, d date, x double")
    w = ordered(["k"], "d")
    rows = df.select("d", F.lag("x", 2).over(w).alias("lag"), rolling_mean(F.col("x"), ["k"], "d", 2).alias("mean"),
                     pct_change(F.col("x"), ["k"], "d", 1).alias("growth")).orderBy("d").collect()
    assert [r.lag for r in rows] == [None, None, 1.0, 2.0, None]
    assert [r.mean for r in rows] == [None, 1.5, None, None, 4.0]
    assert [r.growth for r in rows] == [None, 1.0, None, None, None]  # nulls, then an earlier value of 0


@pytest.fixture(scope="module")
def frame(spark):
    """Forty days of a made-up incidence in one region."""
    start = date(2021, 1, 4)  # a Monday
    rows = [("r", start + timedelta(days=i), float(i * i % 17 + 1)) for i in range(40)]
    clean = spark.createDataFrame(rows, "gebietsschluessel string, date date, inzidenz_7d double")
    return daily.forecasting_frame(clean), [r[2] for r in rows], start


def test_supervised_frame(frame):
    df, x, start = frame
    for i, r in enumerate(df.orderBy("date").collect()):
        assert (r.x, r.naive, r.dow) == (x[i], x[i], i % 7)
        assert r.label == (x[i + 7] if i + 7 < 40 else None)
        assert r.lag_14 == (x[i - 14] if i >= 14 else None)
        assert [r[f"dow_{d}"] for d in range(7)] == [int(d == i % 7) for d in range(7)]


def test_folds_and_baselines(frame):
    df, x, start = frame
    folds = daily.expanding_folds(df)
    complete = list(range(7, 33))  # a lag of seven rows before, a label seven rows after
    size = len(complete) // 6
    got = {}
    for r in folds.select("fold", "date", "role").collect():
        got.setdefault((r.fold, r.role), set()).add((r.date - start).days)
    scores = {(r.fold, r.model): r for r in daily.baselines(folds).collect()}
    for fold in range(5):
        first = len(complete) - (5 - fold) * size
        test = complete[first:first + size]
        assert got[fold, "test"] == set(test) and got[fold, "train"] == set(complete[:first])
        errors = [abs(x[i + 7] - x[i]) for i in test]
        assert scores[fold, "naive"].mae == near(np.mean(errors))
        assert scores[fold, "naive"].mape == near(np.mean([e / x[i + 7] for e, i in zip(errors, test)]) * 100)
        assert scores[fold, "seasonal_naive"].mae == near(np.mean([abs(x[i + 7] - x[i - 7]) for i in test]))


def test_leaderboard_ranks_by_mean_error(spark):
    scores = spark.createDataFrame([("r", 0, "b", 7, 1.0, 10.0), ("r", 1, "b", 7, 3.0, None), ("r", 0, "a", 7, 2.0, 5.0),
                                    ("r", 0, "c", 7, 1.5, 5.0)],
                                   "gebietsschluessel string, fold int, model string, n_test long, mae double, mape double")
    rows = daily.leaderboard(scores).orderBy("rank").collect()
    assert [(r.model, r.n_folds, r.mae, r.mape) for r in rows] == [("c", 1, 1.5, 5.0), ("a", 1, 2.0, 5.0), ("b", 2, 2.0, 10.0)]


def test_cleaning_job_repairs_flags_and_reports(spark):
    schema = "gebietsschluessel string, datum string, eingang timestamp, " + ", ".join(f"{m} string" for m in daily.MEASURES)
    def report(day, hour, cases):
        return ("r", day, datetime(2021, 3, 1, hour), cases, *["1"] * (len(daily.MEASURES) - 1))
    folder = landed(spark, daily_reports=([report("3.2.2021", 1, "5"), report("3.2.2021", 2, "1.005"), report("04.02.2021", 1, "900"),
                                          report("2021-02-06", 1, "1.100"), report("31.2.2021", 1, "7"), report(None, 1, "7")], schema))
    out = scratch_path(spark, "cleaned")
    rows = daily.run_cleaning_job(spark, folder, out).orderBy("date").collect()
    assert [(r.date.day, r.faelle_kumulativ, r.post_cutoff) for r in rows] == [(3, 1005.0, 0), (4, 1005.0, 0), (6, 1100.0, 1)]
    assert spark.read.parquet(f"{out}/cleaning_report").first().asDict() == {
        "gebietsschluessel": "r", "n_rows": 6, "invalid_dates": 2, "duplicate_dates": 1, "missing_dates": 1, "n_violations": 1}

# ---------------------------------------------------------------- sensors


def reading(i, device, instant, received, temperature, plz="1"):
    return (i, device, instant, datetime(2024, 7, 1, received), temperature, "50", "0", "1000", plz, "Platz")


def test_site_fields_win_over_the_records_own(spark):
    folder = landed(spark, sensor_readings=([reading(1, "a", "2024-07-01 10:00:00", 11, "20"), reading(2, "b", "2024-07-01 10:00:00", 11, "20")], READINGS),
                    sensor_sites=([("a", "51.2, 6.7", "Parkallee", None)], DEVICES))
    rows = {r.device_id: r for r in sensors.readings_ingest(spark, folder).collect()}
    assert (rows["a"].strasse, rows["a"].plz, rows["a"].lat) == ("Parkallee", "1", 51.2)
    assert (rows["b"].strasse, rows["b"].plz, rows["b"].lat) == ("Platz", "1", None)


def test_ingest_and_current_values_over_two_runs(spark):
    sites = ([("a", "51.2, 6.7", "Parkallee", "9")], DEVICES)
    first = [reading(1, "a", "2024-07-01 10:00:00", 12, "20"), reading(2, "a", "2024-07-02 10:00:00", 11, "21"),
             reading(3, "a", "bald", 12, "22")]
    later = [reading(4, "a", "2024-07-01T12:00:00+02:00", 13, "25"), reading(5, "c", "gestern", 13, "1")]
    readings_out, current_out = scratch_path(spark, "readings"), scratch_path(spark, "current")
    one = landed(spark, sensor_readings=(first, READINGS), sensor_sites=sites)
    both = landed(spark, sensor_readings=(first + later, READINGS), sensor_sites=sites)
    sensors.run_ingest_job(spark, one, readings_out)
    for _ in range(2):  # the second run of the same input changes nothing
        table = sensors.run_ingest_job(spark, both, readings_out)
        assert sorted((r.reading_id, r.temperature) for r in table.collect()) == [(2, 21.0), (4, 25.0)]
        bad = sensors.read_latest(spark, f"{readings_out}/quarantine").collect()
        assert sorted(r.reading_id for r in bad) == [3, 5]
    days = {(r.version, r.day.day) for r in spark.read.parquet(f"{readings_out}/readings").where("version < 2").collect()}
    assert days == {(0, 1), (0, 2), (1, 1)}  # the day without new records isn't written again
    sensors.run_current_values_job(spark, one, current_out)
    current = sensors.run_current_values_job(spark, both, current_out).collect()
    assert [(r.device_id, r.reading_id, r.temperature, r.plz) for r in current] == [("a", 2, 21.0, "9")]


def test_trust_scores(spark):
    """Five readings of one device: one missing, one repeated value, one outlier."""
    start = datetime(2024, 7, 1, 22)
    values = [(20.0, False), (20.0, False), (None, False), (21.0, False), (30.0, True)]
    rows = [("a", start + timedelta(hours=i), t, odd) for i, (t, odd) in enumerate(values)]
    scored = spark.createDataFrame(rows, "device_id string, measured_at timestamp, temperature double, is_anomaly boolean")
    r = sensors.quality_scores(scored).first()
    # Differences to the previous row: none, 0, none, none, 9; those absent or 0 count as flat.
    assert (r.missing_rate, r.flatline_rate, r.outlier_rate, r.noise_score) == (0.2, 0.8, 0.2, 4.5)
    assert r.trust_score == near(100 - 40 * 0.2 - 30 * 0.8 - 20 * 0.2 - 2 * 4.5)


def test_hexagons_are_the_nearest_centres(spark):
    rng = np.random.default_rng(4)
    points = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(0, 10, (200, 2)))]
    df = spark.createDataFrame(points, "id int, x double, y double")
    xs, ys = [p[1] for p in points], [p[2] for p in points]
    pad = (max(xs) - min(xs)) * 1e-9
    x0, sx, sy = min(xs) - pad, (max(xs) - min(xs) + 2 * pad) / 5, (max(ys) - min(ys)) / 2
    centres = [(i + h, j + h) for i in range(-1, 7) for j in range(-1, 4) for h in (0, 0.5)]
    for r in hexbin_cells(df, "x", "y", gridsize=5).collect():
        u, v = (r.x - x0) / sx, (r.y - min(ys)) / sy
        i, j = min(centres, key=lambda c: (u - c[0]) ** 2 + 3 * (v - c[1]) ** 2)
        assert (r.cell_x, r.cell_y) == (near(x0 + i * sx), pytest.approx(min(ys) + j * sy, abs=1e-9))

# ---------------------------------------------------------------- housing


def test_zone_pages(spark):
    def page(i, hour, *features):
        return (i, 7, "Nord", 1, datetime(2024, 1, 1, hour), json.dumps({"features": [{"attributes": f} for f in features]}))
    schema = "seiten_id long, layer_id long, gena_filter string, seite long, abgerufen_am timestamp, payload string"
    old = page(1, 1, {"GENA": "N", "ORTST": "x", "PLZ": "1", "BRW": 1, "BRWZNR": "1"})
    new = page(2, 2, {"GENA": "N", "ORTST": "x", "PLZ": 40213, "BRW": "1.688,20", "BRWZNR": "2"},
               {"GENA": "N", "ORTST": "x", "PLZ": "1", "BRW": "k.A.", "BRWZNR": "3"}, {"GENA": "N", "ORTST": "y", "BRW": 227})
    rows = housing.run_zone_job(spark, landed(spark, land_value_pages=([old, new], schema))).orderBy("feature_index").collect()
    assert [(r.feature_index, r.plz, r.brwznr, r.brw) for r in rows] == [(0, "40213", "2", 1688.2), (2, None, None, 227.0)]
    with pytest.raises(ValueError, match="no land-value zone"):
        housing.run_zone_job(spark, landed(spark, land_value_pages=([page(1, 1)], schema)))


def test_sheets_become_records(spark):
    cells = [(4, 3, "Türkei"), (4, 4, "darunter EU"), (4, 5, "Neu\nseeland"), (4, 6, "Polen"), (5, 0, "011 Alt  Stadt"), (5, 1, "1.000"),
             (5, 3, "500"), (5, 4, "9"), (5, 5, "-"), (5, 6, "250"), (6, 0, "Summe"), (6, 1, "1.000"), (6, 3, "500")]
    folder = landed(spark, sheet_cells=([("2020", *c) for c in cells], "blatt string, zeile long, spalte long, wert string"))
    rows = housing.nationality_records(spark, folder).orderBy("nationality").collect()
    assert [(r.stadtteil_code, r.stadtteil_name, r.ausl_total, r.nationality, r["count"]) for r in rows] == [
        ("011", "Alt Stadt", 1000, "Neu seeland", None), ("011", "Alt Stadt", 1000, "Polen", 250), ("011", "Alt Stadt", 1000, "Türkei", 500)]
    top = housing.nationality_top3_share(spark, folder).first()
    assert top.top3_share == near(0.75) and top.top_nationality == "Türkei"


def test_crime_totals_and_supply(spark):
    pages = [("d", "A", 2022, 2, "Im Jahr wurden insgesamt 81.570 Straftaten erfasst"), ("d", "A", 2022, 1, "Bericht"),
             *[("e", "A", 2023, page, "insgesamt 5 Straftaten" if page == 11 else "Text") for page in range(1, 12)]]
    supply = [("A", "2020 ", "1.000", "10,5", "80"), ("A", "2021", "-", "1", "80"), ("A", "Summe", "1", "1", "1")]
    folder = landed(spark, report_pages=(pages, "dokument string, stadt string, jahr long, seite long, text string"),
                    housing_supply=(supply, "stadt string, jahr string, wohnungsbestand string, bauueberhang string, durchschnittliche_wohnflaeche string"))
    assert [tuple(r) for r in housing.crime_totals_from_reports(spark, folder).collect()] == [("d", "A", 2022, 81570.0)]
    assert [tuple(r) for r in housing.housing_supply_clean(spark, folder).collect()] == [("A", 2020, 1000.0, 10.5, 80.0)]

# ---------------------------------------------------------------- schools, facilities, accidents


def test_school_job_writes_its_tables(spark):
    rows = [("2024", "A", " 12 Nord ", "20", "30", "45", "5"), ("2024", "A", "Süd", "-", "", "0", "0"), ("2024", "A", "13 Ost", "0", "0", "1", "2")]
    folder = landed(spark, school_counts=(rows, "schuljahr string, stadt string, stadtteil string, maennlich string, weiblich string, deutsch string, nichtdeutsch string"))
    out = scratch_path(spark, "schools")
    found = {r.district_name: r for r in schools.run_school_job(spark, folder, out).collect()}
    assert (found["Nord"].district_code, found["Nord"].total_students, found["Nord"].male_share, found["Nord"].non_german_share) == (12, 50, 0.4, 0.1)
    assert (found["Süd"].district_code, found["Süd"].male_share, found["Süd"].non_german_share) == (None, 0.0, 0.0)
    assert found["Ost"].male_share == 0.0 and found["Ost"].non_german_share is None
    top = spark.read.parquet(f"{out}/top_districts").where("ranking = 'total_students' and rank = 1").first()
    assert (top.district_name, top.value) == ("Nord", 50.0)
    assert spark.read.option("header", True).csv(f"{out}/summary_stats").where("measure = 'total_students'").count() == 1


def test_toilet_ratio(spark):
    schema = "stadtbezirk string, ort string, kategorie string, anzahl long"
    counts = [("N", "A", "toiletten", 4), ("N", "A", "toiletten-barrierefrei", 1), ("S", "A", "toiletten", 0), ("S", "A", "toiletten-barrierefrei", 2)]
    rows = facilities.category_ratio(spark.createDataFrame(counts, schema)).collect()
    assert [(r.stadtbezirk, r.barrierefrei, r.toiletten, r.ratio) for r in rows] == [("N", 1, 4, 0.25)]


def test_series_features_of_several_columns(spark):
    rows = [("k", i, a, b) for i, (a, b) in enumerate([(2.0, 1.0), (None, 2.0), (3.0, 4.0), (6.0, 0.0), (9.0, 5.0)])]
    df = spark.createDataFrame(rows, "k string, t long, a double, b double")
    chosen = {"lags": [2], "windows": [2], "periods": [1]}
    plain = series_features(df, ["k"], "t", {"a": "a_", "b": "b_"}, **chosen).orderBy("t").collect()
    filled = series_features(df, ["k"], "t", {"a": "a_"}, **chosen, fill=True).orderBy("t").collect()
    assert [r.a_lag_2 for r in plain] == [None, None, 2.0, None, 3.0]
    assert [r.b_roll_mean_2 for r in plain] == [None, 1.5, 3.0, 2.0, 2.5]
    assert [r.a_pct_change_1 for r in plain] == [None, None, None, 1.0, 0.5]
    assert [r.b_pct_change_1 for r in plain] == [None, 1.0, 1.0, -1.0, None]
    assert [r.a_pct_change_1 for r in filled] == [None, 0.0, 0.5, 1.0, 0.5]
    assert filled[0].__fields__ == ["k", "t", "a", "b", "a_lag_2", "a_roll_mean_2", "a_pct_change_1"]
