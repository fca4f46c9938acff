"""District profile, climate and representation, and reports' revisions, against plain versions."""

from __future__ import annotations

import random
from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from civicframe.functions.text import recode
from civicframe.operators.geo import points_in_areas
from civicframe.plans import daily, districts, housing, population, schools, sensors
from civicframe.session import scratch_path
from civicframe.sources.tables import read_table


def inside(ring, lat, lon):
    ring = [p for p in ring if p and p[0] is not None and p[1] is not None]
    odd = False
    for (la, lo), (lb, lp) in zip(ring, ring[1:] + ring[:1]):
        if (la <= lat) != (lb <= lat) and lo + (lat - la) / (lb - la) * (lp - lo) > lon:
            odd = not odd
    return odd


def test_points_in_areas_of_any_size(spark):
    rng = random.Random(3)
    rings = {i: [(rng.uniform(-1, 1) * 10 ** -(i % 4) + 50, rng.uniform(-1, 1) * 10 ** -(i % 4) + 7)
                 for _ in range(rng.randint(3, 7))] for i in range(24)}
    rings |= {90: [], 91: None, 92: [(50.0, 7.0), None, (None, 7.5), (50.5, 7.0), (50.5, 7.5), (50.0, 7.0)],
              93: [(-80.0, -170.0), (-80.0, 170.0), (80.0, 170.0), (80.0, -170.0)]}
    points = [(i, 50 + rng.gauss(0, 0.3), 7 + rng.gauss(0, 0.3)) for i in range(300)] + [(900, None, 7.0)]
    areas = spark.createDataFrame(list(rings.items()), "area long, grenze array<struct<lat: double, lon: double>>")
    got = points_in_areas(spark.createDataFrame(points, "id long, lat double, lon double"), "id", areas, ["area"],
                          "grenze").collect()
    want = {(i, a) for i, lat, lon in points if lat is not None for a, ring in rings.items() if inside(ring or [], lat, lon)}
    assert len(want) > 300 and set(map(tuple, got)) == want and len(got) == len(want)


def test_recode_keeps_or_replaces_other_values(spark):
    rows = spark.createDataFrame([("a",), ("A",), (None,)], "v string")
    kept = [r[0] for r in rows.select(recode(F.col("v"), {"a": "x"})).collect()]
    replaced = [r[0] for r in rows.select(recode(F.col("v"), {"a": "x"}, "other")).collect()]
    assert kept == ["x", "A", None] and replaced == ["x", "other", None]


def test_profile_equals_pandas(spark, tables):
    rows = districts.run_profile_job(spark, tables, folder := scratch_path(spark, "profile")).toPandas()
    cover = population.coverage_table(spark, tables).toPandas()
    assert len(rows) == len(cover) and not rows.duplicated(["stadt", "stadtteil_nr"]).any()
    foreign = housing.nationality_top3_share(spark, tables).toPandas()
    pupils = schools.school_composition(spark, tables).toPandas()
    pupils = pupils[pupils.schuljahr == pupils.schuljahr.max()]
    places = read_table(spark, tables, "facilities").toPandas()
    values = housing.district_land_value_median(spark, tables).toPandas()
    for r in rows.itertuples():
        mine = foreign[(foreign.blatt == f"{r.stadt}_{r.jahr}_Tab5") & (foreign.stadtteil_code.astype(int) == r.stadtteil_nr)]
        if len(mine) and r.einwohner > 0:
            assert r.foreign_share == pytest.approx(mine.ausl_total.sum() / r.einwohner)
        else:
            assert pd.isna(r.foreign_share)
        school = pupils[(pupils.stadt == r.stadt) & (pupils.district_code == r.stadtteil_nr)]
        assert (r.pupils == school.total_students.sum()) if len(school) else pd.isna(r.pupils)
        assert r.n_facilities == ((places.ort == r.stadt)
                                  & (places.statistischer_bezirk_nr.astype(int) == r.stadtteil_nr)).sum()
        land = values[(values.gena == r.stadt) & (values.ortst == r.stadtteil)].median_brw
        assert (r.median_land_value == land.iloc[0]) if len(land) else pd.isna(r.median_land_value)
    assert rows[["foreign_share", "pupils", "median_land_value"]].notna().any().all() and rows.n_facilities.sum() > 0

    pairs = spark.read.parquet(f"{folder}/trait_correlation").toPandas()
    traits = sorted(set(rows.columns) - {"stadt", "stadtteil", "stadtteil_nr", "jahr"})
    assert len(traits) == 8 and len(pairs) == 36 * rows.stadt.nunique()
    for r in pairs.itertuples():
        both = rows[rows.stadt == r.stadt][[r.column_a, r.column_b]].astype(float).dropna()
        assert r.n_pairs == len(both)
        if len(both) < 2 or both.iloc[:, 0].nunique() < 2 or both.iloc[:, 1].nunique() < 2:
            assert pd.isna(r.r)
        else:
            assert r.r == pytest.approx(both.iloc[:, 0].corr(both.iloc[:, 1]), abs=1e-9)


def test_representation_averages_one_over_residents(spark, tables):
    rows = districts.facility_representation(spark, tables).toPandas()
    cover = population.coverage_table(spark, tables).toPandas()[["stadt", "stadtteil_nr", "einwohner"]]
    rows = rows.merge(cover, on=["stadt", "stadtteil_nr"])
    assert "Toiletten" in set(rows.kategorie) and "toiletten" not in set(rows.kategorie)
    known = rows[rows.representation.notna()]
    assert len(known) and len(rows) == (cover.einwohner > 0).sum() * rows.kategorie.nunique()
    for _, g in known.groupby(["stadt", "kategorie"]):
        assert (g.representation * g.einwohner).sum() / g.einwohner.sum() == pytest.approx(1)


def test_climate_and_heat_islands_equal_pandas(spark, small_tables):
    usual = sensors.usual_temperatures(spark, small_tables).toPandas()
    sites = sensors.site_registry_clean(spark, small_tables).toPandas().merge(
        read_table(spark, small_tables, "sensor_sites").select("device_id", "ort").toPandas(), on="device_id")
    means = usual.groupby("device_id").temperature.agg(["mean", "size"])
    areas = read_table(spark, small_tables, "district_areas").collect()
    got = {(r.stadt, r.stadtteil_nr): r for r in districts.district_climate(spark, small_tables).collect()}
    assert len(got) == len(areas) and any(r.n_devices for r in got.values())
    for area in areas:
        here = [d.device_id for d in sites.itertuples() if not (pd.isna(d.lat) or pd.isna(d.lon))
                and d.device_id in means.index and inside(area.grenze or [], d.lat, d.lon)]
        row = got[area.stadt, area.stadtteil_nr]
        assert (row.n_devices, row.n_readings) == (len(here), means.loc[here, "size"].sum())
        assert row.mean_temperature == (pytest.approx(means.loc[here, "mean"].mean()) if here else None)

    usual["day"] = usual.measured_at.dt.date
    days = usual.groupby(["device_id", "day"]).temperature.mean().reset_index().merge(sites, on="device_id")
    want = days.pivot_table(index=["ort", "day"], columns="landuse", values="temperature", aggfunc="mean")
    rows = sensors.heat_island_by_day(spark, small_tables).toPandas().set_index(["ort", "day"]).sort_index()
    assert len(rows) == len(want) and rows.n_devices.sum() == len(days)
    for use in want.columns:
        assert rows[use].tolist() == pytest.approx(want[use].tolist(), nan_ok=True)
    assert rows.heat_island.tolist() == pytest.approx((rows.urban - rows.green).tolist(), nan_ok=True)


def test_revisions_compare_the_first_and_last_report(spark):
    def report(day, hour, cases, deaths=None, region="R"):
        return (region, day, datetime(2021, 3, 9, hour), "", cases, deaths, *[None] * 8)

    day, other = date(2021, 3, 5), date(2021, 3, 6)
    rows = [report(day, 1, 100.0, 5.0), report(day, 2, 90.0), report(day, 3, 104.0, 5.0), report(day, 3, None, 2.0),
            report(other, 1, 7.0), report(other, 1, 9.0), report(None, 1, 1.0), report(None, 2, 2.0),
            report(day, 1, None, 1.0, "S"), report(day, 2, 3.0, 1.0, "S")]
    schema = "gebietsschluessel string, date date, received_at timestamp, datum string, " + ", ".join(
        f"{m} double" for m in daily.MEASURES)
    got = daily.revisions(spark.createDataFrame(rows, schema)).collect()
    assert {(r.gebietsschluessel, r.date, r.indicator, r.n_reports, r.first_value, r.last_value, r.change)
            for r in got} == {("R", day, "faelle_kumulativ", 3, 100.0, 104.0, 4.0),
                              ("S", day, "faelle_kumulativ", 2, None, 3.0, None)}
