"""Sensors against their neighbours, cheaper districts, incidence outlook and district keys, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicframe.operators import similarity
from civicframe.plans import daily, districts, neighbours
from civicframe.plans.neighbours import neighbour_bias

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_bias_against_neighbours(spark):
    draw = random.Random(1)
    # 0.01 degrees of latitude are 1.1 km: each device has the one before and the one after it as neighbours.
    places = {f"d{i}": 50 + i / 100 for i in range(6)} | {"twin": 50.0, "far": 60.0}
    rows = [(d, START + dt.timedelta(hours=h, minutes=m), draw.gauss(15, 3) + h / 50) for d in places for h in range(40)
            for m in (5, 35) if draw.random() < 0.7] + [("unplaced", START, 1.0)]
    sites = spark.createDataFrame([(d, lat, 7.0) for d, lat in places.items()] + [("unplaced", None, 7.0)],
                                  "device_id string, lat double, lon double")
    got = {r.device_id: r for r in neighbour_bias(
        spark.createDataFrame(rows, "device_id string, measured_at timestamp, temperature double"), sites).collect()}
    means = {}
    for d, at, value in rows:
        means.setdefault((d, at.replace(minute=0)), []).append(value)
    means = {key: statistics.fmean(values) for key, values in means.items()}
    assert set(got) == set(places) - {"far"}
    for d, found in got.items():
        near = [o for o in places if o != d and abs(places[o] - places[d]) < 0.015]
        gaps = {h: m - statistics.median(around) for (x, h), m in means.items() if x == d
                and (around := [means[o, h] for o in near if (o, h) in means])}
        years = [h.timestamp() / (365 * 86400) for h in gaps]
        slope = np.polyfit(np.array(years) - years[0], list(gaps.values()), 1)[0]
        assert (found.n_hours, found.n_neighbours) == (len(gaps), len(near))
        assert (found.bias, found.drift_per_year) == pytest.approx((statistics.median(gaps.values()), slope), rel=1e-6)


def test_neighbours_meet_without_moving_again(spark, monkeypatch):
    plans = {}
    before = neighbours.saved

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return before(df, name)

    monkeypatch.setattr(neighbours, "saved", noted)
    rows = [(d, START + dt.timedelta(hours=h), float(h)) for d in "abc" for h in range(5)]
    sites = spark.createDataFrame([(d, 50.0, 7.0) for d in "abc"], "device_id string, lat double, lon double")
    found = neighbour_bias(spark.createDataFrame(rows, "device_id string, measured_at timestamp, temperature double"), sites)
    assert {(r.device_id, r.n_neighbours, r.n_hours, r.bias) for r in found.collect()} == {(d, 2, 5, 0.0) for d in "abc"}
    assert plans["hourly-deviations"].count("Exchange hashpartitioning(hour") == 1


def test_cheaper_districts_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_ROWS", 7)
    draw = random.Random(6)
    traits = ["a", "b", "c", "d", "same"]
    rows = [(draw.choice("XYZ"), i, *[None if draw.random() < 0.25 else float(draw.randint(0, 4)) for _ in "abcd"], 1.0,
             draw.choice([None, *map(float, range(20))])) for i in range(80)]
    table = spark.createDataFrame(rows, "stadt string, nr long, a double, b double, c double, d double, same double, price double")
    priced = [r for r in rows if r[-1] is not None]
    frame = table.where("price is not null")
    found = {(r.stadt, r.nr, r["rank"]): (r.other_stadt, r.other_nr, r.distance)
             for r in similarity.similar_below(frame, ["stadt", "nr"], traits, "price").collect()}
    spread = [np.std([r[i] for r in priced if r[i] is not None]) for i in range(2, 6)]
    want = {}
    for own in priced:
        near = []
        for other in priced:
            gaps = [((own[i] - other[i]) / spread[i - 2]) ** 2 for i in range(2, 6) if own[i] is not None and other[i] is not None]
            if other[-1] < own[-1] and len(gaps) >= 3:
                near.append((round(math.sqrt(sum(gaps) / len(gaps)), 9), other[0], other[1]))
        want |= {(*own[:2], i + 1): (city, nr, gap) for i, (gap, city, nr) in enumerate(sorted(near)[:5])}
    assert found.keys() == want.keys()
    assert all(found[k][:2] == want[k][:2] and found[k][2] == pytest.approx(want[k][2], abs=2e-9) for k in want)
    assert similarity.similar_below(frame.limit(0), ["stadt", "nr"], traits, "price").isEmpty()


def test_outlook_takes_each_regions_winner(spark):
    draw = np.random.default_rng(5)
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    values = {m: (100 + draw.normal(size=60).cumsum()).tolist() for m in ("naive", "seasonal_naive", "linear", "ridge")}
    values["naive"][-2] = None
    clean = spark.createDataFrame([(m, d, v) for m, series in values.items() for d, v in zip(days, series)],
                                  "gebietsschluessel string, date date, inzidenz_7d double")
    ranking = spark.createDataFrame([(m, w, 1.5, 1 if w == m else 2) for m in values for w in values],
                                    "gebietsschluessel string, model string, mae double, rank int")
    got = {(r.gebietsschluessel, r.step): r for r in daily.outlook(daily.forecasting_frame(clean), ranking).collect()}
    assert len(got) == 28 and all(r.mae == 1.5 and r.model == m and r.origin_date == days[52 + s] for (m, s), r in got.items())
    for model, series in values.items():
        def features(i):
            return [series[i], series[i - 1], series[i - 7], *[float(days[i].weekday() == d) for d in range(7)]]
        if model in ("linear", "ridge"):
            x, y = np.array([features(i) for i in range(7, 53)]), np.array(series[14:60])
            centred = x - x.mean(0)
            penalty = 1.0 if model == "ridge" else 0.0
            w = np.linalg.pinv(centred.T @ centred + penalty * np.eye(10), rcond=1e-12) @ centred.T @ (y - y.mean())
        for step in range(1, 8):
            i = 52 + step
            want = {"naive": series[i], "seasonal_naive": series[i - 7]}.get(model) if model not in ("linear", "ridge") else (
                y.mean() + (np.array(features(i)) - x.mean(0)) @ w)
            forecast = got[model, step].forecast
            assert forecast is want is None or forecast == pytest.approx(want, rel=1e-6)


def test_district_keys_add_up(spark, small_tables, odd_tables):
    layout = "stadt string, stadtteil_nr long, stadtteil string"
    a = spark.createDataFrame([("A", 1, "Ost"), ("A", 1, "OST"), ("A", None, "Ost"), ("B", 1, None)], layout)
    b = spark.createDataFrame([("A", 1, "Ost"), ("A", None, "Öst"), ("A", None, "West")], layout)
    got = {(r.stadt, r.stadtteil_nr): (r.n_sources, r.rows_by_source, r.names) for r in districts.key_audit({"a": a, "b": b}).collect()}
    assert got == {("A", 1): (2, {"a": 2, "b": 1}, ["OST", "Ost"]), ("A", None): (2, {"a": 1, "b": 2}, ["Ost", "West", "Öst"]),
                   ("B", 1): (1, {"a": 1}, [])}
    for folder in (small_tables, odd_tables):
        audit = districts.district_key_audit(spark, folder).select(F.explode("rows_by_source").alias("source", "n"))
        sums = {r.source: r.n for r in audit.groupBy("source").agg(F.sum("n").alias("n")).collect()}
        for source in ("population_panel", "service_sites", "district_areas", "school_counts", "facilities"):
            assert sums[source] == spark.read.parquet(f"{folder}/{source}.parquet").count()
