"""Silent hours, heat waves and correlations of all regions against plain versions over made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicframe.operators import pairwise
from civicframe.plans.heat import hot_runs
from civicframe.plans.outages import silent_hours

START = dt.datetime(2024, 3, 30, 22, tzinfo=dt.timezone.utc)


def test_silent_hours_equal_counting_every_device(spark):
    draw = random.Random(2)
    city = {f"d{i}": "AB"[i % 2] for i in range(14)}
    sent = {(d, h) for i, d in enumerate(city) for h in range(i, 60 - i) if draw.random() > 0.15 and not 20 <= h + i % 2 < 23}
    rows = [(d, START + dt.timedelta(hours=h, minutes=draw.randrange(60))) for d, h in sent]
    table = spark.createDataFrame(rows + rows[:20] + [("d1", None), ("unknown", START)], "device_id string, gesendet_am timestamp")
    sites = spark.createDataFrame([*city.items(), ("never", "A")], "device_id string, ort string")
    want = {}
    for name in "AB":
        for hour in range(60):
            serving = [d for d, c in city.items() if c == name and (hours := [h for x, h in sent if x == d])
                       and min(hours) <= hour <= max(hours)]
            silent = [d for d in serving if (d, hour) not in sent]
            if len(silent) >= 2:
                want[name, START + dt.timedelta(hours=hour)] = (len(silent), len(serving), len(silent) / len(serving))
    got = {(r.ort, dt.datetime.fromtimestamp(r.at, dt.timezone.utc)): (r.n_silent, r.n_in_service, r.silent_share)
           for r in silent_hours(table, sites).withColumn("at", F.unix_timestamp("hour_start")).collect()}
    assert got == want
    assert silent_hours(table.limit(0), sites).isEmpty()


def test_heat_waves_are_whole_runs(spark):
    day = dt.date(2024, 6, 1)
    hot = {3, 4, 5, 10, 11, 13, 14, 15, 16}
    rows = [("A", day + dt.timedelta(days=i), 30.0 + i / 100 if i in hot else 15.0) for i in range(80) if i != 12]
    rows += [("B", day + dt.timedelta(days=i), 20.0) for i in range(30)]  # equal days aren't hot
    found = hot_runs(spark.createDataFrame(rows, "ort string, day date, high double"), share=0.85).collect()
    assert sorted((r.ort, r.start_day.day, r.end_day.day, r.n_days, r.peak) for r in found) == [
        ("A", 4, 6, 3, 30.05), ("A", 14, 17, 4, 30.16)]


def test_correlations_of_all_series(spark, monkeypatch):
    monkeypatch.setattr(pairwise, "BLOCK_SERIES", 4)
    draw = np.random.default_rng(3)
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    values = {f"r{i}": [None if draw.random() < 0.3 else float(v) for v in 1e4 + draw.normal(size=40).cumsum()] for i in range(11)}
    values |= {"constant": [5.1] * 40, "empty": [None] * 40, "single": [None] * 39 + [2.0],
               "late": [7.3] * 39 + [8.0]}
    rows = [(name, day, v) for name, series in values.items() for day, v in zip(days, series)]
    table = spark.createDataFrame(rows, "region string, date date, x double").repartition(5)
    got = {(r.region_a, r.region_b): (r.n_days, r.r) for r in pairwise.series_correlations(table, "region", "date", "x").collect()}
    assert len(got) == len(values) * (len(values) + 1) // 2
    for (a, b), (n, r) in got.items():
        assert a <= b
        pairs = [(x, y) for x, y in zip(values[a], values[b]) if x is not None and y is not None]
        assert n == len(pairs)
        if n < 2 or len({x for x, _ in pairs}) == 1 or len({y for _, y in pairs}) == 1:
            assert r is None
        else:
            assert r == (1.0 if a == b else pytest.approx(np.corrcoef(*zip(*pairs))[0, 1], abs=1e-9))
