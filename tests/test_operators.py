"""Operators against brute-force numpy/pandas versions on small built rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from civicframe.operators.forecast import line_fit, linear_forecast
from civicframe.operators import geo
from civicframe.operators.geo import nearest_neighbour_km
from civicframe.operators.ranking import top_k_per_group
from civicframe.operators.regression import moments, predict_linear, solve_linear
from civicframe.operators.series import (counter_drops, lagged_correlation, missing_days, previous_value,
                                         repair_counters)
from civicframe.operators.stats import (approx_quantiles, box_stats, correlation_matrix, describe,
                                        exact_quantiles, null_profile)


def interpolated(values, p):
    v = sorted(values)
    pos = (len(v) - 1) * p
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


@pytest.fixture(scope="module")
def skewed(spark):
    """Group 'hot' holds a third of the rows; values repeat; some are null."""
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(600)]
    rows += [(f"g{rng.randint(0, 20)}", rng.choice([None, float(rng.randint(-5, 5)), rng.random()]))
             for _ in range(1200)]
    rows += [("single", 4.0), ("pair", 1.0), ("pair", 3.0), ("empty", None)]
    return spark.createDataFrame(rows, "k string, v double"), pd.DataFrame(rows, columns=["k", "v"])


def test_exact_quantiles_match_brute_force(skewed):
    df, pdf = skewed
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p90": 0.9}
    got = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", probs, buckets=8).collect()}
    groups = pdf.dropna().groupby("k")["v"].apply(list)
    assert set(got) == set(groups.index)  # 'empty' has no value and no row
    for k, values in groups.items():
        assert got[k]["n"] == len(values)
        for name, p in probs.items():
            assert got[k][name] == pytest.approx(interpolated(values, p)), (k, name)


def test_exact_quantiles_documented_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    row = exact_quantiles(df, [], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}).first()
    assert (row["q1"], row["median"], row["q3"]) == (1.75, 2.5, 4.75)


def test_approx_quantiles_rank_error(skewed):
    df, pdf = skewed
    got = {r["k"]: r for r in approx_quantiles(df, ["k"], "v", {"median": 0.5}).collect()}
    for k, values in pdf.dropna().groupby("k")["v"].apply(list).items():
        v = sorted(values)
        if len(v) <= 2:
            assert got[k]["median"] == pytest.approx(interpolated(v, 0.5))
        else:
            assert v[0] <= got[k]["median"] <= v[-1]
            rank = sum(x <= got[k]["median"] for x in v)
            assert abs(rank - len(v) / 2) <= len(v) / 100 + 2


def test_box_stats(skewed):
    df, pdf = skewed
    got = {r["k"]: r for r in box_stats(df, ["k"], "v").collect()}
    for k, values in pdf.dropna().groupby("k")["v"].apply(list).items():
        q1, q3 = interpolated(values, 0.25), interpolated(values, 0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[k]
        assert r["whisker_low"] == min(x for x in values if x >= lo)
        assert r["whisker_high"] == max(x for x in values if x <= hi)
        assert r["n_outliers"] == sum(x < lo or x > hi for x in values)


def test_describe(skewed):
    df, pdf = skewed
    pdf = pdf.assign(w=pdf["v"] * 2)
    got = {(r["k"], r["measure"]): r for r in describe(df.withColumn("w", F.col("v") * 2), ["k"], ["v", "w"]).collect()}
    for (k, m), r in got.items():
        values = pdf.loc[pdf["k"] == k, m].dropna().tolist()
        assert r["count"] == len(values)
        if values:
            assert r["mean"] == pytest.approx(np.mean(values))
            assert r["q50"] == pytest.approx(interpolated(values, 0.5))
        if len(values) >= 2:
            assert r["std"] == pytest.approx(np.std(values, ddof=1))
        else:
            assert r["std"] is None


def test_correlation_matrix(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=200)
    y = 2 * x + rng.normal(size=200)
    z = np.where(rng.random(200) < 0.2, np.nan, rng.normal(size=200))
    rows = [("a", float(a), float(b), None if np.isnan(c) else float(c), 5.0) for a, b, c in zip(x, y, z)]
    df = spark.createDataFrame(rows, "k string, x double, y double, z double, flat double")
    got = {(r["column_a"], r["column_b"]): r for r in correlation_matrix(df, ["k"], ["x", "y", "z", "flat"]).collect()}
    assert got[("x", "y")]["r"] == pytest.approx(np.corrcoef(x, y)[0, 1])
    ok = ~np.isnan(z)
    assert got[("x", "z")]["n_pairs"] == ok.sum()
    assert got[("x", "z")]["r"] == pytest.approx(np.corrcoef(x[ok], z[ok])[0, 1])
    assert got[("x", "x")]["r"] == 1.0
    assert got[("x", "flat")]["r"] is None and got[("flat", "flat")]["r"] is None


def test_null_profile(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", None, None), ("b", 3, "x")], "k string, u int, w string")
    got = {(r["k"], r["column_name"]): r["missing_share"] for r in null_profile(df, ["k"], ["u", "w"]).collect()}
    assert got == {("a", "u"): 0.5, ("a", "w"): 1.0, ("b", "u"): 0.0, ("b", "w"): 0.0}


def brute_nearest(points):
    out = {}
    for i, (la, lo) in points.items():
        best = None
        for j, (lb, lob) in points.items():
            if i == j:
                continue
            p1, p2 = math.radians(la), math.radians(lb)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lob - lo) / 2) ** 2
            d = 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))
            best = d if best is None else min(best, d)
        out[i] = best
    return out


def test_nearest_neighbour_exact(spark):
    rng = random.Random(11)
    points = {i: (52.5 + rng.gauss(0, 0.05), 13.4 + rng.gauss(0, 0.08)) for i in range(120)}
    points[200] = points[3]  # a shared building
    points[201] = (-33.9, 151.2)  # a remote outpost
    points[202] = (89.99, 10.0)  # near the pole
    points[203] = (0.0, 179.999)  # both sides of the date line
    points[204] = (0.0, -179.999)
    df = spark.createDataFrame([(i, la, lo) for i, (la, lo) in points.items()], "id long, lat double, lon double")
    got = {r["id"]: r["nearest_km"] for r in nearest_neighbour_km(df, "id", "lat", "lon").collect()}
    want = brute_nearest(points)
    assert set(got) == set(want)
    for i in want:
        assert got[i] == pytest.approx(want[i], abs=1e-6), i
    assert got[200] == 0.0 and got[3] == 0.0


def test_nearest_neighbour_lonely_point(spark):
    df = spark.createDataFrame([(1, 10.0, 10.0)], "id long, lat double, lon double")
    assert nearest_neighbour_km(df, "id", "lat", "lon").first()["nearest_km"] is None


def test_nearest_neighbour_in_dense_clusters(spark, monkeypatch):
    """Thousands of distinct points within metres, thin surroundings and a ring that sees the cluster from afar."""
    monkeypatch.setattr(geo, "RUN_POINTS", 16)
    rng = random.Random(4)
    points = [(52.5 + rng.random() * 4e-5, 13.4 + rng.random() * 7e-5) for _ in range(1500)]
    points += [(52.5 + math.sin(i), 13.4 + 1.6 * math.cos(i)) for i in range(40)]
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id long, lat double, lon double").repartition(5)
    got = {r["id"]: r["nearest_km"] for r in geo.nearest_neighbour_km(df, "id", "lat", "lon").collect()}
    want = brute_nearest(dict(enumerate(points)))
    assert len(got) == len(points)
    assert max(abs(got[i] - want[i]) for i in want) < 1e-8


def test_pairs_within_a_distance(spark):
    rng = random.Random(8)
    points = {i: (48.0 + rng.random() / 10, 179.95 + rng.random() / 10) for i in range(150)}
    points = {i: (lat, lon - 360 if lon > 180 else lon) for i, (lat, lon) in points.items()} | {900: (89.999, 0.0), 901: (89.999, 180.0)}
    points[902] = points[5]
    rows = [(i, *p) for i, p in points.items()] + [(903, 48.0, None)]
    found = geo.pairs_within_km(spark.createDataFrame(rows, "id long, lat double, lon double"), "id", "lat", "lon", 1.5)
    got = [tuple(r) for r in found.collect()]
    want = {(a, b) for a in points for b in points if a != b and brute_nearest({a: points[a], b: points[b]})[a] <= 1.5}
    assert len(got) == len(set(got)) and set(got) == want


def test_previous_value_equals_lag(spark):
    """The bucketed previous value equals a plain per-key lag, across bucket edges."""
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    rows = [("hot", start + dt.timedelta(minutes=37 * i), float(rng.randint(0, 9))) for i in range(500)]
    rows += [("cold", start + dt.timedelta(days=3 * i), None if i % 4 == 0 else float(i)) for i in range(20)]
    rows += [("one", start, 1.0)]
    df = spark.createDataFrame(rows, "k string, t timestamp, v double")
    got = previous_value(df, ["k"], "t", "v", F.to_date("t"), out="prev")
    pdf = pd.DataFrame(rows, columns=["k", "t", "v"]).sort_values(["k", "t"])
    pdf["prev"] = pdf.groupby("k")["v"].shift(1)
    want = {(r.k, r.t): (None if pd.isna(r.prev) else r.prev) for r in pdf.itertuples()}
    have = {(r["k"], r["t"]): r["prev"] for r in got.collect()}
    assert have == want


def test_counter_drops_and_repair(spark):
    rows = [("r", 1, 10.0), ("r", 2, 12.0), ("r", 3, 11.0), ("r", 4, None), ("r", 5, 9.0), ("r", 6, 15.0),
            ("s", 1, 1.0), ("s", 2, 2.0)]
    df = spark.createDataFrame(rows, "k string, d int, c double")
    drops = [tuple(r) for r in counter_drops(df, ["k"], "d", ["c"]).orderBy("d").collect()]
    assert drops == [("r", "c", 3, 1.0)]  # the fall across the null row is not seen
    fixed = {(r["k"], r["d"]): r["c"] for r in repair_counters(df, ["k"], "d", ["c"]).collect()}
    assert [fixed[("r", d)] for d in range(1, 7)] == [10.0, 12.0, 12.0, None, 12.0, 15.0]
    assert fixed[("s", 2)] == 2.0


def test_missing_days(spark):
    d = dt.date(2021, 3, 1)
    rows = [("r", d), ("r", d + dt.timedelta(days=3)), ("r", d + dt.timedelta(days=3)), ("q", d), ("q", None)]
    df = spark.createDataFrame(rows, "k string, day date")
    got = sorted(tuple(r) for r in missing_days(df, ["k"], "day").collect())
    assert got == [("r", d + dt.timedelta(days=1)), ("r", d + dt.timedelta(days=2))]


def test_lagged_correlation(spark):
    rng = np.random.default_rng(9)
    n = 80
    x = rng.normal(size=n)
    y = np.roll(x, 3) + 0.1 * rng.normal(size=n)
    rows = [("r", i, float(x[i]), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "k string, t int, x double, y double")
    got = {r["lag"]: r["r"] for r in lagged_correlation(df, ["k"], "t", [("x", "y")], 5).collect()}
    assert sorted(got) == list(range(-5, 6))
    for k in range(-5, 6):
        xs = [x[t] for t in range(n) if 0 <= t - k < n]
        ys = [y[t - k] for t in range(n) if 0 <= t - k < n]
        assert got[k] == pytest.approx(np.corrcoef(xs, ys)[0, 1])
    assert max(got, key=lambda k: got[k]) == -3


def test_line_fit_and_forecast(spark):
    rows = [("a", 2015 + i, 100.0 + 3 * i + (i % 2)) for i in range(9)] + [("b", 2020, 5.0), ("b", 2020, 7.0)]
    df = spark.createDataFrame(rows, "k string, x long, y double")
    fit = {r["k"]: r for r in line_fit(df, ["k"], "x", "y").collect()}
    xs = np.array([r[1] for r in rows[:9]], float)
    ys = np.array([r[2] for r in rows[:9]])
    slope, intercept = np.polyfit(xs, ys, 1)
    assert fit["a"]["slope"] == pytest.approx(slope)
    assert fit["a"]["intercept"] == pytest.approx(intercept)
    assert fit["b"]["slope"] is None
    fc = {(r["k"], r["year"]): r["forecast"] for r in linear_forecast(df, ["k"], "x", "y").collect()}
    assert fc[("a", 2024)] == pytest.approx(intercept + slope * 2024)
    assert fc[("a", 2025)] == pytest.approx(intercept + slope * 2025)
    assert fc[("b", 2021)] is None


def test_many_regressions(spark):
    rng = np.random.default_rng(1)
    rows = []
    for g in range(4):
        w = rng.normal(size=2)
        for _ in range(40):
            a, b = rng.normal(size=2)
            rows.append((g, float(a), float(b), float(1.5 + w[0] * a + w[1] * b + 0.01 * rng.normal())))
    df = spark.createDataFrame(rows, "g int, a double, b double, y double")
    fits = solve_linear(moments(df, ["g"], ["a", "b"], "y"), ["g"], 2, None)
    pred = predict_linear(df, fits, ["g"], ["a", "b"]).toPandas()
    for g, part in pd.DataFrame(rows, columns=["g", "a", "b", "y"]).groupby("g"):
        design = np.column_stack([np.ones(len(part)), part["a"], part["b"]])
        coef = np.linalg.lstsq(design, part["y"], rcond=None)[0]
        mine = pred[pred["g"] == g].sort_values(["a", "b"])
        want = (design @ coef)[np.lexsort((part["b"], part["a"]))]
        assert np.allclose(mine["prediction"].to_numpy(), want)
    ridge = {r["g"]: r for r in solve_linear(moments(df, ["g"], ["a", "b"], "y"), ["g"], 2, 1000.0).collect()}
    plain = {r["g"]: r for r in fits.collect()}
    for g in ridge:  # a strong penalty shrinks the weights
        assert np.linalg.norm(ridge[g]["coef"]) < np.linalg.norm(plain[g]["coef"])


def test_top_k_per_group(spark):
    rows = [("a", i) for i in range(10)] + [("b", 1), ("b", 2)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = top_k_per_group(df, ["k"], [F.col("v").desc()], 3).collect()
    assert sorted((r["k"], r["v"], r["rank"]) for r in got) == \
        [("a", 7, 3), ("a", 8, 2), ("a", 9, 1), ("b", 1, 2), ("b", 2, 1)]


def test_weighted_quantiles_equal_expanded(skewed):
    df, pdf = skewed
    counted = df.where(F.col("v").isNotNull()).groupBy("k", "v").count()
    probs = {"q1": 0.25, "median": 0.5, "p90": 0.9}
    got = {r["k"]: r for r in exact_quantiles(counted, ["k"], "v", probs, buckets=8, weight="count").collect()}
    for k, values in pdf.dropna().groupby("k")["v"].apply(list).items():
        assert got[k]["n"] == len(values)
        for name, p in probs.items():
            assert got[k][name] == pytest.approx(interpolated(values, p)), (k, name)
