"""Resampled lines and regressions over growing training windows, against plain versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicframe.operators.bootstrap import line_band
from civicframe.operators.regression import moments, running_moments, solve_linear


def test_band_of_resampled_lines(spark):
    draw = np.random.default_rng(8)
    groups = {"wide": (40, 0.5), "close": (25, 0.05)}
    rows = [(name, i, float(x), float(0.3 * x + 1 + noise * draw.standard_normal()))
            for name, (n, noise) in groups.items() for i, x in enumerate(draw.uniform(2, 9, n))]
    odd = [("one", 1, 1.0, 2.0), ("flat", 1, 3.0, 1.0), ("flat", 2, 3.0, 2.0), ("wide", 99, None, 1.0),
           ("wide", 98, 2.0, None), (None, 1, 1.0, 1.0), (None, 2, 2.0, 5.0), (None, 2, 2.0, 5.0)]
    table = spark.createDataFrame(rows + odd, "k string, id int, x double, y double")
    band = line_band(table, ["k"], "x", "y", ["id"], points=20).toPandas()
    assert set(band["k"].fillna("none")) == {"wide", "close", "none"}
    assert (band["lower"] <= band["upper"]).all()
    for name in groups:
        x, y = (np.array(v) for v in zip(*[(r[2], r[3]) for r in rows if r[0] == name]))
        got = band[band["k"] == name].sort_values("point")
        assert got["x"].to_numpy() == pytest.approx(np.linspace(x.min(), x.max(), 20))
        assert got["fit"].to_numpy() == pytest.approx(np.polyval(np.polyfit(x, y, 1), got["x"]))
        picks = draw.integers(0, len(x), (8000, len(x)))
        lines = [np.polyval(np.polyfit(x[p], y[p], 1), got["x"]) for p in picks]
        low, high = np.quantile(lines, [0.025, 0.975], axis=0)
        assert (np.abs(got["lower"] - low) < 0.2 * (high - low)).all()
        assert (np.abs(got["upper"] - high) < 0.2 * (high - low)).all()

    again = line_band(table.orderBy(F.rand(3)).repartition(5), ["k"], "x", "y", ["id"], points=20).toPandas()
    both = band.merge(again, on=["k", "point"])
    assert len(both) == len(band)
    assert both["lower_x"].to_numpy() == pytest.approx(both["lower_y"].to_numpy(), abs=1e-9)


def test_growing_windows_equal_least_squares(spark):
    """Every window of 2 to 80 rows has the solution of the rows themselves, collinear columns included."""
    draw = np.random.default_rng(2)
    p = 7
    rows, series = [], {}
    for s in range(12):
        x = np.concatenate([draw.uniform(0, 10.0 ** (s % 4), (80, 3)), np.eye(4)[np.arange(80) % 4]], axis=1)
        y = x[:, 0] * 0.4 - x[:, 1] + draw.normal(size=80)
        cuts = np.sort(draw.choice(np.arange(3, 80), 5, replace=False)).tolist()
        series[s] = x, y, [2, *cuts, 80]
        block = np.searchsorted([2, *cuts], np.arange(80), "right")
        rows += [(s, int(b), *map(float, r), float(v)) for b, r, v in zip(block, x, y)]
    names = [f"f{i}" for i in range(p)]
    table = spark.createDataFrame(rows, "s int, block int, " + ", ".join(f"{n} double" for n in names) + ", y double")
    sums = running_moments(moments(table, ["s", "block"], names, "y"), ["s"], "block")
    fits = {(r["s"], r["block"]): r for r in solve_linear(sums, ["s", "block"], p, None).collect()}
    assert len(fits) == sum(len(ends) for _, _, ends in series.values())
    for s, (x, y, ends) in series.items():
        for block, end in enumerate(ends):
            a, b = x[:end], y[:end]
            want = np.linalg.lstsq(a - a.mean(0), b - b.mean(), rcond=1e-9)[0]
            got = fits[s, block]
            assert got["n_train"] == end
            assert got["coef"] == pytest.approx(want, rel=1e-5, abs=1e-6), (s, end)
            assert got["intercept"] == pytest.approx(b.mean() - want @ a.mean(0), rel=1e-5, abs=1e-5)
