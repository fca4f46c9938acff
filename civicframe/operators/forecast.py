"""Straight-line trends and forecasts over many series at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.operators.stats import varies


def linear_forecast(df: DataFrame, keys: Sequence[str], x: str, y: str, ahead: int = 2,
                    out_x: str = "year", out_y: str = "forecast") -> DataFrame:
    """Least-squares line of y on x per series, evaluated at max(x)+1 .. max(x)+ahead.

    No rounding or clamping; null forecasts below two distinct x values.
    """
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    both = xv.isNotNull() & yv.isNotNull()
    lines = df.groupBy(*keys).agg(
        F.regr_slope(yv, xv).alias("_s"), F.regr_intercept(yv, xv).alias("_i"),
        F.count_distinct(F.when(both, xv)).alias("_nx"), F.max(F.col(x)).alias("_max"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(ahead))).alias("_k")
    exploded = lines.select("*", steps)
    target = (F.col("_max") + F.col("_k")).cast("long")
    value = F.when(F.col("_nx") >= 2, F.col("_i") + F.col("_s") * target.cast("double"))
    return exploded.select(*keys, target.alias(out_x), value.alias(out_y))


def line_fit(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Slope, intercept, r² and the slope's standard error of y on x per group.

    Only rows with both values count.  All are null below two rows or for
    constant x; the standard error is null below three rows.
    """
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    both = df.where(xv.isNotNull() & yv.isNotNull())
    g = both.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope(yv, xv).alias("_s"),
        F.regr_intercept(yv, xv).alias("_i"), F.regr_sxx(yv, xv).alias("_sxx"),
        F.regr_syy(yv, xv).alias("_syy"), F.regr_sxy(yv, xv).alias("_sxy"),
        varies(xv, yv).alias("_x_varies"), varies(yv, xv).alias("_y_varies"))
    ok = (F.col("n") >= 2) & F.col("_x_varies")
    rss = F.greatest(F.col("_syy") - F.col("_s") * F.col("_sxy"), F.lit(0.0))
    r2 = F.when(F.col("_y_varies"), F.pow(F.col("_sxy"), 2) / (F.col("_sxx") * F.col("_syy")))
    se = F.when(F.col("n") >= 3, F.sqrt(rss / (F.col("n") - 2) / F.col("_sxx")))
    return g.select(*keys, F.col("n").cast("long").alias("n"),
                    F.when(ok, F.col("_s")).alias("slope"), F.when(ok, F.col("_i")).alias("intercept"),
                    F.when(ok, r2).alias("r2"), F.when(ok, se).alias("slope_se"))
