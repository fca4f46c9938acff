"""Uncertainty of fitted lines by resampling, in one pass over the rows.

Drawing n rows with replacement gives each row a number of copies that is close
to Poisson distributed with mean 1.  So every row draws its copies for each
resample from a hash of its key, and all resamples are summed side by side.  No
row moves, no random state exists, and the result depends on nothing but the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import exp, factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicframe.operators.forecast import line_fit
from civicframe.operators.keys import null_safe_join

RESAMPLES = 2000
_MOST_COPIES = 12  # more have a chance below 1e-10


def poisson_copies(*key: Column) -> Column:
    """A repeatable draw from the Poisson distribution with mean 1."""
    uniform = F.shiftrightunsigned(F.xxhash64(*key), 11) * F.lit(2.0**-53)
    chances = [exp(-1) / factorial(k) for k in range(_MOST_COPIES)]
    return sum(((uniform >= sum(chances[:k + 1])).cast("int") for k in range(_MOST_COPIES)), F.lit(0))


def line_band(df: DataFrame, keys: Sequence[str], x: str, y: str, row_key: Sequence[str], points: int = 100,
              level: float = 0.95, resamples: int = RESAMPLES) -> DataFrame:
    """The line of y on x per group at evenly spaced x, with the band that resampled lines stay in.

    ``lower`` and ``upper`` enclose the middle ``level`` of the lines fitted to
    resamples of the group's rows; resamples with constant x don't count.  Rows
    need both values.  Groups without a line (fewer than two rows, or constant x)
    have no rows.  ``row_key`` tells the rows of a group apart; rows equal in all
    columns are resampled one by one.
    """
    keys = list(keys)
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *keys, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"),
        F.xxhash64(*row_key, x, y).alias("_row"))
    alike = Window.partitionBy(*keys, "_row").orderBy("_x")
    rows = rows.withColumn("_copy", F.row_number().over(alike))
    centres = rows.groupBy(*keys).agg(F.avg("_x").alias("_mx"), F.avg("_y").alias("_my"), F.min("_x").alias("_low"),
                                      F.max("_x").alias("_high"))
    centred = null_safe_join(rows, centres, keys).select(
        *keys, "_row", "_copy", (F.col("_x") - F.col("_mx")).alias("_x"), (F.col("_y") - F.col("_my")).alias("_y"))
    drawn = (centred.withColumn("_sample", F.explode(F.sequence(F.lit(1), F.lit(resamples))))
             .withColumn("_w", poisson_copies(F.col("_row"), F.col("_copy"), F.col("_sample"))).where("_w > 0"))
    sums = drawn.groupBy(*keys, "_sample").agg(
        F.sum("_w").alias("_n"), *[F.sum(F.col("_w") * term).alias(name) for name, term in {
            "_sx": F.col("_x"), "_sy": F.col("_y"), "_sxx": F.col("_x") * F.col("_x"), "_sxy": F.col("_x") * F.col("_y"),
        }.items()], (F.min("_x") < F.max("_x")).alias("_varies"))
    slope = F.expr("(_sxy - _sx * _sy / _n) / (_sxx - _sx * _sx / _n)")
    lines = sums.where("_varies").select(*keys, slope.alias("_s"), F.expr("_sx / _n").alias("_cx"),
                                         F.expr("_sy / _n").alias("_cy"))
    lines = lines.groupBy(*keys).agg(F.collect_list(F.struct(
        F.col("_s").alias("s"), (F.col("_cy") - F.col("_s") * F.col("_cx")).alias("i"))).alias("_lines"))

    fits = line_fit(df, keys, x, y).where(F.col("slope").isNotNull()).select(*keys, "slope", "intercept")
    grid = null_safe_join(null_safe_join(fits, centres, keys), lines, keys)
    grid = grid.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    at = F.when(F.col("point") == points - 1, F.col("_high")).otherwise(
        F.col("_low") + (F.col("_high") - F.col("_low")) * F.col("point") / max(1, points - 1))
    grid = grid.withColumn("x", at).withColumn("_heights", F.sort_array(F.transform(
        "_lines", lambda line: line["i"] + line["s"] * (F.col("x") - F.col("_mx")) + F.col("_my"))))

    def height(p: float) -> Column:
        place = (F.size("_heights") - 1) * F.lit(p)
        below = F.get("_heights", F.floor(place).cast("int"))
        return below + (place - F.floor(place)) * (F.get("_heights", F.ceil(place).cast("int")) - below)

    return grid.select(*keys, "point", "x", (F.col("intercept") + F.col("slope") * F.col("x")).alias("fit"),
                       height((1 - level) / 2).alias("lower"), height((1 + level) / 2).alias("upper"))
