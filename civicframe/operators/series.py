"""Per-series window operators: lags, rolling means, growth, counters, gaps.

Every operator takes the series keys and an ordering column that is unique
within a key.  Offsets count rows, not calendar days.  A series is processed
by one task, so aggregate to the series' natural grain (e.g. days) first;
many series run in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicframe.operators.stats import pearson


def ordered(keys: Sequence[str], order_by: str):
    return Window.partitionBy(*keys).orderBy(order_by)


def rolling_mean(c: Column, keys: Sequence[str], order_by: str, n: int) -> Column:
    """Trailing mean over this and the n-1 earlier rows; null unless all n are present."""
    w = ordered(keys, order_by).rowsBetween(1 - n, 0)
    return F.when(F.count(c).over(w) == n, F.avg(c).over(w))


def pct_change(c: Column, keys: Sequence[str], order_by: str, k: int) -> Column:
    """x / x(k rows earlier) - 1; null if either is null or the earlier value is 0."""
    prev = F.lag(c, k).over(ordered(keys, order_by))
    return F.when(prev != 0, c / prev - 1)


def series_features(df: DataFrame, keys: Sequence[str], order_by: str, columns: dict[str, str],
                    lags: Sequence[int] = (), windows: Sequence[int] = (), periods: Sequence[int] = (),
                    fill: bool = False) -> DataFrame:
    """Add lags, rolling means and growth of any columns, for models of a series.

    ``columns`` maps each column to the prefix of its features, which are named
    ``lag_<k>``, ``roll_mean_<n>`` and ``pct_change_<k>``.  With ``fill``, growth
    reads a missing value as the last one before it.
    """
    w = ordered(keys, order_by)
    if fill:
        df = df.select("*", *[F.last(c, ignorenulls=True).over(w).alias(f"_filled_{c}") for c in columns])
    features = []
    for c, prefix in columns.items():
        grown = F.col(f"_filled_{c}" if fill else c)
        features += [F.lag(c, k).over(w).alias(f"{prefix}lag_{k}") for k in lags]
        features += [rolling_mean(F.col(c), keys, order_by, n).alias(f"{prefix}roll_mean_{n}") for n in windows]
        features += [pct_change(grown, keys, order_by, k).alias(f"{prefix}pct_change_{k}") for k in periods]
    return df.select("*", *features).drop(*[f"_filled_{c}" for c in columns])


def counter_drops(df: DataFrame, keys: Sequence[str], order_by: str, counters: Sequence[str],
                  name: str = "column_name") -> DataFrame:
    """Rows where a cumulative counter falls below the adjacent earlier row's value.

    Both values must be present, so a fall across a null row is not seen.
    Returns keys, name, the ordering column and ``drop`` = previous - value.
    """
    w = ordered(keys, order_by)
    lagged = df.select(*keys, order_by, *[F.col(c).cast("double").alias(f"_v{i}") for i, c in enumerate(counters)],
                       *[F.lag(F.col(c).cast("double")).over(w).alias(f"_p{i}") for i, c in enumerate(counters)])
    entries = F.array(*[F.struct(F.lit(c).alias(name), F.col(f"_v{i}").alias("_v"), F.col(f"_p{i}").alias("_prev"))
                        for i, c in enumerate(counters)])
    long = lagged.select(*keys, order_by, F.inline(entries))
    return long.where(F.col("_v") < F.col("_prev")).select(
        *keys, name, order_by, (F.col("_prev") - F.col("_v")).alias("drop"))


def repair_counters(df: DataFrame, keys: Sequence[str], order_by: str, counters: Sequence[str]) -> DataFrame:
    """Running maximum for counters that fall somewhere in their series; others unchanged.

    Nulls stay null.  All windows share one partitioning, so this is one shuffle.
    """
    w = ordered(keys, order_by)
    whole = Window.partitionBy(*keys)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    out = []
    for c in counters:
        v = F.col(c)
        falls = F.coalesce(v < F.lag(v).over(w), F.lit(False))
        any_fall = F.max(falls.cast("int")).over(whole) == 1
        out.append(F.when(any_fall & v.isNotNull(), F.max(v).over(upto)).otherwise(v).alias(c))
    return df.select(*[F.col(c) for c in df.columns if c not in counters], *out).select(*df.columns)


def missing_days(df: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Calendar days between a series' first and last day on which it has no row."""
    span = df.where(F.col(day).isNotNull()).groupBy(*keys).agg(
        F.min(day).alias("_first"), F.max(day).alias("_last"))
    calendar = span.select(*keys, F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY")))
                           .alias(day))
    seen = df.select(*keys, day).where(F.col(day).isNotNull())
    return calendar.join(seen, [*keys, day], "left_anti")


def lagged_correlation(df: DataFrame, keys: Sequence[str], order_by: str,
                       pairs: Sequence[tuple[str, str]], max_lag: int) -> DataFrame:
    """r(k) = corr(x[t], y[t-k]) for k in -max_lag..max_lag rows, per series and pair.

    Each row takes the rows around it from its window frame and meets one of
    them per lag, so the series are shuffled once and never joined.  Lags
    longer than a series have a null r.
    """
    w = ordered(keys, order_by)
    columns = sorted({c for pair in pairs for c in pair})
    partners = F.collect_list(F.struct(*[F.col(y) for y in sorted({y for _, y in pairs})]))
    framed = df.select(*keys, order_by, *[F.col(c).cast("double").alias(c) for c in columns]).select(
        *keys, *columns, F.row_number().over(w).alias("_t"), partners.over(w.rowsBetween(-max_lag, max_lag)).alias("_near"))
    lags = F.sequence(F.lit(-max_lag), F.lit(max_lag))
    first = F.greatest(F.col("_t") - max_lag, F.lit(1))
    met = framed.select("*", F.explode(lags).alias("lag")).withColumn(
        "_y", F.get("_near", F.col("_t") - F.col("lag") - first)).drop("_near")
    scored = met.groupBy(*keys, "lag").agg(*[
        pearson(F.col(x), F.col("_y")[y])[1].alias(f"_r{i}") for i, (x, y) in enumerate(pairs)])
    return scored.select(*keys, "lag", F.inline(F.array(*[
        F.struct(F.lit(x).alias("x_column"), F.lit(y).alias("y_column"), F.col(f"_r{i}").alias("r"))
        for i, (x, y) in enumerate(pairs)]))).select(*keys, "x_column", "y_column", "lag", "r")


def previous_value(df: DataFrame, keys: Sequence[str], order_by: str, value: str, bucket: Column,
                   out: str = "prev") -> DataFrame:
    """The previous row's ``value`` within each key (like ``lag``), safe for huge keys.

    Rows are windowed per (key, bucket) instead of per key, so one key with a
    large share of all rows is spread over many tasks; the first row of each
    bucket takes the last value of the key's previous non-empty bucket, found
    from a small per-bucket summary.  ``bucket`` must grow with ``order_by``
    (e.g. the day of a timestamp).  The buckets are dealt out to a fixed number
    of tasks: sorted rows take far more memory than their compressed size, by
    which small partitions would be joined into large ones.
    """
    keyed = df.withColumn("_bucket", bucket)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    w = Window.partitionBy(*keys, "_bucket").orderBy(order_by)
    local = keyed.repartition(parts, *keys, "_bucket").select("*", F.lag(value).over(w).alias("_lag"), F.row_number().over(w).alias("_pos"))
    last = keyed.groupBy(*keys, "_bucket").agg(
        F.max(F.struct(F.col(order_by).alias("o"), F.col(value).alias("v"))).alias("_last"))
    carry = last.select(*keys, "_bucket", F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_bucket")).getField("v").alias("_carry"))
    joined = local.join(carry, [*keys, "_bucket"], "left")
    prev = F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_lag"))
    return joined.select(*df.columns, prev.alias(out))
