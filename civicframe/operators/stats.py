"""Grouped statistics: exact quantiles, descriptions, box statistics, correlations.

Exact quantiles never gather a group into one task: values are first counted
per (group, value), each group's distinct values are cut into buckets at
approximate quantiles, and ranks are accumulated per (group, bucket).  A group
holding a third of all rows is therefore ranked by many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicframe.operators.keys import null_safe_join

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: Mapping[str, float], buckets: int = 64,
                    count_name: str = "n", weight: str | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation at position (n-1)·p.

    Returns one row per group that has at least one non-null value, with the
    group size ``count_name`` and one column per entry of ``probs``.  The
    median of 1, 2, 3, 10 is 2.5; its quartiles are 1.75 and 4.75.  With
    ``weight``, each row stands for that many (a positive integer) copies of
    its value, so already counted values can be passed.
    """
    keys = list(keys)
    if not keys:
        whole = exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value, probs,
                                buckets, count_name, weight)
        return whole.drop("_all")
    v = F.col(value).cast("double")
    copies = F.count(F.lit(1)) if weight is None else F.sum(F.col(weight).cast("long"))
    counted = (df.where(v.isNotNull())
               .groupBy(*keys, v.alias("_v"))
               .agg(copies.alias("_w")))
    cut_probs = [i / buckets for i in range(1, buckets)]
    sizes = counted.groupBy(*keys).agg(
        F.sum("_w").alias("_n"),
        F.percentile_approx("_v", cut_probs).alias("_cuts"))
    bucketed = null_safe_join(counted, sizes, keys)
    bucketed = bucketed.withColumn(
        "_b", F.size(F.filter("_cuts", lambda cut: cut < F.col("_v"))))
    per_bucket = bucketed.groupBy(*keys, "_b").agg(F.sum("_w").alias("_bw"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "_b",
                                F.coalesce(F.sum("_bw").over(before), F.lit(0)).alias("_off"))
    ranked = null_safe_join(bucketed, offsets, keys + ["_b"])
    upto = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("_hi", F.col("_off") + F.sum("_w").over(upto))
    lo_rank = F.col("_hi") - F.col("_w")
    aggs = [F.first("_n").alias(count_name)]
    for name, p in probs.items():
        pos = (F.col("_n") - 1) * F.lit(float(p))
        for tag, r in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            aggs.append(F.max(F.when((lo_rank <= r) & (r < F.col("_hi")), F.col("_v")))
                        .alias(f"_{tag}_{name}"))
    grouped = ranked.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col(count_name).cast("long").alias(count_name)]
    for name, p in probs.items():
        pos = (F.col(count_name) - 1) * F.lit(float(p))
        lo, hi = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        out.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(name))
    return grouped.select(*out)


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     probs: Mapping[str, float], accuracy: int = 10000,
                     count_name: str = "n") -> DataFrame:
    """Approximate quantiles from a mergeable sketch: one partial aggregate per task.

    Each result is an observed value whose rank is within about n/accuracy
    of the exact one.  Groups of one or two values are exact, because the
    mean of the two middle values is taken there.
    """
    v = F.col(value).cast("double")
    names = list(probs)
    sketch = F.percentile_approx(v, [float(probs[n]) for n in names], accuracy)
    grouped = (df.where(v.isNotNull()).groupBy(*keys)
               .agg(F.count(v).alias(count_name), sketch.alias("_q"),
                    F.min(v).alias("_min"), F.max(v).alias("_max")))
    out = [F.col(k) for k in keys] + [F.col(count_name)]
    for i, name in enumerate(names):
        p = float(probs[name])
        small = F.col("_min") + (F.col("_max") - F.col("_min")) * F.lit(p)
        out.append(F.when(F.col(count_name) <= 2, small)
                   .otherwise(F.col("_q")[i]).alias(name))
    return grouped.select(*out)


def unpivot_measures(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
                     name: str = "measure", value: str = "value") -> DataFrame:
    """Long form: one row per input row and measure."""
    pairs = F.array(*[F.struct(F.lit(m).alias(name), F.col(m).cast("double").alias(value))
                      for m in measures])
    return df.select(*keys, F.inline(pairs))


def describe(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
             measure_name: str = "measure") -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max.

    One row per group and measure; ``std`` is null below two values.
    """
    keys = list(keys)
    long = unpivot_measures(df, keys, measures, measure_name, "_value")
    gk = keys + [measure_name]
    basic = long.groupBy(*gk).agg(
        F.count("_value").alias("count"), F.avg("_value").alias("mean"),
        F.stddev_samp("_value").alias("std"), F.min("_value").alias("min"),
        F.max("_value").alias("max"))
    qs = exact_quantiles(long, gk, "_value", {"q25": 0.25, "q50": 0.5, "q75": 0.75},
                         count_name="_nq")
    joined = null_safe_join(basic, qs, gk, "left")
    return joined.select(*gk, "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def box_stats(df: DataFrame, keys: Sequence[str], value: str, whisker: float = 1.5,
              quantiles: DataFrame | None = None) -> DataFrame:
    """Quartiles, whiskers and outlier count per group, as a box plot draws them.

    whisker_low is the smallest value at or above q1 - whisker·iqr, whisker_high
    the largest at or below q3 + whisker·iqr; values beyond are outliers.
    ``quantiles`` may pass precomputed keys, n, q1, median, q3 columns.
    """
    keys = list(keys)
    if not keys:
        whole = box_stats(df.withColumn("_all", F.lit(0)), ["_all"], value, whisker,
                          None if quantiles is None else quantiles.withColumn("_all", F.lit(0)))
        return whole.drop("_all")
    v = F.col(value).cast("double")
    values = df.where(v.isNotNull()).select(*keys, v.alias("_v"))
    qs = quantiles if quantiles is not None else exact_quantiles(values, keys, "_v", QUARTILES)
    qs = qs.withColumn("iqr", F.col("q3") - F.col("q1"))
    qs = (qs.withColumn("_lo", F.col("q1") - F.lit(whisker) * F.col("iqr"))
            .withColumn("_up", F.col("q3") + F.lit(whisker) * F.col("iqr")))
    fences = qs.select(*keys, "_lo", "_up")
    marked = null_safe_join(values, fences, keys)
    tails = marked.groupBy(*keys).agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= F.col("_up"), F.col("_v"))).alias("whisker_high"),
        F.count_if((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_up"))).alias("n_outliers"))
    out = null_safe_join(qs.drop("_lo", "_up", "iqr"), tails, keys)
    return out.select(*keys, "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                      F.col("n_outliers").cast("long").alias("n_outliers"))


def pearson(x: Column, y: Column) -> tuple[Column, Column]:
    """Pairwise-complete Pearson correlation as aggregate expressions.

    Returns (n_pairs, r).  Only rows where both sides are present count; r is
    null below two pairs or when either side is constant over them.
    """
    n = F.count_if(x.isNotNull() & y.isNotNull())
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    r = F.when((n >= 2) & varies(x, y) & varies(y, x), sxy / F.sqrt(sxx * syy))
    return n, r


def varies(value: Column, other: Column) -> Column:
    """Aggregate: whether ``value`` takes two values where ``other`` is present.

    Sums of squares merged from several partitions miss zero by a rounding
    error, so a constant column can't be told by them.
    """
    paired = F.when(other.isNotNull(), value)
    return F.min(paired) < F.max(paired)


def correlation_matrix(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                       a_name: str = "column_a", b_name: str = "column_b",
                       pairs: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Pearson r for every column pair (a before or equal to b) per group, long form.

    All pairs are aggregated in one pass over the rows; nothing is joined
    pairwise.
    """
    cols = list(columns)
    if pairs is None:
        pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        n, r = pearson(F.col(a).cast("double"), F.col(b).cast("double"))
        if a == b:  # a varying column correlates with itself exactly
            v = F.col(a).cast("double")
            r = F.when((n >= 2) & varies(v, v), F.lit(1.0))
        aggs += [n.alias(f"_n{i}"), r.alias(f"_r{i}")]
    grouped = df.groupBy(*keys).agg(*aggs)
    entries = F.array(*[F.struct(F.lit(a).alias(a_name), F.lit(b).alias(b_name),
                                 F.col(f"_n{i}").cast("long").alias("n_pairs"),
                                 F.col(f"_r{i}").alias("r"))
                        for i, (a, b) in enumerate(pairs)])
    return grouped.select(*keys, F.inline(entries))


def null_profile(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                 name: str = "column_name") -> DataFrame:
    """Share of null values per column (and group), long form with the row count."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(columns)]
    grouped = df.groupBy(*keys).agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias(name),
                                 (F.col(f"_m{i}") / F.col("n_rows")).alias("missing_share"))
                        for i, c in enumerate(columns)])
    return grouped.select(*keys, "n_rows", F.inline(entries)).select(
        *keys, name, "n_rows", "missing_share")
