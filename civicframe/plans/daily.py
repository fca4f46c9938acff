"""Daily epidemic indicator series: merge, clean, explore and backtest forecasts.

Reports arrive per region and day as German-formatted text, sometimes
repeated with corrections.  The job keeps the latest report per day, repairs
cumulative counters that fall, reports data quality, explores correlations
and lead-lag curves, and ranks four forecasts by expanding-window backtests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.functions.dates import day_first_date, monday_zero_weekday
from civicframe.functions.numbers import german_decimal
from civicframe.operators.models import not_null
from civicframe.operators.pairwise import series_correlations
from civicframe.operators.regression import moments, predict_linear, running_moments, solve_linear
from civicframe.operators.series import (counter_drops, lagged_correlation, missing_days, ordered,
                                         repair_counters, series_features)
from civicframe.operators.stats import correlation_matrix
from civicframe.plans.common import output_dir, write_parquet
from civicframe.session import saved
from civicframe.sources.tables import read_table
from civicframe.sources.versioned import add_distinct, read_latest, write_next

REGION = "gebietsschluessel"
CUMULATIVE = ["faelle_kumulativ", "todesfaelle", "genesene", "impfungen_gesamt"]
MEASURES = CUMULATIVE + ["inzidenz_7d", "aktive_faelle", "krankenhaus", "intensivstation",
                         "abstriche_gesamt", "haeusliche_quarantaene"]
CUTOFF = "2021-02-05"
CORRELATED = ["faelle_kumulativ", "todesfaelle", "genesene", "impfungen_gesamt", "inzidenz_7d",
              "aktive_faelle", "krankenhaus", "intensivstation", "abstriche_gesamt",
              "haeusliche_quarantaene", "post_cutoff"]
LEAD_LAG_PAIRS = [("abstriche_gesamt", "inzidenz_7d"), ("inzidenz_7d", "krankenhaus"),
                  ("krankenhaus", "intensivstation"), ("inzidenz_7d", "todesfaelle")]
MAX_LAG = 28
HORIZON = 7
SEASON = 7
N_FOLDS = 5
FEATURES = ["x", "lag_1", "lag_7"] + [f"dow_{d}" for d in range(7)]
RIDGE_ALPHA = 1.0

# ---------------------------------------------------------------- merge


def typed_reports(raw: DataFrame) -> DataFrame:
    """Reports with a parsed date (null when invalid) and double measures."""
    return raw.select(REGION, day_first_date(F.col("datum")).alias("date"),
                      F.col("eingang").alias("received_at"), "datum",
                      *[german_decimal(F.col(m)).alias(m) for m in MEASURES])


def latest_per_day(typed: DataFrame) -> DataFrame:
    """One report per region and valid date: the one received last.

    A grouped max of a struct (combined map-side before the shuffle); among
    reports received at the same instant the largest measures win.  Invalid
    dates are dropped after the aggregate by a flag it computes, so the date
    is parsed once.
    """
    best = typed.groupBy(REGION, "date").agg(F.max(F.struct("received_at", *MEASURES)).alias("_r"),
                                             F.max(F.col("date").isNotNull()).alias("_valid"))
    return best.where(F.col("_valid")).select(REGION, "date", *[F.col("_r").getField(c).alias(c)
                                                                for c in ["received_at", *MEASURES]])


def daily_reports_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_per_day(typed_reports(read_table(spark, tables_dir, "daily_reports")))


def merge_reports_into(spark: SparkSession, raw: DataFrame, table_path: str,
                       quarantine_path: str | None = None) -> DataFrame:
    """Upsert new raw reports into the keyed daily table at ``table_path``.

    The later ``eingang`` wins per region and date; rows with invalid dates go
    to the quarantine folder with a reason.  Re-running on the same input
    writes a snapshot with the same rows.
    """
    typed = typed_reports(raw)
    if quarantine_path:
        bad = raw.where(day_first_date(F.col("datum")).isNull())
        add_distinct(bad.withColumn("reason", F.lit("invalid date")), quarantine_path)
    current = read_latest(spark, table_path)
    incoming = latest_per_day(typed)
    merged = incoming if current is None else latest_per_day(
        current.select(REGION, "date", "received_at", F.lit(None).cast("string").alias("datum"), *MEASURES)
        .unionByName(incoming.withColumn("datum", F.lit(None).cast("string"))))
    write_next(merged, table_path)
    return read_latest(spark, table_path)


def run_merge_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merges the landed reports into the ``merged`` table, invalid dates into ``quarantine``; returns the table."""
    target = output_dir(spark, "daily-reports", out_dir)
    return merge_reports_into(spark, read_table(spark, tables_dir, "daily_reports"),
                              f"{target}/merged", f"{target}/quarantine")

# ---------------------------------------------------------------- clean


def clean_series(merged: DataFrame) -> DataFrame:
    repaired = repair_counters(merged, [REGION], "date", CUMULATIVE)
    flag = F.when(F.col("date") >= F.lit(CUTOFF).cast("date"), 1).otherwise(0).cast("int")
    return repaired.select(REGION, "date", *MEASURES, flag.alias("post_cutoff"))


def daily_reports_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_series(daily_reports_merge(spark, tables_dir))


def cumulative_counter_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = daily_reports_merge(spark, tables_dir)
    return counter_drops(merged, [REGION], "date", CUMULATIVE)


def missing_report_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = typed_reports(read_table(spark, tables_dir, "daily_reports"))
    return missing_days(typed, [REGION], "date")


def cleaning_report(typed: DataFrame, violations: DataFrame) -> DataFrame:
    per_region = typed.groupBy(REGION).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("date").isNull()).alias("invalid_dates"),
        F.count("date").alias("_valid"), F.count_distinct("date").alias("_days"),
        F.min("date").alias("_first"), F.max("date").alias("_last"))
    falls = violations.groupBy(REGION).agg(F.count(F.lit(1)).alias("n_violations"))
    span = F.datediff("_last", "_first") + 1
    return per_region.join(falls, REGION, "left").select(
        REGION, "n_rows", "invalid_dates", (F.col("_valid") - F.col("_days")).alias("duplicate_dates"),
        F.coalesce(span - F.col("_days"), F.lit(0)).cast("long").alias("missing_dates"),
        F.coalesce(F.col("n_violations"), F.lit(0)).cast("long").alias("n_violations"))


def daily_cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = typed_reports(read_table(spark, tables_dir, "daily_reports"))
    return cleaning_report(typed, counter_drops(latest_per_day(typed), [REGION], "date", CUMULATIVE))


def run_cleaning_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the cleaned series and the cleaning report; returns the series."""
    target = output_dir(spark, "daily-clean", out_dir)
    write_parquet(daily_reports_clean(spark, tables_dir), f"{target}/clean")
    write_parquet(daily_cleaning_report(spark, tables_dir), f"{target}/cleaning_report")
    return spark.read.parquet(f"{target}/clean")

# ---------------------------------------------------------------- revisions


def revisions(typed: DataFrame) -> DataFrame:
    """First and last reported value per region, day and indicator, where they differ.

    Reports received at the same instant count as one, with the largest value
    of each indicator.  A missing value differs from any other.
    """
    reports = typed.where(F.col("date").isNotNull()).groupBy(REGION, "date", "received_at").agg(
        *[F.max(m).alias(m) for m in MEASURES])
    report = F.struct("received_at", *MEASURES)
    days = reports.groupBy(REGION, "date").agg(
        F.count(F.lit(1)).alias("n_reports"), F.min(report).alias("_first"), F.max(report).alias("_last"))
    values = F.array(*[F.struct(F.lit(m).alias("indicator"), F.col("_first")[m].alias("first_value"),
                                F.col("_last")[m].alias("last_value")) for m in MEASURES])
    rows = days.where(F.col("n_reports") > 1).select(
        REGION, "date", "n_reports", F.col("_first.received_at").alias("first_received"),
        F.col("_last.received_at").alias("last_received"), F.inline(values))
    return rows.where(~F.col("first_value").eqNullSafe(F.col("last_value"))).select(
        REGION, "date", "indicator", "n_reports", "first_received", "last_received", "first_value", "last_value",
        (F.col("last_value") - F.col("first_value")).alias("change"))


def report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far later corrections moved each region's first reported daily values."""
    return revisions(typed_reports(read_table(spark, tables_dir, "daily_reports")))

# ---------------------------------------------------------------- explore


def daily_indicator_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation_matrix(daily_reports_clean(spark, tables_dir), [REGION], CORRELATED)


def lead_lag_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lagged_correlation(daily_reports_clean(spark, tables_dir), [REGION], "date",
                              LEAD_LAG_PAIRS, MAX_LAG)


def region_incidence_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which regions' waves run in step: correlation of the daily incidence of every two regions."""
    clean = daily_reports_clean(spark, tables_dir).withColumnRenamed(REGION, "region")
    return series_correlations(clean, "region", "date", "inzidenz_7d")

# ---------------------------------------------------------------- features and folds


def forecasting_frame(clean: DataFrame) -> DataFrame:
    """Lags, rolling mean, growth, weekday indicators and the 7-step label of the incidence."""
    w = ordered([REGION], "date")
    x = F.col("x")
    dow = monday_zero_weekday(F.col("date"))
    incidence = clean.select(REGION, "date", F.col("inzidenz_7d").alias("x"))
    features = series_features(incidence, [REGION], "date", {"x": ""}, lags=[1, 7, 14], windows=[7], periods=[1, 7])
    return features.select(
        "*", F.lead(x, HORIZON).over(w).alias("label"), x.alias("naive"),
        F.lag(x, SEASON).over(w).alias("seasonal_naive"),
        dow.alias("dow"), *[F.when(dow == d, 1).otherwise(0).cast("int").alias(f"dow_{d}") for d in range(7)])


def daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasting_frame(daily_reports_clean(spark, tables_dir))


def complete_rows(frame: DataFrame) -> DataFrame:
    """The rows that have a label and every feature of the linear models."""
    return frame.where(not_null(["label", *FEATURES]))


def expanding_folds(frame: DataFrame, n_splits: int = N_FOLDS) -> DataFrame:
    """Fold membership of complete rows: (region, fold, date, role) plus the row's values.

    Per region, with n complete rows and m = n div (splits+1), fold i tests
    positions n-(splits-i)·m up to n-(splits-1-i)·m and trains on all earlier
    positions.  Regions with m = 0 have no folds.
    """
    w = ordered([REGION], "date")
    numbered = complete_rows(frame).select("*", (F.row_number().over(w) - 1).alias("_pos"),
                               F.count(F.lit(1)).over(Window.partitionBy(REGION)).alias("_n"))
    m = F.floor(F.col("_n") / (n_splits + 1))
    folds = numbered.select("*", m.alias("_m"), F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))).alias("fold"))
    start = F.col("_n") - (n_splits - F.col("fold")) * F.col("_m")
    end = F.col("_n") - (n_splits - 1 - F.col("fold")) * F.col("_m")
    role = F.when(F.col("_pos") < start, "train").when(F.col("_pos") < end, "test")
    return (folds.where(F.col("_m") > 0).withColumn("role", role).where(F.col("role").isNotNull())
            .withColumn("fold", F.col("fold").cast("int")).drop("_pos", "_n", "_m"))


def folds_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expanding_folds(daily_features(spark, tables_dir))


def backtest_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return folds_frame(spark, tables_dir).select(REGION, "fold", "date", "role")

# ---------------------------------------------------------------- backtests


def score(pred: DataFrame, model: F.Column, prediction: str, with_train: bool = False) -> DataFrame:
    """n_test, MAE and MAPE (percent, over non-zero labels) per region, fold and model."""
    y, p = F.col("label"), F.col(prediction)
    scored = pred.where(p.isNotNull())
    err = F.abs(y - p)
    aggs = [F.count(F.lit(1)).alias("n_test"), F.avg(err).alias("mae"),
            (F.avg(F.when(y != 0, err / F.abs(y))) * 100).alias("mape")]
    if with_train:
        aggs.insert(0, F.first("n_train").alias("n_train"))
    g = scored.groupBy(REGION, "fold").agg(*aggs)
    cols = [REGION, "fold", model.alias("model")]
    if with_train:
        cols.append(F.col("n_train").cast("long"))
    return g.select(*cols, "n_test", "mae", "mape")


def baselines(folds: DataFrame) -> DataFrame:
    test = folds.where(F.col("role") == "test")
    naive = score(test, F.lit("naive"), "naive")
    seasonal = score(test, F.lit("seasonal_naive"), "seasonal_naive")
    return naive.unionByName(seasonal)


def backtest_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baselines(folds_frame(spark, tables_dir))


def fold_moments(folds: DataFrame) -> DataFrame:
    """The training rows' moments per region and fold; both linear models are solved from them.

    A fold trains on the rows before the first test, and on the test rows of the folds before it.
    """
    blocks = folds.where((F.col("role") == "test") | (F.col("fold") == 0)).withColumn(
        "fold", F.when(F.col("role") == "test", F.col("fold") + 1).otherwise(0).cast("int"))
    return running_moments(moments(blocks.where(F.col("fold") < N_FOLDS), [REGION, "fold"], FEATURES, "label"),
                           [REGION], "fold")


def linear_backtest(folds: DataFrame, sums: DataFrame, model: str, ridge: float | None) -> DataFrame:
    keys = [REGION, "fold"]
    fits = solve_linear(sums, keys, len(FEATURES), ridge)
    pred = predict_linear(folds.where(F.col("role") == "test"), fits, keys, FEATURES)
    return score(pred, F.lit(model), "prediction", with_train=True)


def backtest_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    folds = folds_frame(spark, tables_dir)
    return linear_backtest(folds, fold_moments(folds), "linear", None)


def backtest_ridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    folds = folds_frame(spark, tables_dir)
    return linear_backtest(folds, fold_moments(folds), "ridge", RIDGE_ALPHA)


def leaderboard(scores: DataFrame) -> DataFrame:
    g = scores.groupBy(REGION, "model").agg(
        F.count(F.lit(1)).alias("n_folds"), F.avg("mae").alias("mae"), F.avg("mape").alias("mape"))
    w = Window.partitionBy(REGION).orderBy(F.col("mae").asc_nulls_last(), F.col("model"))
    return g.select(REGION, "model", "n_folds", "mae", "mape", F.row_number().over(w).cast("int").alias("rank"))


def fold_scores(folds: DataFrame) -> DataFrame:
    base = baselines(folds)
    sums = saved(fold_moments(folds), "fold-moments")
    cols = [REGION, "fold", "model", "n_test", "mae", "mape"]
    return (base.select(*cols)
            .unionByName(linear_backtest(folds, sums, "linear", None).select(*cols))
            .unionByName(linear_backtest(folds, sums, "ridge", RIDGE_ALPHA).select(*cols)))


def run_daily_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes cleaned series, cleaning report, correlations, lead-lag curves,
    fold scores and the leaderboard; returns the leaderboard."""
    target = output_dir(spark, "daily-series", out_dir)
    raw = read_table(spark, tables_dir, "daily_reports")
    merged = merge_reports_into(spark, raw, f"{target}/merged", f"{target}/quarantine")
    clean = clean_series(merged)
    write_parquet(clean, f"{target}/clean")
    clean = spark.read.parquet(f"{target}/clean")
    typed = typed_reports(raw)
    write_parquet(cleaning_report(typed, counter_drops(merged, [REGION], "date", CUMULATIVE)),
                  f"{target}/cleaning_report")
    write_parquet(correlation_matrix(clean, [REGION], CORRELATED), f"{target}/correlations")
    write_parquet(lagged_correlation(clean, [REGION], "date", LEAD_LAG_PAIRS, MAX_LAG), f"{target}/lead_lag")
    write_parquet(expanding_folds(forecasting_frame(clean)), f"{target}/folds")
    folds = spark.read.parquet(f"{target}/folds")
    write_parquet(fold_scores(folds), f"{target}/fold_scores")
    write_parquet(leaderboard(spark.read.parquet(f"{target}/fold_scores")), f"{target}/leaderboard")
    return spark.read.parquet(f"{target}/leaderboard")


def daily_series_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_daily_job(spark, tables_dir)

# ---------------------------------------------------------------- outlook


def outlook(frame: DataFrame, ranking: DataFrame) -> DataFrame:
    """Each ranked region's forecasts from its last seven rows, by the model that ranks first there.

    A row forecasts the value seven rows later.  The linear models are fitted on all
    complete rows; a forecast is null where the row lacks a value that the model needs.
    """
    best = ranking.where(F.col("rank") == 1).select(REGION, "model", "mae")
    back = F.row_number().over(Window.partitionBy(REGION).orderBy(F.col("date").desc()))
    rows = frame.withColumn("step", (HORIZON + 1 - back).cast("int")).where(F.col("step") >= 1).join(best, REGION)
    sums = saved(moments(complete_rows(frame), [REGION], FEATURES, "label"), "outlook-moments")
    for model, ridge in (("linear", None), ("ridge", RIDGE_ALPHA)):
        fits = solve_linear(sums, [REGION], len(FEATURES), ridge)
        rows = predict_linear(rows, fits, [REGION], FEATURES, out=model).drop(*[c for c in fits.columns if c != REGION])
    forecast = F.coalesce(*[F.when(F.col("model") == m, F.col(m)) for m in ("naive", "seasonal_naive", "linear", "ridge")])
    return rows.select(REGION, "step", F.col("date").alias("origin_date"), "model", forecast.alias("forecast"), "mae")


def incidence_outlook(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecasts each region's next seven reports with the winner of its backtest, beside that model's past error.

    Writes all tables of the backtest, the leaderboard among them, and the forecast as ``outlook``.
    """
    target = output_dir(spark, "incidence-outlook", out_dir)
    ranking = run_daily_job(spark, tables_dir, target)
    write_parquet(outlook(forecasting_frame(spark.read.parquet(f"{target}/clean")), ranking), f"{target}/outlook")
    return spark.read.parquet(f"{target}/outlook")
