"""Combined reports against plain pandas versions over the small tables."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from civicframe.plans import daily, housing, population, reports, sensors


def test_severity_shares(spark, tables):
    rows = reports.accident_severity_share(spark, tables).toPandas()
    some = rows[rows.personen_insgesamt > 0]
    assert len(some) and some.severe_fatal_share.tolist() == pytest.approx(
        ((some.schwerverletzte + some.getoetete) / some.personen_insgesamt).tolist())
    assert rows[rows.personen_insgesamt == 0].severe_share.isna().all()


def test_gaps_equal_a_plain_difference(spark, small_tables):
    readings = sensors.readings_ingest(spark, small_tables).select("device_id", "measured_at").toPandas()
    readings = readings.sort_values(["device_id", "measured_at"])
    before = readings.groupby("device_id").measured_at.shift()
    long = readings.measured_at - before > pd.Timedelta(hours=6)
    want = set(zip(readings.device_id[long], before[long], readings.measured_at[long]))
    got = reports.sensor_gap_report(spark, small_tables).toPandas()
    assert want and set(zip(got.device_id, got.gap_start, got.gap_end)) == want and len(got) == len(want)


def test_weekly_totals_add_up_to_the_counters_growth(spark, small_tables):
    clean = daily.daily_reports_clean(spark, small_tables).toPandas().sort_values("date")
    weeks = reports.daily_weekly_rollup(spark, small_tables).toPandas()
    totals = weeks.groupby(["gebietsschluessel", "indicator"]).total.sum()
    for region, rows in clean.groupby("gebietsschluessel"):
        for counter in reports.RUNNING_COUNTERS:
            known = rows[counter].dropna()
            assert totals[region, counter] == pytest.approx(known.iloc[-1] - known.iloc[0])
        assert totals[region, "inzidenz_7d"] == pytest.approx(rows.inzidenz_7d.sum())
    assert {d.weekday() for d in weeks.week_start} == {0}


def test_service_gap_equals_pandas(spark, tables):
    panel = population.population(spark, tables).toPandas()
    panel["share"] = panel.mit_migration / panel.einwohner.where(panel.einwohner != 0)
    cover = population.coverage_table(spark, tables).toPandas()
    median = cover.groupby("stadt").service_per_10k.median()
    want = set()
    for r in cover.itertuples():
        past = panel[(panel.stadt == r.stadt) & (panel.stadtteil_nr == r.stadtteil_nr) & (panel.jahr < r.jahr)]
        if len(past) and r.service_per_10k < median[r.stadt] and r.migration_share > past.sort_values("jahr").share.iloc[-1]:
            want.add((r.stadt, r.stadtteil_nr))
    got = reports.district_service_gap(spark, tables).toPandas()
    assert want and set(zip(got.stadt, got.stadtteil_nr)) == want and len(got) == len(want)


def test_crime_rates(spark, tables):
    rows = reports.crime_rate_per_100k(spark, tables).toPandas()
    assert len(rows) == housing.crime_totals_from_reports(spark, tables).count()
    known = rows[rows.einwohner > 0]
    assert len(known) and known.crimes_per_100k.tolist() == pytest.approx(
        (known.total_crimes / known.einwohner * 100_000).tolist())


def test_gaps_put_only_stretches_in_order(spark, monkeypatch):
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    minutes = [m for m in range(3000) if not 700 <= m < 1100]  # silent from minute 699 to 1100
    on_time = [0, 360, 721]  # exactly six hours are no gap
    rows = [("a", start + dt.timedelta(minutes=m)) for m in minutes] + [("b", start + dt.timedelta(minutes=m)) for m in on_time]
    ordered = []
    before = reports.previous_value
    monkeypatch.setattr(reports, "previous_value", lambda df, *args, **kwargs: ordered.append(df.count()) or before(df, *args, **kwargs))
    gaps = reports.measurement_gaps(spark.createDataFrame(rows, "device_id string, measured_at timestamp")).collect()
    assert {(g.device_id, g.gap_start.timestamp(), g.gap_end.timestamp()) for g in gaps} == {
        (d, (start + dt.timedelta(minutes=a)).timestamp(), (start + dt.timedelta(minutes=b)).timestamp())
        for d, a, b in [("a", 699, 1100), ("b", 360, 721)]}
    assert ordered[0] <= 12
