"""Judging temperatures on arrival, monthly ranges from stored summaries, and files with differing headers.

All readings and files here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicframe.operators.columns import conform_columns, first_present, present_columns
from civicframe.plans import sensors
from civicframe.plans.exports import read_sensor_exports
from civicframe.session import scratch_path
from civicframe.streaming.alerts import Spread, start_alert_stream
from civicframe.streaming.readings import RAW_SCHEMA

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def record(number, device, minute, arrival, temperature):
    instant = (START + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%SZ") if minute is not None else "ungueltig"
    return (number, device, instant, START + dt.timedelta(minutes=arrival), temperature, None, None, None, None, None)


def rank_error(values, found):
    """How far ``found`` stands from the median's place, as a share of the values."""
    middle = (len(values) + 1) / 2
    low, high = np.sum(values < found) + 0.5, np.sum(values <= found) + 0.5
    return max(0, low - middle, middle - high) / len(values)


@pytest.mark.parametrize("decimals", [1, 9])
def test_running_medians_stay_near_the_exact_ones(decimals):
    draw = np.random.default_rng(decimals)
    values = np.round(np.concatenate([draw.normal(10, 8, 9000), draw.normal(25, 3, 9000)]), decimals)
    whole = Spread()
    whole_scores = whole.judge(values)[1]
    parts, at, scores = Spread(), 0, []
    while at < len(values):
        to = at + int(draw.integers(1, 900))
        history, part = parts.judge(values[at:to])
        assert history[0] == at
        scores.append(part)
        at = to
        if at < len(values) and at > 50:
            assert rank_error(values[:at], parts.median) <= 0.01
            assert rank_error(np.abs(values[:at] - parts.median), parts.deviation) <= 0.01
    assert np.array_equal(np.concatenate(scores), whole_scores, equal_nan=True)


def test_alert_stream_judges_each_instant_once_across_a_restart(spark):
    draw = random.Random(1)
    rows = [record(i, draw.choice("ab"), draw.randrange(4000), i // 3, str(round(draw.gauss(10, 3), 1))) for i in range(300)]
    rows += [record(300 + i, "a", 5000 + i, 100 + i, "85") for i in range(3)]
    rows += [record(400, "a", None, 50, "1"), record(401, "b", 4500, 50, None), record(402, "b", 4501, 50, "n/a")]
    rows += [record(500, "c", 1, 1, "7,5"), record(501, "d", 1, 1, "7"), record(502, "d", 2, 2, "7"), record(503, "d", 3, 3, "9")]

    history, want = {}, {}
    for row in sorted(rows, key=lambda r: (r[3], r[0])):
        try:
            value = float(row[4])
        except (TypeError, ValueError):
            continue
        if row[2] == "ungueltig" or (row[1], row[2]) in want:
            continue
        known = history.setdefault(row[1], [])
        score = None
        if known:
            median = np.median(known)
            spread = np.median(np.abs(np.array(known) - median))
            score = float(0.6745 * (value - median) / spread) if spread else 0.0
        want[row[1], row[2]] = (len(known), value, score, score is not None and abs(score) >= 3.5)
        known.append(value)

    base = scratch_path(spark, "alerts")
    table = spark.createDataFrame(rows, RAW_SCHEMA)
    middle = START + dt.timedelta(minutes=60)
    for part in (table.where(F.col("empfangen_am") <= middle), table.where(F.col("empfangen_am") > middle)):
        part.repartition(3).write.mode("append").parquet(f"{base}/landing")
        for _ in range(2):  # the second start finds nothing new
            start_alert_stream(spark, f"{base}/landing", f"{base}/alerts", f"{base}/state").awaitTermination()
    got = {(r.device_id, r.at): (r.n_history, r.temperature, r.zscore, r.is_anomaly) for r in spark.read.parquet(
        f"{base}/alerts").withColumn("at", F.date_format("measured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")).collect()}
    assert got.keys() == want.keys()
    for key, (count, value, score, alert) in want.items():
        assert got[key][:2] == (count, value)
        assert got[key][2] == (None if score is None else pytest.approx(score))
        assert got[key][3] == alert


def test_columns_that_vary(spark):
    df = spark.createDataFrame([(1, None, "x")], "` ID ` int, B string, c string")
    named = conform_columns(df, {"ID": "nr"})
    assert named.columns == ["nr", "B", "c"]
    assert present_columns(named, ["c", "absent", "nr"]) == ["c", "nr"]
    assert first_present(named, "best", ["absent", "B", "c"]).collect() == [(1, "x")]
    assert first_present(named, "best", ["absent"]).first().best is None
    with pytest.raises(ValueError, match="nr"):
        conform_columns(df, {"ID": "nr", "B": "nr"})


def test_exports_with_different_headers(spark, tmp_path):
    header = "messdatum;lufttemperatur;relative_luftfeuchtigkeit;niederschlag;luftdruck"
    (tmp_path / "a.csv").write_text(f' reading_id ; device_id ; plz ;strasse;{header}\n1;a; 04 ;;m;;;;\n2;"b;""c""";;;;;;;9\n',
                                    encoding="utf-8")
    (tmp_path / "b.csv").write_text('Straße_akt;PLZ_akt;PLZ_stand;Device ID;ID\n"Am\nSee";1;;c;3\n;1;2;d;4\n', encoding="utf-8")
    rows = {r.reading_id: (r.device_id, r.plz, r.strasse, r.luftdruck)
            for r in read_sensor_exports(spark, str(tmp_path)).collect()}
    assert rows == {1: ("a", " 04 ", None, None), 2: ('b;"c"', None, None, "9"), 3: ("c", "1", "Am\nSee", None),
                    4: ("d", "2", None, None)}


def test_first_merge_writes_readings_once(spark, monkeypatch):
    saved = []
    before = sensors.saved
    monkeypatch.setattr(sensors, "saved", lambda df, name: saved.append(name) or before(df, name))
    rows = [record(i, "ab"[i % 2], i // 4, i, str(i)) for i in range(40)]
    sites = spark.createDataFrame([("a", None, None, None)], "device_id string, standort string, plz string, strasse string")
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    table = sensors.merge_readings(spark, raw, sites, scratch_path(spark, "once"))
    assert saved == []
    assert sorted(table.collect()) == sorted(sensors.ingest(raw, sites).collect()) and table.count() == 20
    no_instants = raw.withColumn("messdatum", F.lit("ungueltig"))
    assert sensors.merge_readings(spark, no_instants, sites, scratch_path(spark, "none")).isEmpty()
