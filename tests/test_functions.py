"""Column parsers on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicframe.functions.dates import day_first_date, monday_zero_weekday, utc_day, utc_hour, utc_instant
from civicframe.functions.geo import haversine_km, lat_lon
from civicframe.functions.numbers import (count_or_fail, count_or_zero, german_decimal, german_integer,
                                          plain_decimal)
from civicframe.functions.text import code_and_name, landuse_class, month_number, strip

UTC = dt.timezone.utc


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_plain_decimal(spark):
    got = one_column(spark, ["1.5", " -2 ", "12,5", "NaN", "", "n/a", None, "1e3", "+3.25"], plain_decimal)
    assert got == [1.5, -2.0, None, None, None, None, None, None, 3.25]


def test_german_numbers(spark):
    assert one_column(spark, ["1.234,5", "64,0", "k.A.", "", None, "7"], german_decimal) == \
        [1234.5, 64.0, None, None, None, 7.0]
    assert one_column(spark, ["48.210", "1.234.567", "12,5", " 9 ", "x"], german_integer) == \
        [48210, 1234567, None, 9, None]


def test_counts(spark):
    assert one_column(spark, ["3", "12.0", "-", "junk", None], count_or_zero) == [3, 12, 0, 0, 0]
    got = one_column(spark, ["1 234", "12.0", "-", "–", "", None, " 7 "], lambda c: count_or_fail(c, "x"))
    assert got == [1234, 12, 0, 0, 0, 0, 7]
    with pytest.raises(Exception, match="invalid x count"):
        one_column(spark, ["zwölf"], lambda c: count_or_fail(c, "x"))


def test_day_first_date(spark):
    got = one_column(spark, ["05.03.2021", "5.3.2021", "2021-03-05", "31.02.2021", "junk", None, " 1.12.2020 "],
                     day_first_date)
    d = dt.date(2021, 3, 5)
    assert got == [d, d, d, None, None, None, dt.date(2020, 12, 1)]


def test_utc_instant(spark):
    values = ["2024-05-01T10:00:00Z", "2024-05-01T12:00:00+02:00", "2024-05-01T10:00:00.000Z",
              "2024-05-01 10:00:00", "ungueltig", "", None, "2024-02-30T10:00:00Z", "2024-05-01T25:00:00Z"]
    got = one_column(spark, values, utc_instant)
    t = dt.datetime(2024, 5, 1, 10, 0, tzinfo=UTC)
    assert [g.astimezone(UTC) if g else None for g in got[:4]] == [t] * 4
    assert got[4:] == [None] * 5
    more = [" 2024-05-01T10:00:00.5Z ", "2024-05-01T10:00:00.1234567-02:00", "2024-05-01 10:00:00.25",
            "2024-05-01T10:00:00+0100", "2024-05-01T10:00Z"]
    got = one_column(spark, more, utc_instant)
    assert [g.astimezone(UTC) if g else None for g in got] == [
        t.replace(microsecond=500000), t.replace(hour=12, microsecond=123456), t.replace(microsecond=250000),
        None, None]


def test_utc_day_hour_weekday(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 1, 23, 59, 59, tzinfo=UTC),)], "t timestamp")
    row = df.select(utc_day(F.col("t")), utc_hour(F.col("t")), monday_zero_weekday(utc_day(F.col("t")))).first()
    assert row[0] == dt.date(2024, 5, 1)
    assert row[1].astimezone(UTC) == dt.datetime(2024, 5, 1, 23, tzinfo=UTC)
    assert row[2] == 2  # 2024-05-01 was a Wednesday


def test_strip_and_months(spark):
    assert one_column(spark, ["  a b \t\n"], strip) == ["a b"]
    assert one_column(spark, ["März", "Maerz", "Mrz.", "Januar", " DEZEMBER "], month_number) == [3, 3, 3, 1, 12]
    for bad in ["Hinweis", "Jan."]:  # abbreviations other than Mrz are not month names
        with pytest.raises(Exception, match="unknown month"):
            one_column(spark, [bad], month_number)


def test_landuse_and_labels(spark):
    streets = ["Am Stadtpark", "Seeufer", "Kanalstraße", "Hauptstraße", None, "Gruenweg", "Grünweg"]
    # umlauts are not folded: "grün" contains none of the green words
    assert one_column(spark, streets, landuse_class) == ["green", "water", "water", "urban", "urban", "green", "urban"]
    df = spark.createDataFrame([("011 Altstadt",), ("012  Neustadt",), ("Nord, Süd",), (None,)], "v string")
    code, name = code_and_name(F.col("v"))
    assert [tuple(r) for r in df.select(code, name).collect()] == \
        [(11, "Altstadt"), (12, "Neustadt"), (None, "Nord, Süd"), (None, None)]


def test_lat_lon_and_distance(spark):
    df = spark.createDataFrame([("52.5, 13.4",), ("52.5",), ("unbekannt",), (None,)], "v string")
    lat, lon = lat_lon(F.col("v"))
    assert [tuple(r) for r in df.select(lat, lon).collect()] == \
        [(52.5, 13.4), (52.5, None), (None, None), (None, None)]
    row = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)),
                                haversine_km(F.lit(90.0), F.lit(0.0), F.lit(-90.0), F.lit(0.0))).first()
    assert row[0] == pytest.approx(111.19, abs=0.01)
    assert row[1] == pytest.approx(3.141592653589793 * 6371.0)
