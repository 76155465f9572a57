"""Periods from file names and from typed times, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trafficrank.functions.periods import (
    file_of_hour,
    hour_of_file,
    parse_iso_param,
    parse_iso_utc,
    period_of,
)

TYPED = [
    ("2024-03-06T14:37:00", dt.datetime(2024, 3, 6, 14, 37)),
    ("2024-03-06T14:37", dt.datetime(2024, 3, 6, 14, 37)),
    ("2024-03-06T14", dt.datetime(2024, 3, 6, 14)),
    ("2024-03-06 14:00:00", dt.datetime(2024, 3, 6, 14)),
    ("2024-03-11T15:00:00+09:00", dt.datetime(2024, 3, 11, 6)),
    ("2024-03-04T19:00:00-05:00", dt.datetime(2024, 3, 5, 0)),
    ("2024-03-05T18:00:00+00:00", dt.datetime(2024, 3, 5, 18)),
    ("2024-03-10T07:30:00+05:00", dt.datetime(2024, 3, 10, 2, 30)),
    ("2024-03-10T02:15:45", dt.datetime(2024, 3, 10, 2, 15, 45)),
    ("2024-02-30T10:00:00", None),
    ("", None),
    ("yesterday", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_typed_times(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TYPED], "t string")
        got = [r.v for r in df.select(parse_iso_utc(F.col("t")).alias("v")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [v for _, v in TYPED]
    for text, value in TYPED:
        if value is not None:
            assert parse_iso_param(text) == value


def test_bad_parameter_raises():
    with pytest.raises(ValueError):
        parse_iso_param("2024-03-06")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_hours_ignore_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2024/2024-03/pageviews-20240310-020000.gz",)], "f string")
        row = df.select(
            hour_of_file(F.col("f")).alias("h"),
            period_of(hour_of_file(F.col("f")), "day").alias("d"),
            period_of(hour_of_file(F.col("f")), "week").alias("w"),
            period_of(hour_of_file(F.col("f")), "month").alias("m"),
            file_of_hour(hour_of_file(F.col("f"))).alias("back"),
        ).first()
        assert row.h == dt.datetime(2024, 3, 10, 2)
        assert row.d == dt.datetime(2024, 3, 10)
        assert row.w == dt.datetime(2024, 3, 4)
        assert row.m == dt.datetime(2024, 3, 1)
        assert row.back == "2024/2024-03/pageviews-20240310-020000.gz"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_unnamed_file_has_no_hour(spark):
    df = spark.createDataFrame([("notes.txt",), ("pageviews-20241399-990000.gz",)], "f string")
    assert [r.h for r in df.select(hour_of_file(F.col("f")).alias("h")).collect()] == [None, None]


def test_default_run_time_is_a_day_ago_in_utc():
    from trafficrank.functions.periods import day_param, hour_param

    # An aware clock in another zone: 2024-03-07 01:30 at +02:00 is 2024-03-06 23:30 UTC.
    def clock():
        return dt.datetime(2024, 3, 7, 1, 30, tzinfo=dt.timezone(dt.timedelta(hours=2)))

    assert hour_param(None, clock) == dt.datetime(2024, 3, 5, 23)
    assert day_param(None, clock) == dt.datetime(2024, 3, 5)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_hour_arithmetic_ignores_daylight_saving(spark, zone):
    from trafficrank.functions.periods import epoch_micros, from_hour_index, hour_index

    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2024-03-10 01:00:00", "2024-03-10 04:00:00")], "a string, b string").select(
            F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
        )
        row = df.select(
            (hour_index(F.col("b")) - hour_index(F.col("a"))).alias("hours"),
            from_hour_index(hour_index(F.col("a")) + 1).alias("next"),
            ((epoch_micros(F.col("b")) - epoch_micros(F.col("a"))) / 60_000_000).alias("minutes"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.hours == 3 and row.minutes == 180
    assert row.next == dt.datetime(2024, 3, 10, 2)
