import datetime as dt

from pyspark.sql import functions as F

from encore.functions.time import calendar_parts, start_time, utc_date


def _parts(spark, ts):
    df = spark.createDataFrame([(ts,)], "ts bigint")
    t = start_time("ts")
    return df.select(t.alias("t"), utc_date("ts").alias("d"), *calendar_parts(t)).first()


def test_start_time_floors_to_second_without_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = _parts(spark, 1541106106999)
            assert row["t"] == dt.datetime(2018, 11, 1, 21, 1, 46)
            assert row["d"] == dt.date(2018, 11, 1)
            # 02:30 on this day does not exist in US zones; no zone is applied here.
            assert _parts(spark, 1520735400000)["t"] == dt.datetime(2018, 3, 11, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_negative_times_floor(spark):
    assert _parts(spark, -1)["t"] == dt.datetime(1969, 12, 31, 23, 59, 59)


def test_calendar_parts_iso_week_and_sunday_zero(spark):
    row = _parts(spark, 1546214400000)  # 2018-12-31 00:00:00, a Monday
    assert (row["hour"], row["day"], row["week"], row["month"], row["year"], row["weekday"]) == (0, 31, 1, 12, 2018, 1)
    row = _parts(spark, 1541291400000)  # 2018-11-04 00:30:00, a Sunday
    assert (row["week"], row["weekday"]) == (44, 0)


def test_null_ts_gives_null(spark):
    df = spark.createDataFrame([(None,)], "ts bigint")
    assert df.select(start_time("ts").alias("t")).first()["t"] is None
    assert df.select(F.lit(1)).count() == 1
