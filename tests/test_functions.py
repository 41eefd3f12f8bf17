import datetime as dt

from pyspark.sql import functions as F

from tablewright.functions import (
    collated_key,
    hash_key,
    run_date,
    run_time,
    string_add,
    string_as_time,
    timestamp_add,
    typed_null,
)


def test_hash_key_null_and_empty_hash_alike(spark):
    df = spark.createDataFrame([(1, None), (1, "")], "a int, b string")
    got = [r.h for r in df.select(hash_key("a", "b").alias("h")).collect()]
    assert got == ["77529b68d130d125ff07a534a7b69adb"] * 2


def test_hash_key_writes_timestamps_with_microseconds(spark):
    df = spark.createDataFrame([(7, dt.datetime(2024, 1, 2, 3, 4, 5, 600))], "k bigint, t timestamp_ntz")
    types = [df.schema["k"].dataType, df.schema["t"].dataType]
    got = df.select(hash_key("k", "t", types=types).alias("h")).first().h
    expected = spark.sql("SELECT md5('7|2024-01-02 03:04:05.000600') h").first().h
    assert got == expected


def test_string_as_time_is_strict(spark):
    texts = ["2024-02-03 10:00:00", "2024-02-30 10:00:00", "2024-2-3 10:00:00", "", None,
             "2024-02-03T10:00:00", " 2024-02-03 10:00:00", "2024-02-03 24:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(string_as_time("s").alias("t")).collect()]
    assert got[0] == dt.datetime(2024, 2, 3, 10, 0, 0)
    assert got[1:] == [None] * 7


def test_timestamp_add_month_clamps_to_month_end(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 10),)], "t timestamp_ntz")
    assert df.select(timestamp_add("t", 1, "month").alias("x")).first().x == dt.datetime(2024, 2, 29, 10)


def test_string_add_prepends_the_value(spark):
    df = spark.createDataFrame([("b",)], "c string")
    row = df.select(string_add("c", "a", "prepend").alias("p"), string_add("c", "z").alias("s")).first()
    assert (row.p, row.s) == ("ab", "bz")


def test_string_add_rejects_other_locations():
    import pytest
    with pytest.raises(ValueError):
        string_add("c", "x", "middle")


def test_run_time_and_typed_null(spark):
    row = spark.range(1).select(run_time("2024-04-01 06:00:00").alias("t"), run_date("2024-04-01 06:00:00").alias("d"),
                                typed_null("decimal(12,2)").alias("n")).first()
    assert row.t == dt.datetime(2024, 4, 1, 6) and row.d == dt.date(2024, 4, 1) and row.n is None


def test_collated_key_ignores_case_and_accents(spark):
    df = spark.createDataFrame([("É", "e"), ("a ", "a")], "x string, y string")
    got = [r.m for r in df.select((collated_key("x") == collated_key("y")).alias("m")).collect()]
    assert got == [True, False]
    assert F is not None


def test_string_as_time_ignores_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = spark.createDataFrame([("2024-03-31 02:30:00",)], "s string")
        assert df.select(string_as_time("s").alias("t")).first().t == dt.datetime(2024, 3, 31, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_time_literals_ignore_the_session_time_zone(spark):
    from tablewright.operators.snapshot import as_of
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(run_time(dt.datetime(2024, 3, 10, 2, 30)).alias("t")).first()
        assert row.t == dt.datetime(2024, 3, 10, 2, 30)
        h = spark.createDataFrame([(dt.datetime(2024, 1, 1), None)], "scd_valid_from timestamp_ntz, scd_valid_to timestamp_ntz")
        assert as_of(h, dt.datetime(2024, 1, 1)).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
