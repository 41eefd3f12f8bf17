"""Values and tables that must survive unchanged."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType, TimestampNTZType

from tablewright.functions.scalars import hash_key, string_as_time
from tablewright.operators.evolve import widen_type
from tablewright.sources.tables import register_tables
from tablewright.streaming import jobs


def test_text_that_names_no_real_second_is_no_time(spark):
    texts = ["2024-01-01 10:00:59", "2024-01-01 10:00:60", "2024-01-01 10:00:00\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(string_as_time("t").alias("x")).collect()
    assert [r.x for r in rows] == [dt.datetime(2024, 1, 1, 10, 0, 59), None, None]


def test_version_hash_is_the_same_in_every_time_zone(spark):
    df = spark.sql("select timestamp_ntz'2024-03-10 02:30:00.5' as t").select(hash_key("t", types=[TimestampNTZType()]).alias("h"), F.md5(F.lit("2024-03-10 02:30:00.500000")).alias("e"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.h == row.e


def test_widened_types_hold_all_old_values():
    assert widen_type(DecimalType(38, 0), DecimalType(38, 10)) == DecimalType(38, 0)
    assert widen_type(IntegerType(), DecimalType(12, 2)) == DecimalType(12, 2)
    assert widen_type(IntegerType(), DoubleType()) == DoubleType()
    assert widen_type(LongType(), DecimalType(5, 3)).precision >= 22


def test_a_managed_table_and_a_table_behind_an_invalid_view_stay(spark, wh, small_dir):
    spark.range(3).write.saveAsTable(f"{wh.database}.kept")
    with pytest.raises(ValueError):
        register_tables(spark, wh.database, {"kept": small_dir + "/accounts.parquet"})
    with pytest.raises(Exception):
        wh.create_view("kept", "select no_such_column from nowhere")
    assert spark.table(f"{wh.database}.kept").count() == 3


def test_a_stream_reads_a_table_stored_as_part_files(spark, small_dir, tmp_path):
    rows = spark.read.parquet(small_dir + "/shipment_batches.parquet")
    rows.repartition(3).write.parquet(str(tmp_path / "shipment_batches.parquet"))
    assert jobs.stream_append_shipments(spark, str(tmp_path)).count() == rows.count()
