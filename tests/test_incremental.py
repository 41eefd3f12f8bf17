import pytest
from pyspark.sql import functions as F

from tablewright.operators.evolve import add_missing_columns, widen_type, widen_types
from tablewright.operators.incremental import (
    align_to_target,
    delete_by_keys,
    incremental_upsert,
    latest_version_upsert,
    update_where,
)


def rows(df):
    return sorted([tuple(r) for r in df.collect()], key=repr)


def test_upsert_on_one_key_keeps_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (3, "c"), (None, "n")], "id int, v string")
    batch = spark.createDataFrame([(2, "B"), (4, "D"), (4, "D2"), (None, "N")], "id int, v string")
    got = rows(incremental_upsert(target, batch, "id"))
    assert got == sorted([(1, "a"), (2, "B"), (3, "c"), (4, "D"), (4, "D2"), (None, "n"), (None, "N")], key=repr)


def test_upsert_without_key_appends_everything(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (3, "c"), (None, "n")], "id int, v string")
    batch = spark.createDataFrame([(2, "B"), (4, "D"), (4, "D2"), (None, "N")], "id int, v string")
    for key in (None, "", []):
        assert incremental_upsert(target, batch, key).count() == 9


def test_upsert_on_composite_key(spark):
    target = spark.createDataFrame([(1, "x", "old"), (1, "y", "old"), (1, None, "old")], "a int, b string, v string")
    batch = spark.createDataFrame([(1, "x", "new"), (1, None, "new")], "a int, b string, v string")
    got = rows(incremental_upsert(target, batch, "a, b"))
    assert got == sorted([(1, "x", "new"), (1, "y", "old"), (1, None, "old"), (1, None, "new")], key=repr)


def test_upsert_on_key_expression(spark):
    target = spark.createDataFrame([(" A@x ", 1), (None, 2), ("b@x", 3)], "email string, v int")
    batch = spark.createDataFrame([("a@x", 9)], "email string, v int")
    got = rows(incremental_upsert(target, batch, F.lower(F.trim(F.col("email")))))
    assert got == sorted([(None, 2), ("b@x", 3), ("a@x", 9)], key=repr)


def test_delete_by_keys_never_matches_null(spark):
    target = spark.createDataFrame([(None, 1), (1, 2)], "k int, v int")
    batch = spark.createDataFrame([(None, 5), (1, 6)], "k int, v int")
    assert rows(delete_by_keys(target, batch, "k")) == [(None, 1)]


def test_align_to_target_drops_extras_and_requires_target_columns(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    schema = StructType([StructField("id", LongType()), StructField("v", StringType())])
    batch = spark.createDataFrame([(1, "a", "extra")], "id int, v string, x string")
    out = align_to_target(batch, schema)
    assert out.columns == ["id", "v"] and out.schema["id"].dataType == LongType()
    with pytest.raises(ValueError):
        align_to_target(spark.createDataFrame([(1,)], "id int"), schema)


def test_update_where_leaves_null_conditions_alone(spark):
    df = spark.createDataFrame([("in_transit", 20), ("in_transit", None), ("created", 30)], "s string, age int")
    got = rows(update_where(df, "s", "lost", (F.col("s") == "in_transit") & (F.col("age") > 14)))
    assert got == sorted([("lost", 20), ("in_transit", None), ("created", 30)], key=repr)
    assert update_where(df, "s", "lost", F.col("age") > 14).columns == ["s", "age"]


def test_latest_version_upsert_ends_like_ordered_batches_in_any_cut(spark):
    data = [(1, 10, "a"), (1, 10, "a"), (2, 10, "b"), (None, 10, "n"),
            (1, 20, "a2"), (3, 20, "c"), (None, 20, "n"), (2, 30, "b3"), (2, 30, "b3x")]
    schema = "k int, batch int, v string"
    full = spark.createDataFrame(data, schema)
    expected = None
    for b in (10, 20, 30):
        part = full.filter(F.col("batch") == b)
        expected = part if expected is None else incremental_upsert(expected, part, "k")
    want = rows(expected)
    cuts = [[data[:3], data[3:7], data[7:]], [data[7:], data[:5], data[5:7]], [data[:1], data[1:]]]
    for cut in cuts:
        current = spark.createDataFrame([], schema)
        for piece in cut:
            current = latest_version_upsert(current, spark.createDataFrame(piece, schema), "k", "batch")
        assert rows(current) == want


def test_widen_types_never_narrows(spark):
    from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType
    assert widen_type(IntegerType(), LongType()) == LongType()
    assert widen_type(LongType(), IntegerType()) == LongType()
    assert widen_type(DecimalType(12, 2), DecimalType(14, 3)) == DecimalType(14, 3)
    assert widen_type(DecimalType(14, 3), DecimalType(12, 2)) == DecimalType(14, 3)
    assert widen_type(StringType(), IntegerType()) == StringType()
    target = spark.createDataFrame([(1, "1.25")], "n int, fee string").select(
        "n", F.col("fee").cast("decimal(12,2)").alias("fee"))
    batch = spark.createDataFrame([(2, "1.125")], "n bigint, fee string").select(
        "n", F.col("fee").cast("decimal(14,3)").alias("fee"))
    out = widen_types(target, batch)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "decimal(14,3)"]
    assert str(out.first().fee) == "1.250"


def test_add_missing_columns_appends_nulls_after_target_columns(spark):
    target = spark.createDataFrame([(1,)], "a int")
    batch = spark.createDataFrame([(2, "x")], "a int, b string")
    out = add_missing_columns(target, batch)
    assert out.columns == ["a", "b"] and out.first().b is None


def test_a_run_never_loses_digits(spark, wh):
    from tablewright.plans.runs import incremental_run
    incremental_run(wh, "m", lambda _: spark.createDataFrame([(1, 5)], "k int, n bigint"), unique_key="k")
    with pytest.raises(ValueError, match="n .double into bigint."):
        incremental_run(wh, "m", lambda _: spark.createDataFrame([(2, 1.75)], "k int, n double"), unique_key="k")
    assert wh.read("m").count() == 1
