"""The comparison by bucket gives the answer of the plain one and touches only what differs."""

import random

import pytest
from pyspark.sql import functions as F

from tablewright.operators.bucket_diff import bucket_states, diff_summary_by_bucket
from tablewright.operators.quality import diff_summary


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("buckets", [1, 16, 1 << 16])
def test_same_answer_as_the_plain_comparison(spark, null_safe, buckets):
    rng = random.Random(buckets)
    value = lambda: rng.choice([None, "a", "b", ""])
    rows = [(rng.randrange(30), value(), value(), rng.choice([0.0, -0.0, 2.5])) for _ in range(200)]
    schema = "k int, v string, w string, x double"
    a = spark.createDataFrame(rows, schema)
    for other in (rows, rows[::-1], rows[5:] + rows[:2], [], [(k, w, v, x) for k, v, w, x in rows]):
        b = spark.createDataFrame(other, schema)
        assert diff_summary_by_bucket(a, b, None, null_safe, buckets).collect() == diff_summary(a, b, None, null_safe).collect()


def test_one_changed_row_leaves_the_other_buckets_alone(spark):
    a = spark.range(50_000).withColumn("v", F.col("id") % 7)
    b = a.withColumn("v", F.when(F.col("id") == 9, -1).otherwise(F.col("v"))).orderBy(F.desc("id"))
    assert bucket_states(a, a.orderBy("v"), a.columns).filter("NOT same").count() == 0
    assert bucket_states(a, b, a.columns).filter("NOT same").count() == 2
    assert tuple(diff_summary_by_bucket(a, b).first()) == (0, 2)
