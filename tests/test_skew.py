"""One key holding a third of the rows: results stay whole and exact."""

import datetime as dt

from pyspark.sql import functions as F

from tablewright.operators.contracts import Unique
from tablewright.operators.incremental import incremental_upsert
from tablewright.operators.snapshot import TimestampStrategy, snapshot_step

N = 3000
T0 = dt.datetime(2024, 1, 1)


def test_upsert_with_a_hot_key(spark):
    target = spark.range(N).select((F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id"))).alias("k"),
                                   F.lit("old").alias("v"))
    batch = spark.createDataFrame([(0, "new"), (1, "new")], "k bigint, v string")
    out = incremental_upsert(target, batch, "k")
    counts = {r.v: r["count"] for r in out.groupBy("v").count().collect()}
    assert counts == {"old": N - N // 3 - 1, "new": 2}


def test_snapshot_source_with_a_hot_key_of_copies(spark):
    rows = spark.range(N).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit("same")).otherwise(F.col("id").cast("string")).alias("v"),
        F.when(F.col("id") % 3 == 0, F.lit(T0)).otherwise(F.lit(T0)).cast("timestamp_ntz").alias("updated_at"))
    history = snapshot_step(None, rows, TimestampStrategy("id", "updated_at"))
    assert history.count() == N - N // 3 + 1
    later = rows.withColumn("updated_at", F.lit(T0 + dt.timedelta(days=1)).cast("timestamp_ntz"))
    assert snapshot_step(history, later, TimestampStrategy("id", "updated_at")).count() == 2 * (N - N // 3 + 1)


def test_fees_with_a_hot_account(spark):
    from tablewright.jobs.shipments import account_daily_fees
    lines = spark.range(N).select(
        F.col("id").alias("shipment_id"), F.lit(1).alias("line_no"),
        F.when(F.col("id") % 3 == 0, F.lit("AC-HOT")).otherwise(F.concat(F.lit("AC-"), F.col("id"))).alias(
            "account_code"),
        F.lit("EUR").alias("currency"), F.lit(T0).cast("timestamp_ntz").alias("updated_at"),
        F.lit(1).cast("decimal(12,2)").alias("fee"))
    hot = account_daily_fees(lines).filter("account_code = 'AC-HOT'").first()
    assert hot.lines == N // 3 and str(hot.total_fee) == f"{N // 3}.00"


def test_unique_with_a_hot_duplicate(spark):
    df = spark.range(N).select(F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id")).alias("k"))
    groups = Unique("k").groups(df).collect()
    assert [(r.k, r.rows) for r in groups] == [(-1, N // 3)]
