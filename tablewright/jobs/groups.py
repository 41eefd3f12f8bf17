"""Reports that join shipments with what is known of their accounts: groups of accounts, and members over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.jobs.common import LINE_KEY, accounts, shipments
from tablewright.jobs.members import snapshot_members_timestamp
from tablewright.jobs.shipments import account_daily_fees, current_lines
from tablewright.operators.hierarchy import with_top


def group_fees(fees: DataFrame, known: DataFrame) -> DataFrame:
    """Fees per top account and currency; codes without an account fall under NULL.

    ``fees`` are those of :func:`account_daily_fees`. They are summed per account first, so the
    join meets each account once per currency.
    """
    per_account = fees.groupBy("account_code", "currency").agg(F.sum("lines").alias("lines"), F.sum("total_fee").alias("total_fee"))
    owner = known.groupBy("account_code").agg(F.min("account_id").alias("account_id"))
    tops = owner.join(with_top(known, "account_id", "parent_account_id"), "account_id").select("account_code", F.col("top").alias("top_account_id"))
    return per_account.join(tops, "account_code", "left").groupBy("top_account_id", "currency").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("lines").alias("lines"), F.sum("total_fee").cast("decimal(22,2)").alias("total_fee"))


def account_group_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fees of the current shipment lines per group of accounts."""
    return group_fees(account_daily_fees(current_lines(shipments(spark, data_dir))), accounts(spark, data_dir))


def members_at(lines: DataFrame, history: DataFrame) -> DataFrame:
    """``lines`` with ``members`` and ``pro_members``: how many distinct members, and members of the
    tier pro, their account had at ``updated_at``.

    Versions of one member that overlap or touch count as one stay, which adds a member when it
    begins and takes it away when it ends. Lines and these changes are put in order within each day
    of an account, on top of the sums of the days before; no version meets every line.
    """
    kinds = F.when(F.col("tier") == "pro", F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    spans = history.filter("member_id IS NOT NULL AND account_code IS NOT NULL").select(
        "member_id", "account_code", F.explode(kinds).alias("kind"), F.col("scd_valid_from").alias("begin"),
        F.coalesce("scd_valid_to", F.lit("9999-12-31").cast("timestamp_ntz")).alias("end")).filter("begin < end")
    before = Window.partitionBy("member_id", "account_code", "kind").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    # The part of each version that no earlier one covers; parts of one stay add up to it.
    parts = spans.withColumn("begin", F.greatest("begin", F.max("end").over(before))).filter("begin < end")
    change = F.explode(F.array(F.struct(F.col("begin").alias("time"), F.lit(1).alias("n")), F.struct(F.col("end").alias("time"), F.lit(-1).alias("n"))))
    changes = parts.select("account_code", "kind", change.alias("change")).groupBy("account_code", F.col("change.time").alias("time")).agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("change.n")).otherwise(0)).alias(name) for k, name in enumerate(COUNTS)])

    line, zero = F.struct(*lines.columns), F.lit(0).cast("long")
    points = changes.withColumn("line", F.lit(None).cast(lines.select(line.alias("l")).schema["l"].dataType)).unionByName(
        lines.filter("account_code IS NOT NULL").select("account_code", F.col("updated_at").alias("time"), *[zero.alias(c) for c in COUNTS], line.alias("line")))
    points = points.withColumn("day", F.to_date("time"))
    earlier = Window.partitionBy("account_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = points.groupBy("account_code", "day").agg(*[F.sum(c).alias(c) for c in COUNTS]).select(
        "account_code", "day", *[F.coalesce(F.sum(c).over(earlier), zero).alias(f"{c}_before") for c in COUNTS])
    # A change at the very time of a line comes first.
    today = Window.partitionBy("account_code", "day").orderBy("time", F.col("line").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    counted = points.select("account_code", "day", "line", *[F.sum(c).over(today).alias(c) for c in COUNTS]).filter("line IS NOT NULL")
    found = counted.join(days, ["account_code", "day"]).select("line.*", *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in COUNTS])
    return found.unionByName(lines.filter("account_code IS NULL").select("*", *[zero.alias(c) for c in COUNTS]))


COUNTS = ["members", "pro_members"]


def shipment_members_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current shipment line with the members its account had when the line last changed."""
    lines = current_lines(shipments(spark, data_dir)).dropDuplicates().select(*LINE_KEY, "account_code", "updated_at")
    return members_at(lines, snapshot_members_timestamp(spark, data_dir))
