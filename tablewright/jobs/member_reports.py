"""Reports on the member history: members per day, and rows that came too late to count."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.jobs.common import MEMBER_COLUMNS, member_extracts
from tablewright.jobs.members import (
    MEMBER_HISTORY,
    email_key,
    extract_rows,
    member_strategy,
    snapshot_members_timestamp,
)
from tablewright.operators.snapshot import TimestampStrategy
from tablewright.plans.history import HistoryTable, run_history
from tablewright.plans.runs import batch_ids
from tablewright.plans.warehouse import Warehouse

#: The days reported by default, both included.
FIRST_DAY, LAST_DAY = _dt.date(2024, 1, 1), _dt.date(2024, 3, 31)


def daily_members(history: DataFrame, group: str, first: _dt.date, last: _dt.date, key: str = "member_id") -> DataFrame:
    """Distinct members per value of ``group`` at the start of every day from ``first`` to ``last``.

    Versions of one member in one group that overlap or touch count as one stay. A stay adds one
    member on its first day and takes it away on the day after its last; running sums over these
    changes give the counts. No version is copied for each of its days.
    """
    def first_midnight(time):
        return F.to_date(time) + F.when(time > F.to_date(time).cast("timestamp_ntz"), 1).otherwise(0)

    end = F.date_add(F.lit(last), 1)
    days = history.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("member"), F.col(group), F.greatest(first_midnight(F.col("scd_valid_from")), F.lit(first)).alias("begin"),
        F.least(F.coalesce(first_midnight(F.col("scd_valid_to")), end), end).alias("end")).filter("begin < end")
    before = Window.partitionBy("member", group).orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    # The part of each version that no earlier one covers; parts of one stay add up to it.
    parts = days.withColumn("begin", F.greatest("begin", F.max("end").over(before))).filter("begin < end")
    change = F.explode(F.array(F.struct(F.col("begin").alias("day"), F.lit(1).alias("n")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("n"))))
    changes = parts.select(group, change.alias("change")).groupBy(group, "change.day").agg(F.sum("change.n").alias("n"))
    # From here on there is at most one row per group and day.
    running = Window.partitionBy(group).orderBy("day")
    spans = changes.select(group, "day", F.sum("n").over(running).alias("members"), F.lead("day").over(running).alias("next")).filter("members > 0")
    return spans.select(F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), group, "members")


def members_per_tier_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many members each tier had at the start of every day of the first quarter."""
    return daily_members(snapshot_members_timestamp(spark, data_dir), "tier", FIRST_DAY, LAST_DAY)


def late_rows(extracts: DataFrame) -> DataFrame:
    """Distinct extract rows older than a row of the same member in an earlier extract, with the
    latest such time (``newest``)."""
    newest = extracts.filter(F.col("member_id").isNotNull()).groupBy("member_id", "extract_no").agg(F.max("updated_at").alias("newest"))
    before = Window.partitionBy("member_id").orderBy("extract_no").rowsBetween(Window.unboundedPreceding, -1)
    newest = newest.withColumn("newest", F.max("newest").over(before))
    rows = extracts.select("extract_no", *MEMBER_COLUMNS).join(newest, ["member_id", "extract_no"])
    return rows.filter(F.col("updated_at") < F.col("newest")).dropDuplicates()


class LateRowError(RuntimeError):
    """A row that came late has changed the history."""


def _versions_of(versions: DataFrame, late: DataFrame) -> DataFrame:
    """The versions of members with late rows, each with a hash of all it holds and the member's newest time."""
    state = F.xxhash64(*versions.columns).alias("state")
    members = late.groupBy("member_id").agg(F.max("newest").alias("newest"))
    return versions.select("member_id", "scd_id", "scd_valid_from", "scd_valid_to", state).join(members, "member_id")


def keep_checked_history(wh: Warehouse, extracts: DataFrame, late: DataFrame) -> DataFrame:
    """The member history, kept run by run; a run fails if a late row changed it.

    A version of a late member may only be new or different if it starts or ends later than all
    that was known of the member before. Only such members are looked at.
    """
    table, strategy = HistoryTable(wh, MEMBER_HISTORY), member_strategy("timestamp")
    done = table.recover()
    for k in batch_ids(extracts, "extract_no"):
        if done is not None and k <= done:
            continue
        came_late = late.filter(F.col("extract_no") == k)
        before = None
        if table.exists():
            before = wh.spark.read.parquet(wh.stage("versions_before", _versions_of(table.open_part(), came_late), f"r{k}"))
        table.apply_run(extract_rows(extracts, k), strategy, k)
        if before is not None:
            changed = _versions_of(table.written_by(k), came_late).join(before, ["member_id", "scd_id", "state"], "left_anti")
            if not changed.filter(F.coalesce("scd_valid_to", "scd_valid_from") <= F.col("newest")).isEmpty():
                raise LateRowError(f"late rows of extract {k} changed the member history")
    return table.read()


def kept_versions(late: DataFrame, history: DataFrame) -> DataFrame:
    """Each late row beside the version that was open before its run.

    That version starts at the newest time known then: a later row would have replaced it, an
    earlier one changes nothing.
    """
    told = [c for c in MEMBER_COLUMNS if c not in ("member_id", "updated_at")]
    kept = history.select(F.col("member_id"), F.col("scd_valid_from").alias("newest"), "scd_id", F.struct(*told).alias("kept"))
    shown = F.col("kept").eqNullSafe(F.struct(*told))
    return late.join(kept, ["member_id", "newest"], "left").groupBy("extract_no", "newest", *MEMBER_COLUMNS).agg(
        F.min("scd_id").alias("kept_scd_id"), (~F.coalesce(F.bool_or(shown), F.lit(False))).alias("values_differ")).select(
        "extract_no", "member_id", F.col("updated_at").alias("late_updated_at"), "kept_scd_id", F.col("newest").alias("kept_valid_from"), "values_differ")


def snapshot_members_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member rows whose change time moved backwards, and what the history shows instead."""
    wh, extracts = Warehouse.for_run(spark, "late_members"), member_extracts(spark, data_dir)
    late = spark.read.parquet(wh.stage("late_rows", late_rows(extracts)))
    return kept_versions(late, keep_checked_history(wh, extracts, late))


def snapshot_members_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """History per e-mail address, whatever its case and outer spaces, with changes counted by day."""
    by_day = TimestampStrategy(email_key(), F.date_trunc("day", "updated_at").cast("timestamp_ntz"))
    return run_history(Warehouse.for_run(spark, "addresses"), "address_history", member_extracts(spark, data_dir), "extract_no",
                       lambda k: by_day, source_for=lambda k: extract_rows(member_extracts(spark, data_dir), k))


def partitioned_member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member history with its storage layout: runs rewrite the open part only."""
    return snapshot_members_timestamp(spark, data_dir).withColumn("is_open", F.col("scd_valid_to").isNull())
