"""Member history beyond plain snapshots: erased persons, a rebuilt history, and changes that snapshots miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType

from tablewright.functions.scalars import hash_key
from tablewright.jobs.common import MEMBER_COLUMNS, member_extracts
from tablewright.jobs.members import MEMBER_HISTORY, run_member_history
from tablewright.operators.changes import changed_columns
from tablewright.plans.history import HistoryTable
from tablewright.plans.runs import materialize_table
from tablewright.plans.warehouse import Warehouse

#: What identifies a person.
PERSONAL = ["first_name", "last_name", "email", "ip_address", "signup_text"]
WATCHED = [c for c in MEMBER_COLUMNS if c not in ("member_id", "updated_at")]


def erase_departed(table: HistoryTable, extracts: DataFrame) -> None:
    """Clear the personal data of all members whom the last extract lacks, in every version and every stored state."""
    last = extracts.agg(F.max("extract_no")).first()[0]
    present = extracts.filter(F.col("extract_no") == F.lit(last)).select("member_id", F.lit(True).alias("__present")).distinct()

    def erased(versions: DataFrame) -> DataFrame:
        gone = F.col("member_id").isNotNull() & F.col("__present").isNull()
        found = versions.join(present, "member_id", "left")
        return found.select(*[F.when(~gone, F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in versions.columns])

    table.rewrite(erased)


def erase_departed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member history without personal data of members who left."""
    wh, extracts = Warehouse.for_run(spark, "erased_members"), member_extracts(spark, data_dir)
    run_member_history(wh, extracts)
    table = HistoryTable(wh, MEMBER_HISTORY)
    if table.exists():
        erase_departed(table, extracts)
    return table.read()


def history_by_change_time(extracts: DataFrame) -> DataFrame:
    """Versions in order of change time, whenever their rows came.

    Of rows with one member and change time, those of the last extract count. Rows without a
    member are open versions, once for every extract.
    """
    rows = extracts.select("extract_no", *MEMBER_COLUMNS).dropDuplicates()
    times = rows.filter("member_id IS NOT NULL").groupBy("member_id", "updated_at").agg(F.max("extract_no").alias("extract_no"))
    following = F.lead("updated_at").over(Window.partitionBy("member_id").orderBy("updated_at"))
    versions = rows.join(times.withColumn("scd_valid_to", following), ["member_id", "updated_at", "extract_no"])
    without = rows.filter("member_id IS NULL").withColumn("scd_valid_to", F.lit(None).cast("timestamp_ntz"))
    start = F.col("updated_at")
    return versions.unionByName(without).select(
        *MEMBER_COLUMNS, hash_key("member_id", "updated_at", types=[LongType(), TimestampNTZType()]).alias("scd_id"),
        start.alias("scd_updated_at"), start.alias("scd_valid_from"), "scd_valid_to")


def rebuild_member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member history built anew from all extracts, so that late and corrected rows take their place."""
    wh = Warehouse.for_run(spark, "rebuilt_members")
    materialize_table(wh, MEMBER_HISTORY, history_by_change_time(member_extracts(spark, data_dir)))
    return wh.read(MEMBER_HISTORY)


def missed_changes(extracts: DataFrame) -> DataFrame:
    """Per extract and column: members whose values changed since the extract before, and how many of
    these changes came without a later ``updated_at``."""
    rows = extracts.filter("member_id IS NOT NULL")
    following = rows.withColumn("extract_no", F.col("extract_no") + 1)
    found = changed_columns(following, rows, ["extract_no", "member_id"], WATCHED).filter("known")
    earlier = Window.partitionBy("member_id").orderBy("extract_no").rowsBetween(Window.unboundedPreceding, -1)
    newest = rows.groupBy("extract_no", "member_id").agg(F.max("updated_at").alias("newest"))
    missed = newest.select("extract_no", "member_id", (F.col("newest") <= F.max("newest").over(earlier)).alias("missed"))
    counts = found.join(missed, ["extract_no", "member_id"]).groupBy("extract_no").agg(*[
        F.struct(F.lit(c).alias("column_name"), F.count_if(F.array_contains("changed", c)).alias("changed"),
                 F.count_if(F.array_contains("changed", c) & F.col("missed")).alias("missed")).alias(c) for c in WATCHED])
    none = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(0).cast("long").alias("changed"), F.lit(0).cast("long").alias("missed")) for c in WATCHED])
    numbers = extracts.select("extract_no").distinct()
    pairs = numbers.join(numbers.select((F.col("extract_no") + 1).alias("extract_no")), "extract_no", "left_semi")
    counts = counts.select("extract_no", F.array(*WATCHED).alias("columns"))
    return pairs.join(counts, "extract_no", "left").select("extract_no", F.explode(F.coalesce("columns", none)).alias("c")).select("extract_no", "c.*")


def missed_changes_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member changes that a history by change time does not show, per extract and column."""
    return missed_changes(member_extracts(spark, data_dir))
