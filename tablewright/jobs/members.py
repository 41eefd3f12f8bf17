"""Member history and member-extract checks.

The customer portal's ``members`` table is extracted in full six times. Each
extract is one snapshot run keyed by ``member_id``, building a type-2 history;
the same extracts also feed a delete-then-insert table, diffs between
consecutive extracts and data tests.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.scalars import hash_key, string_as_time
from tablewright.jobs.common import EXTRACT_COLUMNS, MEMBER_COLUMNS, accounts, member_extracts
from tablewright.operators.incremental import incremental_upsert
from tablewright.operators.quality import data_test_generic, diff_counts, rows_missing
from tablewright.operators.snapshot import (
    CheckStrategy,
    TimestampStrategy,
    as_of,
    snapshot_changes,
    snapshot_close,
    snapshot_init,
    snapshot_insert,
)
from tablewright.plans.history import run_history
from tablewright.plans.runs import batch_ids
from tablewright.plans.segments import SegmentedTable, load_batches
from tablewright.plans.warehouse import Warehouse

MEMBER_HISTORY = "member_history"
MEMBER_KEY = ["member_id"]
# Default point in time for members_as_of.
AS_OF_DEFAULT = _dt.datetime(2024, 2, 20, 0, 0, 0)

def extract_rows(extracts: DataFrame, extract_no: int) -> DataFrame:
    """The source of one snapshot run: one extract without its bookkeeping columns."""
    return extracts.filter(F.col("extract_no") == F.lit(extract_no)).drop(*EXTRACT_COLUMNS)


def extract_time(extracts: DataFrame, extract_no: int) -> _dt.datetime:
    """When an extract was taken (one value per extract)."""
    return extracts.filter(F.col("extract_no") == F.lit(extract_no)).agg(F.max("extracted_at")).first()[0]


def member_strategy(kind: str, run_at=None):
    if kind == "timestamp":
        return TimestampStrategy(MEMBER_KEY, "updated_at")
    if kind == "check_cols":
        return CheckStrategy(MEMBER_KEY, ["email", "tier"], run_at)
    if kind == "check_all":
        return CheckStrategy(MEMBER_KEY, "all", run_at)
    raise ValueError(f"unknown strategy {kind!r}")


class StopRequested(RuntimeError):
    """Raised to interrupt a run inside one extract, as a crash would."""


def run_member_history(wh: Warehouse, extracts: DataFrame, kind: str = "timestamp",
                       stop_in_run: int | None = None, sources=None) -> DataFrame:
    """One snapshot run per extract, ascending, committed after every run.

    The history records the last applied extract with its open versions, so a
    restarted call resumes after it; a run interrupted before its commit changes
    nothing. ``sources`` may supply the per-extract source frames (for drifting
    layouts).
    """
    def strategy_for(k):
        return member_strategy(kind, extract_time(extracts, k) if kind != "timestamp" else None)

    def stop():
        raise StopRequested(f"stopped inside run {stop_in_run}")

    return run_history(wh, MEMBER_HISTORY, extracts, "extract_no", strategy_for,
                       source_for=sources or (lambda k: extract_rows(extracts, k)),
                       stop_in_run=stop_in_run, on_stop=stop)


def member_history(spark: SparkSession, data_dir: str, kind: str = "timestamp") -> DataFrame:
    wh = Warehouse.for_run(spark, f"members_{kind}")
    return run_member_history(wh, member_extracts(spark, data_dir), kind)


def snapshot_members_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member history, changes detected by ``updated_at``."""
    return member_history(spark, data_dir, "timestamp")


def snapshot_members_check_cols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member history, changes detected in ``email`` and ``tier``, stamped with the run time."""
    return member_history(spark, data_dir, "check_cols")


def snapshot_members_check_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member history, changes detected in any column, stamped with the run time."""
    return member_history(spark, data_dir, "check_all")


def snapshot_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timestamp history, stopped inside run 3 and started again; it ends
    exactly as an uninterrupted run."""
    wh = Warehouse.for_run(spark, "members_restart")
    extracts = member_extracts(spark, data_dir)
    ids = batch_ids(extracts, "extract_no")
    if len(ids) > 2:
        try:
            run_member_history(wh, extracts, "timestamp", stop_in_run=ids[2])
        except StopRequested:
            pass
    return run_member_history(wh, extracts, "timestamp")


# ------------------------------------------------------------ run steps
def _first_two(spark: SparkSession, data_dir: str):
    extracts = member_extracts(spark, data_dir)
    strategy = member_strategy("timestamp")
    history = snapshot_init(extract_rows(extracts, 1), strategy)
    return history, extract_rows(extracts, 2), strategy


def snapshot_init_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first history: every distinct row of extract 1 opens a version."""
    history, _, _ = _first_two(spark, data_dir)
    return history


def snapshot_changes_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change set extract 2 makes to the extract-1 history."""
    history, source, strategy = _first_two(spark, data_dir)
    return snapshot_changes(history, source, strategy)


def snapshot_close_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract-1 history with the versions named by update rows closed."""
    history, source, strategy = _first_two(spark, data_dir)
    return snapshot_close(history, snapshot_changes(history, source, strategy), strategy.keys)


def snapshot_insert_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closed history plus the insert rows: the history after two runs."""
    history, source, strategy = _first_two(spark, data_dir)
    changes = snapshot_changes(history, source, strategy)
    return snapshot_insert(snapshot_close(history, changes, strategy.keys), changes)


# ------------------------------------------------------- history queries
def members_as_of(spark: SparkSession, data_dir: str, at: _dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """Each member's version valid at ``at`` (start inclusive, end exclusive)."""
    return as_of(snapshot_members_timestamp(spark, data_dir), at)


def current_members_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current members per account and tier."""
    history = snapshot_members_timestamp(spark, data_dir)
    current = history.filter(F.col("scd_valid_to").isNull() & F.col("member_id").isNotNull())
    return current.groupBy("account_code", "tier").agg(F.count_distinct("member_id").alias("members"))


def history_audit(history: DataFrame, key: str = "member_id") -> DataFrame:
    """Three checks of a history: one open version per key, no overlapping
    versions, no gap after a closed version. Versions with a NULL key are ignored.

    Overlaps are counted without pairing versions: ordered by start, each
    version overlaps exactly the earlier-starting versions still open at its
    start, which a running count of starts minus ends gives.
    """
    from pyspark.sql import Window

    from tablewright.operators.quality import data_test_verdict

    h = history.filter(F.col(key).isNotNull()).select(key, "scd_valid_from", "scd_valid_to")
    opens = (h.filter(F.col("scd_valid_to").isNull()).groupBy(key).count()
             .filter(F.col("count") > 1))
    # Ends sort before starts at the same instant: [from, to) intervals touching are not overlapping.
    events = (h.select(key, F.col("scd_valid_from").alias("t"), F.lit(1).alias("kind"), F.lit(1).alias("delta"))
              .unionByName(h.filter(F.col("scd_valid_to").isNotNull())
                           .select(key, F.col("scd_valid_to").alias("t"), F.lit(0).alias("kind"),
                                   F.lit(-1).alias("delta"))))
    w = Window.partitionBy(key).orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, -1)
    active = events.withColumn("active_before", F.coalesce(F.sum("delta").over(w), F.lit(0)))
    overlaps = active.filter(F.col("kind") == 1).select(F.col("active_before").alias("n"))
    starts = h.select(key, F.col("scd_valid_from").alias("scd_valid_to"), F.col("scd_valid_from").alias("__from"))
    gaps = (h.filter(F.col("scd_valid_to").isNotNull())
            .join(starts, [key, "scd_valid_to"], "left_anti"))
    checks = [
        ("one_open_version", data_test_verdict(opens)),
        ("no_overlap", data_test_verdict(overlaps, "coalesce(sum(n), 0)")),
        ("no_gap", data_test_verdict(gaps)),
    ]
    from functools import reduce
    return reduce(DataFrame.unionByName, [
        v.select(F.lit(name).alias("check_name"), F.col("failures").cast("bigint").alias("failures"),
                 "should_warn", "should_error") for name, v in checks])


def snapshot_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_audit(snapshot_members_timestamp(spark, data_dir))


# ------------------------------------------------------- extract checks
def hash_key_member_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The version hash of every extract row, copies kept."""
    src = member_extracts(spark, data_dir)
    types = [src.schema["member_id"].dataType, src.schema["updated_at"].dataType]
    return src.select("extract_no", "member_id", "updated_at",
                      hash_key("member_id", "updated_at", types=types).alias("version_hash"))


def string_as_time_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-up text read as a timestamp; any other form gives NULL."""
    src = member_extracts(spark, data_dir)
    return src.select("extract_no", "member_id", "signup_text", string_as_time("signup_text").alias("signup_at"))


def incremental_upsert_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """``members_latest``: the extracts applied in order by delete-then-insert on ``member_id``."""
    table = SegmentedTable(Warehouse.for_run(spark, "members_latest"), "members_latest")
    return load_batches(table, member_extracts(spark, data_dir), "extract_no", MEMBER_KEY)


def email_key():
    """Upsert key expression: the e-mail trimmed and lower-cased."""
    return F.lower(F.trim(F.col("email")))


def upsert_members_by_email_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract 6 upserted into extract 5 on the normalised e-mail."""
    src = member_extracts(spark, data_dir)
    target = src.filter(F.col("extract_no") == 5)
    batch = src.filter(F.col("extract_no") == 6)
    return incremental_upsert(target, batch, email_key())


def rows_missing_between_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of extract 5 equal to no row of extract 6 (plain equality)."""
    src = member_extracts(spark, data_dir)
    return rows_missing(src.filter(F.col("extract_no") == 5), src.filter(F.col("extract_no") == 6), MEMBER_COLUMNS)


def diff_consecutive_extracts(extracts: DataFrame, null_safe: bool) -> DataFrame:
    """Diff summary of every extract k against extract k+1, all pairs in one shuffle.

    Each row takes part twice: as side A of its own pair and as side B of the
    previous one.
    """
    top = extracts.agg(F.max("extract_no")).first()[0] or 0
    a = extracts.filter(F.col("extract_no") < top).select(
        F.col("extract_no").alias("pair"), *MEMBER_COLUMNS)
    b = extracts.filter(F.col("extract_no") > 1).select(
        (F.col("extract_no") - 1).alias("pair"), *MEMBER_COLUMNS)
    summary = diff_counts(a, b, MEMBER_COLUMNS, null_safe, by=["pair"])
    return summary.select(F.col("pair").cast("int").alias("extract_no"), "row_count_difference", "num_mismatched")


def diff_member_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return diff_consecutive_extracts(member_extracts(spark, data_dir), null_safe=False)


def diff_member_extracts_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    return diff_consecutive_extracts(member_extracts(spark, data_dir), null_safe=True)


def test_relationships_member_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member's account code must exist in ``accounts``."""
    return data_test_generic(member_extracts(spark, data_dir), "relationships", "account_code",
                             parent=accounts(spark, data_dir), parent_column="account_code")


def constraint_not_null_member_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows breaking the not-null constraint on ``member_id``."""
    from tablewright.operators.contracts import constraint_not_null
    return constraint_not_null(member_extracts(spark, data_dir), "member_id")
