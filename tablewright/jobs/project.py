"""The project as a whole: the rule-driven data-test suite and the full build."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs.common import column_rules, member_extracts, rate_card_files, shipments
from tablewright.jobs.members import run_member_history
from tablewright.jobs.rate_cards import load_rate_cards
from tablewright.jobs.shipments import (
    ACCOUNT_DAILY_FEES,
    SHIPMENTS_CURRENT,
    account_daily_fees,
    current_lines,
    open_shipments_sql,
    run_shipments_current,
)
from tablewright.functions.scalars import ntz_literal
from tablewright.operators.quality import Rule, rule_suite
from tablewright.plans.runs import incremental_run
from tablewright.plans.warehouse import Warehouse
from tablewright.sources.tables import read_table


def rule_verdicts(rules: DataFrame, table: Callable[[str], DataFrame]) -> DataFrame:
    """One verdict row per data-test rule.

    Rules are configuration (a short table of tests), so they are read on the driver.
    """
    parsed = [Rule(r["rule_id"], r["table_name"], r["column_name"], r["test_kind"],
                   (r["argument"] or "").split(",") if r["test_kind"] == "accepted_values" else None,
                   tuple((r["argument"] or "").split(".", 1)) if r["test_kind"] == "relationships" else None,
                   r["warn_if"], r["error_if"], r["fail_limit"]) for r in rules.collect()]
    if not parsed:
        return rules.sparkSession.createDataFrame([], "rule_id bigint, failures bigint, should_warn boolean, should_error boolean")
    return rule_suite(parsed, table)


def data_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule of ``column_rules`` run against the raw tables."""
    return rule_verdicts(column_rules(spark, data_dir), lambda name: read_table(spark, data_dir, name))


# Times of the stored runs, and the column by which each table tells what it held then.
SUITE_RUNS = [_dt.datetime(2024, m, 1) for m in (2, 3, 4)]
ARRIVAL = {"shipment_batches": "loaded_at", "member_extracts": "extracted_at", "rate_card_files": "modified_at"}


def run_suite_at(wh: Warehouse, run_at: _dt.datetime, rules: DataFrame, table: Callable[[str], DataFrame]) -> DataFrame:
    """Run all rules and keep the verdicts in ``test_results``, in place of those of the same ``run_at``."""
    tested = rules.select("rule_id", "table_name", "column_name", "test_kind")
    verdicts = rule_verdicts(rules, table).join(F.broadcast(tested), "rule_id").select(  # a few dozen rules
        ntz_literal(run_at).alias("run_at"), *tested.columns, "failures", "should_warn", "should_error")
    incremental_run(wh, "test_results", lambda _: verdicts, unique_key="run_at")
    return wh.read("test_results")


def data_test_suite_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The suite at three times; all but the last run see the tables as they stood then."""
    wh = Warehouse.for_run(spark, "test_results")

    def table_at(run_at):
        def table(name):
            rows = read_table(spark, data_dir, name)
            known = name in ARRIVAL and run_at != SUITE_RUNS[-1]
            return rows.filter(F.col(ARRIVAL[name]) <= ntz_literal(run_at)) if known else rows
        return table

    for run_at in SUITE_RUNS:
        run_suite_at(wh, run_at, column_rules(spark, data_dir), table_at(run_at))
    return wh.read("test_results")


def build_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the whole project in dependency order and report each node.

    Seeds (``rate_cards``), then incremental tables (``shipments_current``),
    models over them (``account_daily_fees`` and the view ``open_shipments``),
    snapshots (``member_history``), and finally the data-test suite. Returns one
    row per node: order, kind, name, stored row count and, for tests, the
    verdict flags.
    """
    wh = Warehouse.for_run(spark, "project")
    nodes = []
    load_rate_cards(wh, rate_card_files(spark, data_dir))
    nodes.append(("seed", "rate_cards"))
    run_shipments_current(wh, shipments(spark, data_dir))
    nodes.append(("incremental", SHIPMENTS_CURRENT))
    wh.replace(ACCOUNT_DAILY_FEES, account_daily_fees(current_lines(wh.read(SHIPMENTS_CURRENT))))
    nodes.append(("table", ACCOUNT_DAILY_FEES))
    wh.create_view("open_shipments", open_shipments_sql(wh.qualified(SHIPMENTS_CURRENT)))
    nodes.append(("view", "open_shipments"))
    run_member_history(wh, member_extracts(spark, data_dir), "timestamp")
    nodes.append(("snapshot", "member_history"))
    counts = reduce(DataFrame.unionByName, [
        wh.read(name).drop("scd_segment").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(i).alias("step"), F.lit(kind).alias("kind"), F.lit(name).alias("name"), "rows",
            F.lit(None).cast("boolean").alias("should_warn"), F.lit(None).cast("boolean").alias("should_error"))
        for i, (kind, name) in enumerate(nodes, start=1)])
    tests = rule_verdicts(column_rules(spark, data_dir), lambda name: read_table(spark, data_dir, name))
    test_rows = tests.select(F.lit(len(nodes) + 1).alias("step"), F.lit("test").alias("kind"),
                             F.concat(F.lit("rule_"), F.col("rule_id").cast("string")).alias("name"),
                             F.col("failures").alias("rows"), "should_warn", "should_error")
    return counts.unionByName(test_rows)
