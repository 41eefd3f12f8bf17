"""Histories, streams, incremental tables and seeds keep every row and value through stops and type changes."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql.types import LongType, StringType

from tablewright.operators.snapshot import CheckStrategy, TimestampStrategy
from tablewright.plans.history import HistoryTable, run_history
from tablewright.plans.runs import incremental_run
from tablewright.sources.seeds import load_seed, parse_csv_files, parse_csv_inferred

DAYS = [dt.datetime(2024, 1, d) for d in range(1, 5)]
RUNS = {1: ("int", [(1, 5, DAYS[0]), (2, 6, DAYS[0])]), 2: ("int", [(1, 7, DAYS[1]), (2, 6, DAYS[0])]),
        3: ("bigint", [(1, 2**40, DAYS[2]), (3, 1, DAYS[2])])}


class Stopped(Exception):
    pass


class StoppingSession:
    """A session that stops before or after its n-th change to the catalog."""

    def __init__(self, spark, n, after):
        self.spark, self.left, self.after = spark, n, after

    def __getattr__(self, name):
        return getattr(self.spark, name)

    def sql(self, text):
        if not text.startswith(("CREATE", "ALTER", "DROP")):
            return self.spark.sql(text)
        self.left -= 1
        if self.left == 0 and not self.after:
            raise Stopped
        done = self.spark.sql(text)
        if self.left == 0:
            raise Stopped
        return done


def history(wh, name, spark):
    source = spark.createDataFrame([(k,) for k in RUNS], "run int")
    return run_history(wh, name, source, "run", lambda k: TimestampStrategy("id"),
                       lambda k: spark.createDataFrame(RUNS[k][1], f"id int, n {RUNS[k][0]}, updated_at timestamp_ntz"))


@pytest.mark.parametrize("after", [False, True])
def test_history_restarts_after_a_stop_at_any_catalog_change(spark, wh, after):
    wanted = sorted(map(tuple, history(wh, "whole", spark).collect()), key=repr)
    assert len(wanted) == 5
    stops = 0
    while True:
        name = f"stopped_{int(after)}_{stops}"
        wh.spark = StoppingSession(spark, stops + 1, after)
        try:
            history(wh, name, spark)
            break
        except Stopped:
            stops += 1
        finally:
            wh.spark = spark
        assert sorted(map(tuple, history(wh, name, spark).collect()), key=repr) == wanted, stops
    assert stops >= 8


def test_a_column_that_left_the_source_opens_no_versions(spark, wh):
    table = HistoryTable(wh, "narrower")
    table.apply_run(spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id int, v string, w string"), CheckStrategy("id", "all", DAYS[0]), 1)
    table.apply_run(spark.createDataFrame([(1, "a"), (2, "c")], "id int, v string"), CheckStrategy("id", "all", DAYS[1]), 2)
    assert sorted((r.id, r.v, r.scd_valid_to is None) for r in table.read().collect()) == [(1, "a", True), (2, "b", False), (2, "c", True)]


@pytest.mark.parametrize("key", [None, "id"])
def test_incremental_run_widens_the_table(spark, wh, key):
    name = f"widened_{key}"
    incremental_run(wh, name, lambda now: spark.createDataFrame([(1, 1)], "id int, n int"), key)
    incremental_run(wh, name, lambda now: spark.createDataFrame([(2, 2**40)], "id int, n bigint"), key)
    assert sorted(map(tuple, wh.read(name).collect())) == [(1, 1), (2, 2**40)]


def seed(spark, text):
    return spark.createDataFrame([("a.csv", text)], "file_name string, content string")


def test_seeds_keep_long_integers(spark):
    row = parse_csv_inferred(seed(spark, "a,b\n1234567890123456789,12345678901234567890\n"))
    assert [row.schema[c].dataType for c in "ab"] == [LongType(), StringType()]
    assert tuple(row.first())[:2] == (1234567890123456789, "12345678901234567890")


@pytest.mark.parametrize("text", ['a,b\n"x"tail,1.23\n', "a,b\nx,1.239\n"])
def test_seeds_with_values_that_would_change_fail(spark, text):
    with pytest.raises(Exception, match="text beside|cannot read b"):
        parse_csv_files(seed(spark, text), [("a", "string"), ("b", "decimal(12,2)")]).collect()


def test_seed_columns_without_a_declared_type_are_kept(spark, wh):
    rows = load_seed(wh, "partly", seed(spark, "a,b\n7,1.50\n"), [("a", "string")])
    assert tuple(rows.first())[:2] == ("7", 1.5)


def test_runs_that_rewrite_a_table_keep_one_earlier_version(spark, wh):
    for run in range(1, 6):
        incremental_run(wh, "t", lambda now, run=run: spark.createDataFrame([(1, run), (-run, run)], "id int, n int"), "id")
    assert len(os.listdir(f"{wh.root.removeprefix('file:')}/tables/t")) == 2
    assert sorted(map(tuple, wh.read("t").collect())) == [(-5, 5), (-4, 4), (-3, 3), (-2, 2), (-1, 1), (1, 5)]
