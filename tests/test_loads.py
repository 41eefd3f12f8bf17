"""Loads with quarantine, change feed, profile and withdrawal against plain definitions."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.jobs import reference_sql as sql
from tablewright.jobs import shipments
from tablewright.plans.segments import SegmentedTable, load_batches, withdraw_batch

from .helpers import duck, spark_bag, sql_bag


def random_rows(seed, n=120):
    rng = random.Random(seed)
    return [(rng.randrange(1, 6), rng.choice([None, 1, 2, 3, 4, 5, 6, 7]), rng.choice(["a", "b", "", None]), rng.choice([0.0, -0.0, 1.5, None])) for _ in range(n)]


SCHEMA = "batch long, k int, v string, w double"


def test_withdrawn_batches_leave_no_trace(spark, wh):
    source = spark.createDataFrame(random_rows(5), SCHEMA)
    table = SegmentedTable(wh, "t")
    load_batches(table, source.filter("batch < 5"), "batch", "k")

    def without(*batches):
        other = SegmentedTable(wh, "without_" + "_".join(map(str, batches)))
        return spark_bag(load_batches(other, source.filter(~F.col("batch").isin(*batches)), "batch", "k"))

    before = spark_bag(table.read())

    def stop():
        assert spark_bag(table.read()) == before
        raise InterruptedError

    with pytest.raises(InterruptedError):
        withdraw_batch(table, source, "batch", "k", 3, stop)
    assert spark_bag(table.read()) == before and table.withdrawn() == set()
    for _ in range(2):
        withdraw_batch(table, source, "batch", "k", 3)
    withdraw_batch(table, source, "batch", "k", 4)
    withdraw_batch(table, source, "batch", "k", 9)
    load_batches(table, source, "batch", "k")  # goes on with batch 5 and does not bring the others back
    assert table.withdrawn() == {3, 4} and spark_bag(table.read()) == without(3, 4)
    withdraw_batch(table, source, "batch", "k", 5)
    assert spark_bag(table.read()) == without(3, 4, 5)


def test_daily_fees_are_right_after_every_batch_and_written_once(spark, wh, monkeypatch):
    rng, day = random.Random(4), dt.datetime(2024, 1, 1)
    rows = [(rng.randrange(1, 7), rng.choice([None, 1, 2, 3, 4]), rng.choice([1, 1, 2]), rng.choice(["a", "b", None]), rng.choice(["EUR", "USD", None]),
             day + dt.timedelta(days=rng.randrange(2)), rng.choice([None, None, Decimal("1.50"), Decimal("-2.25")])) for _ in range(90)]
    source = spark.createDataFrame(rows + rows[:9], "batch_id long, shipment_id long, line_no int, account_code string, currency string, updated_at timestamp_ntz, fee decimal(12,2)")
    writes, seen, write, commit = [], [], SegmentedTable._write, SegmentedTable._commit

    def check(table, *args):
        commit(table, *args)
        seen.append(table.applied())
        wanted = shipments.account_daily_fees(shipments.current_lines(source.filter(F.col("batch_id") <= seen[-1])))
        assert spark_bag(table.read()) == spark_bag(wanted)
        if seen == [1, 2, 3, 4, 5]:
            raise InterruptedError

    monkeypatch.setattr(SegmentedTable, "_write", lambda table, rows: (writes.append(table.name), write(table, rows)))
    monkeypatch.setattr(SegmentedTable, "_commit", check)
    shipments.maintain_account_daily_fees(wh, source.filter("batch_id < 3"))
    with pytest.raises(InterruptedError):
        shipments.maintain_account_daily_fees(wh, source)
    shipments.maintain_account_daily_fees(wh, source)  # goes on with batch 6
    assert seen == [1, 2, 3, 4, 5, 6] and len(writes) == 3
