"""Physical plans keep the shapes the operators are designed for."""

import datetime as dt

from tablewright.operators.contracts import Check
from tablewright.operators.incremental import delete_by_keys
from tablewright.operators.snapshot import TimestampStrategy, snapshot_merge, snapshot_step


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_merge_shuffles_each_input_once(spark, wh):
    d1, d2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    schema = "id int, v string, updated_at timestamp_ntz"
    strategy = TimestampStrategy("id", "updated_at")
    wh.replace("h", snapshot_step(None, spark.createDataFrame([(1, "a", d1), (None, "n", d1)], schema), strategy))
    wh.replace("s", spark.createDataFrame([(1, "b", d2), (2, "c", d2), (None, "n", d2)], schema))
    text = plan(snapshot_merge(wh.read("h"), wh.read("s"), strategy))
    # Source: copies collapse (1) and rows meet by key (1); open versions by key (1);
    # NULL-key rows collapse (1). The windows and the join reuse the key exchanges.
    assert text.count("Exchange") <= 4
    assert "Join" not in text


def test_check_constraint_reaches_the_scan(spark, wh):
    wh.replace("acct", spark.createDataFrame([(1, 5), (2, -1), (3, None)], "id int, lim int"))
    text = plan(Check("lim >= 0").violations(wh.read("acct")))
    assert "PushedFilters: [IsNotNull(lim), LessThan(lim,0)]" in text


def test_delete_by_keys_reduces_batch_keys_before_the_join(spark, wh):
    wh.replace("t", spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    wh.replace("b", spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string"))
    text = plan(delete_by_keys(wh.read("t"), wh.read("b"), "k"))
    assert "LeftAnti" in text and "HashAggregate" in text
