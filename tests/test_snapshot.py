import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewright.operators.snapshot import (
    CheckStrategy,
    TimestampStrategy,
    as_of,
    snapshot_changes,
    snapshot_close,
    snapshot_init,
    snapshot_insert,
    snapshot_step,
)

D = {n: dt.datetime(2024, 1, n) for n in range(1, 6)}
SCHEMA = "id int, v string, updated_at timestamp_ntz"
RUN1 = [(1, "a", D[1]), (2, "b", D[1]), (3, "c", D[1]), (5, "e", D[2]), (None, "n", D[1])]
RUN2 = [(1, "A", D[2]), (2, "B", D[1]), (4, "d", D[2]), (5, "E", D[1]), (None, "n", D[1])]


def versions(df):
    return sorted([(r.id, r.v, r.scd_valid_from, r.scd_valid_to) for r in df.collect()], key=repr)


def test_timestamp_snapshot_worked_example(spark):
    strategy = TimestampStrategy("id", "updated_at")
    h1 = snapshot_step(None, spark.createDataFrame(RUN1, SCHEMA), strategy)
    h2 = snapshot_step(h1, spark.createDataFrame(RUN2, SCHEMA), strategy)
    assert versions(h2) == sorted([
        (1, "a", D[1], D[2]), (1, "A", D[2], None), (2, "b", D[1], None), (3, "c", D[1], None),
        (4, "d", D[2], None), (5, "e", D[2], None), (None, "n", D[1], None), (None, "n", D[1], None),
    ], key=repr)


def test_steps_compose_to_the_fused_run(spark):
    strategy = TimestampStrategy("id", "updated_at")
    h1 = snapshot_init(spark.createDataFrame(RUN1, SCHEMA), strategy)
    src = spark.createDataFrame(RUN2, SCHEMA)
    changes = snapshot_changes(h1, src, strategy)
    kinds = sorted((r.change_type, r.id) for r in changes.collect() if r.id is not None)
    assert kinds == [("insert", 1), ("insert", 4), ("update", 1)]
    stepped = snapshot_insert(snapshot_close(h1, changes, "id"), changes)
    fused = snapshot_step(h1, src, strategy)
    assert sorted(map(tuple, stepped.collect()), key=repr) == sorted(map(tuple, fused.collect()), key=repr)


def test_update_row_carries_the_replaced_version_id(spark):
    strategy = TimestampStrategy("id", "updated_at")
    h1 = snapshot_init(spark.createDataFrame(RUN1, SCHEMA), strategy)
    changes = snapshot_changes(h1, spark.createDataFrame(RUN2, SCHEMA), strategy)
    upd = changes.filter("change_type = 'update'").first()
    old = h1.filter("id = 1").first()
    assert upd.scd_id == old.scd_id and upd.scd_valid_to == D[2] and upd.scd_valid_from == D[2]


def test_check_strategy_versions_start_at_run_time(spark):
    h1 = snapshot_step(None, spark.createDataFrame(RUN1, SCHEMA), CheckStrategy("id", ["v"], D[3]))
    h2 = snapshot_step(h1, spark.createDataFrame(RUN2, SCHEMA), CheckStrategy("id", ["v"], D[4]))
    got = versions(h2)
    assert (2, "B", D[4], None) in got and (2, "b", D[3], D[4]) in got
    assert (5, "E", D[4], None) in got and (3, "c", D[3], None) in got


def test_check_strategy_treats_null_as_equal(spark):
    schema = "id int, v string"
    h1 = snapshot_step(None, spark.createDataFrame([(1, None)], schema), CheckStrategy("id", "all", D[1]))
    h2 = snapshot_step(h1, spark.createDataFrame([(1, None)], schema), CheckStrategy("id", "all", D[2]))
    assert h2.count() == 1


def test_conflicting_rows_for_one_key_fail_the_run_on_request(spark):
    strategy = TimestampStrategy("id", "updated_at", one_row_per_key=True)
    h1 = snapshot_step(None, spark.createDataFrame(RUN1, SCHEMA), strategy)
    bad = spark.createDataFrame([(1, "x", D[3]), (1, "y", D[3])], SCHEMA)
    with pytest.raises(Exception, match="different rows for one key"):
        snapshot_step(h1, bad, strategy).collect()
    with pytest.raises(Exception, match="different rows for one key"):
        snapshot_step(None, bad, strategy).collect()


def test_exact_copies_count_once(spark):
    strategy = TimestampStrategy("id", "updated_at")
    src = spark.createDataFrame([(1, "a", D[1]), (1, "a", D[1]), (None, "n", D[1]), (None, "n", D[1])], SCHEMA)
    assert snapshot_step(None, src, strategy).count() == 2


def test_unchanged_source_adds_no_versions(spark):
    strategy = TimestampStrategy("id", "updated_at")
    src = spark.createDataFrame([r for r in RUN1 if r[0] is not None], SCHEMA)
    h1 = snapshot_step(None, src, strategy)
    h2 = snapshot_step(h1, src, strategy)
    assert h2.count() == h1.count() and h2.filter(F.col("scd_valid_to").isNotNull()).count() == 0


def test_history_gains_and_keeps_columns(spark):
    strategy = TimestampStrategy("id", "updated_at")
    h1 = snapshot_step(None, spark.createDataFrame([(1, D[1])], "id int, updated_at timestamp_ntz"), strategy)
    h2 = snapshot_step(h1, spark.createDataFrame([(1, "t", D[2])], "id int, tier string, updated_at timestamp_ntz"),
                       strategy)
    assert "tier" in h2.columns
    h3 = snapshot_step(h2, spark.createDataFrame([(1, D[3])], "id int, updated_at timestamp_ntz"), strategy)
    got = {r.scd_valid_from: r.tier for r in h3.collect()}
    assert got == {D[1]: None, D[2]: "t", D[3]: None}


def test_as_of_is_closed_at_start_open_at_end(spark):
    strategy = TimestampStrategy("id", "updated_at")
    h1 = snapshot_step(None, spark.createDataFrame(RUN1, SCHEMA), strategy)
    h2 = snapshot_step(h1, spark.createDataFrame(RUN2, SCHEMA), strategy)
    at_d2 = {(r.id, r.v) for r in as_of(h2, D[2]).collect() if r.id == 1}
    assert at_d2 == {(1, "A")}


def test_history_audit_finds_overlaps_and_gaps(spark):
    from tablewright.jobs.members import history_audit
    rows = [
        (1, D[1], D[2]), (1, D[2], None),            # clean
        (2, D[1], D[3]), (2, D[2], None),            # overlap, and the first ends where no version starts
        (3, D[1], None), (3, D[2], None),            # two open versions, overlapping
        (None, D[1], None),                           # ignored
    ]
    h = spark.createDataFrame(rows, "member_id int, scd_valid_from timestamp_ntz, scd_valid_to timestamp_ntz")
    got = {r.check_name: r.failures for r in history_audit(h).collect()}
    assert got == {"one_open_version": 1, "no_overlap": 2, "no_gap": 1}


def _runs(spark):
    return spark.createDataFrame(
        [(1, r[0], r[1], r[2]) for r in RUN1] + [(2, r[0], r[1], r[2]) for r in RUN2]
        + [(3, 1, "A3", D[3]), (3, 4, "d", D[2])],
        "run int, id int, v string, updated_at timestamp_ntz")


def test_history_table_appends_closed_versions_and_resumes(spark, wh):
    from tablewright.plans.history import HistoryTable, run_history
    strategy = TimestampStrategy("id", "updated_at")
    src = _runs(spark)
    expected = None
    for k in (1, 2, 3):
        expected = snapshot_step(expected, src.filter(F.col("run") == k).drop("run"), strategy)
    want = sorted(map(tuple, expected.collect()), key=repr)

    def stop():
        raise RuntimeError("stopped before commit")

    with pytest.raises(RuntimeError):
        run_history(wh, "h", src, "run", lambda _k: strategy, stop_in_run=3, on_stop=stop)
    table = HistoryTable(wh, "h")
    assert table.last_run() == 2
    closed_after_two = sorted(map(tuple, table.read().filter("scd_valid_to IS NOT NULL").collect()), key=repr)
    got = run_history(wh, "h", src, "run", lambda _k: strategy)
    assert sorted(map(tuple, got.collect()), key=repr) == want
    assert run_history(wh, "h", src, "run", lambda _k: strategy).count() == len(want)
    segments = {r[0] for r in spark.sql(f"SHOW PARTITIONS {wh.qualified('h')}").collect()}
    assert segments == {"scd_segment=open", "scd_segment=closed_000000002", "scd_segment=closed_000000003"}
    closed_two = wh.read("h").filter("scd_segment = 'closed_000000002'").drop("scd_segment")
    assert sorted(map(tuple, closed_two.collect()), key=repr) == closed_after_two


def test_history_table_widens_types(spark, wh):
    from tablewright.plans.history import HistoryTable
    strategy = TimestampStrategy("id", "updated_at")
    table = HistoryTable(wh, "w")
    table.apply_run(spark.createDataFrame([(1, 5, D[1])], "id int, n int, updated_at timestamp_ntz"), strategy, 1)
    table.apply_run(spark.createDataFrame([(1, 2**40, D[2])], "id int, n bigint, updated_at timestamp_ntz"),
                    strategy, 2)
    got = sorted((r.n, r.scd_valid_to) for r in table.read().collect())
    assert got == [(5, D[2]), (2**40, None)]
    assert table.read().schema["n"].dataType.simpleString() == "bigint" and table.last_run() == 2


def test_history_table_rejects_a_table_that_is_not_a_history(spark, wh):
    from tablewright.plans.history import HistoryTable
    wh.replace("plain", spark.createDataFrame([(1, D[1])], "id int, updated_at timestamp_ntz"))
    with pytest.raises(ValueError, match="not a snapshot history"):
        HistoryTable(wh, "plain").apply_run(
            spark.createDataFrame([(1, D[2])], "id int, updated_at timestamp_ntz"), TimestampStrategy("id"), 2)
