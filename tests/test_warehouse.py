import pytest
from pyspark.sql import functions as F

from tablewright.operators.contracts import Check, ConstraintViolation, PrimaryKey
from tablewright.plans.runs import apply_batches, guarded_replace, incremental_run, last_batch
from tablewright.operators.incremental import incremental_upsert


def test_replace_swaps_a_view_for_a_table(spark, wh):
    wh.replace("base", spark.range(3))
    wh.create_view("t", f"SELECT id FROM {wh.qualified('base')} WHERE id > 0")
    assert wh.kind("t") == "view" and wh.read("t").count() == 2
    wh.replace("t", spark.range(5))
    assert wh.kind("t") == "table" and wh.read("t").count() == 5


def test_view_sees_later_changes(spark, wh):
    wh.replace("base", spark.range(3))
    wh.create_view("v", f"SELECT * FROM {wh.qualified('base')}")
    wh.replace("base", spark.range(7))
    assert wh.read("v").count() == 7


def test_failed_build_leaves_the_old_table(spark, wh):
    wh.replace("t", spark.range(3))
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        wh.replace("t", broken)
    assert wh.read("t").count() == 3


def test_guarded_replace_refuses_violations(spark, wh):
    wh.replace("acct", spark.createDataFrame([(1, 5)], "id int, limit_ int"))
    bad = spark.createDataFrame([(None, 1), (2, -1), (3, 1), (3, 2)], "id int, limit_ int")
    with pytest.raises(ConstraintViolation) as err:
        guarded_replace(wh, "acct", bad, [PrimaryKey("id", "pk"), Check("limit_ >= 0", "chk")])
    names = sorted(r.constraint_name for r in err.value.violations.collect())
    assert names == ["chk", "pk", "pk", "pk"]
    assert [tuple(r) for r in wh.read("acct").collect()] == [(1, 5)]


def test_batches_resume_after_an_interruption(spark, wh):
    src = spark.createDataFrame([(1, 1, "a"), (1, None, "n"), (2, 1, "b"), (2, None, "n"), (3, 2, "c")],
                                "batch int, k int, v string")

    def step(current, batch, _b):
        return batch if current is None else incremental_upsert(current, batch, "k")

    def stop_at_two(current, batch, b):
        if b == 2:
            raise RuntimeError("stop")
        return step(current, batch, b)

    with pytest.raises(RuntimeError):
        apply_batches(wh, "t", src, "batch", stop_at_two)
    assert last_batch(wh, "t") == 1
    out = apply_batches(wh, "t", src, "batch", step)
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(
        [(1, None, "n"), (2, 1, "b"), (2, None, "n"), (3, 2, "c")], key=repr)
    again = apply_batches(wh, "t", src, "batch", step)
    assert again.count() == 4


def test_incremental_run_creates_merges_and_refreshes(spark, wh):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    incremental_run(wh, "m", lambda cur: first, unique_key="k")
    incremental_run(wh, "m", lambda cur: spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string"),
                    unique_key="k")
    assert sorted(map(tuple, wh.read("m").collect())) == [(1, "a"), (2, "B"), (3, "c")]
    incremental_run(wh, "m", lambda cur: first, full_refresh=True)
    assert wh.read("m").count() == 2
    incremental_run(wh, "m", lambda cur: spark.createDataFrame([(9, "z")], "k int, v string"))
    assert wh.read("m").count() == 3


def test_daily_fees_resume_after_a_stop_between_the_two_tables(spark, wh, small_dir):
    from tablewright.jobs import shipments as S
    src = spark.read.parquet(f"{small_dir}/shipment_batches.parquet")
    first = src.filter("batch_id <= 2")
    S.maintain_account_daily_fees(wh, first)
    # Simulate a stop after the lines of batch 3 were committed but before the fees.
    nxt = src.filter("batch_id = 3")
    wh.replace(S.SHIPMENTS_CURRENT, incremental_upsert(wh.read(S.SHIPMENTS_CURRENT), nxt, S.LINE_KEY), "b3")
    got = S.maintain_account_daily_fees(wh, src)
    want = S.account_daily_fees(S.current_lines(src))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
