"""Tables fed by batches: each batch takes effect once and whole, and rewrites only what it changes."""

import os

import pytest
from pyspark.sql import functions as F

from tablewright.jobs import shipments
from tablewright.plans.segments import SegmentedTable, load_batches

from .test_restarts import Stopped, StoppingSession

BATCHES = [(1, 1, "a"), (1, 2, "a"), (1, None, "a"), (2, 3, "b"), (2, 3, "b"), (3, 3, "c"), (3, None, "c"), (3, 5, "c"), (4, 3, "d")]
LAST = [(1, 1, "a"), (1, 2, "a"), (1, None, "a"), (3, None, "c"), (3, 5, "c"), (4, 3, "d")]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def source(spark):
    return spark.createDataFrame(BATCHES, "batch long, k int, v string")


def files(table):
    """Name and size of every data file of the table."""
    root = table.wh.location(table.segments).removeprefix("file:")
    return {os.path.join(d, f): os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("key, wanted, step", [("k", LAST, 1), (None, BATCHES, 3)])
def test_a_stop_before_any_catalog_change_leaves_whole_batches(spark, wh, key, wanted, step):
    stops = 0
    while True:
        table = SegmentedTable(wh, f"t{stops}")
        wh.spark = StoppingSession(spark, stops + 1, after=False)
        try:
            load_batches(table, source(spark), "batch", key)
        except Stopped:
            wh.spark, stops = spark, stops + step
            done = table.applied()
            if done is not None and key is None:
                assert rows(table.read()) == sorted([r for r in BATCHES if r[0] <= done], key=repr)
            assert rows(load_batches(table, source(spark), "batch", key)) == sorted(wanted, key=repr)
            continue
        wh.spark = spark
        break
    assert stops == 6  # without a key every third of the five changes, with one each of the six


def test_files_of_a_write_that_the_catalog_never_saw_stay_invisible_and_go(spark, wh):
    table = SegmentedTable(wh, "t")
    load_batches(table, source(spark).filter("batch < 3"), "batch", "k")
    root = wh.location(table.segments).removeprefix("file:")
    # As a job leaves them that stopped while its files were put in place.
    source(spark).filter("batch = 3").write.parquet(f"{root}/load_segment={3:019d}-{3:019d}-stopped")
    assert table.read().count() == 5
    assert rows(load_batches(table, source(spark), "batch", "k")) == sorted(LAST, key=repr)
    assert not any("stopped" in f for f in files(table))


def test_a_batch_writes_what_it_changes_and_leaves_one_earlier_state(spark, wh):
    table = SegmentedTable(wh, "t")
    big = spark.range(200_000).select(F.lit(1).cast("long").alias("batch"), F.col("id").alias("k"), F.rand(1).alias("v"))
    table.upsert(big, 1, "k")
    old = files(table)
    for batch in range(2, 6):
        new = spark.createDataFrame([(batch, -1, 0.5), (batch, -batch, 0.5)], big.schema)
        before = files(table)
        replaced = table.upsert(new, batch, "k")
        assert len(replaced) == (batch > 2)  # the segments before hold key -1 only in the last one
        written = sum(size for f, size in files(table).items() if f not in before)
        assert written < sum(old.values()) / 100 and set(old) <= set(files(table))
        table.sweep()
        live = table.read().count()
        assert live == 200_000 + batch and table.stored_rows() - live == 2 * (batch > 2)


def test_an_old_batch_and_a_foreign_table_are_refused(spark, wh):
    table = SegmentedTable(wh, "t")
    load_batches(table, source(spark), "batch", "k")
    with pytest.raises(ValueError, match="has taken effect"):
        table.append(source(spark), 4)
    wh.replace("other", source(spark))
    with pytest.raises(ValueError, match="not fed by batches"):
        SegmentedTable(wh, "other").append(source(spark), 9)


def test_stored_rows_after_every_batch(spark, small_dir):
    src = spark.read.parquet(f"{small_dir}/shipment_batches.parquet")
    found = shipments.reclaim_superseded_versions(spark, small_dir).orderBy("batch_id").collect()
    assert found[0].superseded_rows == 0
    for before, r in zip(found, found[1:]):
        assert r.superseded_rows <= before.live_rows
    for r in found:
        assert r.live_rows == shipments.shipments_current_model(src.filter(F.col("batch_id") <= r.batch_id)).count()


def counted(rows, seen):
    """``rows`` from a source that adds to ``seen`` each row that is read from it."""
    def count(parts):
        for part in parts:
            seen.add(part.num_rows)
            yield part
    return rows.mapInArrow(count, rows.schema)


@pytest.mark.parametrize("key, wanted", [("k", LAST), (None, BATCHES)])
def test_a_load_reads_its_source_once_for_all_batches(spark, wh, key, wanted):
    seen = spark.sparkContext.accumulator(0)
    assert rows(load_batches(SegmentedTable(wh, "t"), counted(source(spark), seen), "batch", key)) == sorted(wanted, key=repr)
    assert seen.value == 2 * len(BATCHES)  # once for the batch ids, once for the rows
    assert not any("waiting" in p for p in wh._made)


def test_the_first_load_stores_its_rows_once(spark, wh, monkeypatch):
    copies, stage = [], wh.stage
    monkeypatch.setattr(wh, "stage", lambda name, *args, **options: (copies.append(name), stage(name, *args, **options))[1])
    no_key = [(b, None, "x") for b in (1, 2, 2)]
    found = load_batches(SegmentedTable(wh, "t"), source(spark).unionByName(spark.createDataFrame(no_key, source(spark).schema)), "batch", "k")
    assert rows(found) == sorted(LAST + no_key, key=repr) and not copies


def state_after(rows_in, batch):
    """The table by its definition: each batch deletes the rows with its keys, then adds its own."""
    held = []
    for b in sorted({r[0] for r in rows_in if r[0] <= batch}):
        new = [r for r in rows_in if r[0] == b]
        held = [r for r in held if r[1] is None or r[1] not in {n[1] for n in new}] + new
    return sorted(held, key=repr)


def test_waiting_batches_are_written_together_and_take_effect_one_by_one(spark, wh, monkeypatch):
    writes, write = [], SegmentedTable._write
    monkeypatch.setattr(SegmentedTable, "_write", lambda table, rows: (writes.append(table.name), write(table, rows)))
    table, seen = SegmentedTable(wh, "t"), []
    more = [*BATCHES, (5, 1, "e"), (5, 5, "e"), (6, 5, "f"), (6, None, "f")]

    def check(batch):
        seen.append(batch)
        assert rows(table.read()) == state_after(more, batch) and table.live_rows() == len(state_after(more, batch))

    def stop(batch):
        if batch == 4:
            raise Stopped

    with pytest.raises(Stopped):
        load_batches(table, source(spark), "batch", "k", before_commit=stop, after_batch=check)
    # What batch 4 was to replace is decided anew, as its rows may be others by now.
    changed = [r for r in more if r[0] != 4] + [(4, 2, "d")]
    load_batches(SegmentedTable(wh, "t"), spark.createDataFrame(changed, "batch long, k int, v string"), "batch", "k")
    assert seen == [1, 2, 3] and len(writes) == 2
    assert rows(table.read()) == state_after(changed, 6)
