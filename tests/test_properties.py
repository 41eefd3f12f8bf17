"""Invariants checked on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.jobs.members import history_audit
from tablewright.operators.incremental import incremental_upsert
from tablewright.operators.snapshot import TimestampStrategy, snapshot_step

SCHEMA = "id int, v string, updated_at timestamp_ntz"
BASE = dt.datetime(2024, 1, 1)

row = st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.sampled_from(["a", "b", None]), st.integers(0, 4))
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows):
    return spark.createDataFrame([(i, v, BASE + dt.timedelta(days=d)) for i, v, d in rows], SCHEMA)


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@SETTINGS
@given(target=st.lists(row, max_size=8), batch=st.lists(row, max_size=6))
def test_upsert_on_non_null_keys_is_idempotent(spark, target, batch):
    keyed = [r for r in batch if r[0] is not None]
    t, b = frame(spark, target), frame(spark, keyed)
    once = incremental_upsert(t, b, "id")
    twice = incremental_upsert(once, b, "id")
    assert bag(once) == bag(twice)


def _one_version_per_key(runs):
    """Keep the first row per key within each run so no run has conflicting rows."""
    out = []
    for run in runs:
        seen, rows = set(), []
        for r in run:
            if r[0] is None or r[0] not in seen:
                rows.append(r)
                seen.add(r[0])
        out.append(rows)
    return out


@SETTINGS
@given(runs=st.lists(st.lists(row, min_size=1, max_size=6), min_size=1, max_size=3))
def test_history_has_one_open_version_per_key_and_no_gaps(spark, runs):
    strategy = TimestampStrategy("id", "updated_at")
    history = None
    for rows in _one_version_per_key(runs):
        history = snapshot_step(history, frame(spark, rows), strategy)
    audit = {r.check_name: r.failures for r in history_audit(history.withColumnRenamed("id", "member_id")).collect()}
    assert audit == {"one_open_version": 0, "no_overlap": 0, "no_gap": 0}


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=6))
def test_unchanged_source_adds_no_versions(spark, rows):
    strategy = TimestampStrategy("id", "updated_at")
    keyed = _one_version_per_key([[r for r in rows if r[0] is not None]])[0]
    src = frame(spark, keyed)
    first = snapshot_step(None, src, strategy)
    second = snapshot_step(first, src, strategy)
    assert bag(first) == bag(second)
    assert second.filter(F.col("scd_valid_to").isNotNull()).count() == 0
