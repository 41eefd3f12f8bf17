"""Event state history: each user's latest event time as type-2 history."""

from __future__ import annotations

import datetime as _dt


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.scalars import ntz_literal
from tablewright.jobs.common import events
from tablewright.operators.snapshot import TimestampStrategy, snapshot_step
from tablewright.plans.history import run_history
from tablewright.plans.warehouse import Warehouse

# Cutoffs of the three daily states, in order.
STATE_CUTOFFS = [_dt.datetime(2024, 1, 2), _dt.datetime(2024, 1, 3), _dt.datetime(2024, 1, 4)]


def latest_event_states(ev: DataFrame, cutoffs: list[_dt.datetime]) -> DataFrame:
    """For every cutoff, each user's greatest event time below it, in one aggregate.

    Rows are tagged with every state they fall in (at most ``len(cutoffs)``
    copies), and one partial aggregate per (state, user) gives the maxima.
    """
    tags = F.array(*[F.when(F.col("ts") < ntz_literal(c), F.lit(i))
                     for i, c in enumerate(cutoffs, start=1)])
    tagged = (ev.select("user_id", "ts", F.explode(F.array_compact(tags)).alias("state")))
    return tagged.groupBy("state", "user_id").agg(F.max("ts").alias("ts"))


def event_state_history_from(ev: DataFrame, wh: Warehouse | None = None,
                             cutoffs: list[_dt.datetime] = STATE_CUTOFFS) -> DataFrame:
    """Feed the states through a timestamp snapshot keyed by ``user_id``.

    With a warehouse the history is stored and committed after every state;
    without one the runs are chained lazily.
    """
    states = latest_event_states(ev, cutoffs)
    strategy = TimestampStrategy(["user_id"], "ts")
    if wh is not None:
        return run_history(wh, "event_state_history", states, "state", lambda _k: strategy)
    history = None
    for i in range(1, len(cutoffs) + 1):
        history = snapshot_step(history, states.filter(F.col("state") == i).select("user_id", "ts"), strategy)
    return history


def event_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_state_history_from(events(spark, data_dir), Warehouse.for_run(spark, "events"))
