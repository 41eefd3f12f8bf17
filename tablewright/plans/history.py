"""Stored type-2 histories that grow without being rewritten.

A history table is partitioned by ``scd_segment``: the ``open`` partition holds
every version that can still change (open versions, and the versions of NULL
keys), and each run appends the versions it closed as a partition of its own,
``closed_<run>``. Closed versions never change again, so a run reads and
rewrites only the open partition: its cost follows the number of current rows,
not the length of the history.

Each partition has its own folder. A run writes the successor of the open
partition and its newly closed versions in one job, adds the closed partition,
and then repoints the open partition with one catalog statement, which is the
commit. The open folder's name carries the run number, so a restarted job
resumes after the last committed run and drops a closed partition left by an
interrupted one.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.evolve import widened_schema
from tablewright.operators.snapshot import SCD_COLUMNS, evolve_history, snapshot_first_run, snapshot_merge
from tablewright.plans.runs import batch_ids
from tablewright.plans.warehouse import Warehouse, _quote

SEGMENT = "scd_segment"
OPEN = "open"
_RUN = re.compile(r"-r(\d+)$")


def closed_segment(run: int) -> str:
    return f"closed_{run:09d}"


class HistoryTable:
    """A snapshot history stored as an open partition plus one closed partition per run."""

    def __init__(self, wh: Warehouse, name: str):
        self.wh, self.name = wh, name
        self.q = wh.qualified(name)

    # ----------------------------------------------------------------- reads
    def exists(self) -> bool:
        return self.wh.kind(self.name) == "table"

    def read(self) -> DataFrame:
        """All committed versions, without the storage column.

        Closed partitions of a run that has not committed yet (or was
        interrupted) are filtered out by partition pruning, so a commit is
        atomic for readers too.
        """
        done = self.last_run()
        visible = F.col(SEGMENT) == OPEN
        if done is not None:
            visible = visible | (F.col(SEGMENT) <= F.lit(closed_segment(done)))
        return self.wh.read(self.name).filter(visible).drop(SEGMENT)

    def open_part(self) -> DataFrame:
        """The versions a run can change (partition-pruned to one folder)."""
        return self.wh.read(self.name).filter(F.col(SEGMENT) == OPEN).drop(SEGMENT)

    def written_by(self, run: int) -> DataFrame:
        """What the last run wrote: the open versions and those that it closed."""
        return self.wh.read(self.name).filter(F.col(SEGMENT).isin(OPEN, closed_segment(run))).drop(SEGMENT)

    def _partition_location(self, segment: str) -> str | None:
        rows = self.wh.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.q} PARTITION ({_quote(SEGMENT)} = '{segment}')").collect()
        for row in rows:
            if row.col_name == "Location":
                return row.data_type
        return None

    def _segments(self) -> list[str]:
        rows = self.wh.spark.sql(f"SHOW PARTITIONS {self.q}").collect()
        return [r[0].split("=", 1)[1] for r in rows]

    def last_run(self) -> int | None:
        """The run the open partition reflects, or ``None`` before the first."""
        if not self.exists() or OPEN not in self._segments():
            return None
        location = self._partition_location(OPEN)
        if location is None:
            return None
        m = _RUN.search(location.rstrip("/").rsplit("/", 2)[-2])
        return int(m.group(1)) if m else None

    def recover(self) -> int | None:
        """Finish or undo what a stopped run left behind; return the last committed run.

        Closed partitions of later runs are dropped. A rewritten layout takes over if the
        stop fell after the old table was dropped; otherwise it is discarded.
        """
        successor = self._successor()
        if successor.exists():
            if self.exists():
                self.wh.drop(successor.name)
            else:
                self._take_over(successor)
        done = self.last_run()
        if done is None:
            return None
        for seg in self._segments():
            if seg.startswith("closed_") and int(seg.split("_", 1)[1]) > done:
                self.wh.spark.sql(f"ALTER TABLE {self.q} DROP IF EXISTS PARTITION ({_quote(SEGMENT)} = '{seg}')")
        return done

    # ---------------------------------------------------------------- writes
    def _successor(self) -> HistoryTable:
        """The table that a rewritten layout is built in."""
        return HistoryTable(self.wh, f"{self.name}__next")

    def _take_over(self, successor: HistoryTable) -> None:
        self.wh.spark.sql(f"ALTER TABLE {successor.q} RENAME TO {self.q}")
        self.wh.spark.catalog.refreshTable(f"{self.wh.database}.{self.name}")

    def _write_run(self, versions: DataFrame, run: int) -> str:
        """Write a run's versions split into open and newly closed, in one job."""
        folder = f"{self.wh.root}/tables/{self.name}/v{time.time_ns():020d}-r{run}"
        segment = F.when(F.col("scd_valid_to").isNull(), F.lit(OPEN)).otherwise(F.lit(closed_segment(run)))
        self.wh._made.add(folder)
        versions.withColumn(SEGMENT, segment).write.mode("errorifexists").partitionBy(SEGMENT).parquet(folder)
        return folder

    def _ensure_open_folder(self, folder: str, schema) -> str:
        path = f"{folder}/{SEGMENT}={OPEN}"
        if not self._has_folder(path):
            self.wh.spark.createDataFrame([], schema).write.parquet(path)
        return path

    def _has_folder(self, path: str) -> bool:
        jvm = self.wh.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.wh.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def create(self, versions: DataFrame, run: int) -> None:
        """Store the first run's versions as a new history."""
        folder = self._write_run(versions, run)
        self.wh.drop(self.name)
        cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in versions.schema.fields)
        self.wh.spark.sql(
            f"CREATE TABLE {self.q} ({cols}, {_quote(SEGMENT)} string) USING parquet "
            f"PARTITIONED BY ({_quote(SEGMENT)}) LOCATION '{self.wh.root}/tables/{self.name}/_table'")
        self._attach(folder, run, versions.schema)

    def _attach(self, folder: str, run: int, schema, before_commit: Callable[[], None] | None = None) -> None:
        open_path = self._ensure_open_folder(folder, schema)
        closed = f"{folder}/{SEGMENT}={closed_segment(run)}"
        if self._has_folder(closed):
            self.wh.spark.sql(f"ALTER TABLE {self.q} ADD IF NOT EXISTS PARTITION "
                              f"({_quote(SEGMENT)} = '{closed_segment(run)}') LOCATION '{closed}'")
        if before_commit is not None:
            before_commit()
        if OPEN in self._segments():
            self.wh.spark.sql(f"ALTER TABLE {self.q} PARTITION ({_quote(SEGMENT)} = '{OPEN}') "
                              f"SET LOCATION '{open_path}'")
        else:
            self.wh.spark.sql(f"ALTER TABLE {self.q} ADD PARTITION ({_quote(SEGMENT)} = '{OPEN}') "
                              f"LOCATION '{open_path}'")
        self.wh.spark.catalog.refreshTable(f"{self.wh.database}.{self.name}")

    def apply_run(self, source: DataFrame, strategy, run: int,
                  before_commit: Callable[[], None] | None = None) -> None:
        """One snapshot run against the open partition, committed atomically.

        ``before_commit`` runs after the run's closed versions are attached and
        before the open partition is repointed (a stop there must change nothing).
        """
        if not self.exists():
            self.create(snapshot_first_run(source, strategy), run)
            return
        table = self.wh.read(self.name)
        stored = table.drop(SEGMENT).schema
        missing = [c for c in SCD_COLUMNS if c not in stored.fieldNames()]
        if missing or SEGMENT not in table.columns:
            raise ValueError(f"{self.name} is not a snapshot history: lacks {missing or [SEGMENT]}")
        if OPEN not in self._segments():  # the first run stopped before its commit
            self.create(snapshot_first_run(source, strategy), run)
            return
        strategy = strategy.for_source(source)
        if widened_schema(stored, source.schema) != stored:
            self._rewrite_widened(source, strategy, run)
            return
        extra = [f for f in source.schema.fields if f.name not in stored.fieldNames()]
        if extra:
            cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in extra)
            self.wh.spark.sql(f"ALTER TABLE {self.q} ADD COLUMNS ({cols})")
            self.wh.spark.catalog.refreshTable(f"{self.wh.database}.{self.name}")
            table = self.wh.read(self.name)
        open_now = table.filter(F.col(SEGMENT) == OPEN).drop(SEGMENT)
        hist, src = evolve_history(open_now, source)
        successor = snapshot_merge(hist, src, strategy)
        ordered = successor.select(*[c for c in table.columns if c != SEGMENT])
        folder = self._write_run(ordered, run)
        self._attach(folder, run, ordered.schema, before_commit)

    def rewrite(self, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace all versions by ``change(versions)`` and delete every state before it.

        The new table is complete before the old one goes. Only folders that this session's
        warehouse wrote are deleted; if the history has others, nothing is changed and it fails.
        """
        run = self.recover()
        names = (self.name, self._successor().name)
        before = {p for p in self.wh._made if p.startswith(tuple(f"{self.wh.root}/tables/{n}/v" for n in names))}
        used = {self._partition_location(s).removeprefix("file:").rstrip("/").rsplit("/", 1)[0] for s in self._segments()}
        if foreign := used - {p.removeprefix("file:") for p in before}:
            raise ValueError(f"{self.name} has data that another session wrote: {sorted(foreign)}")
        successor = self._successor()
        successor.create(change(self.read()), run)
        self.wh.drop(self.name)
        self._take_over(successor)
        for path in before:
            self.wh.discard(path)

    def _rewrite_widened(self, source: DataFrame, strategy, run: int) -> None:
        """Types must widen: rewrite every segment under the new layout (rare).

        The new table is complete before the old one is dropped, so a stop at any point
        leaves one of them for :meth:`recover`.
        """
        hist, src = evolve_history(self.read(), source)
        closed = hist.filter(F.col("scd_valid_to").isNotNull())
        merged = closed.unionByName(snapshot_merge(hist.filter(F.col("scd_valid_to").isNull()), src, strategy))
        successor = self._successor()
        successor.create(merged, run)
        self.wh.drop(self.name)
        self._take_over(successor)


def run_history(wh: Warehouse, name: str, source: DataFrame, run_col: str, strategy_for: Callable[[int], object],
                source_for: Callable[[int], DataFrame] | None = None, stop_in_run: int | None = None,
                on_stop: Callable[[], None] | None = None) -> DataFrame:
    """One snapshot run per value of ``run_col``, ascending, resuming after the
    last committed run. ``strategy_for(k)`` gives run ``k``'s strategy (its run
    time, for check strategies); ``source_for(k)`` its source rows (by default,
    the rows of ``run_col == k`` without that column)."""
    table = HistoryTable(wh, name)
    done = table.recover()
    for k in batch_ids(source, run_col):
        if done is not None and k <= done:
            continue
        rows = source_for(k) if source_for else source.filter(F.col(run_col) == F.lit(k)).drop(run_col)
        table.apply_run(rows, strategy_for(k), k, on_stop if stop_in_run == k else None)
    return table.read()


__all__ = ["HistoryTable", "run_history", "SEGMENT", "OPEN", "closed_segment", "SCD_COLUMNS"]
