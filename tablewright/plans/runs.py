"""Materializations and restartable runs over stored tables.

* :func:`materialize_table` -- build a query into a table, swap it in last.
* :func:`materialize_view`  -- store a query as a view, optionally checked by a contract.
* :func:`full_refresh`      -- rebuild a table, or turn a view into a table.
* :func:`incremental_run`   -- create, rebuild or merge by the state of the stored table.
* :func:`apply_batches`     -- feed a source's batches in order, one commit each,
  resuming after the last committed batch.
* :func:`guarded_replace`   -- stage, check constraints on the staged rows, publish
  only when clean.

Every commit is one version swap (see :mod:`tablewright.plans.warehouse`), and
each batch reads the previous version back from storage, so lineage stays one
batch long and an executor loss re-runs at most the current batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.contracts import Constraint, ConstraintViolation, all_violations, apply_contract
from tablewright.operators.evolve import refuse_lossy_types, widen_types, widened_schema
from tablewright.operators.incremental import KeySpec, incremental_upsert, key_columns
from tablewright.plans.warehouse import Warehouse

BATCH_TAG = "b"


def batch_tag(batch_id) -> str:
    return f"{BATCH_TAG}{batch_id}"


def last_batch(wh: Warehouse, name: str) -> int | None:
    """The id of the last batch committed to ``name``, from its version tag."""
    tag = wh.tag(name)
    if not tag or not tag.startswith(BATCH_TAG):
        return None
    try:
        return int(tag[len(BATCH_TAG):])
    except ValueError:
        return None


def materialize_table(wh: Warehouse, name: str, df: DataFrame, contract=None, tag: str = "") -> str:
    """Store a query result as ``name``, replacing the earlier table or view.

    The build goes to a new version first; the old object stays readable until
    the swap and is untouched when the build fails.
    """
    if contract is not None:
        df = apply_contract(df, contract)
    return wh.replace(name, df, tag)


def full_refresh(wh: Warehouse, name: str, df: DataFrame, contract=None, tag: str = "") -> str:
    """Rebuild ``name`` from scratch; a view of that name becomes a table."""
    return materialize_table(wh, name, df, contract, tag)


def materialize_view(wh: Warehouse, name: str, sql: str, contract=None) -> DataFrame:
    """Store ``sql`` as a view. A contract checks column names and types only."""
    if contract is not None:
        apply_contract(wh.spark.sql(sql), contract)
    wh.create_view(name, sql)
    return wh.read(name)


def _stage_batch(wh: Warehouse, name: str, batch: DataFrame) -> tuple[str, DataFrame]:
    """Compute a batch once and store it, so it can read its own target safely."""
    path = wh.stage(f"{name}__batch", batch, "staged")
    return path, wh.spark.read.parquet(path)


def incremental_run(wh: Warehouse, name: str, build: Callable[[DataFrame | None], DataFrame],
                    unique_key: KeySpec | None = None, full_refresh: bool = False,
                    contract=None, constraints: Iterable[Constraint] | None = None,
                    tag: str = "") -> str:
    """One run of an incremental model.

    ``build`` receives the current table (or ``None`` when there is none, on a
    full refresh, or when the name is a view) and returns the new rows; it can
    use the current table to select only what is new. With a key the batch is
    merged by delete-then-insert; without one it is appended. Columns whose type is
    too narrow for the batch are widened, which rewrites the table; if no type holds both, the
    run fails. Constraints, when
    given, are checked on the merged result before it is published.
    """
    kind = wh.kind(name)
    if kind is None or kind == "view" or full_refresh:
        df = build(None)
        if contract is not None:
            df = apply_contract(df, contract)
        if constraints:
            return guarded_replace(wh, name, df, constraints, tag)
        return wh.replace(name, df, tag)
    current = wh.read(name)
    batch = build(current)
    if contract is not None:
        batch = apply_contract(batch, contract)
    refuse_lossy_types(widened_schema(current.schema, batch.schema), batch.schema)
    if widened_schema(current.schema, batch.schema) != current.schema:
        current = widen_types(current, batch)
    elif not key_columns(unique_key) and not constraints:
        path, staged = _stage_batch(wh, name, batch)
        wh.append(name, staged)
        wh.discard(path)
        return wh.location(name)
    merged = incremental_upsert(current, batch, unique_key)
    if constraints:
        path = guarded_replace(wh, name, merged, constraints, tag)
    else:
        path = wh.replace(name, merged, tag)
    wh.discard_superseded(name)
    return path


def batch_ids(source: DataFrame, batch_col: str) -> list:
    """The distinct batch ids of a source, ascending.

    A load has few batches (tens per day), so the list is small; the rows stay
    on the executors.
    """
    return [r[0] for r in source.select(batch_col).distinct().orderBy(batch_col).collect()
            if r[0] is not None]


@contextmanager
def stored_once(wh: Warehouse, name: str, source: DataFrame) -> Iterator[DataFrame]:
    """The rows of ``source``, computed once and stored for the time of a load that reads them repeatedly."""
    path = wh.stage(f"{name}__waiting", source)
    try:
        yield wh.spark.read.schema(source.schema).parquet(path)
    finally:
        wh.discard(path)


#: Rows in a file of a split source, so that several tasks can share a batch.
ROWS_PER_FILE = 100_000


@contextmanager
def split_batches(wh: Warehouse, name: str, source: DataFrame, batch_col: str, batches: list) -> Iterator[Callable[[object], DataFrame]]:
    """Gives a function from a batch id to its rows, for the ascending ``batches`` that wait.

    If several wait, the source is read once and stored by batch for the time of the load. Each
    batch then costs a read of its own rows, wherever they lie in the source, and Spark knows its
    size, so that a small batch is broadcast and the stored table is not shuffled to meet it.
    """
    if len(batches) < 2:
        yield lambda batch: source.filter(F.col(batch_col) == F.lit(batch))
        return
    waiting = source.filter(F.col(batch_col) >= F.lit(batches[0])).withColumn("__batch", F.col(batch_col))
    path = wh.stage(f"{name}__waiting", waiting, partition_by=["__batch"], rows_per_file=ROWS_PER_FILE)
    try:
        yield lambda batch: wh.spark.read.schema(source.schema).parquet(f"{path}/__batch={batch}")
    finally:
        wh.discard(path)


def apply_batches(wh: Warehouse, name: str, source: DataFrame, batch_col: str,
                  step: Callable[[DataFrame | None, DataFrame, object], DataFrame],
                  on_commit: Callable[[object], None] | None = None) -> DataFrame:
    """Apply the batches of ``source`` to table ``name`` in ascending order.

    ``step(current, batch, batch_id)`` returns the new table (``current`` is
    ``None`` for the first batch). Each batch is one version commit tagged with
    its id, so a restarted call resumes after the last committed batch and an
    interrupted batch leaves no partial change.
    """
    done = last_batch(wh, name)
    for bid in batch_ids(source, batch_col):
        if done is not None and bid <= done:
            continue
        batch = source.filter(F.col(batch_col) == F.lit(bid))
        current = wh.read(name) if wh.kind(name) == "table" else None
        wh.replace(name, step(current, batch, bid), batch_tag(bid))
        if on_commit is not None:
            on_commit(bid)
    return wh.read(name)


def guarded_replace(wh: Warehouse, name: str, df: DataFrame, constraints: Iterable[Constraint],
                    tag: str = "") -> str:
    """Publish ``df`` as ``name`` only if no constraint is violated.

    The rows are staged once and every constraint runs on the staged copy in
    one job; on a violation the staged copy is discarded, the old table stays
    as it was, and :class:`ConstraintViolation` carries the violating rows.
    """
    path = wh.stage(name, df, tag)
    staged = wh.spark.read.parquet(path)
    violations = all_violations(staged, list(constraints))
    if violations.limit(1).count() > 0:
        found = _materialize(wh, name, violations)
        wh.discard(path)
        raise ConstraintViolation(name, found)
    wh.publish(name, path)
    return path


def _materialize(wh: Warehouse, name: str, df: DataFrame) -> DataFrame:
    path = wh.stage(f"{name}__violations", df, "found")
    return wh.spark.read.parquet(path)
