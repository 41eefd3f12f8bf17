"""Numpy columns packed into binary DataFrame cells, so that Spark can shuffle millions of
small values in a few rows.

A task packs its values by part, one row per part; ``DataFrame.repartitionById`` brings the
rows of each part together, and ``unpack`` joins them again. The number of parts is the
session's number of shuffle partitions, so parts keep their size as the data grows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def parts_of(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def part_of(ids: np.ndarray, parts: int) -> np.ndarray:
    """The part of each 64-bit fingerprint: equal ranges of its upper 32 bits."""
    return ((ids >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.uint16 if parts < 1 << 16 else np.int64)


def cells(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Cut an array into binary cells at ``bounds``."""
    offsets = (bounds * values.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def pack(part: np.ndarray, parts: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per part that occurs, each column's values of that part in their order."""
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    full = np.flatnonzero(np.diff(bounds))
    bounds = np.append(bounds[full], len(part))
    return pa.RecordBatch.from_arrays(
        [pa.array(full.astype(np.int32))] + [cells(v[order], bounds) for v in columns.values()], ["part", *columns])


def flat(column: pa.Array, dtype) -> np.ndarray:
    """All values of a column of binary cells; NULL cells hold none."""
    if column.null_count:
        column = column.drop_null()
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, dtype)
    return np.frombuffer(data, np.uint8)[ends[0]: ends[-1]].view(dtype) if ends[-1] > ends[0] else np.zeros(0, dtype)


def unpack(batches: Iterable[pa.RecordBatch], dtypes: dict[str, type]) -> dict[str, np.ndarray]:
    """The values of all rows, column by column."""
    found: dict[str, list[np.ndarray]] = {k: [] for k in dtypes}
    for batch in batches:
        for k, dtype in dtypes.items():
            found[k].append(flat(batch.column(batch.schema.get_field_index(k)), dtype).copy())
    return {k: np.concatenate(found[k]) if found[k] else np.zeros(0, dtypes[k]) for k in dtypes}


def dealt(rows: DataFrame, parts: int) -> DataFrame:
    """Bring the rows of each part into one partition of its own."""
    return rows.repartitionById(parts, "part")


def gathered(pieces: Iterator[tuple[np.ndarray, ...]], most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Join pieces until the first array has ``most`` values, so that packed rows are few and large."""
    held, n = [], 0
    for piece in pieces:
        held.append(piece)
        n += len(piece[0])
        if n >= most:
            yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
            held, n = [], 0
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
