"""Incremental loads: append, delete by key, delete-then-insert upserts.

Keys compare with plain equality, as SQL ``IN`` does: a key with a NULL part
never matches, so its rows are never deleted and pile up on every load. Nothing
is deduplicated: an upsert removes every target row whose key is in the batch
and inserts every batch row, replacing key groups as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KeySpec = str | Column | list


def key_columns(unique_key: KeySpec | None) -> list[Column]:
    """Normalise a key: a name, ``"a, b"``, a list of names or ``Column`` s."""
    if unique_key is None:
        return []
    if isinstance(unique_key, Column):
        return [unique_key]
    if isinstance(unique_key, str):
        return [F.col(k.strip()) for k in unique_key.split(",") if k.strip()]
    out = []
    for k in unique_key:
        out.extend(key_columns(k))
    return out


def _with_keys(df: DataFrame, keys: list[Column]) -> tuple[DataFrame, list[str]]:
    names = [f"__key{i}" for i in range(len(keys))]
    return df.withColumns(dict(zip(names, keys))), names


def align_to_target(batch: DataFrame, schema: StructType) -> DataFrame:
    """Project a batch onto a target schema by column name, casting to its types.

    Batch columns the target lacks are dropped; a target column missing from
    the batch is an error.
    """
    missing = [f.name for f in schema.fields if f.name not in batch.columns]
    if missing:
        raise ValueError(f"batch lacks target columns: {', '.join(missing)}")
    return batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def incremental_append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Every batch row is added; nothing is deleted."""
    return target.unionByName(align_to_target(batch, target.schema))


def delete_by_keys(target: DataFrame, batch: DataFrame, unique_key: KeySpec) -> DataFrame:
    """Target rows whose key equals no batch key (plain equality).

    The batch keys are made distinct before the anti join, which shrinks the
    build side and removes batch-side skew; adaptive execution splits a hot
    key on the target side.
    """
    keys = key_columns(unique_key)
    if not keys:
        return target
    t, names = _with_keys(target, keys)
    b, _ = _with_keys(batch, keys)
    batch_keys = b.select(*names).dropna().dropDuplicates()
    return t.join(batch_keys, names, "left_anti").drop(*names)


def incremental_upsert(target: DataFrame, batch: DataFrame, unique_key: KeySpec | None) -> DataFrame:
    """Delete target rows with a batch key, then insert all batch rows.

    With no key (``None``, ``""`` or ``[]``) this is an append.
    """
    aligned = align_to_target(batch, target.schema)
    if not key_columns(unique_key):
        return target.unionByName(aligned)
    return delete_by_keys(target, aligned, unique_key).unionByName(aligned)


def latest_version_upsert(target: DataFrame, batch: DataFrame, unique_key: KeySpec, version: str) -> DataFrame:
    """Upsert where a key's rows come from its greatest ``version`` seen so far.

    For every non-NULL key the result holds all rows (from target or batch)
    with the key's greatest version; rows with a NULL key part are all kept.
    Applied to consecutive slices of a feed, in any cut and any order, this ends
    exactly where batch-by-batch delete-then-insert in version order ends, so
    it suits streams whose slices split a version.
    """
    keys = key_columns(unique_key)
    both = target.unionByName(align_to_target(batch, target.schema))
    b, names = _with_keys(both, keys)
    null_key = reduce(lambda x, y: x | y, [F.col(n).isNull() for n in names])
    latest = b.filter(~null_key).groupBy(*names).agg(F.max(version).alias("__latest"))
    keyed = (b.filter(~null_key)
             .join(latest, names, "inner")
             .filter(F.col(version) == F.col("__latest"))
             .drop("__latest"))
    return keyed.unionByName(b.filter(null_key)).drop(*names)


def update_where(df: DataFrame, column: str, value, where: Column | str | None = None) -> DataFrame:
    """Set ``column`` to ``value`` on rows where the condition holds.

    A false or NULL condition leaves the row unchanged; column order is kept.
    """
    new = value if isinstance(value, Column) else F.lit(value)
    if where is None:
        return df.withColumn(column, new.cast(df.schema[column].dataType))
    cond = F.expr(where) if isinstance(where, str) else where
    return df.withColumn(column, F.when(cond, new).otherwise(F.col(column)).cast(df.schema[column].dataType))
