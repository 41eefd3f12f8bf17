"""Intermediate rows kept in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tablewright.session import state_root


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written once to the shared folder and read from there.

    This cuts the lineage as a checkpoint does, but computes the rows only once, and small
    files are read back several to a task.
    """
    path = f"{state_root(rows.sparkSession)}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
