"""Checks before a build whether the sources received data recently enough."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.scalars import ntz_literal
from tablewright.sources.tables import read_table

#: The time column of each source.
LOAD_TIMES = {"shipment_batches": "loaded_at", "member_extracts": "extracted_at", "rate_card_files": "modified_at"}
RUN_AT, WARN_AFTER, ERROR_AFTER = _dt.datetime(2024, 4, 1), _dt.timedelta(days=3), _dt.timedelta(days=14)


def freshness(rows: DataFrame, name: str, time_col: str, at: _dt.datetime, warn_after: _dt.timedelta, error_after: _dt.timedelta) -> DataFrame:
    """One row: the last load time of a table, its age at ``at`` in whole seconds, and pass, warn or error.

    A table without rows is an error.
    """
    last = F.col("last_loaded_at")
    found = rows.agg(F.max(time_col).cast("timestamp_ntz").alias("last_loaded_at")).withColumn("age", ntz_literal(at) - last)
    seconds = F.expr("extract(DAY FROM age) * 86400L + extract(HOUR FROM age) * 3600 + extract(MINUTE FROM age) * 60 + CAST(extract(SECOND FROM age) AS BIGINT)")
    status = F.when(last >= ntz_literal(at - warn_after), "pass").when(last >= ntz_literal(at - error_after), "warn").otherwise("error")
    return found.select(F.lit(name).alias("table_name"), last, seconds.cast("bigint").alias("age_seconds"), status.alias("status"))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fresh every source of the project is."""
    return reduce(DataFrame.unionByName, [
        freshness(read_table(spark, data_dir, name), name, column, RUN_AT, WARN_AFTER, ERROR_AFTER) for name, column in LOAD_TIMES.items()])
