"""Parallel JDBC reads and batched JDBC writes.

A read splits a numeric column's range into ``num_partitions`` strides, one
query per task, so a large table is read by many executors at once. Writes go
out in ``batch_size``-row batches from every partition; an overwrite can keep
the table and truncate it instead of dropping it, which preserves its DDL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None):
    """Lowest and highest value of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return row[0], row[1]


def jdbc_read(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound=None, upper_bound=None, num_partitions: int = 8,
              properties: dict | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read ``table`` in parallel ranges of ``partition_column``.

    Bounds only set the stride; rows outside them still land in the first or
    last partition, so nothing is lost. Missing bounds are asked of the database.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        lower_bound, upper_bound = jdbc_bounds(spark, url, table, partition_column, props)
        if lower_bound is None:
            return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lower_bound),
                           upperBound=int(upper_bound) + 1, numPartitions=num_partitions,
                           properties=props)


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "overwrite", batch_size: int = 1000,
               properties: dict | None = None, truncate: bool = True, num_partitions: int | None = None) -> None:
    """Write rows to a database table in batches, replacing or appending.

    ``num_partitions`` caps the number of concurrent connections.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    (out.write.mode(mode)
     .option("batchsize", str(batch_size))
     .option("truncate", "true" if truncate else "false")
     .jdbc(url, table, properties=properties or {}))
