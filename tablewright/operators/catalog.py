"""Catalog listing and profiling of a schema.

The listing comes from catalog metadata only. The profile adds row, NULL and
(optionally) approximate distinct counts: one aggregate per table, all tables
combined in one job, then unpivoted to one row per column. Approximate
distinct counts use HyperLogLog++ sketches, which merge map-side, so profiling
a 100 TB table costs one scan and no shuffle of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

LISTING_SCHEMA = StructType([
    StructField("table_database", StringType()), StructField("table_schema", StringType()),
    StructField("table_name", StringType()), StructField("table_type", StringType()),
    StructField("table_comment", StringType()), StructField("table_owner", StringType()),
    StructField("column_name", StringType()), StructField("column_index", IntegerType()),
    StructField("column_type", StringType()), StructField("column_comment", StringType()),
])


def matching_schemas(spark: SparkSession, schema: str) -> list[str]:
    """Database names equal to ``schema`` ignoring letter case."""
    return [d.name for d in spark.catalog.listDatabases() if d.name.lower() == schema.lower()]


def schema_tables(spark: SparkSession, schema: str) -> list[tuple[str, str, str]]:
    """``(database, table, kind)`` for every table and view of a schema."""
    out = []
    for db in matching_schemas(spark, schema):
        for t in spark.catalog.listTables(db):
            if t.isTemporary:
                continue
            out.append((db, t.name, "view" if t.tableType == "VIEW" else "table"))
    return sorted(out)


def catalog_listing(spark: SparkSession, schema: str) -> DataFrame:
    """One row per column of every table in the schema, numbered from 1."""
    rows = []
    for db, name, kind in schema_tables(spark, schema):
        fields = spark.table(f"`{db}`.`{name}`").schema.fields
        for i, f in enumerate(fields, start=1):
            rows.append((None, db, name, kind, None, None, f.name, i, f.dataType.simpleString(), None))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def profile_table(df: DataFrame, table_schema: str, table_name: str, table_type: str = "table",
                  approx: bool = False, rsd: float = 0.02) -> DataFrame:
    """Per column of one table: position, type, row count, NULL count and
    optionally an approximate distinct count (relative error ``rsd``)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"__n{i}"))
        if approx:
            aggs.append(F.approx_count_distinct(c, rsd).alias(f"__d{i}"))
    stats = df.agg(*aggs)
    entries = []
    for i, f in enumerate(fields):
        parts = [F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("column_index"),
                 F.lit(f.dataType.simpleString()).alias("column_type"),
                 F.col(f"__n{i}").cast("bigint").alias("null_count")]
        if approx:
            parts.append(F.col(f"__d{i}").cast("double").alias("approx_distinct"))
        entries.append(F.struct(*parts))
    exploded = stats.select(F.col("__rows").cast("bigint").alias("row_count"),
                            F.explode(F.array(*entries)).alias("__c"))
    cols = [F.lit(table_schema).alias("table_schema"), F.lit(table_name).alias("table_name"),
            F.lit(table_type).alias("table_type"), F.col("__c.column_name"),
            F.col("__c.column_index").cast("int").alias("column_index"), F.col("__c.column_type"),
            F.col("row_count"), F.col("__c.null_count")]
    if approx:
        cols.append(F.col("__c.approx_distinct"))
    return exploded.select(*cols)


def catalog_profile(spark: SparkSession, schema: str, approx: bool = False, rsd: float = 0.02) -> DataFrame:
    """Profile every table of a schema (names compared ignoring case) in one job."""
    parts = [profile_table(spark.table(f"`{db}`.`{name}`"), db, name, kind, approx, rsd)
             for db, name, kind in schema_tables(spark, schema)]
    if not parts:
        raise ValueError(f"schema {schema} has no tables")
    return reduce(DataFrame.unionByName, parts)
