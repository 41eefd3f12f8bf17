"""Named sources: tables read by name or path, checked against a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.contracts import ContractError, contract_schema


def parquet_path(data_dir: str, name: str) -> str:
    """Where a table lives in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables."""
    return spark.read.parquet(parquet_path(data_dir, name))


def read_source(spark: SparkSession, name_or_path: str, declared=None, view_name: str | None = None) -> DataFrame:
    """Read a catalog table or a Parquet path as a named input.

    With ``declared`` (a ``StructType`` or ``[(name, type), ...]``), the stored
    schema must have exactly those names and types, in that order; any
    difference fails the read before a row is scanned. ``view_name`` registers
    the source as a temporary view for SQL models.
    """
    if "/" in name_or_path or name_or_path.endswith(".parquet"):
        df = spark.read.parquet(name_or_path)
    else:
        df = spark.table(name_or_path)
    if declared is not None:
        want = [(f.name, f.dataType) for f in contract_schema(declared).fields]
        have = [(f.name, f.dataType) for f in df.schema.fields]
        if want != have:
            missing = [n for n, _ in want if n not in dict(have)]
            extra = [n for n, _ in have if n not in dict(want)]
            retyped = [n for n, t in want if n in dict(have) and dict(have)[n] != t]
            raise ContractError(
                f"source {name_or_path} does not match its declared schema: "
                f"missing {missing}, extra {extra}, retyped {retyped}, "
                f"order {'differs' if not (missing or extra or retyped) else 'n/a'}")
    if view_name:
        df.createOrReplaceTempView(view_name)
    return df


def register_tables(spark: SparkSession, schema: str, tables: dict[str, str]) -> None:
    """Register Parquet folders or files as external tables of ``schema``.

    Only catalog entries change; the files stay where they are. An earlier
    entry of the same name is replaced, unless it owns its files.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
    for name, path in tables.items():
        q = f"`{schema}`.`{name}`"
        if spark.catalog.tableExists(f"{schema}.{name}"):
            kind = spark.catalog.getTable(f"{schema}.{name}").tableType
            if kind == "MANAGED":
                raise ValueError(f"{schema}.{name} is a managed table; dropping it would delete its files")
            spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {q}")
        spark.sql(f"CREATE TABLE {q} USING parquet LOCATION '{path}'")
