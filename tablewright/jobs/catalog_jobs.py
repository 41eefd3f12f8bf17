"""Catalog listing and profiles of the raw schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.catalog import catalog_listing as _listing
from tablewright.operators.catalog import catalog_profile as _profile
from tablewright.sources.tables import parquet_path, register_tables

RAW_SCHEMA = "raw"
# The raw inputs of the project, registered in schema raw.
RAW_TABLES = ["shipment_batches", "member_extracts", "accounts", "rate_card_files", "column_rules"]


def register_raw(spark: SparkSession, data_dir: str) -> None:
    """Name the raw input files as tables of schema ``raw`` (metadata only)."""
    register_tables(spark, RAW_SCHEMA, {t: parquet_path(data_dir, t) for t in RAW_TABLES})


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    register_raw(spark, data_dir)
    return _listing(spark, RAW_SCHEMA.upper())


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row and NULL counts per column of every raw table."""
    register_raw(spark, data_dir)
    return _profile(spark, RAW_SCHEMA.upper())


def catalog_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and NULL counts plus approximate distinct counts (2% relative standard error)."""
    register_raw(spark, data_dir)
    return _profile(spark, RAW_SCHEMA.upper(), approx=True).select(
        "table_name", "column_name", "column_index", "row_count", "null_count", "approx_distinct")
