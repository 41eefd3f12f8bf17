"""Inputs and shared definitions of the carrier project."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.tables import read_table

# The fourteen columns of a shipment line, as stored.
SHIPMENT_SCHEMA = [
    ("batch_id", "bigint"), ("loaded_at", "timestamp_ntz"), ("shipment_id", "bigint"), ("line_no", "int"),
    ("account_code", "string"), ("depot_code", "string"), ("carrier", "string"), ("status", "string"),
    ("weight_kg", "double"), ("fee", "decimal(12,2)"), ("currency", "string"), ("updated_at", "timestamp_ntz"),
    ("service_level", "string"), ("note", "string"),
]
SHIPMENT_COLUMNS = [c for c, _ in SHIPMENT_SCHEMA]
LINE_KEY = ["shipment_id", "line_no"]

# Columns of a member row once the extract bookkeeping is removed.
MEMBER_COLUMNS = ["member_id", "account_code", "first_name", "last_name", "email", "tier", "ip_address",
                  "signup_text", "updated_at"]
EXTRACT_COLUMNS = ["extract_no", "extracted_at"]

# Early and late shipment rows are split at this load time in one-batch examples.
SPLIT_LOADED_AT = _dt.datetime(2024, 2, 15, 0, 0, 0)


def shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipment_batches")


def member_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_extracts")


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def rate_card_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_card_files")


def column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "column_rules")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events")
