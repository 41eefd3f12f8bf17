"""Scalar Column functions. All are built-in Spark expressions (no Python UDFs)."""

from tablewright.functions.scalars import (
    collated_key,
    hash_key,
    run_date,
    run_time,
    string_add,
    string_as_time,
    timestamp_add,
    typed_null,
)

__all__ = [
    "collated_key", "hash_key", "run_date", "run_time", "string_add",
    "string_as_time", "timestamp_add", "typed_null",
]
