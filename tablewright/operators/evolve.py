"""Schema evolution: widen column types and add columns, never narrow or drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Integer types from narrow to wide; a value of one fits every later one.
_INTEGRAL = [ByteType, ShortType, IntegerType, LongType]
# Decimal digits needed to hold any value of an integer type.
_INTEGRAL_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 20}


def _rank(t: DataType, order) -> int | None:
    for i, cls in enumerate(order):
        if isinstance(t, cls):
            return i
    return None


def widen_type(target: DataType, batch: DataType) -> DataType:
    """The narrowest type that holds every value of both, preferring ``target``.

    Only lossless widenings are taken: wider integers, wider decimals (more
    integer digits or more scale), integers and decimals into decimals with room
    for both, integers of at most 32 bits to double,
    float to double, date to timestamp. Anything else keeps the target type, so
    a narrower or unrelated batch type never changes the table.
    """
    if target == batch:
        return target
    ti, bi = _rank(target, _INTEGRAL), _rank(batch, _INTEGRAL)
    if ti is not None and bi is not None:
        return _INTEGRAL[max(ti, bi)]()
    if isinstance(target, DecimalType) and isinstance(batch, DecimalType):
        scale = max(target.scale, batch.scale)
        whole = max(target.precision - target.scale, batch.precision - batch.scale)
        return DecimalType(whole + scale, scale) if whole + scale <= 38 else target
    if isinstance(target, DecimalType) and bi is not None:
        whole = max(target.precision - target.scale, _INTEGRAL_DIGITS[type(batch)])
        return DecimalType(whole + target.scale, target.scale) if whole + target.scale <= 38 else target
    if ti is not None and isinstance(batch, DecimalType):
        whole = max(_INTEGRAL_DIGITS[type(target)], batch.precision - batch.scale)
        return DecimalType(whole + batch.scale, batch.scale) if whole + batch.scale <= 38 else target
    if ti is not None and isinstance(batch, DoubleType) and _INTEGRAL_DIGITS[type(target)] <= 10:
        return DoubleType()
    if isinstance(target, FloatType) and isinstance(batch, DoubleType):
        return DoubleType()
    if isinstance(target, DateType) and isinstance(batch, (TimestampNTZType, TimestampType)):
        return batch
    return target


def widened_schema(target: StructType, batch: StructType) -> StructType:
    """The target schema with each shared column widened to fit the batch."""
    by_name = {f.name: f.dataType for f in batch.fields}
    return StructType([
        StructField(f.name, widen_type(f.dataType, by_name[f.name]) if f.name in by_name else f.dataType,
                    f.nullable)
        for f in target.fields
    ])


def refuse_lossy_types(target: StructType, batch: StructType) -> None:
    """Fail if a batch column has values that the target's type cannot hold exactly."""
    by_name = {f.name: f.dataType for f in batch.fields}
    lossy = [f"{f.name} ({by_name[f.name].simpleString()} into {f.dataType.simpleString()})" for f in target.fields
             if f.name in by_name and not isinstance(f.dataType, StringType) and not isinstance(by_name[f.name], NullType)
             and widen_type(by_name[f.name], f.dataType) != f.dataType]
    if lossy:
        raise ValueError(f"the table cannot hold the batch without losing digits: {', '.join(lossy)}")


def widen_types(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Cast the target's columns to the widened types; values are unchanged."""
    schema = widened_schema(target.schema, batch.schema)
    return target.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def missing_columns(target: DataFrame, batch: DataFrame) -> StructType:
    """Columns the batch has and the target lacks, in batch order."""
    have = set(target.columns)
    return StructType([f for f in batch.schema.fields if f.name not in have])


def add_missing_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Add the batch-only columns to the target, after its own, holding NULL."""
    extra = missing_columns(target, batch)
    return target.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra.fields])


