"""Column statistics that can be merged: counts, and sketches of the distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: log2 of a sketch's registers; estimates are off by 0.8 % (standard deviation) at 16 KB a sketch.
REGISTERS = 14


def column_sketches(df: DataFrame, batch_col: str) -> DataFrame:
    """``batch, column_index, column_name, row_count, null_count, sketch`` per batch and column, in one scan.

    Values enter a sketch as 64-bit hashes, so that any type fits and empty text counts as a value.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(df.columns):
        value = df["`" + name.replace("`", "``") + "`"]
        aggs.append(F.struct(F.lit(i + 1).alias("column_index"), F.lit(name).alias("column_name"), F.count_if(value.isNull()).alias("null_count"),
                             F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), F.lit(REGISTERS)).alias("sketch")).alias(f"c{i}"))
    found = df.groupBy(F.col(batch_col).alias("batch")).agg(*aggs).select("batch", "rows", F.explode(F.array(*[f"c{i}" for i in range(len(df.columns))])).alias("c"))
    return found.select("batch", "c.column_index", "c.column_name", F.col("rows").alias("row_count"), "c.null_count", "c.sketch")


def running_sketches(parts: DataFrame) -> DataFrame:
    """The statistics of all rows up to each batch from those of the batches; a value found in several counts once.

    A window holds one sketch per batch, however many rows the batches have.
    """
    so_far = Window.partitionBy("column_index").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    return parts.withColumns({"row_count": F.sum("row_count").over(so_far), "null_count": F.sum("null_count").over(so_far),
                              "sketch": F.hll_union_agg("sketch").over(so_far)})
