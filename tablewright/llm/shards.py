"""Contiguous shards of nearly equal size in bytes, from global prefix sums.

Only an id, a size and a checksum per document are kept and stored once, in partitions that
stay as they are. The totals of these partitions (one row each) give every partition its place
in the global order; running sums inside a partition then cut the order at equal targets. A
document belongs to the shard in which its middle byte lies, so a shard misses its target by
less than its two outermost documents. Nothing is sorted or regrouped.

Defined cases: NULL text counts ``OVERHEAD`` bytes and has no checksum; repeated rows are
placed one by one; an empty table gives an empty result; if one document exceeds a target, the
shards that it covers beyond its own stay empty; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.session import ensure_checkpoint_dir
from tablewright.sources.tables import read_table

SHARDS, OVERHEAD = 24, 8


def byte_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) per document; slots count from 0 within each shard."""
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + OVERHEAD
    slim = docs.select(F.spark_partition_id().alias("part"), F.col(id_col), size.alias("size"),
                       F.crc32(F.col(text_col).cast("binary")).alias("text_crc32")).checkpoint()
    totals = sorted(tuple(r) for r in slim.groupBy("part").agg(F.sum("size"), F.count("*")).collect())
    before, total, rows = {}, 0, 0
    for part, n_bytes, n_rows in totals:
        before[part] = (total, rows)
        total, rows = total + n_bytes, rows + n_rows
    offsets = docs.sparkSession.sparkContext.broadcast(before)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            if len(batch):
                at = at or offsets.value[batch.column(0)[0].as_py()]
                sizes = batch.column(2).to_numpy()
                ends = at[0] + np.cumsum(sizes)
                shard = ((2 * ends - sizes) // 2 * shards // total).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(shard), pa.array(at[1] + np.arange(len(batch)))],
                                                 [*batch.schema.names[1:], "shard", "slot"])
                at = (int(ends[-1]), at[1] + len(batch))

    more = [T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())]
    placed = slim.mapInArrow(place, T.StructType([*slim.drop("part").schema.fields, *more]))
    first = placed.groupBy("shard").agg(F.min("slot").alias("first"))  # one row per shard
    return placed.join(F.broadcast(first), "shard").select(id_col, "size", "text_crc32", "shard", (F.col("slot") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal bytes."""
    return byte_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
