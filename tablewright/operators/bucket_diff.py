"""Comparison of two large tables that are mostly equal: only the parts that differ are shuffled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.quality import diff_counts
from tablewright.session import ensure_checkpoint_dir

BUCKETS = 1 << 16


def _hash(columns: list[str], seed: int) -> Column:
    """A hash of the row; NULLs count, as hashing alone would skip them."""
    return F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns])


def bucket_states(a: DataFrame, b: DataFrame, columns: list[str], buckets: int = BUCKETS) -> DataFrame:
    """``bucket, same, null_rows``: whether both tables have the same rows in a bucket, and how many rows hold a NULL.

    A bucket's state is its number of rows and the sums of two 64-bit hashes over them, which no
    order of rows changes. Each table is scanned once and sends at most one row per bucket and task.
    """
    def states(rows: DataFrame) -> DataFrame:
        hashes = [_hash(columns, seed) for seed in (0, 1)]
        halves = [half for h in hashes for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
        holds_null = reduce(lambda x, y: x | y, [F.col(c).isNull() for c in columns])
        return rows.groupBy(F.pmod(hashes[0], F.lit(buckets)).alias("bucket")).agg(
            F.count_if(holds_null).alias("null_rows"), F.struct(F.count(F.lit(1)), *map(F.sum, halves)).alias("state"))

    both = states(a).unionByName(states(b)).groupBy("bucket")
    same = (F.count(F.lit(1)) == 2) & (F.min("state") == F.max("state"))
    return both.agg(same.alias("same"), F.sum("null_rows").alias("null_rows"))


def diff_summary_by_bucket(a: DataFrame, b: DataFrame, columns: list[str] | None = None, null_safe: bool = False,
                           buckets: int = BUCKETS) -> DataFrame:
    """The result of :func:`~tablewright.operators.quality.diff_summary`, for tables with few differences.

    Rows of buckets that are the same on both sides are read, but neither shuffled nor sorted. The
    list of differing buckets is broadcast; it has at most ``buckets`` numbers.
    """
    ensure_checkpoint_dir(a.sparkSession)
    columns = columns or a.columns
    found = bucket_states(a, b, columns, buckets).checkpoint()
    different = F.broadcast(found.filter("NOT same").select(F.col("bucket").alias("__bucket")))

    def rest(rows: DataFrame) -> DataFrame:
        return rows.select(*columns).join(different, F.pmod(_hash(columns, 0), F.lit(buckets)) == F.col("__bucket"), "left_semi")

    # Under plain equality a row with a NULL equals nothing, also where both sides are the same.
    unequal = F.lit(0) if null_safe else F.coalesce(F.sum(F.when(F.col("same"), F.col("null_rows"))), F.lit(0))
    parts = diff_counts(rest(a), rest(b), columns, null_safe).unionByName(
        found.agg(F.lit(0).cast("bigint").alias("row_count_difference"), unequal.cast("bigint").alias("num_mismatched")))
    return parts.agg(F.sum("row_count_difference").alias("row_count_difference"), F.sum("num_mismatched").alias("num_mismatched"))
