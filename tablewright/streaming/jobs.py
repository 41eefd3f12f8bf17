"""The carrier project's streaming loads over its raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs.common import EXTRACT_COLUMNS, LINE_KEY
from tablewright.jobs.members import MEMBER_HISTORY, member_strategy
from tablewright.jobs.rate_cards import rate_cards
from tablewright.plans.history import HistoryTable
from tablewright.plans.warehouse import Warehouse
from tablewright.streaming.loads import parquet_stream, stream_append, stream_seed_files
from tablewright.streaming.loads import stream_snapshot, stream_upsert_partitioned


def _stream_of(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    stored = spark.read.parquet(path)
    schema = stored.schema
    if not any(f.endswith(f"/{table}.parquet") for f in stored.inputFiles()):  # a folder of part files
        return parquet_stream(spark, path, schema, file_glob="*.parquet")
    return parquet_stream(spark, data_dir, schema, file_glob=f"{table}.parquet")


def stream_append_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``shipments_log`` fed by a stream of shipment rows."""
    wh = Warehouse.for_run(spark, "stream_log")
    sink = f"{wh.root}/tables/shipments_log"
    stream_append(_stream_of(spark, data_dir, "shipment_batches"), sink, f"{wh.root}/_checkpoints/shipments_log")
    return spark.read.parquet(sink)


def stream_upsert_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``shipments_current`` fed by a stream, delete-then-insert per batch id.

    The table is partitioned by update date, so a micro-batch rewrites only the
    dates its rows land in or its keys leave; rows of one batch id act together
    even when the stream splits them.
    """
    wh = Warehouse.for_run(spark, "stream_current")
    stream = _stream_of(spark, data_dir, "shipment_batches").withColumn("updated_date", F.to_date("updated_at"))
    stream_upsert_partitioned(stream, wh, "shipments_current", LINE_KEY, "batch_id", "updated_date",
                              f"{wh.root}/_checkpoints/shipments_current")
    return wh.read("shipments_current").drop("updated_date")


def stream_snapshot_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timestamp member history fed by a stream of extract rows."""
    wh = Warehouse.for_run(spark, "stream_members")
    strategy = member_strategy("timestamp")

    def run(w: Warehouse, rows: DataFrame, k: int) -> None:
        HistoryTable(w, MEMBER_HISTORY).apply_run(rows.drop(*EXTRACT_COLUMNS), strategy, k)

    stream_snapshot(_stream_of(spark, data_dir, "member_extracts"), wh, MEMBER_HISTORY, "extract_no", run,
                    f"{wh.root}/_checkpoints/member_history", ended=True)
    return HistoryTable(wh, MEMBER_HISTORY).read()


def stream_load_rate_card_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rate_cards`` fed by a stream of rate-card files."""
    wh = Warehouse.for_run(spark, "stream_rate_cards")
    sink = f"{wh.root}/tables/rate_cards"
    stream_seed_files(_stream_of(spark, data_dir, "rate_card_files"), rate_cards, sink,
                      f"{wh.root}/_checkpoints/rate_cards")
    return spark.read.parquet(sink)

