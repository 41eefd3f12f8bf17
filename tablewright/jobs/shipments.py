"""Shipment models: the line log, current lines, daily fees and their checks.

Shipment lines arrive in load batches; a later batch restates a line
``(shipment_id, line_no)`` with its newer state. The *current* state of a line
is all rows of the greatest batch holding its key. Rows whose key has a NULL
part can never be matched, so every load keeps them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.scalars import ntz_literal, string_add, timestamp_add
from tablewright.jobs.common import (
    LINE_KEY,
    SHIPMENT_SCHEMA,
    SPLIT_LOADED_AT,
    shipments,
)
from tablewright.operators.contracts import ConstraintViolation, PrimaryKey
from tablewright.operators.incremental import (
    align_to_target,
    delete_by_keys,
    incremental_upsert,
    update_where,
)
from tablewright.operators.quality import data_test_singular
from tablewright.operators.snapshot import TimestampStrategy, key_is_null
from tablewright.plans.partitioned import create_partitioned, partitioned_upsert
from tablewright.plans.runs import (
    batch_ids,
    full_refresh,
    guarded_replace,
    last_batch,
    materialize_table,
    materialize_view,
    split_batches,
    stored_once,
)
from tablewright.plans.segments import SINCE, UNTIL, SegmentedTable, load_batches, successions
from tablewright.plans.warehouse import Warehouse
from tablewright.sources.tables import read_source

SHIPMENTS_CURRENT = "shipments_current"
ACCOUNT_DAILY_FEES = "account_daily_fees"
FEE_GROUP = ["account_code", "currency", "ship_day"]
# Declared columns of the daily-fees table.
ACCOUNT_DAILY_FEES_CONTRACT = [("account_code", "string"), ("currency", "string"), ("ship_day", "date"),
                               ("lines", "bigint"), ("total_fee", "decimal(22,2)")]
# Statuses after which a shipment line is finished.
FINISHED_STATUSES = ["delivered", "returned", "lost"]

# ---------------------------------------------------------------- models
def current_lines(batches: DataFrame) -> DataFrame:
    """Rows of the greatest batch of every non-NULL line key.

    The latest batch per key is a partial aggregate (skew-proof); the rows are
    then kept by a semi join on (key, batch), whose build side has one row per
    key, so adaptive execution can split a hot key on the probe side.
    """
    keyed = batches.filter(~key_is_null(LINE_KEY))
    latest = keyed.groupBy(*LINE_KEY).agg(F.max("batch_id").alias("batch_id"))
    return keyed.join(latest, [*LINE_KEY, "batch_id"], "left_semi").select(*batches.columns)


def shipments_current_model(batches: DataFrame) -> DataFrame:
    """The current-lines table a full rebuild produces: current lines plus every
    row whose key has a NULL part."""
    return current_lines(batches).unionByName(batches.filter(key_is_null(LINE_KEY)))


def fees_by_line(lines: DataFrame, *by: str) -> DataFrame:
    """The fee of every line in each of its groups, and in each value of ``by``; exact copies count once."""
    distinct_rows = lines.filter(F.col("account_code").isNotNull()).dropDuplicates()
    return distinct_rows.withColumn("ship_day", F.to_date("updated_at")).groupBy(*FEE_GROUP, *LINE_KEY, *by).agg(F.sum("fee").alias("fee"))


def account_daily_fees(lines: DataFrame) -> DataFrame:
    """Fees per account, currency and update day over current lines.

    Exact copies count once; ``lines`` counts distinct line keys. Two partial
    aggregates: first per (group, line), then per group.
    """
    return (fees_by_line(lines).groupBy(*FEE_GROUP)
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                 F.sum("fee").cast("decimal(22,2)").alias("total_fee")))


def account_daily_fees_by_batch(lines: DataFrame) -> DataFrame:
    """The daily fees after every batch, for lines that came with the batch ``SINCE``.

    One row per group and batch that changes it, valid until the batch ``UNTIL``; no ``lines`` are left
    in a group that disappears. What a line adds to its group, the next batch that holds its key takes
    away again, so a group's fees are a running sum with one row per batch.
    """
    steps = successions(lines, {k: F.col(k) for k in LINE_KEY})
    changes = fees_by_line(lines, SINCE).join(steps, [*LINE_KEY, SINCE]).select(*FEE_GROUP, F.inline(F.array(
        F.struct(F.col(SINCE), F.lit(1).alias("lines"), F.col("fee")),
        F.struct(F.col(UNTIL).alias(SINCE), F.lit(-1).alias("lines"), (-F.col("fee")).alias("fee")))))
    changed = (changes.filter(F.col(SINCE).isNotNull()).groupBy(*FEE_GROUP, SINCE)
               .agg(F.sum("lines").alias("lines"), F.sum("fee").alias("fee"),
                    F.sum(F.when(F.col("fee").isNotNull(), F.col("lines"))).alias("priced"))
               .filter("lines <> 0 OR fee <> 0 OR priced <> 0"))
    order = Window.partitionBy(*FEE_GROUP).orderBy(SINCE)
    return changed.select(*FEE_GROUP, F.sum("lines").over(order).alias("lines"),
                          F.when(F.sum("priced").over(order) > 0, F.sum("fee").over(order)).cast("decimal(22,2)").alias("total_fee"),
                          SINCE, F.lead(SINCE).over(order).alias(UNTIL))


def open_shipments_sql(table: str) -> str:
    """View text: current lines of a stored current-lines table not yet finished."""
    finished = ", ".join(f"'{s}'" for s in FINISHED_STATUSES)
    return (f"SELECT * FROM {table} WHERE shipment_id IS NOT NULL AND line_no IS NOT NULL "
            f"AND lower(status) NOT IN ({finished})")


# ----------------------------------------------------------- stored runs
class StopRequested(RuntimeError):
    """Raised by a stop hook to interrupt a run, as a crash would."""


def run_shipments_current(wh: Warehouse, source: DataFrame, stop_in_batch=None) -> DataFrame:
    """Apply every batch to ``shipments_current`` by delete-then-insert on the line key.

    ``stop_in_batch`` interrupts the run inside that batch, after its rows are
    written but before they take effect, the way a crash would.
    """
    def stop(batch):
        if batch == stop_in_batch:
            raise StopRequested(f"stopped inside batch {batch}")

    return load_batches(SegmentedTable(wh, SHIPMENTS_CURRENT), source, "batch_id", LINE_KEY, before_commit=stop)


def incremental_upsert_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``shipments_current`` maintained batch by batch, one commit per batch."""
    wh = Warehouse.for_run(spark, "shipments")
    return run_shipments_current(wh, shipments(spark, data_dir))


def incremental_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same load, stopped inside its second batch and started again.

    The interrupted batch left the stored table as it was, and the restart
    resumes after the last committed batch, so no batch applies twice.
    """
    wh = Warehouse.for_run(spark, "restart")
    source = shipments(spark, data_dir)
    ids = batch_ids(source, "batch_id")
    if len(ids) > 1:
        try:
            run_shipments_current(wh, source, stop_in_batch=ids[1])
        except StopRequested:
            pass
    return run_shipments_current(wh, source)


def reclaim_superseded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same load, swept after every batch: rows of the table, and rows still stored beside it.

    What a batch replaced stays until the next one, for readers still running.
    """
    table = SegmentedTable(Warehouse.for_run(spark, "reclaimed"), SHIPMENTS_CURRENT)
    report = []

    def sweep(batch):
        table.sweep()
        live = table.live_rows()
        report.append((batch, live, table.stored_rows() - live))

    load_batches(table, shipments(spark, data_dir), "batch_id", LINE_KEY, after_batch=sweep)
    return spark.createDataFrame(report, "batch_id bigint, live_rows bigint, superseded_rows bigint")


def incremental_append_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``shipments_log``: every batch appended in order, each taking effect once and as a whole."""
    table = SegmentedTable(Warehouse.for_run(spark, "log"), "shipments_log")
    return load_batches(table, shipments(spark, data_dir), "batch_id")


def incremental_new_rows_by_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """``shipments_feed`` as an incremental model filtering on ``updated_at``.

    Of each later batch only the rows newer than anything in the table are appended; late rows are
    dropped for good. Whatever a batch adds, the greatest ``updated_at`` in the table is afterwards
    that of all batches so far, so the limits of all waiting batches are known before any is loaded.
    """
    table = SegmentedTable(Warehouse.for_run(spark, "feed"), "shipments_feed")

    def newer(rows):
        stored = None if table.applied() is None else table.newest().agg(F.max("updated_at")).first()[0]
        before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)  # one row per batch
        limits = rows.groupBy("batch_id").agg(F.max("updated_at").alias("__newest")).select(
            "batch_id", F.greatest(F.max("__newest").over(before), F.lit(None) if stored is None else ntz_literal(stored)).alias("__limit"))
        return rows.join(F.broadcast(limits), "batch_id").filter(
            F.col("__limit").isNull() | (F.col("updated_at") > F.col("__limit"))).select(rows.columns)

    return load_batches(table, shipments(spark, data_dir), "batch_id", select=newer)


def full_refresh_shipments_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild ``shipments_current`` from all batches at once.

    The run starts with a *view* of that name in place, which the rebuild
    replaces by a table only after the new table is complete.
    """
    from tablewright.sources.tables import parquet_path
    wh = Warehouse.for_run(spark, "refresh")
    wh.register_external("shipment_batches", parquet_path(data_dir, "shipment_batches"))
    wh.create_view(SHIPMENTS_CURRENT, f"SELECT * FROM {wh.qualified('shipment_batches')}")
    full_refresh(wh, SHIPMENTS_CURRENT, shipments_current_model(wh.read("shipment_batches")), tag="full")
    return wh.read(SHIPMENTS_CURRENT)


def partitioned_upsert_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``shipments_current`` partitioned by update date; each batch rewrites only
    the dates it lands in or deletes from, and drops dates left empty."""
    wh = Warehouse.for_run(spark, "partitioned")
    source = shipments(spark, data_dir).withColumn("updated_date", F.to_date("updated_at"))
    ids = batch_ids(source, "batch_id")
    with split_batches(wh, SHIPMENTS_CURRENT, source, "batch_id", ids) as rows_of:
        for i, bid in enumerate(ids):
            if i == 0:
                create_partitioned(wh, SHIPMENTS_CURRENT, rows_of(bid), "updated_date")
            else:
                partitioned_upsert(wh, SHIPMENTS_CURRENT, rows_of(bid), LINE_KEY, "updated_date")
    return wh.read(SHIPMENTS_CURRENT)


def materialize_account_daily_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``account_daily_fees`` from current lines and swap it in."""
    wh = Warehouse.for_run(spark, "fees")
    materialize_table(wh, ACCOUNT_DAILY_FEES, account_daily_fees(current_lines(shipments(spark, data_dir))),
                      contract=ACCOUNT_DAILY_FEES_CONTRACT)
    return wh.read(ACCOUNT_DAILY_FEES)


def maintain_account_daily_fees(wh: Warehouse, source: DataFrame) -> DataFrame:
    """Keep ``account_daily_fees`` up to date, batch by batch, beside the current lines that it sums up.

    A batch affects the groups its keys' old current rows sat in and the groups
    its new rows land in. Only those get new rows; a group whose lines all moved
    away disappears. The fees after each of the waiting batches are worked out
    together, and each batch takes effect by a statement of its own. The lines follow
    when all fees are in effect: after a stop, the fees go on from their own last
    batch. Fees that are behind the lines are rebuilt in full.
    """
    fees = SegmentedTable(wh, ACCOUNT_DAILY_FEES)
    fees.sweep(state_before=False)
    lines_done, fees_done = last_batch(wh, SHIPMENTS_CURRENT), fees.applied()
    if lines_done is not None and (fees_done is None or fees_done < lines_done):
        rebuilt = account_daily_fees(current_lines(wh.read(SHIPMENTS_CURRENT)))
        fees.write_batches(rebuilt.withColumns({SINCE: F.lit(lines_done), UNTIL: F.lit(None).cast("long")}), [lines_done],
                           fees.live(), lambda old: old.withColumn(UNTIL, F.lit(lines_done)))
        fees_done = lines_done
    waiting = [b for b in batch_ids(source, "batch_id") if lines_done is None or b > lines_done]
    if not waiting:
        return fees.read()
    with stored_once(wh, SHIPMENTS_CURRENT, source.filter(F.col("batch_id") >= waiting[0])) as rows:
        if late := [b for b in waiting if fees_done is None or b > fees_done]:
            _add_daily_fees(fees, rows, None if lines_done is None else wh.read(SHIPMENTS_CURRENT), late)
        lines = shipments_current_model(rows)
        if lines_done is not None:
            lines = incremental_upsert(wh.read(SHIPMENTS_CURRENT), lines, LINE_KEY)
        wh.replace(SHIPMENTS_CURRENT, lines, f"b{waiting[-1]}")
    return fees.read()


def _add_daily_fees(fees: SegmentedTable, rows: DataFrame, stored: DataFrame | None, batches: list) -> None:
    """Let the ``batches`` among ``rows`` take effect on the fees; ``stored`` are the current lines before all ``rows``."""
    lines = rows.withColumn(SINCE, F.col("batch_id"))
    if stored is not None:
        # Only groups that the rows land in or leave; -1 comes before every batch.
        group = [F.col("account_code"), F.col("currency"), F.to_date("updated_at")]
        moved = stored.join(rows.select(*LINE_KEY).dropna().distinct(), LINE_KEY, "left_semi")
        affected = rows.unionByName(moved).select(F.struct(*group).alias("__group")).distinct()
        before = stored.withColumn("__group", F.struct(*group)).join(affected, "__group", "left_semi").drop("__group")
        lines = lines.unionByName(before.withColumn(SINCE, F.lit(-1).cast("long")))
    with stored_once(fees.wh, fees.name, account_daily_fees_by_batch(lines).filter(F.col(SINCE) >= batches[0])) as found:
        touched, key = set(), F.struct(*FEE_GROUP)  # structs are equal also where a part is NULL
        if fees.applied() is not None:
            touched = fees.holding(found, key)
        ends = found.groupBy(key.alias("__group")).agg(F.min(SINCE).alias(UNTIL))
        fees.write_batches(found.filter("lines > 0"), batches, touched,
                           lambda old: old.withColumn("__group", key).join(ends, "__group", "left").drop("__group"))


def incremental_account_daily_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """``account_daily_fees`` maintained incrementally with unique key
    (account, currency, day), replacing only the groups each batch affects."""
    return maintain_account_daily_fees(Warehouse.for_run(spark, "fees_incremental"), shipments(spark, data_dir))


def materialize_view_open_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ``shipments_current`` and the view ``open_shipments`` over it.

    The view holds no rows of its own: it reads the stored table each time, so
    later loads show through without rebuilding it.
    """
    wh = Warehouse.for_run(spark, "views")
    materialize_table(wh, SHIPMENTS_CURRENT, shipments_current_model(shipments(spark, data_dir)))
    return materialize_view(wh, "open_shipments", open_shipments_sql(wh.qualified(SHIPMENTS_CURRENT)),
                            contract=SHIPMENT_SCHEMA)


def upsert_then_validate_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches, then check the line key on the merged rows before publishing.

    Returns one row per key group with a NULL part or several rows; an empty
    result means ``shipments_current`` was published.
    """
    wh = Warehouse.for_run(spark, "validated")
    merged = shipments_current_model(shipments(spark, data_dir))
    pk = PrimaryKey(LINE_KEY, name="pk_shipments_current")
    try:
        guarded_replace(wh, SHIPMENTS_CURRENT, merged, [pk])
    except ConstraintViolation as err:
        return pk.groups(err.violations.drop("constraint_name")).select(*LINE_KEY, "rows", "reason")
    return pk.groups(wh.read(SHIPMENTS_CURRENT)).select(*LINE_KEY, "rows", "reason")


def snapshot_shipment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of shipment lines, one snapshot run per load batch.

    Changes are detected by ``updated_at``; late rows (not newer than the open
    version) are ignored, and different rows for one line fail the run. The history
    is written after every run.
    """
    from tablewright.plans.feeds import keep_history
    history = SegmentedTable(Warehouse.for_run(spark, "line_history"), "shipment_line_history")
    return keep_history(history, shipments(spark, data_dir), "batch_id",
                        TimestampStrategy(LINE_KEY, "updated_at", one_row_per_key=True))


# ------------------------------------------------------- one-batch examples
def _early_late(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    src = shipments(spark, data_dir)
    split = ntz_literal(SPLIT_LOADED_AT)
    return src.filter(F.col("loaded_at") < split), src.filter(F.col("loaded_at") >= split)


def delete_by_keys_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early rows whose line key is in no later row."""
    target, batch = _early_late(spark, data_dir)
    return delete_by_keys(target, batch, LINE_KEY)


def upsert_one_batch_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early rows with the later rows applied by delete-then-insert."""
    target, batch = _early_late(spark, data_dir)
    return incremental_upsert(target, batch, LINE_KEY)


# Target of the narrower projection in align_batch_to_target.
NARROW_TARGET = [("batch_id", "bigint"), ("shipment_id", "bigint"), ("line_no", "bigint"),
                 ("account_code", "string"), ("status", "string"), ("fee", "decimal(12,2)"),
                 ("updated_at", "timestamp_ntz")]


def align_batch_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment rows projected by name onto a narrower target schema."""
    from tablewright.operators.contracts import contract_schema
    return align_to_target(shipments(spark, data_dir), contract_schema(NARROW_TARGET))


def update_where_stale_in_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in transit for more than 14 days before their load are marked lost."""
    src = shipments(spark, data_dir)
    stale = (F.col("status") == "in_transit") & (F.col("updated_at") < timestamp_add("loaded_at", -14, "day"))
    return update_where(src, "status", "lost", stale)


def timestamp_add_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review time: one calendar month after each row's update time."""
    src = shipments(spark, data_dir)
    return src.select("batch_id", "shipment_id", "line_no", "updated_at",
                      timestamp_add("updated_at", 1, "month").alias("review_at"))


def string_add_depot_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct depot code with fixed text prepended and appended."""
    depots = shipments(spark, data_dir).select("depot_code").distinct()
    return depots.select("depot_code", string_add("depot_code", "EU/", "prepend").alias("with_prefix"),
                         string_add("depot_code", "#1", "append").alias("with_suffix"))


def read_source_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``shipment_batches`` read as the named source ``shipments_raw`` after a
    schema check against its declared layout."""
    from tablewright.sources.tables import parquet_path
    return read_source(spark, parquet_path(data_dir, "shipment_batches"), SHIPMENT_SCHEMA,
                       view_name="shipments_raw")


# ------------------------------------------------------------ data tests
# Singular test text: delivered lines must carry a fee.
FEE_MISSING_TEST = "SELECT * FROM {shipments} WHERE status = 'delivered' AND fee IS NULL"
# Singular test text over the ephemeral current-lines model.
NON_POSITIVE_WEIGHT_TEST = "SELECT * FROM {current_lines} WHERE weight_kg <= 0"


def singular_test_fee_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_test_singular(spark, FEE_MISSING_TEST, error_if="> 50", shipments=shipments(spark, data_dir))


def ephemeral_current_lines_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-lines model is inlined into the test query; nothing is stored."""
    return data_test_singular(spark, NON_POSITIVE_WEIGHT_TEST,
                              current_lines=current_lines(shipments(spark, data_dir)))


def test_not_null_shipment_id(spark: SparkSession, data_dir: str) -> DataFrame:
    from tablewright.operators.quality import data_test_generic
    return data_test_generic(shipments(spark, data_dir), "not_null", "shipment_id")


# The statuses a shipment line may have.
SHIPMENT_STATUSES = ["created", "picked", "in_transit", "delivered", "returned", "lost"]


def test_accepted_values_status(spark: SparkSession, data_dir: str) -> DataFrame:
    from tablewright.operators.quality import data_test_generic
    return data_test_generic(shipments(spark, data_dir), "accepted_values", "status", values=SHIPMENT_STATUSES)



def constraint_primary_key_batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key groups breaking the primary key (batch_id, shipment_id, line_no)."""
    pk = PrimaryKey(["batch_id", *LINE_KEY])
    return pk.groups(shipments(spark, data_dir)).select("batch_id", *LINE_KEY, "rows", "reason")


def audit_incremental_vs_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null-safe diff of the incrementally maintained table against a full rebuild."""
    from tablewright.operators.bucket_diff import diff_summary_by_bucket
    from tablewright.jobs.common import SHIPMENT_COLUMNS
    incremental = incremental_upsert_shipments(spark, data_dir)
    rebuilt = full_refresh_shipments_current(spark, data_dir)
    return diff_summary_by_bucket(incremental, rebuilt, SHIPMENT_COLUMNS, null_safe=True)
