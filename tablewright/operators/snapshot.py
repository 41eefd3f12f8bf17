"""Type-2 history ("snapshots") as DataFrame transforms.

A history holds the source columns plus four columns:

* ``scd_id``         -- version id, the hash of the key and the version start;
* ``scd_updated_at`` -- the change time the version was opened with;
* ``scd_valid_from`` -- start of the version, inclusive;
* ``scd_valid_to``   -- end of the version, exclusive; NULL while it is open.

A run compares a source against the *open* versions: a new key opens a
version, a changed key closes its open version at the new start time and opens
another, a key that left the source stays open, and a NULL key (or a key with a
NULL part) opens a new version on every run.

The change test is a strategy: :class:`TimestampStrategy` compares a change time
with the open version's start; :class:`CheckStrategy` compares chosen columns
(NULL equal to NULL) and stamps versions with the run time.

A source may hold different rows for one non-NULL key. By change time, each row
later than all open versions of its key opens a version, and these end where the
earliest of the new ones starts. A strategy with ``one_row_per_key`` fails such a
run instead; a check strategy always does, as nothing orders the rows.

Plan shape per run: the source is reduced to one row per key with a partial
(map-side) aggregate, which is skew-proof even when one key is hot; the open
versions are joined to it once on the key; closed versions never move.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablewright.functions.scalars import hash_key, ntz_literal
from tablewright.operators.incremental import KeySpec, key_columns

SCD_COLUMNS = ["scd_id", "scd_updated_at", "scd_valid_from", "scd_valid_to"]
CHANGE_TYPE = "change_type"


def _keys(unique_key) -> list[str]:
    if isinstance(unique_key, str):
        return [k.strip() for k in unique_key.split(",") if k.strip()]
    return list(unique_key)


@dataclass
class TimestampStrategy:
    """A row changed when its change time is later than the open version's start.

    The key is one or more column names or expressions, the change time a name or an expression.
    Expressions may use source columns only. ``one_row_per_key`` refuses sources with
    different rows for one key; it needs column names as key.
    """

    unique_key: KeySpec
    updated_at: str | Column = "updated_at"
    one_row_per_key: bool = False

    @property
    def keys(self) -> list[str]:
        return _keys(self.unique_key)

    def valid_from(self, source: DataFrame) -> Column:
        return F.col(self.updated_at) if isinstance(self.updated_at, str) else self.updated_at

    def valid_from_type(self, source: DataFrame):
        return source.select(self.valid_from(source)).schema[0].dataType

    def changed(self, source: DataFrame, open_prefix: str) -> Column:
        return F.coalesce(F.col(f"{open_prefix}scd_valid_from") < self.valid_from(source), F.lit(False))

    def compared_columns(self, source: DataFrame) -> list[str]:
        return []

    def for_source(self, source: DataFrame) -> TimestampStrategy:
        return self


@dataclass
class CheckStrategy:
    """A row changed when a listed column differs (NULL equal to NULL).

    ``check_cols="all"`` compares every source column. Versions start at
    ``run_at``, the run time, fixed once per run.
    """

    unique_key: str | list[str]
    check_cols: list[str] | str = "all"
    run_at: _dt.datetime | None = None
    one_row_per_key = True

    @property
    def keys(self) -> list[str]:
        return _keys(self.unique_key)

    def valid_from(self, source: DataFrame) -> Column:
        if self.run_at is None:
            return F.localtimestamp()
        return ntz_literal(self.run_at)

    def valid_from_type(self, source: DataFrame):
        from pyspark.sql.types import TimestampNTZType
        return TimestampNTZType()

    def compared_columns(self, source: DataFrame) -> list[str]:
        if self.check_cols == "all":
            return list(source.columns)
        return _keys(self.check_cols)

    def for_source(self, source: DataFrame) -> CheckStrategy:
        """With ``"all"``, compare the columns that ``source`` has now; call this before
        :func:`evolve_history` gives it those that it lost."""
        return replace(self, check_cols=list(source.columns)) if self.check_cols == "all" else self

    def changed(self, source: DataFrame, open_prefix: str) -> Column:
        diffs = [~F.col(c).eqNullSafe(F.col(f"{open_prefix}{c}")) for c in self.compared_columns(source)]
        return reduce(lambda a, b: a | b, diffs, F.lit(False))


def key_is_null(keys: KeySpec) -> Column:
    """True when any key part is NULL: such a key never matches another."""
    return reduce(lambda a, b: a | b, [k.isNull() for k in key_columns(keys)])


def _version_columns(source: DataFrame, strategy, start: Column, end: Column) -> list[Column]:
    keys = key_columns(strategy.unique_key)
    types = [f.dataType for f in source.select(*keys, start).schema]
    return [
        hash_key(*keys, start, types=types).alias("scd_id"),
        start.alias("scd_updated_at"),
        start.alias("scd_valid_from"),
        end.alias("scd_valid_to"),
    ]


def snapshot_init(source: DataFrame, strategy) -> DataFrame:
    """First run: every distinct source row becomes an open version."""
    src = source.dropDuplicates()
    start = strategy.valid_from(src)
    end = F.lit(None).cast(strategy.valid_from_type(src))
    return src.select(*[F.col(c) for c in src.columns], *_version_columns(src, strategy, start, end))


def refuse_key(keys: list[str]) -> Column:
    """Fails the run where it is evaluated."""
    return F.raise_error(F.concat(F.lit("snapshot source has different rows for one key: "),
                                  F.to_json(F.struct(*[F.col(k) for k in keys]))))


def one_row_per_key(source: DataFrame, keys: list[str]) -> DataFrame:
    """Non-NULL-key source rows with exact copies collapsed, one row per key.

    Copies collapse in a hash aggregate that combines map-side, so a hot key
    with many copies shrinks before any shuffle. Two different rows left for
    one key fail the run: a count over a key-partitioned window raises, and
    that partitioning is the one the following join on the key reuses.
    """
    distinct = source.filter(~key_is_null(keys)).dropDuplicates()
    rows_per_key = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    checked = distinct.select(
        "*", F.when(rows_per_key > 1, refuse_key(keys)).otherwise(F.lit(True)).alias("__src"))
    return checked


def as_versions(source: DataFrame, strategy) -> DataFrame:
    """Every distinct source row as an open version."""
    end = F.lit(None).cast(strategy.valid_from_type(source))
    return source.dropDuplicates().select("*", *_version_columns(source, strategy, strategy.valid_from(source), end))


def _matched_by_time(open_versions: DataFrame, rows: DataFrame, unique_key: KeySpec) -> DataFrame:
    """Open versions (column ``old``) and source rows as versions (``new``) of non-NULL keys, one per row.

    ``opens`` says whether a source row is later than every open version of its key, or the first of
    it; ``successor`` is the earliest row that follows a key's open versions. All rows of a key meet
    once, in one shuffle, however many there are.
    """
    keys = {f"key{i}": k for i, k in enumerate(key_columns(unique_key))}

    def keyed(df: DataFrame, name: str) -> DataFrame:
        record = F.struct("scd_valid_from", F.struct(*df.columns).alias("row")).alias(name)
        return df.select(*[k.alias(n) for n, k in keys.items()], record)

    same_key = Window.partitionBy(*keys)
    both = keyed(open_versions, "old").unionByName(keyed(rows, "new"), allowMissingColumns=True).withColumns({
        "known": F.count("old").over(same_key) > 0, "latest": F.max("old.scd_valid_from").over(same_key)})
    later = F.coalesce(F.col("new.scd_valid_from") > F.col("latest"), F.lit(False))
    both = both.withColumn("opens", F.col("new").isNotNull() & (~F.col("known") | later))
    return both.withColumn("successor", F.min(F.when(F.col("opens") & F.col("known"), F.col("new"))).over(same_key)).select(
        F.col("old.row").alias("old"), F.col("new.row").alias("new"), "opens", F.col("successor.row").alias("successor"))


def _changes_by_time(history: DataFrame, source: DataFrame, strategy) -> DataFrame:
    """The change set by change time; a closed version's update carries the row that follows it."""
    key, rows = strategy.unique_key, as_versions(source, strategy)
    both = _matched_by_time(history.filter(F.col("scd_valid_to").isNull() & ~key_is_null(key)), rows.filter(~key_is_null(key)), key)
    start = F.col("successor.scd_valid_from")
    update = F.col("successor").withField("scd_id", F.col("old.scd_id")).withField("scd_valid_to", start)
    closes = F.col("old").isNotNull() & F.col("successor").isNotNull()
    changes = both.select(F.when(closes, "update").when(F.col("opens"), "insert").alias(CHANGE_TYPE),
                          F.when(closes, update).otherwise(F.col("new")).alias("row")).filter(F.col(CHANGE_TYPE).isNotNull())
    return changes.select(CHANGE_TYPE, "row.*").unionByName(rows.filter(key_is_null(key)).select(F.lit("insert").alias(CHANGE_TYPE), "*"))


def _merge_by_time(history: DataFrame, source: DataFrame, strategy) -> DataFrame:
    """The history after a run by change time."""
    key, columns = strategy.unique_key, history.columns
    is_open = F.col("scd_valid_to").isNull() & ~key_is_null(key)
    rows = as_versions(source, strategy)
    rows = rows.select(*[(F.col(c) if c in rows.columns else F.lit(None).cast(history.schema[c].dataType)).alias(c) for c in columns])
    both = _matched_by_time(history.filter(is_open), rows.filter(~key_is_null(key)), key)
    version = F.when(F.col("opens"), F.col("new")).when(
        F.col("old").isNotNull(), F.col("old").withField("scd_valid_to", F.col("successor.scd_valid_from")))
    merged = both.select(version.alias("row")).filter(F.col("row").isNotNull()).select("row.*")
    return history.filter(~is_open).unionByName(merged).unionByName(rows.filter(key_is_null(key)))


def snapshot_changes(history: DataFrame, source: DataFrame, strategy) -> DataFrame:
    """The change set a source makes to a history.

    ``insert`` rows are new versions: for a new key, a changed key, or a NULL
    key. ``update`` rows carry the new source values, the start time as both
    start and end, and the ``scd_id`` of the open version they close.
    """
    if not strategy.one_row_per_key:
        return _changes_by_time(history, source, strategy)
    keys = strategy.keys
    src_cols = source.columns
    prefix = "_open_"
    compared = strategy.compared_columns(source)
    open_versions = history.filter(F.col("scd_valid_to").isNull() & ~key_is_null(keys)).select(
        *[F.col(k) for k in keys],
        F.lit(True).alias(f"{prefix}present"),
        F.col("scd_id").alias(f"{prefix}scd_id"),
        F.col("scd_valid_from").alias(f"{prefix}scd_valid_from"),
        *[F.col(c).alias(f"{prefix}{c}") for c in compared if c not in keys],
    )
    for k in keys:
        if k in compared:
            open_versions = open_versions.withColumn(f"{prefix}{k}", F.col(k))
    per_key = one_row_per_key(source, keys)
    joined = per_key.join(_flag_first_open(open_versions, keys, prefix), keys, "left")
    start = strategy.valid_from(source)
    vtype = strategy.valid_from_type(source)
    is_new = F.col(f"{prefix}present").isNull()
    changed = F.coalesce(F.col(f"{prefix}present") & strategy.changed(source, prefix), F.lit(False))
    opens = F.col("__src") & (is_new | (F.col("__first") & changed))
    joined = joined.select("*", changed.alias("__changed"), opens.alias("__opens"))
    src_values = [F.col(c) for c in src_cols]
    types = [source.schema[k].dataType for k in keys] + [vtype]
    new_id = hash_key(*[F.col(k) for k in keys], start, types=types)
    insert = F.struct(F.lit("insert").alias(CHANGE_TYPE), *src_values, new_id.alias("scd_id"),
                      start.alias("scd_updated_at"), start.alias("scd_valid_from"),
                      F.lit(None).cast(vtype).alias("scd_valid_to"))
    update = F.struct(F.lit("update").alias(CHANGE_TYPE), *src_values,
                      F.col(f"{prefix}scd_id").alias("scd_id"),
                      start.alias("scd_updated_at"), start.alias("scd_valid_from"),
                      start.cast(vtype).alias("scd_valid_to"))
    keyed = (joined.filter(F.col("__opens") | F.col("__changed"))
             .select(F.explode(F.filter(F.array(F.when(F.col("__opens"), insert), F.when(F.col("__changed"), update)),
                                        lambda c: c.isNotNull())).alias("_c"))
             .select("_c.*"))
    null_keys = source.filter(key_is_null(keys)).dropDuplicates()
    null_changes = null_keys.select(F.lit("insert").alias(CHANGE_TYPE), *src_values,
                                    *_version_columns(null_keys, strategy, start, F.lit(None).cast(vtype)))
    return keyed.unionByName(null_changes)


def _flag_first_open(open_versions: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Mark each key's first open version (by id).

    A history written from duplicate keys may hold several open versions of a
    key; each changed one is closed, but a new version opens only once, from
    the first. The window partitions by the key, which the join that follows
    reuses, so it costs no extra shuffle.
    """
    order = Window.partitionBy(*keys).orderBy(F.col(f"{prefix}scd_id"))
    return open_versions.select("*", (F.row_number().over(order) == 1).alias("__first"))


def snapshot_close(history: DataFrame, changes: DataFrame, keys: KeySpec) -> DataFrame:
    """Set the end of every open version named by an ``update`` row (match on ``scd_id``).

    Closed versions and NULL-key versions pass through untouched; only open
    versions meet the (much smaller) update rows.
    """
    updates = (changes.filter(F.col(CHANGE_TYPE) == "update")
               .groupBy(F.col("scd_id").alias("_u_id")).agg(F.min("scd_valid_to").alias("_u_to")))
    is_open = F.col("scd_valid_to").isNull() & ~key_is_null(keys)
    open_versions = history.filter(is_open).join(updates, F.col("scd_id") == F.col("_u_id"), "left")
    closed_now = open_versions.withColumn(
        "scd_valid_to", F.coalesce(F.col("scd_valid_to"), F.col("_u_to"))).select(*history.columns)
    return history.filter(~is_open).unionByName(closed_now)


def snapshot_insert(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Append the ``insert`` rows of a change set, without the change type."""
    inserts = changes.filter(F.col(CHANGE_TYPE) == "insert").drop(CHANGE_TYPE)
    return history.unionByName(inserts.select(*history.columns))


def evolve_history(history: DataFrame, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Line up a history and a source whose columns drifted.

    Columns new in the source are added to the history (old versions read
    NULL) before the version columns; columns that left the source stay in the
    history and are NULL in the source, so new versions leave them unset.
    Types widen to fit both sides.
    """
    from tablewright.operators.evolve import widen_type

    data_cols = [c for c in history.columns if c not in SCD_COLUMNS]
    added = [f for f in source.schema.fields if f.name not in data_cols]
    fields = []
    for name in data_cols:
        t = history.schema[name].dataType
        if name in source.columns:
            t = widen_type(t, source.schema[name].dataType)
        fields.append(StructField(name, t, True))
    fields.extend(StructField(f.name, f.dataType, True) for f in added)
    hist = history.select(
        *[(F.col(f.name) if f.name in history.columns else F.lit(None)).cast(f.dataType).alias(f.name)
          for f in fields],
        *[F.col(c) for c in SCD_COLUMNS])
    src = source.select(
        *[(F.col(f.name) if f.name in source.columns else F.lit(None)).cast(f.dataType).alias(f.name)
          for f in fields])
    return hist, src


def snapshot_first_run(source: DataFrame, strategy) -> DataFrame:
    """The first run of a history: :func:`snapshot_init`, unless the strategy refuses
    different rows for one non-NULL key."""
    if not strategy.one_row_per_key:
        return snapshot_init(source, strategy)
    keys = strategy.keys
    src = one_row_per_key(source, keys).filter(F.col("__src")).select(*source.columns).unionByName(
        source.filter(key_is_null(keys)).dropDuplicates())
    start = strategy.valid_from(source)
    end = F.lit(None).cast(strategy.valid_from_type(source))
    return src.select(*[F.col(c) for c in src.columns], *_version_columns(source, strategy, start, end))


def snapshot_merge(history: DataFrame, source: DataFrame, strategy) -> DataFrame:
    """One later run in a single pass: close changed versions, then add new ones.

    Equivalent to ``snapshot_insert(snapshot_close(h, c), c)`` with
    ``c = snapshot_changes(h, source)``, but the open versions meet the source
    in one full outer join on the key, which closes and opens versions in the
    same step; closed and NULL-key versions are never shuffled.
    """
    if not strategy.one_row_per_key:
        return _merge_by_time(history, source, strategy)
    keys = strategy.keys
    hist_cols = history.columns
    src_cols = source.columns
    prefix = "_open_"
    is_open = F.col("scd_valid_to").isNull() & ~key_is_null(keys)
    open_versions = history.filter(is_open).select(
        *[F.col(k) for k in keys], *[F.col(c).alias(prefix + c) for c in hist_cols],
        F.lit(True).alias("__open"))
    per_key = one_row_per_key(source, keys)
    joined = per_key.join(_flag_first_open(open_versions, keys, prefix), keys, "full")
    start = strategy.valid_from(source)
    vtype = strategy.valid_from_type(source)
    has_open = F.coalesce(F.col("__open"), F.lit(False))
    has_src = F.coalesce(F.col("__src"), F.lit(False))
    changed = has_open & has_src & F.coalesce(strategy.changed(source, prefix), F.lit(False))
    opens = has_src & (~has_open | (F.coalesce(F.col("__first"), F.lit(False)) & changed))
    joined = joined.select("*", has_open.alias("__has_open"), changed.alias("__changed"),
                           opens.alias("__opens"))
    has_open, changed, opens = F.col("__has_open"), F.col("__changed"), F.col("__opens")
    types = [source.schema[k].dataType for k in keys] + [vtype]
    new_version = F.struct(
        *[(F.col(c) if c in src_cols else F.lit(None).cast(history.schema[c].dataType)).alias(c)
          for c in hist_cols if c not in SCD_COLUMNS],
        hash_key(*[F.col(k) for k in keys], start, types=types).alias("scd_id"),
        start.alias("scd_updated_at"), start.alias("scd_valid_from"),
        F.lit(None).cast(vtype).alias("scd_valid_to"))
    old_version = F.struct(
        *[F.col(prefix + c).alias(c) for c in hist_cols if c != "scd_valid_to"],
        F.when(changed, start.cast(vtype)).otherwise(F.col(prefix + "scd_valid_to")).alias("scd_valid_to"))
    rows = F.array(F.when(has_open, old_version), F.when(opens, new_version))
    merged = (joined.select(F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("_r"))
              .select(*[F.col(f"_r.{c}").alias(c) for c in hist_cols]))
    null_keys = source.filter(key_is_null(keys)).dropDuplicates()
    new_null = null_keys.select(
        *[(F.col(c) if c in src_cols else F.lit(None).cast(history.schema[c].dataType)).alias(c)
          for c in hist_cols if c not in SCD_COLUMNS],
        *_version_columns(null_keys, strategy, start, F.lit(None).cast(vtype)))
    return history.filter(~is_open).unionByName(merged).unionByName(new_null)


def snapshot_step(history: DataFrame | None, source: DataFrame, strategy) -> DataFrame:
    """One snapshot run: create on the first run, else evolve the layout and merge."""
    if history is None:
        return snapshot_first_run(source, strategy)
    strategy = strategy.for_source(source)
    hist, src = evolve_history(history, source)
    return snapshot_merge(hist, src, strategy)


def history_schema(source_schema: StructType, valid_type) -> StructType:
    """The history layout for a source schema."""
    from pyspark.sql.types import StringType
    return StructType(list(source_schema.fields) + [
        StructField("scd_id", StringType()), StructField("scd_updated_at", valid_type),
        StructField("scd_valid_from", valid_type), StructField("scd_valid_to", valid_type)])


def as_of(history: DataFrame, at: _dt.datetime | Column) -> DataFrame:
    """The versions valid at ``at``: start at or before it, end after it or open."""
    t = at if isinstance(at, Column) else ntz_literal(at)
    return history.filter((F.col("scd_valid_from") <= t)
                          & (F.col("scd_valid_to").isNull() | (t < F.col("scd_valid_to"))))


__all__ = [
    "SCD_COLUMNS", "CHANGE_TYPE", "TimestampStrategy", "CheckStrategy", "snapshot_init",
    "snapshot_changes", "snapshot_close", "snapshot_insert", "snapshot_step", "snapshot_merge",
    "snapshot_first_run", "evolve_history",
    "one_row_per_key", "key_is_null", "as_of", "history_schema",
]
