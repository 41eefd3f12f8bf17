"""Tables that grow batch by batch and rewrite only what a batch changes.

The rows lie in segments, partitions of a hidden table ``<name>__segments``: one for the rows that
each batch brought. The table's own name is a view over the segments that count. A batch writes new
segments, which no reader sees yet, and then redefines the view: this one catalog statement takes
the batch into effect and records it, since the view's condition names the last batch. A batch that
stops anywhere before leaves the table as it was.

An upsert looks up the batch's keys by reading the key columns alone. Segments without such a key
stay as they are; each of the others gets a successor without the deleted rows. As restated rows are
mostly recent, what a batch writes follows the batch and not the table.

Batches that wait together are written by one job. Rows that one of them brings and a later one
replaces lie in segments of their own, whose names tell that later batch. Each batch still takes effect
by its own statement, so that readers see every state, but no batch looks at the table again.

Segments that the view does not name are swept before the next change: those of stopped batches and
those of earlier states, except that the last replaced ones stay for readers still running. The
catalog drops them with their files, also if another session wrote them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from contextlib import nullcontext
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.incremental import KeySpec, align_to_target, delete_by_keys, key_columns
from tablewright.plans.runs import batch_ids, stored_once
from tablewright.plans.warehouse import Warehouse, _quote

SEGMENT = "load_segment"
#: A segment's name: the change that wrote it, the batch that brought its rows, a random part and, for rows
#: that a later batch of the same load replaces, that batch's change. A change's number is that of its
#: batch, followed by the number of withdrawals since.
_DIGITS, _SINCE = 19, 6
_APPLIED, _REPLACED = re.compile(rf"{SEGMENT}` < '(\d+)'"), re.compile(r"'(\d+-\d+-\w+(?:-\d+)?)'")
_WITHDRAWN = re.compile(rf"'(\d{{{_DIGITS}}})'")
#: Columns of rows on their way into the table: the batch that lets them in and the one that replaces them.
SINCE, UNTIL = "__since", "__until"


def _number(batch: int) -> str:
    if not 0 <= batch < 10**_DIGITS - 1:
        raise ValueError(f"batch ids must be whole numbers of at most {_DIGITS} digits, found {batch}")
    return f"{batch:0{_DIGITS}d}"


def _change(batch: int, since: int = 0) -> str:
    return f"{_number(batch)}{since:0{_SINCE}d}"


def _replaced_by(segment: str) -> str:
    """The change that replaces a segment's rows; empty if none is known."""
    return "".join(segment.split("-")[3:])


def _padded(batch: Column, end: str = "") -> Column:
    return F.concat(F.lpad(batch.cast("string"), _DIGITS, "0"), F.lit(end))


def successions(rows: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """For every non-NULL key and each batch ``SINCE`` that holds it, the next such batch as ``UNTIL``."""
    steps = rows.select(*[k.alias(n) for n, k in keys.items()], SINCE).dropna().distinct()
    return steps.withColumn(UNTIL, F.lead(SINCE).over(Window.partitionBy(*keys).orderBy(SINCE)))


def with_successor(rows: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Add to each row the next batch that holds its key, as ``UNTIL``; a key with a NULL part has none.

    Newest batches come first: where a batch begins, the row before is of the one that replaces it.
    """
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    # Rows without a key are spread by their content, so that they do not meet in one task.
    content = [f.name for f in rows.schema if not re.search("map<|variant", f.dataType.simpleString())]
    order = Window.partitionBy(*keys, "__spread").orderBy(F.col(SINCE).desc())
    before = F.col("__before")
    placed = rows.withColumns(keys).withColumn("__spread", F.when(~known, F.xxhash64(*content))).withColumn("__before", F.lag(SINCE).over(order))
    until = F.last(F.when(before > F.col(SINCE), before), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return placed.withColumn(UNTIL, F.when(known, until)).select(*rows.columns, UNTIL)


class SegmentedTable:
    """A stored table fed by numbered batches, each of which takes effect once and as a whole."""

    def __init__(self, wh: Warehouse, name: str):
        self.wh, self.name = wh, name
        self.segments = f"{name}__segments"
        self.q = wh.qualified(self.segments)
        self._tidy = False  # whether the catalog knows all files, as no write has stopped
        self._loading = False  # whether stored segments still wait for their batch to take effect
        self._counts: dict[str, int] = {}

    # ----------------------------------------------------------------- state
    def _view_text(self) -> str | None:
        if self.wh.kind(self.name) is None:
            return None
        rows = self.wh.spark.sql(f"DESCRIBE TABLE EXTENDED {self.wh.qualified(self.name)}").collect()
        text = next((r.data_type for r in rows if r.col_name == "View Text"), "")
        if not _APPLIED.search(text):
            raise ValueError(f"{self.name} exists and is not fed by batches")
        return text

    def applied(self) -> int | None:
        """The last batch that took effect, or ``None`` before the first."""
        text = self._view_text()
        return None if text is None else int(_APPLIED.search(text).group(1)[:_DIGITS])

    def lacks(self, batch: int) -> bool:
        """Whether a batch has yet to take effect."""
        done = self.applied()
        return done is None or batch > done

    def withdrawn(self) -> set[int]:
        """The batches that were taken out again."""
        return {int(b) for b in _WITHDRAWN.findall(self._view_text() or "")}

    def read(self) -> DataFrame:
        return self.wh.read(self.name)

    def _stored(self) -> set[str]:
        return {r[0].split("=", 1)[1] for r in self.wh.spark.sql(f"SHOW PARTITIONS {self.q}").collect()}

    def live(self) -> set[str]:
        """The segments that make up the table now."""
        text = self._view_text()
        if text is None:
            return set()
        gone, before = set(_WITHDRAWN.findall(text)), _APPLIED.search(text).group(1)
        stored = {s for s in self._stored() if s < before and s.split("-")[1] not in gone and not "" < _replaced_by(s) < before}
        return stored - set(_REPLACED.findall(text))

    def newest(self) -> DataFrame:
        """The rows of the last batch that brought any, as far as later ones left them."""
        live = self.live()
        return self._rows({s for s in live if s.split("-")[1] == max(x.split("-")[1] for x in live)}).drop(SEGMENT)

    def _rows(self, segments: set[str]) -> DataFrame:
        return self.wh.read(self.segments).filter(F.col(SEGMENT).isin(sorted(segments)))

    # --------------------------------------------------------------- changes
    def sweep(self, state_before: bool = True) -> None:
        """Drop all stored segments that are not part of the table; those that the last batch
        replaced stay for its readers, unless ``state_before`` is false."""
        if self.wh.kind(self.segments) is None:
            return
        if not self._tidy:
            # Finds files of a stopped write that the catalog does not know yet.
            self.wh.spark.sql(f"ALTER TABLE {self.q} RECOVER PARTITIONS")
            self._tidy = True
        text = self._view_text() or ""
        kept = self.live()
        if state_before and text:
            last = _change(int(_APPLIED.search(text).group(1)[:_DIGITS]))
            kept |= set(_REPLACED.findall(text)) | {s for s in self._stored() if _replaced_by(s) == last}
        self._drop(self._stored() - kept - self._coming(text))

    def _coming(self, text: str) -> set[str]:
        """Segments that a load in progress has written for batches that are not in effect."""
        return {s for s in self._stored() if not text or s >= _APPLIED.search(text).group(1)} if self._loading else set()

    def live_rows(self) -> int:
        """The number of rows in the table now."""
        return self._count(self.live())

    def stored_rows(self) -> int:
        """All rows stored for the table, superseded ones included, but not those of batches to come."""
        return self._count(self._stored() - self._coming(self._view_text() or ""))

    def _count(self, segments: set[str]) -> int:
        # Segments never change, so that each is counted once.
        if segments - self._counts.keys():
            new = self._stored() - self._counts.keys()
            self._counts |= dict.fromkeys(new, 0) | {r[0]: r[1] for r in self._rows(new).groupBy(SEGMENT).count().collect()}
        return sum(self._counts[s] for s in segments)

    def _drop(self, segments: set[str]) -> None:
        if segments:
            specs = ", ".join(f"PARTITION ({_quote(SEGMENT)} = '{s}')" for s in sorted(segments))
            self.wh.spark.sql(f"ALTER TABLE {self.q} DROP IF EXISTS {specs}")
            self.wh.spark.catalog.refreshTable(f"{self.wh.database}.{self.segments}")

    def _write(self, rows: DataFrame) -> None:
        if self.wh.kind(self.segments) is None:
            columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in rows.schema.fields)
            self.wh.spark.sql(f"CREATE TABLE {self.q} ({columns}) USING parquet PARTITIONED BY ({_quote(SEGMENT)})")
        rows.write.insertInto(f"{self.wh.database}.{self.segments}")
        self.wh.spark.catalog.refreshTable(f"{self.wh.database}.{self.segments}")

    def _commit(self, before: str, columns: list[str], replaced: set[str], withdrawn: set[int]) -> None:
        """Let the table be all segments of changes before ``before``, but for those replaced or withdrawn."""
        names = ", ".join(map(_quote, columns))
        query = (f"SELECT {names} FROM {self.q} WHERE {_quote(SEGMENT)} < '{before}' "
                 f"AND split_part({_quote(SEGMENT)}, '-', 4) NOT BETWEEN '0' AND '{before}'")
        if withdrawn:
            query += f" AND split_part({_quote(SEGMENT)}, '-', 2) NOT IN ({', '.join(repr(_number(b)) for b in sorted(withdrawn))})"
        if replaced:
            query += f" AND {_quote(SEGMENT)} NOT IN ({', '.join(repr(s) for s in sorted(replaced))})"
        verb = "CREATE" if self.wh.kind(self.name) is None else "ALTER"
        self.wh.spark.sql(f"{verb} VIEW {self.wh.qualified(self.name)} AS {query}")

    def _own_segment(self, batch: int) -> Column:
        return F.lit(f"{_change(batch)}-{_number(batch)}-{uuid.uuid4().hex[:8]}").alias(SEGMENT)

    def _begin(self, rows: DataFrame, batch: int) -> DataFrame:
        """Make room for a batch; returns its rows in the table's layout."""
        done = self.applied()
        if done is not None and batch <= done:
            raise ValueError(f"batch {batch} comes after batch {done}, which has taken effect")
        self.sweep(state_before=False)
        return rows if done is None else align_to_target(rows, self.read().schema)

    def append(self, rows: DataFrame, batch: int, before_commit: Callable[[], None] | None = None) -> None:
        """Add all ``rows``; nothing stored is read or written again."""
        self.upsert(rows, batch, None, before_commit)

    def upsert_batches(self, source: DataFrame, batch_col: str, batches: list[int], unique_key: KeySpec | None = None,
                       before_commit: Callable[[int], None] | None = None, after_batch: Callable[[int], None] | None = None) -> None:
        """Upsert the ascending ``batches``, or append them without a key: one job writes them all, then each
        takes effect by a statement of its own. With a key, ``source`` is read several times if the table has rows."""
        rows = self._begin(source.filter(F.col(batch_col).isin(batches)), batches[0]).withColumn(SINCE, F.col(batch_col))
        keys = {f"__key{i}": k for i, k in enumerate(key_columns(unique_key))}
        if not keys:
            self.write_batches(rows.withColumn(UNTIL, F.lit(None).cast("long")), batches, set(), None, before_commit, after_batch)
            return
        new = with_successor(rows, keys)
        touched = self.holding(rows, unique_key)
        ends = rows.withColumns(keys).groupBy(*keys).agg(F.min(SINCE).alias(UNTIL)) if touched else None
        self.write_batches(new, batches, touched, lambda old: old.withColumns(keys).join(ends, list(keys), "left").drop(*keys), before_commit, after_batch)

    def write_batches(self, rows: DataFrame, batches: list[int], touched: set[str], replace: Callable[[DataFrame], DataFrame] | None = None,
                      before_commit: Callable[[int], None] | None = None, after_batch: Callable[[int], None] | None = None) -> None:
        """Store ``rows``, then let the ascending ``batches`` take effect one by one.

        A row belongs to the table from the batch in its column ``SINCE`` on and, unless that is NULL, up
        to the one in ``UNTIL``, which replaces it. ``replace`` adds ``UNTIL`` to the rows of the
        ``touched`` segments.
        """
        for batch in batches:
            _number(batch)
        columns = [c for c in rows.columns if c not in (SINCE, UNTIL)]
        end, since = uuid.uuid4().hex[:8], f"{0:0{_SINCE}d}"

        def stored(rows: DataFrame, brought: Column) -> DataFrame:
            name = F.concat_ws("-", _padded(F.col(SINCE), since), brought, F.lit(end), _padded(F.col(UNTIL), since))
            return rows.select(*columns, name.alias(SEGMENT))

        new = stored(rows, _padded(F.col(SINCE)))
        unfinished = self._unfinished()
        if touched | unfinished:
            old = self._rows(touched | unfinished)
            old = replace(old) if touched else old.withColumn(UNTIL, F.lit(None).cast("long"))
            old = old.filter(F.col(UNTIL).isNull() | (F.col(UNTIL) > batches[0])).withColumn(SINCE, F.lit(batches[0]))
            new = stored(old, F.split_part(SEGMENT, F.lit("-"), F.lit(2))).unionByName(new)
        touched = touched | unfinished
        self._tidy = False
        self._write(new.hint("rebalance", SEGMENT))  # few files a segment
        self._tidy, self._loading = True, True
        try:
            withdrawn = self.withdrawn()
            for place, batch in enumerate(batches):
                if before_commit is not None:
                    before_commit(batch)
                if place == 1:
                    self._drop(touched & self._stored() if touched else touched)
                self._commit(_change(batch, 1), columns, set() if place else touched, withdrawn)
                if after_batch is not None:
                    after_batch(batch)
        finally:
            self._loading = False
        self.sweep()

    def _unfinished(self) -> set[str]:
        """Live segments whose rows a batch was to replace that never took effect."""
        return {s for s in self.live() if _replaced_by(s)}

    def upsert(self, rows: DataFrame, batch: int, unique_key: KeySpec | None,
               before_commit: Callable[[], None] | None = None) -> set[str]:
        """Delete the stored rows whose key ``rows`` hold, then insert all ``rows``; returns the
        segments that were replaced. ``before_commit`` runs when all is written and nothing in effect."""
        rows = self._begin(rows, batch)
        new = rows.select("*", self._own_segment(batch))
        touched = self._unfinished() | (self.holding(rows, unique_key) if key_columns(unique_key) else set())
        if touched:
            successor = F.concat_ws("-", F.lit(_change(batch)), F.split_part(SEGMENT, F.lit("-"), F.lit(2)), F.lit(uuid.uuid4().hex[:8]))
            new = delete_by_keys(self._rows(touched), rows, unique_key).withColumn(SEGMENT, successor).unionByName(new)
        self._tidy = False
        self._write(new)
        self._tidy = True
        if before_commit is not None:
            before_commit()
        self._commit(_change(batch, 1), rows.columns, touched, self.withdrawn())
        return touched

    def withdraw(self, batch: int, restored: DataFrame, batch_col: str, before_commit: Callable[[], None] | None = None) -> None:
        """Take a batch's rows out for good and put ``restored`` in, each under the batch that it names in
        ``batch_col``; one statement does both and records the withdrawal."""
        self.sweep(state_before=False)
        last = int(_APPLIED.search(self._view_text()).group(1))  # the first number not in use
        target = self.read().schema
        segment = F.concat_ws("-", F.lit(f"{last:0{_DIGITS + _SINCE}d}"), F.lpad(F.col(batch_col).cast("string"), _DIGITS, "0"), F.lit(uuid.uuid4().hex[:8]))
        self._tidy = False
        self._write(align_to_target(restored, target).withColumn(SEGMENT, segment))
        self._tidy = True
        if before_commit is not None:
            before_commit()
        replaced = {s for s in self.live() if s.split("-")[1] == _number(batch)}
        self._commit(f"{last + 1:0{_DIGITS + _SINCE}d}", target.names, replaced, self.withdrawn() | {batch})

    def sharing_keys(self, rows: DataFrame, unique_key: list[str]) -> DataFrame:
        """The stored rows whose key ``rows`` hold; only segments with such a key are read in full."""
        found = self._rows(self.holding(rows, unique_key)).drop(SEGMENT)
        return found.join(rows.select(*unique_key).dropna().dropDuplicates(), unique_key, "left_semi").select(*found.columns)

    def holding(self, rows: DataFrame, unique_key: KeySpec) -> set[str]:
        """The live segments that hold a key of ``rows``; there are at most as many as batches."""
        live = self.live()
        if not live:
            return set()
        keys = {f"__key{i}": k for i, k in enumerate(key_columns(unique_key))}
        wanted = rows.select(*[k.alias(n) for n, k in keys.items()])
        stored = self._rows(live).select(SEGMENT, *[k.alias(n) for n, k in keys.items()])
        return {r[0] for r in stored.join(wanted, list(keys), "left_semi").select(SEGMENT).distinct().collect()}


def withdraw_batch(table: SegmentedTable, source: DataFrame, batch_col: str, unique_key: KeySpec, batch: int,
                   before_commit: Callable[[], None] | None = None) -> None:
    """Undo one batch of an upserted table, as if it had never been loaded.

    The rows that it replaced come back from ``source``, unless a later batch holds their key. A
    batch that was withdrawn or never loaded changes nothing.
    """
    if table.lacks(batch) or batch in table.withdrawn():
        return
    keys = {f"__key{i}": k for i, k in enumerate(key_columns(unique_key))}
    keyed = source.withColumns(keys)
    counts = ~F.col(batch_col).isin([batch, *table.withdrawn()]) & (F.col(batch_col) <= table.applied())
    own = keyed.filter(F.col(batch_col) == batch).select(*keys).dropna().distinct()
    # Once its keys are stored, Spark knows that a batch is small, and no longer shuffles the source to meet it.
    with stored_once(table.wh, table.name, own) as own:
        latest = (keyed.filter(counts).select(*keys, batch_col).join(own, list(keys), "left_semi")
                  .groupBy(*keys).agg(F.max(batch_col).alias(batch_col)).filter(F.col(batch_col) < batch))
        with stored_once(table.wh, table.name, latest) as latest:
            restored = keyed.join(latest, [*keys, batch_col], "left_semi").select(*source.columns)
            table.withdraw(batch, restored, batch_col, before_commit)


def load_batches(table: SegmentedTable, source: DataFrame, batch_col: str, unique_key: KeySpec | None = None,
                 select: Callable[[DataFrame], DataFrame] | None = None, before_commit: Callable[[int], None] | None = None,
                 after_batch: Callable[[int], None] | None = None) -> DataFrame:
    """Apply the batches of ``source`` in ascending order, after the last one that took effect.

    Without a key they are appended. ``select`` may narrow the rows of all waiting batches first.
    """
    table._tidy = False  # another run may have stopped since
    done = table.applied()
    waiting = [b for b in batch_ids(source, batch_col) if done is None or b > done]
    if not waiting:
        return table.read()
    rows = source.filter(F.col(batch_col) >= waiting[0])
    if select is not None:
        rows = select(rows)
    # Only to find what they replace in the table are the rows read more than once.
    with stored_once(table.wh, table.name, rows) if key_columns(unique_key) and done is not None else nullcontext(rows) as rows:
        table.upsert_batches(rows, batch_col, waiting, unique_key, before_commit, after_batch)
    return table.read()
