"""Removal of long passages that occur more than once, with a count-min prefilter.

A window is ``length`` consecutive words of one document. Every word that lies in a window
whose word sequence also starts anywhere else (same document included) is removed.

1. Each window is represented by its anchor, the short word sequence in it with the smallest
   fingerprint. Equal windows have equal anchors at equal offsets, so a window never occurs
   more often than its anchor. Partitions sketch the anchors they hold in two rows of
   ``CELLS`` counters; the sketches are merged by range of cells. Counts are overestimates,
   and of the merged sketch only the cells above one are kept: two bit rows of fixed size,
   8 MB each, which every task can hold however large the corpus is.
2. Windows whose anchor may repeat are grouped by 96-bit fingerprint (on top of the part they
   are dealt to). A task first groups what it holds itself and ships each sequence once, so a
   passage that very many documents share stays small. No repeated window is lost; a full
   sketch would only let more windows through to this exact step.
3. Documents are joined with their repeated windows and cut.

Defined cases: NULL text has no words; rows with equal id and text count as several documents
and are cut alike; an empty table gives an empty result; other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.blocks import cells, dealt, flat, gathered, pack, part_of, parts_of, unpack
from tablewright.llm.words import Words, mix, pieces
from tablewright.sources.tables import read_table

WINDOW_WORDS, ANCHOR_WORDS, CELLS = 35, 8, 1 << 26
#: Values packed at a time.
PACKED = 1 << 21
SECOND_ROW, SECOND_ID = np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9FB21C651E98DF25)


def anchors(words: Words, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window starts, the position of each window's anchor, and the fingerprints of all short sequences by position."""
    at, ids = words.sequences(anchor)
    grams = np.full(len(words.ids), np.iinfo(np.uint64).max, np.uint64)
    grams[at] = ids
    # the smallest of length - anchor + 1 neighbours, leftmost on ties: the position is part of the value
    least = grams >> np.uint64(30) << np.uint64(30) | np.arange(len(grams), dtype=np.uint64)
    wide, span = 1, length - anchor + 1
    while 2 * wide <= span:
        least = np.minimum(least[: max(0, len(least) - wide)], least[wide:])
        wide *= 2
    if wide < span:
        least = np.minimum(least[: max(0, len(least) - (span - wide))], least[span - wide:])
    starts, _ = words.sequences(length)
    return starts, (least[starts] & np.uint64((1 << 30) - 1)).astype(np.int64), grams


def cells_of(ids: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    return ids & np.uint64(width - 1), mix(ids ^ SECOND_ROW) & np.uint64(width - 1)


def repeated_cells(docs: DataFrame, length: int, anchor: int, width: int) -> list[np.ndarray]:
    """Both rows of the merged sketch as packed bits: the cells that count more than one anchor."""
    parts = parts_of(docs.sparkSession)
    per_part = -(-width // parts // 8) * 8

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray]]:
        for batch in batches:
            for _, _, words in pieces(batch.column(1), False):
                _, at, grams = anchors(words, length, anchor)
                yield (grams[at[np.append(True, at[1:] != at[:-1])]] if len(at) else np.zeros(0, np.uint64),)

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids,) in gathered(found(batches), PACKED):
            for row, cell in enumerate(cells_of(ids, width)):
                cell, n = np.unique(cell, return_counts=True)
                rows = pack((cell // np.uint64(per_part)).astype(np.uint16 if parts < 1 << 16 else np.int64), parts,
                            {"cells": cell.astype(np.uint32), "counts": np.minimum(n, 2).astype(np.uint8)})
                yield rows.append_column("row", pa.array([row] * len(rows), pa.int32()))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, part = np.zeros((2, per_part), np.uint8), None
        for batch in batches:
            for one in (batch.slice(i, 1) for i in range(len(batch))):
                part, row = one.column(0)[0].as_py(), one.column(3)[0].as_py()
                cell = flat(one.column(1), np.uint32).astype(np.int64) - part * per_part
                count[row, cell] = np.minimum(2, count[row, cell] + flat(one.column(2), np.uint8))
        if part is not None:
            bits = [np.packbits(x > 1, bitorder="little").tobytes() for x in count]
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([x], pa.binary()) for x in bits)], ["part", "x", "y"])

    rows = dealt(docs.mapInArrow(sketches, "part int, cells binary, counts binary, row int"), parts)
    out = [np.zeros(parts * per_part // 8, np.uint8) for _ in range(2)]
    for part, *bits in rows.mapInArrow(merged, "part int, x binary, y binary").toLocalIterator():
        for whole, own in zip(out, bits, strict=True):
            whole[part * per_part // 8:][: per_part // 8] = np.frombuffer(own, np.uint8)
    return out


def repeated_windows(docs: DataFrame, length: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS, width: int = CELLS) -> DataFrame:
    """(row, starts) once for every row of ``docs(row, text)`` with windows whose word sequence starts elsewhere too."""
    parts = parts_of(docs.sparkSession)
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, length, anchor, width))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            rows = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for lo, _, words in pieces(batch.column(1), False):
                starts, at, grams = anchors(words, length, anchor)
                keep = np.ones(len(starts), bool)
                for bits, cell in zip(sketch.value, cells_of(grams[at], width), strict=True):
                    keep &= (bits[(cell >> np.uint64(3)).astype(np.int64)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                starts = starts[keep]
                if len(starts):
                    text = words.text_of_word()[starts]
                    yield (words.sequence_ids(starts, starts + length), words.sequence_ids(starts, starts + length, mix(words.ids ^ SECOND_ID)),
                           rows[lo + text], (starts - words.first[text]).astype(np.uint32))

    def named(part: np.ndarray, rows: np.ndarray, starts: np.ndarray, ids: dict[str, np.ndarray]) -> pa.RecordBatch:
        """Values by part, each part naming a document once for consecutive values."""
        order = np.argsort(part, kind="stable")
        part, rows = part[order], rows[order]
        head = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (part[1:] != part[:-1])))
        x = pack(part, parts, {"starts": starts[order], **{k: v[order] for k, v in ids.items()}})
        y = pack(part[head], parts, {"docs": rows[head], "runs": np.diff(np.append(head, len(part))).astype(np.uint32)})
        return pa.RecordBatch.from_arrays([*x.columns, *y.columns[1:]], [*x.schema.names, *y.schema.names[1:]])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, y, rows, starts in gathered(likely(batches), PACKED):
            _, first, at, n = np.unique(x, return_index=True, return_inverse=True, return_counts=True)
            alone = n[at] == 1
            # repeated here already: settled for this task, and shipped once for the others
            one = first[n > 1]
            ids = {"x": np.concatenate([x[alone], x[one]]), "y": np.concatenate([y[alone], y[one]]).astype(np.uint32)}
            known = np.append(np.zeros(alone.sum(), np.uint8), np.ones(len(one), np.uint8))
            part = part_of(ids["x"], parts)
            yield named(part, np.concatenate([rows[alone], rows[one]]), np.concatenate([starts[alone], starts[one]]), ids | {"known": known})
            if not alone.all():
                rows, starts = rows[~alone], starts[~alone]
                yield settled(rows, starts)

    def settled(rows: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        x = named(part_of(mix(rows), parts), rows, starts, {})
        none = pa.nulls(len(x), pa.binary())
        return pa.RecordBatch.from_arrays([x.column(0), x.column(1), none, none, none, x.column(2), x.column(3)], COLUMNS)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = []
        for batch in batches:
            done = batch.column(2).is_null()
            got = unpack([batch.filter(done)], {"starts": np.uint32, "docs": np.uint64, "runs": np.uint32})
            if len(got["starts"]):
                yield by_document(np.repeat(got["docs"], got["runs"]), got["starts"])
            asked.append(batch.filter(pc.invert(done)))
        got = unpack(asked, {"starts": np.uint32, "x": np.uint64, "y": np.uint32, "known": np.uint8, "docs": np.uint64, "runs": np.uint32})
        rows, x, y = np.repeat(got["docs"], got["runs"]), got["x"], got["y"]
        order = np.lexsort((y, x))
        same = (x[order[1:]] == x[order[:-1]]) & (y[order[1:]] == y[order[:-1]])
        again = order[np.append(same, False) | np.append(False, same)] if len(order) else order
        again = again[got["known"][again] == 0]
        if len(again):
            yield by_document(rows[again], got["starts"][again])

    def by_document(rows: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        return pack(part_of(mix(rows), parts), parts, {"docs": rows, "starts": starts})

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = unpack(batches, {"docs": np.uint64, "starts": np.uint32})
        order = np.argsort(got["docs"], kind="stable")
        rows = got["docs"][order]
        head = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])) if len(rows) else order
        for lo in range(0, len(head), 4096):
            ends = np.append(head, len(rows))[lo: lo + 4097]
            own = got["starts"][order[ends[0]: ends[-1]]]
            yield pa.RecordBatch.from_arrays([pa.array(rows[ends[:-1]].view(np.int64)), cells(own, ends - ends[0])], ["row", "starts"])

    shuffled = dealt(docs.mapInArrow(windows, ", ".join(f"{c} {'int' if c == 'part' else 'binary'}" for c in COLUMNS)), parts)
    # Answers travel packed by the part of their document, as the windows do by that of their fingerprint.
    return dealt(shuffled.mapInArrow(exact, "part int, docs binary, starts binary"), parts).mapInArrow(whole, "row long, starts binary")


COLUMNS = ["part", "starts", "x", "y", "known", "docs", "runs"]


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with the columns n_words, n_removed and kept: the words left over, joined by one space."""
    keyed = docs.withColumn("_row", F.xxhash64(id_col, text_col))
    spans = repeated_windows(keyed.select("_row", text_col), length).select(F.col("row").alias("_row"), F.col("starts").alias("_starts"))
    joined = keyed.join(spans, "_row", "left").drop("_row")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column(batch.schema.get_field_index(text_col)), batch.column(batch.schema.get_field_index("_starts"))
            n_words, n_removed, kept = [], [], []
            for text, starts in zip(texts, found, strict=True):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                if starts.is_valid:
                    gone = np.zeros(len(words) + 1, np.int32)
                    at = np.frombuffer(starts.as_py(), np.uint32)
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + length, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            rest = [c for c in batch.schema.names if c != "_starts"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index(c)) for c in rest] + [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                [*rest, "n_words", "n_removed", "kept"])

    more = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())]
    return joined.mapInArrow(cut, T.StructType([*joined.drop("_starts").schema.fields, *more]))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left of it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
