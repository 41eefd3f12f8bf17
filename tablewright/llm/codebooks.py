"""Vectors compressed to one byte per part (product quantization), learnt by Ball k-means.

Components become integers, and all arithmetic is exact, so results do not depend on how rows are
dealt to tasks. A part's codebook is learnt in rounds: assign every part to its nearest entry, then
move each entry to the mean of its parts.

The parts with the same home entry form a ball. Only entries closer to the home entry than twice
the ball's radius are its neighbours. A part in the stable core, less than half way to the nearest
neighbour, keeps its entry without a comparison; a part in a ring further out is compared with the
neighbours less than twice its own distance away. By the triangle inequality no other can be
nearer. Homes are the entries of the first round and are stored with the vectors, so every later
round only reads that table and returns sums, a number of rows that depends on the codebooks alone.

Defined cases: vectors that are NULL, empty, or hold NULL or non-finite components are left out;
all others must have one length, a multiple of the number of parts, and components below 2**25
after scaling, otherwise the job fails; equal distances go to the lower entry; with fewer vectors
than entries the codebooks are shorter; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.blocks import cells, flat
from tablewright.llm.storage import stored
from tablewright.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Scaled components stay below this, so that squared distances fit 64 bits.
LARGEST = 1 << 25
#: Vectors compared at a time.
VECTORS = 1 << 14


def nearest_entries(x: np.ndarray, home: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` for each row of ``x`` and its squared distance, from any home entries."""
    gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    own = ((x - entries[home]) ** 2).sum(axis=1)
    code, least = home.copy(), own.copy()
    for i in np.unique(home):
        ball = np.flatnonzero(home == i)
        ball = ball[np.argsort(-own[ball], kind="stable")]
        reach = 4 * own[ball]
        for j in np.flatnonzero(gaps[i] <= reach[0]):
            if j == i:
                continue
            ring = ball[: np.searchsorted(-reach, -gaps[i, j], "right")]
            distance = ((x[ring] - entries[j]) ** 2).sum(axis=1)
            nearer = (distance < least[ring]) | ((distance == least[ring]) & (j < code[ring]))
            code[ring[nearer]], least[ring[nearer]] = j, distance[nearer]
    return code, least


def scaled(column: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Vectors of one length as rows of integers."""
    lengths = set(np.diff(column.offsets.to_numpy()).tolist())
    if len(lengths) > 1 or max(lengths, default=0) % parts:
        raise ValueError(f"vectors need one length that {parts} divides, found {sorted(lengths)}")
    x = np.floor(column.flatten().to_numpy().astype(np.float64) * scale)
    if len(x) and np.abs(x).max() >= LARGEST:
        raise ValueError(f"components of {LARGEST / scale} or more are too large to be compared exactly")
    return x.astype(np.int32).reshape(len(column), max(lengths, default=0))


def assign(x: np.ndarray, home: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of every part of every vector."""
    found = [nearest_entries(p.astype(np.int64), h.astype(np.int64), b) for p, h, b in
             zip(np.split(x, len(books), axis=1), home.T, books, strict=True)]
    return np.stack([c for c, _ in found], axis=1).astype(np.uint8), np.stack([d for _, d in found], axis=1)


def blocks_of(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Stored rows with their components and homes, a bounded number at a time."""
    for batch in batches:
        for lo in range(0, len(batch), VECTORS):
            part = batch.slice(lo, VECTORS)
            yield part, flat(part.column(1), np.int32).reshape(len(part), -1), flat(part.column(2), np.uint8).reshape(len(part), parts)


def fit_codebooks(vectors: DataFrame, id_col: str, vector_col: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                  scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """The stored vectors with their home entries, and the codebooks as parts x entries x components."""
    usable = vectors.filter((F.size(vector_col) > 0) & F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))))
    first = usable.orderBy(id_col, vector_col).limit(entries).select(vector_col).toArrow().column(0).combine_chunks()
    start = scaled(first, parts, scale).astype(np.int64)
    books = np.stack(np.split(start, parts, axis=1)) if len(start) else np.zeros((parts, 0, 0), np.int64)
    rest = [c for c in vectors.columns if c != vector_col]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), VECTORS):
                part = batch.slice(lo, VECTORS)
                x = scaled(part.column(1), parts, scale)
                if x.shape[1] != books.shape[0] * books.shape[2]:
                    raise ValueError("vectors need one length")
                home = assign(x, np.zeros((len(x), parts), np.uint8), books)[0]
                at = np.arange(len(x) + 1)
                yield pa.RecordBatch.from_arrays([part.column(0), cells(x.ravel(), at * x.shape[1]), cells(home.ravel(), at * parts)],
                                                 ["row", "components", "home"])

    rows = usable.select(F.struct(*rest).alias("row"), vector_col)
    rows = stored(rows.mapInArrow(settle, T.StructType([
        rows.schema["row"], T.StructField("components", T.BinaryType()), T.StructField("home", T.BinaryType())])))
    for _ in range(rounds if len(start) else 0):
        books = moved(rows, books)
    return rows, books


def moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the floor of the mean of its parts; unused entries stay."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)  # the last place counts
        for _, x, home in blocks_of(batches, parts):
            code = assign(x, home, books)[0]
            for p, part in enumerate(np.split(x, parts, axis=1)):
                np.add.at(total[p], code[:, p], np.pad(part, ((0, 0), (0, 1)), constant_values=1))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["at", "total"])

    total = np.zeros((parts, entries, width + 1), object)
    for at, value in rows.mapInArrow(sums, "at long, total long").groupBy("at").agg(F.sum("total")).collect():
        total.ravel()[at] = value
    count = total[..., -1:]
    return np.where(count > 0, total[..., :-1] // np.where(count > 0, count, 1), books).astype(np.int64)


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """The other columns of ``vectors`` with code (one byte per part) and error (squared distance
    to the entries it names; both replace columns of that name), and the codebooks."""
    rows, books = fit_codebooks(vectors, id_col, vector_col, parts, entries, rounds, scale)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x, home in blocks_of(batches, parts):
            code, distance = assign(x, home, books)
            yield pa.RecordBatch.from_arrays([batch.column(0), cells(code.ravel(), np.arange(len(x) + 1) * parts), pa.array(distance.sum(axis=1))],
                                             ["row", "code", "error"])

    coded = rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())]))
    rest = [F.col("row").getField(c).alias(c) for c in rows.schema["row"].dataType.names if c not in ("code", "error")]
    return coded.select(*rest, "code", "error"), books


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of its label, and a digest of the codebooks."""
    coded, books = compress(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    coded = stored(coded)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
