"""Passages of a benchmark inside training documents, found by SimHash and verified exactly.

For an item of n words, a document leaks it if n consecutive words of the document (fewer only
at its end) have a weighted five-word-shingle similarity of at least ``PERCENT`` with it: the
sum of the smaller over the sum of the larger number of occurrences of each shingle. Words are
lower-case runs of letters and digits, so punctuation and layout play no part.

1. The document's shingles are matched with those of the items. Only windows that begin with a
   matched shingle and hold enough matched ones can be the best window of a leak; a sorted list
   of positions shows which these are. This loses nothing.
2. Each such window and each item gets a 64-bit SimHash. Split into ``RADIUS`` + 1 blocks, two
   fingerprints at most ``RADIUS`` bits apart agree in one block at least, so a join on (size,
   block, value) finds every pair within the radius.
3. The similarity of these pairs is computed exactly.

Everything runs on DataFrame functions. Small sides are broadcast only after they are counted
(``BROADCAST_ROWS``); larger ones are joined by shuffling.

Defined cases: NULL or empty text leaks nothing; items with fewer than five words have no
shingle and match nothing; repeated items are all reported, repeated documents once each; an
empty benchmark or corpus gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import ensure_checkpoint_dir
from tablewright.sources.tables import read_table

SHINGLE_WORDS, PERCENT = 5, 80
#: Texts at exactly PERCENT are about 10 of 64 bits apart, with a deviation of 3.
RADIUS = 19
#: At most so many rows of a few numbers each are broadcast.
BROADCAST_ROWS = 1_000_000
#: Four 16-bit counters in one long.
LANES = 0x0001000100010001


def small(rows: DataFrame) -> DataFrame:
    """Marked for broadcast if a count shows that it is small."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def bound(value: Column, make: Callable[[Column], Column]) -> Column:
    """``make(value)`` with ``value`` computed once, however often the result names it."""
    return F.get(F.transform(F.array(value), make), 0)


def shingles(words: Column) -> Column:
    """Fingerprints of all runs of SHINGLE_WORDS in an array; empty if it is shorter."""
    def runs(w: Column) -> Column:
        run = F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE_WORDS))))
        return F.when(F.size(w) >= SHINGLE_WORDS, run).otherwise(F.array().cast("array<long>"))

    return bound(words, runs)


def words_of(text: str) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")


def simhash(grams: str) -> Column:
    """Bit k is set if it is set in more than half of the fingerprints in ``grams``."""
    def count(k: int) -> Column:  # bits k, k + 16, k + 32 and k + 48, each in a lane of its own
        return F.aggregate(grams, F.lit(0).cast("long"), lambda total, x: total + F.shiftrightunsigned(x, k).bitwiseAND(F.lit(LANES)))

    counts = [count(k) for k in range(16)]

    def majority(c: Column) -> Column:
        return reduce(Column.bitwiseOR, (
            F.when(2 * F.shiftrightunsigned(F.get(c, F.lit(k % 16)), 16 * (k // 16)).bitwiseAND(F.lit(0xFFFF)) > F.size(grams),
                   F.shiftleft(F.lit(1).cast("long"), k)).otherwise(F.lit(0).cast("long")) for k in range(64)))

    return bound(F.array(*counts), majority)


def blocks(fingerprint: str) -> Column:
    """The RADIUS + 1 blocks of a fingerprint, each with its number."""
    cuts = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*(F.struct(F.lit(i).alias("no"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << b - a) - 1)).alias("bits"))
                     for i, (a, b) in enumerate(zip(cuts, cuts[1:]))))


def similarity(x: str, y: str) -> Column:
    def times(of: str, gram: Column) -> Column:
        return F.size(F.filter(of, lambda other: other == gram))

    common = F.aggregate(F.array_distinct(x), F.lit(0), lambda total, gram: total + F.least(times(x, gram), times(y, gram)))
    return common / (F.size(x) + F.size(y) - common)


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(row, id, item, first_word, similarity): the best window of each item that a document leaks.

    ``row`` is the fingerprint of the document's id and text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.xxhash64(id_col, text_col).alias("row"), F.col(id_col).alias("id"), shingles(words_of(text_col)).alias("grams"))
    items = benchmark.select(F.col(item_col).alias("item"), shingles(words_of(item_text_col)).alias("grams"))
    items = items.filter(F.size("grams") > 0).withColumn("size", F.size("grams")).checkpoint()

    gram_of_item = items.select("item", "size", F.explode(F.array_distinct("grams")).alias("gram"))
    matches = docs.select("row", F.posexplode("grams").alias("at", "gram")).join(small(gram_of_item), "gram")
    # similarity s of two windows of n shingles means 2s/(1+s)*n in common
    need = F.ceil(F.col("size") * F.lit(2 * PERCENT) / F.lit(100 + PERCENT) - F.lit(1e-9)).cast("int")
    clipped = F.ceil(F.col("size") * F.lit(PERCENT / 100) - F.lit(1e-9)).cast("int")
    found = matches.groupBy("row", "item", "size").agg(F.sort_array(F.collect_set("at")).alias("at")).withColumn("need", F.least(need, clipped))
    starts = F.filter("at", lambda p, i: F.get("at", i + F.col("need") - 1) < p + F.col("size"))
    windows = found.select("row", "size", F.explode(starts).alias("start")).distinct().checkpoint()

    wanted = docs.join(small(windows.select("row").distinct()), "row", "left_semi").dropDuplicates(["row"])
    windows = wanted.join(windows, "row").select("row", "id", "start", "size", F.slice("grams", F.col("start") + 1, F.col("size")).alias("window"))
    windows = windows.withColumn("print", simhash("window"))
    items = items.withColumn("print", simhash("grams"))
    by_block = items.select("item", "size", "grams", F.col("print").alias("goal"), F.explode(blocks("print")).alias("block"))
    near = (windows.withColumn("block", F.explode(blocks("print"))).join(by_block, ["size", "block"])
            .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("goal"))) <= RADIUS)
            .dropDuplicates(["row", "start", "item", "size"]))
    scored = near.withColumn("similarity", similarity("window", "grams")).filter(F.col("similarity") >= PERCENT / 100)
    best = F.max_by(F.struct("id", "start", "similarity"), F.struct("similarity", -F.col("start"))).alias("best")
    return scored.groupBy("row", "item").agg(best).select(
        "row", "best.id", "item", F.col("best.start").cast("long").alias("first_word"), "best.similarity")


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that leak an item."""
    found = leaks(docs, benchmark, id_col, text_col).select(F.col("row").alias("_row")).distinct().checkpoint()
    return docs.join(small(found), F.xxhash64(docs[id_col], docs[text_col]) == found["_row"], "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with where it begins and how similar it is."""
    found = leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "first_word", "similarity")
