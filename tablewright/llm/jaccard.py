"""Near-duplicate documents: an exact n-gram Jaccard join with several global token orders.

Two documents link when their sets of distinct word shingles have a Jaccard similarity of at
least ``percent``. Such a pair shares a shingle among the first few of either set under *any*
global order of shingles; candidates must do so under several orders, all of which put rare
shingles first, and are then verified exactly.

How it runs:

1. Every document becomes a set of shingle fingerprints. Shingles that a bounded sample shows
   to be very common go straight to step 3; all others are counted by a shuffle on the
   shingle, which drops those that only one set holds.
2. A set can only have a link if enough of its shingles are shared; all other sets are done.
3. Candidates meet in buckets of one prefix shingle. Each turn compares a bucket's members with
   one of them only, the most central one first, and merges what links, so a group of thousands of near copies
   collapses without comparing all its pairs. Buckets with one component left are finished;
   what remains is compared pairwise, across components only.

Documents with equal sets are one set throughout, so exact copies cost nothing.

Defined cases: NULL, empty or blank text has no shingles and links with nothing; a text with
fewer words than a shingle is one shingle; repeated rows fall into one component; a component
in which no row has an id gets NULL; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.blocks import dealt, gathered, pack, part_of, parts_of, unpack
from tablewright.llm.graph import components
from tablewright.llm.storage import stored
from tablewright.llm.words import Words, mix, pieces
from tablewright.sources.tables import read_table

SHINGLE_WORDS, PERCENT = 5, 80
#: Common shingles are looked for in about so many documents, and occur in at least so many of these.
SAMPLE, COMMON = 20_000, 20
#: Shingles packed at a time, and turns of comparing buckets with their most central set.
PACKED, TURNS = 1 << 18, 3
LOW = np.uint64((1 << 52) - 1)


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct 52-bit shingles of each text in turn, the size of each set and its fingerprint."""
    at, ids = words.sequences(length)
    text = words.text_of_word()[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    ids = np.concatenate([ids, words.sequence_ids(words.first[short], words.first[short + 1])])
    keys = np.sort(np.concatenate([text, short]).astype(np.uint64) << np.uint64(52) | ids >> np.uint64(12))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    sizes = np.bincount((keys >> np.uint64(52)).astype(np.int64), minlength=words.texts)
    shingles = keys & LOW
    total = np.append(np.uint64(0), np.cumsum(mix(shingles)))
    ends = np.cumsum(sizes)
    return shingles, sizes, mix(total[ends] - total[ends - sizes])


def packed_sets(shingles: np.ndarray, sets: np.ndarray, sizes: np.ndarray, part: np.ndarray, parts: int,
                extra: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Pack shingles by part; a part names each set once, with the number of its shingles there."""
    order = np.argsort(part, kind="stable")
    part, sets, sizes = part[order], sets[order], sizes[order]
    head = np.flatnonzero(np.append(True, (sets[1:] != sets[:-1]) | (part[1:] != part[:-1]))) if len(part) else np.zeros(0, int)
    shingles = shingles[order]
    rows = pack(part, parts, {"low": shingles.astype(np.uint32), "high": (shingles >> np.uint64(32)).astype(np.uint32 if extra else np.uint16),
                              **{k: v[order] for k, v in extra.items()}})
    named = pack(part[head], parts, {"sets": sets[head], "sizes": sizes[head].astype(np.uint32),
                                     "runs": np.diff(np.append(head, len(part))).astype(np.uint32)})
    return pa.RecordBatch.from_arrays([*rows.columns, *named.columns[1:]], [*rows.schema.names, *named.schema.names[1:]])


PACKED_SETS = "part int, low binary, high binary, sets binary, sizes binary, runs binary"


def _unpacked(batches: list[pa.RecordBatch], high: type, **more: type) -> tuple[np.ndarray, ...]:
    x = unpack(batches, {"low": np.uint32, "high": high, "sets": np.uint64, "sizes": np.uint32, "runs": np.uint32, **more})
    shingles = x["high"].astype(np.uint64) << np.uint64(32) | x["low"]
    return shingles, np.repeat(x["sets"], x["runs"]), np.repeat(x["sizes"], x["runs"]), *(x[k] for k in more)


def document_sets(docs: DataFrame, length: int) -> DataFrame:
    """(n, part of the id, set) for each row of ``docs(id, text)``: the size and fingerprint of its shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, words in pieces(batch.column(1), True):
                _, sizes, sets = shingle_sets(words, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(sizes), pa.array(sets.view(np.int64), mask=sizes == 0)], ["id", "size", "set"])

    return docs.mapInArrow(run, f"id {docs.schema[0].dataType.simpleString()}, size long, set long")


def common_shingles(docs: DataFrame, length: int) -> np.ndarray:
    """Shingles of at least COMMON documents in a sample of about SAMPLE; at most their total / COMMON.

    They only decide which shingles come last in every order, so the sample changes no result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in pieces(batch.column(1), True):
                yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(words, length)[0].view(np.int64))], ["shingle"])

    share = min(1.0, SAMPLE / max(1, docs.count()))
    some = docs.filter(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    found = some.mapInArrow(run, "shingle long").groupBy("shingle").count().filter(F.col("count") >= COMMON).select("shingle")
    return np.sort(found.toArrow()["shingle"].to_numpy().astype(np.uint64))


def shared_shingles(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The sets that may have a link, each with its shared shingles and its prefix under every order."""
    spark = docs.sparkSession
    parts = parts_of(spark)
    common = spark.sparkContext.broadcast(common_shingles(docs, length))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for _, _, words in pieces(batch.column(1), True):
                yield shingle_sets(words, length)

    def by_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shingles, sizes, sets in gathered(sets_of(batches), PACKED):
            first = np.zeros(len(sets), bool)  # of equal sets, one is enough
            first[np.unique(sets, return_index=True)[1]] = True
            keep = np.repeat(first, sizes)
            shingles, sets, sizes = shingles[keep], np.repeat(sets, sizes)[keep], np.repeat(sizes, sizes)[keep]
            known = common.value
            at = np.minimum(np.searchsorted(known, shingles), max(0, len(known) - 1))
            often = known[at] == shingles if len(known) else np.zeros(len(shingles), bool)
            for chosen, part in ((~often, part_of(shingles[~often] << np.uint64(12), parts)), (often, part_of(sets[often], parts))):
                if chosen.any():
                    rows = packed_sets(shingles[chosen], sets[chosen], sizes[chosen], part, parts, {})
                    yield rows.append_column("often", pa.array([chosen is often] * len(rows)))

    def by_set(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list[pa.RecordBatch]] = {False: [], True: []}
        for batch in batches:
            flag = batch.column(batch.schema.get_field_index("often"))
            for often in held:
                held[often].append(batch.filter(pc.equal(flag, often)))
        shingles, sets, sizes = _unpacked(held[False], np.uint16)
        order = np.argsort(shingles, kind="stable")
        again = shingles[order[1:]] == shingles[order[:-1]]
        order = order[np.append(again, False) | np.append(False, again)] if len(order) else order
        order = order[np.lexsort((sets[order], shingles[order]))]
        shingles, sets, sizes = shingles[order], sets[order], sizes[order]
        if len(order):
            keep = np.append(True, (shingles[1:] != shingles[:-1]) | (sets[1:] != sets[:-1]))
            shingles, sets, sizes = shingles[keep], sets[keep], sizes[keep]
            _, at, holders = np.unique(shingles, return_inverse=True, return_counts=True)
            holders = holders[at]
            keep = holders > 1
            rank = np.minimum(254, 8 * np.log2(holders[keep])).astype(np.uint8)
            yield from out(shingles[keep], sets[keep], sizes[keep], rank)
        shingles, sets, sizes = _unpacked(held[True], np.uint16)
        yield from out(shingles, sets, sizes, np.full(len(sets), 255, np.uint8))

    def out(shingles: np.ndarray, sets: np.ndarray, sizes: np.ndarray, rank: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(sets):
            order = np.argsort(sets, kind="stable")
            yield packed_sets(shingles[order], sets[order], sizes[order], part_of(sets[order], parts), parts, {"ranks": rank[order]})

    def linkable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, sets, sizes, rank = _unpacked(list(batches), np.uint32, ranks=np.uint8)
        if not len(sets):
            return
        order = np.lexsort((shingles, rank, sets))
        shingles, sets, sizes, rank = shingles[order], sets[order], sizes[order].astype(np.int64), rank[order]
        keep = np.append(True, (sets[1:] != sets[:-1]) | (shingles[1:] != shingles[:-1]))
        shingles, sets, sizes, rank = shingles[keep], sets[keep], sizes[keep], rank[keep]
        heads = np.flatnonzero(np.append(True, sets[1:] != sets[:-1]))
        shared = np.diff(np.append(heads, len(sets)))
        prefix = shared - (percent * sizes[heads] + 99) // 100 + 1
        rows: list[tuple] = []
        for i in np.flatnonzero(prefix > 0):
            own = shingles[heads[i]: heads[i] + shared[i]]
            ranks = rank[heads[i]: heads[i] + shared[i]]
            orders = [own[: prefix[i]]] + [own[np.lexsort((mix(own ^ np.uint64(salt)), ranks))[: prefix[i]]] for salt in (1, 2)]
            rows.append((int(sets[heads[i]].view(np.int64)), int(sizes[heads[i]]), int(shared[i]), own.view(np.int64), *(x.view(np.int64) for x in orders)))
            if len(rows) == 256:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64()] + [pa.list_(pa.int64())] * 4
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                          ["set", "size", "shared", "shingles", "first", "second", "third"])

    shuffled = dealt(docs.mapInArrow(by_shingle, PACKED_SETS + ", often boolean"), parts)
    shuffled = dealt(shuffled.mapInArrow(by_set, PACKED_SETS.replace("sets", "ranks binary, sets", 1)), parts)
    return shuffled.mapInArrow(linkable, "set long, size long, shared long, shingles array<long>, first array<long>, second array<long>, third array<long>")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that share a prefix shingle under every order and are similar enough."""
    left = sets.select(F.col("set").alias("a"), F.struct("size", "shingles", "second", "third").alias("x"))
    right = sets.select(F.col("set").alias("b"), F.struct("size", "shingles", "second", "third").alias("y"))
    both = pairs.join(left, "a").join(right, "b").filter(
        F.arrays_overlap("x.second", "y.second") & F.arrays_overlap("x.third", "y.third"))
    common = F.size(F.array_intersect("x.shingles", "y.shingles"))
    return both.filter(100 * common >= percent * (F.col("x.size") + F.col("y.size") - common)).select("a", "b")


def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(id, label) of the sets that have a link; label names the component."""
    # if the sets' first common shingle is the one at this place, no set larger than ``most`` can be similar enough
    buckets = sets.select(F.posexplode("first").alias("place", "shingle"), "set", "size", "shared").withColumn(
        "most", (100 + percent) * (F.col("shared") - F.col("place")) / percent - F.col("size"))
    links, labels = None, None
    for turn in range(TURNS + 1):
        here = buckets.withColumn("label", F.col("set"))
        if labels is not None:
            here = buckets.join(labels.withColumnRenamed("id", "set"), "set", "left").withColumn("label", F.coalesce("label", "set"))
        central = F.col("shared") / F.col("size") if turn == 0 else F.lit(0.0)  # later turns try other members
        ends = here.groupBy("shingle").agg(
            F.min("label").alias("low"), F.max("label").alias("high"),
            F.max_by(F.struct("set", "label", "size", "most"), F.struct(central, F.xxhash64("set", "shingle", F.lit(turn)))).alias("hub"))
        ends = ends.filter("low <> high").select("shingle", "hub")
        if turn < TURNS:
            pairs = here.join(ends, "shingle").filter("label <> hub.label and size <= hub.most and hub.size <= most").select(
                F.least("set", "hub.set").alias("a"), F.greatest("set", "hub.set").alias("b"))
        else:
            here = here.join(ends.select("shingle"), "shingle", "left_semi")
            x, y = here.alias("x"), here.alias("y")
            pairs = x.join(y, F.expr("x.shingle = y.shingle and x.label < y.label and x.size <= y.most and y.size <= x.most")).select(
                F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b"))
        found = stored(verified(pairs.distinct(), sets, percent))
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            labels = components(links)
        elif turn == TURNS or ends.isEmpty():
            break
    return labels if labels is not None else sets.select(F.col("set").alias("id"), F.col("set").alias("label")).limit(0)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(id, n_shingles, component_id) per row: the size of its shingle set and the smallest id it reaches by links."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = stored(shared_shingles(docs, length, percent))
    labels = linked_sets(sets, percent)
    rows = stored(document_sets(docs, length).join(labels.withColumnRenamed("id", "set"), "set", "left").select(
        "id", "size", F.coalesce("label", "set").alias("label")))
    # Stored, so that the join knows their size and can split a label that very many rows have.
    least = stored(rows.filter("label is not null").groupBy("label").agg(F.min("id").alias("least"), F.count("*").alias("n")).filter("n > 1"))
    return rows.join(least, "label", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each component, the one with the smallest id; different texts without words all stay.

    Rows are told apart by id and text, so an id that stands for several texts loses only those that are near-duplicates.
    """
    row = F.struct(F.col(id_col).isNull(), F.col(id_col), F.xxhash64(text_col))
    keyed = docs.withColumn("_row", row)
    found = near_duplicates(keyed, "_row", text_col)
    gone = found.filter(F.col("_row") != F.col("component_id")).select("_row").distinct()
    return keyed.join(gone, "_row", "left_anti").dropDuplicates(["_row"]).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicates for every document of the corpus."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
