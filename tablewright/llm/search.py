"""Exact nearest neighbours of binary codes, by incremental multi-index hashing.

A vector's code has one bit per dimension: whether the value is positive. Codes are cut into
equal segments of about log2(number of codes) bits. If all codes have been seen that agree with the
query in some segment up to ``r`` bits, every code within ``segments * (r + 1) - 1`` bits of it
has been seen. The radius grows until that bound covers a query's k-th best distance; queries
that are covered leave the search, and a bucket only returns codes no farther than the k-th
best so far.

Equal codes are one entry with its smallest ids, so a vector that is repeated very often fills
no bucket. All queries are searched against all rows.

Defined cases: NULL or empty vectors have no code and are neither found nor searched for; a
value that is NULL or NaN counts as not positive; vectors must have equal lengths of at most 64;
with fewer than k other rows all of them are returned; ties go to the smaller id; rows that
repeat an id are one row; other columns are ignored.
"""

from __future__ import annotations

from itertools import combinations
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import ensure_checkpoint_dir
from tablewright.sources.tables import read_table

NEIGHBOURS, QUERY_STEP = 10, 100


def binary_code(vector: str) -> Column:
    bit = F.transform(vector, lambda x, i: F.when((x > 0) & ~F.isnan(x), F.expr("1L")).otherwise(F.expr("0L")))
    return F.when(F.size(vector) > 0, F.aggregate(bit, F.expr("0L"), lambda code, b: F.shiftleft(code, 1).bitwiseOR(b)))


def best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy("distance", "least")
    return found.dropDuplicates(["query", "code"]).withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, bits: int = 64) -> DataFrame:
    """(query_id, id, distance, place): the k rows of ``vectors(id, code)`` nearest to each of ``queries(id, code)``, itself left out."""
    ensure_checkpoint_dir(vectors.sparkSession)
    entries = vectors.filter("code is not null and id is not null").select("code", "id").distinct().withColumn(
        "place", F.row_number().over(Window.partitionBy("code").orderBy("id"))).filter(F.col("place") <= k + 1)
    entries = entries.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    width = min(bits, max(4, round(log2(max(2, entries.count())))))
    count = max(1, round(bits / width))
    cuts = [(bits * i // count, bits * (i + 1) // count) for i in range(count)]
    width = max(b - a for a, b in cuts)

    def segments(code: str) -> Column:
        return F.array(*(F.struct(F.lit(n).alias("no"), F.shiftrightunsigned(code, a).bitwiseAND(F.lit((1 << b - a) - 1)).alias("bits"))
                         for n, (a, b) in enumerate(cuts)))

    index = entries.select("code", F.get("ids", F.lit(0)).alias("least"), F.explode(segments("code")).alias("s")).select("code", "least", F.col("s.no").alias("no"), F.col("s.bits").alias("bits")).checkpoint()
    wanted = queries.filter("code is not null").select(F.col("code").alias("query")).distinct()
    open_ = wanted.withColumn("worst", F.lit(bits)).checkpoint()
    done, found = None, None
    for radius in range(width + 1):
        flips = F.from_json(F.lit(str([sum(1 << i for i in c) for c in combinations(range(width), radius)])), "array<long>")
        probes = open_.select("query", "worst", F.explode(segments("query")).alias("s")).withColumn("mask", F.explode(flips))
        probes = probes.select("query", "worst", F.col("s.no").alias("no"), F.col("s.bits").bitwiseXOR(F.col("mask")).alias("bits"))
        distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
        new = probes.join(index, ["no", "bits"]).filter(distance <= F.col("worst")).select("query", "code", "least", distance.alias("distance"))
        found = best(new if found is None else new.union(found.select("query", "code", "least", "distance")), k + 1).checkpoint()
        state = found.groupBy("query").agg(F.max("distance").alias("far"), F.count("*").alias("n"))
        state = open_.select("query").join(state, "query", "left").withColumn("worst", F.when(F.col("n") > k, F.col("far")).otherwise(bits)).checkpoint()
        covered = len(cuts) * (radius + 1) - 1
        ready = state.filter((F.col("worst") <= covered) | F.lit(radius == width)).select("query")
        out = found.join(ready, "query", "left_semi")
        done = out if done is None else done.union(out)
        open_ = state.filter((F.col("worst") > covered) & F.lit(radius < width)).select("query", "worst").checkpoint()
        if open_.isEmpty():
            break
        found = found.join(open_, "query", "left_semi")
    near = queries.filter("code is not null").select(F.col("id").alias("query_id"), F.col("code").alias("query")).distinct().join(done, "query")
    near = near.join(entries, "code").select("query_id", "distance", F.explode("ids").alias("id")).filter("id <> query_id")
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return near.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k).select("query_id", "id", "distance", "place")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other embeddings, by binary code, of every embedding whose id is divisible by 100."""
    rows = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), binary_code("embedding").alias("code"))
    found = nearest(rows, rows.filter(F.col("id") % QUERY_STEP == 0))
    return found.select(F.col("query_id").alias("vec_id"), F.col("id").alias("neighbour_id"), "distance", "place")
