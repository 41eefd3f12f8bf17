"""Tokens, shards and nearest codes, each against its plain definition."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tablewright.llm import bpe, search, shards


@pytest.fixture(scope="module")
def tokens():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))


def test_ids_equal_the_reference_tokenizer_and_decode_to_the_text(spark, tokens):
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rng = random.Random(1)
    odd = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "a", "the ", "é", "ß", "你好", "😀", "½", "'s", "'ll", "!!", "aaaaaaa", "क", "<|endoftext|>"]
    texts = [None, "", "ab" * 20000, *("".join(rng.choices(odd, k=rng.randrange(12))) for _ in range(1500))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in bpe.decode(bpe.encode(rows, tokens), tokens).collect():
        assert r.ids == plain.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()


def test_compatibility_equals_merging(tokens):
    encoder, rng = bpe.encoder(tokens), random.Random(2)
    for _ in range(3000):
        a, b = (rng.randrange(rng.choice((3000, 50000))) for _ in range(2))
        assert encoder.compatible(a, b) == (encoder.merged(tokens[a] + tokens[b]) == [a, b])


def test_shards_are_contiguous_gapless_and_balanced(spark):
    rng = random.Random(4)
    rows = [(i % 70, "é" * rng.randrange(300)) for i in range(500)] + [(None, None), (1, "")]
    found = shards.byte_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), 7).collect()
    assert sorted(r.size for r in found) == sorted(len((t or "").encode()) + 8 for _, t in rows)
    by = {s: sorted((r.slot, r.size) for r in found if r.shard == s) for s in range(7)}
    assert all([slot for slot, _ in x] == list(range(len(x))) for x in by.values())
    sizes = [sum(size for _, size in x) for x in by.values()]
    assert max(sizes) - min(sizes) <= 2 * 608
    assert shards.byte_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_nearest_codes_equal_brute_force(spark):
    rng = random.Random(6)
    vectors = [(i, [rng.gauss(0, 1) for _ in range(64)]) for i in range(300)]
    vectors += [(1000 + i, vectors[7][1]) for i in range(60)] + [(5000, None), (5001, []), (7, vectors[7][1])]
    rows = spark.createDataFrame(vectors, "id long, vector array<double>").select("id", search.binary_code("vector").alias("code"))
    found = search.nearest(rows, rows.filter(F.col("id") % 50 == 0), k=5).collect()
    bits = {i: [x > 0 for x in v] for i, v in vectors if v}
    for q in (i for i in bits if i % 50 == 0):
        best = sorted((sum(a != b for a, b in zip(bits[q], other, strict=True)), i) for i, other in bits.items() if i != q)[:5]
        assert [(r.distance, r.id) for r in sorted(found, key=lambda r: r.place) if r.query_id == q] == best
