"""Vector codes against a plain version that compares every part with every entry."""

import random
from math import floor

import numpy as np
import pytest

from tablewright.llm import codebooks


def plain(vectors, parts, entries, rounds, scale):
    """Codes and errors by id, and the codebooks, by definition."""
    x = {i: [floor(scale * c) for c in v] for i, v in vectors}
    w = len(next(iter(x.values()))) // parts
    cut = {i: [v[p * w: p * w + w] for p in range(parts)] for i, v in x.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut.values():
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m, strict=True)] if m else e for m, e in zip(members, book, strict=True)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_codes_equal_the_plain_version(spark, spread):
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(9)]
    vectors = [(i, [c + rng.gauss(0, spread) for c in rng.choice(centres)]) for i in range(700)]
    vectors += [(1000 + i, vectors[3][1]) for i in range(300)] + [(-5, vectors[3][1]), (-4, [0.0] * 12)]
    bad = [(-9, None), (-8, []), (-7, [None] + [0.0] * 11), (-6, [float("nan")] * 12), (5000, [float("-inf")] + [0.0] * 11)]
    rows = spark.createDataFrame([(i, v, "mine", i) for i, v in vectors + bad], "id long, v array<double>, code string, home long").repartition(5)
    coded, books = codebooks.compress(rows, "id", "v", parts=4, entries=10, rounds=4, scale=64)
    codes, wanted = plain(vectors, 4, 10, 4, 64)
    assert books.tolist() == wanted
    assert {r.id: (bytes(r.code), r.error) for r in coded.collect()} == codes and coded.columns == ["id", "home", "code", "error"]


def test_any_home_leads_to_the_nearest_entry():
    rng = np.random.default_rng(1)
    for _ in range(50):
        entries, x = rng.integers(-6, 6, (9, 3)), rng.integers(-8, 8, (200, 3))
        distance = ((x[:, None] - entries[None]) ** 2).sum(axis=2)
        code, least = codebooks.nearest_entries(x, rng.integers(0, 9, 200), entries)
        assert (code == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()


def test_few_no_and_uneven_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5] * 8), (2, [0.25] * 8)], "vec_id long, embedding array<float>")
    coded, books = codebooks.compress(rows)
    assert books.shape == (8, 2, 1) and [r.error for r in coded.collect()] == [0, 0]
    coded, books = codebooks.compress(rows.limit(0))
    assert coded.count() == 0 and books.size == 0
    for extra in ([0.5] * 16, [1e6] * 8):
        with pytest.raises(Exception, match="one length|too large"):
            codebooks.compress(rows.union(spark.createDataFrame([(3, extra)], rows.schema)))[0].count()


def test_errors_add_up_by_label(spark, small_dir):
    found = codebooks.compressed_embeddings(spark, small_dir).collect()
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()}
    assert len({r.codebooks_sha256 for r in found}) == 1 and all(len(r.code) == 16 for r in found)
    for r in found:
        assert r.label_error == sum(o.error for o in found if labels[o.vec_id] == labels[r.vec_id])
