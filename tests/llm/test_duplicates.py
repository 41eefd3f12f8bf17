"""Near-duplicates, repeated passages and benchmark leaks against brute force on small made-up texts."""

import collections
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import contamination, jaccard, substrings
from tablewright.llm.words import pieces

SCHEMA = "doc_id long, text string, row string, id long, part int"


@pytest.fixture(scope="module")
def texts():
    """Invented words: near copies in a chain, exact copies, a shared passage, and odd rows."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(900)]
    base = [rng.choice(words) for _ in range(150)]
    rows = [(None, "no id " + " ".join(base[:20])), (1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one TWO"), (6, "é ü ß one two three")]
    near = list(base)
    for i in range(10, 40):
        near[rng.randrange(150)] = "x" + str(i)
        rows.append((i, " ".join(near)))
    rows += [(50, " ".join(base)), (51, "  ".join(base)), (51, "  ".join(base)), (52, "rep " * 80)]
    passage = " ".join(rng.choice(words) for _ in range(50))
    rows += [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(3, 60))) + "\n" + passage + " end" + str(i)) for i in range(60, 90)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 7, 1) for i, t in texts], SCHEMA).repartition(3)


def shingle_set(text):
    words = (text or "").lower().encode().split()
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_components_match_comparing_all_pairs(docs, texts):
    sets = [shingle_set(t) for _, t in texts]
    parent = list(range(len(sets)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                parent[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(texts):
        least[find(i)] = min((x for x in (least.get(find(i)), doc_id) if x is not None), default=None)
    expected = collections.Counter((d, len(sets[i]), least[find(i)]) for i, (d, _) in enumerate(texts))
    assert collections.Counter(map(tuple, jaccard.near_duplicates(docs).collect())) == expected


def test_one_document_of_each_component_stays(docs, texts):
    left = jaccard.without_near_duplicates(docs)
    ids = collections.Counter(r.doc_id for r in left.collect())
    assert left.columns == docs.columns
    assert {1, 2, 3, 4, 10, 52} <= set(ids) and 5 not in ids and not set(range(11, 40)) & set(ids) and max(ids.values()) == 1


def test_an_id_with_several_texts_keeps_the_others(spark):
    copy = "one text that two rows have in common"
    rows = [(1, copy), (1, copy), (5, copy), (5, "something else that only this row says"), (None, copy)]
    left = jaccard.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, left.collect())) == [rows[0], rows[3]]


def test_repeated_windows_are_cut_everywhere(docs, texts):
    count = collections.Counter()
    for _, t in texts:
        w = (t or "").encode().split()
        count.update(tuple(w[k:k + 35]) for k in range(len(w) - 34))
    expected = collections.Counter()
    for i, t in texts:
        w = (t or "").encode().split()
        gone = set()
        for k in range(len(w) - 34):
            if count[tuple(w[k:k + 35])] > 1:
                gone.update(range(k, k + 35))
        expected[i, len(w), len(gone), b" ".join(x for n, x in enumerate(w) if n not in gone).decode()] += 1
    found = substrings.without_repeats(docs)
    assert found.columns == [*docs.columns, "n_words", "n_removed", "kept"]
    assert collections.Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found.collect()) == expected


def test_a_full_sketch_loses_no_window(docs):
    keyed = docs.selectExpr("xxhash64(doc_id, text) as row", "text")
    starts = [collections.Counter((r.row, b) for r in substrings.repeated_windows(keyed, width=w).collect()
                                  for b in zip(*[iter(bytes(r.starts))] * 4, strict=True)) for w in (64, 1 << 20)]
    assert starts[0] == starts[1] and starts[0]


def test_leaked_items_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(5)
    words = [f"b{i}" for i in range(500)]
    items = [(i, " ".join(rng.choice(words) for _ in range(20 + i))) for i in range(20)] + [(90, "too short"), (91, None)]
    rows, expected = [(100, None), (101, "")], set()
    for i, text in items[:20]:
        rows.append((i, "Before it, " + text.upper().replace(" ", ", ") + "! After."))
        cut = text.split()
        cut[-1] = "other"
        rows.append((200 + i, " ".join(cut) if i > 5 else "clean words only " * 9))
        rows.append((300 + i, " ".join(text.split()[: len(text.split()) // 2]) + " then something else entirely"))
        expected |= {(i, i)} | ({(200 + i, i)} if i > 5 else set())
    docs, bench = spark.createDataFrame(rows + rows[2:4], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.id, r.item) for r in contamination.leaks(docs, bench).collect()} == expected
    assert {r.doc_id for r in contamination.without_leaks(docs, bench).collect()} == {i for i, _ in rows} - {i for i, _ in expected}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    assert jaccard.near_duplicates(none).count() == substrings.without_repeats(none).count() == contamination.leaks(none, bench).count() == 0
    assert contamination.leaks(docs, bench).count() == 0


def test_digest_of_what_is_kept(spark, small_dir):
    rows = substrings.repeated_passages_removed(spark, small_dir).collect()
    assert len(rows) == len({r.doc_id for r in rows}) == 200
    assert all(r.kept_sha256 == hashlib.sha256(b"").hexdigest() for r in rows if r.n_words == r.n_removed)


@pytest.mark.parametrize("n", range(41))
def test_anchors_of_a_single_short_text(n):
    (_, _, words), = pieces(pa.array([" ".join(f"w{i}" for i in range(n))]), False)
    starts, at, grams = substrings.anchors(words, 35, 8)
    assert starts.tolist() == list(range(max(0, n - 34)))
    assert at.tolist() == [s + int(np.argmin(grams[s: s + 28])) for s in starts]
