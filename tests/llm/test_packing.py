"""Packed sequences hold every token once, in few sequences."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)


def test_pieces_are_the_tokens_of_whole_texts(spark, vocabulary):
    plain = Tokenizer.from_file(vocabulary)
    plain.encode_special_tokens = True
    rng = random.Random(3)
    odd = [" ", "  ", "\n", "\x1c", "\x85", "\xa0", "The", "é", "́", "ΟΔΟΣ", "I\u0307", "İ", "Word.", "word?!", "é.", "...", "你好", "😀", "12", "'s", "!!", "<|endoftext|>", "</w>"]
    texts = [None, "", "   ", "word " * 700, "x" * 5000, *("".join(rng.choices(odd, k=rng.randrange(12))) for _ in range(800))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    found = {}
    for r in sorted(packing.token_pieces(docs, vocabulary, 64).collect()):
        assert r.start == len(found.setdefault(r.doc_id, [])) == 64 * r.piece and 0 < r.length <= 64
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert [found[i] for i in range(len(texts))] == [plain.encode(t or "", add_special_tokens=False).ids + [packing.END] for t in texts]


def test_every_piece_has_its_place(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice((1, 5, 30, 50, 99, 100))) for i in range(3000)] + [(7, 5)] * 20
    pieces = spark.createDataFrame(rows, "id long, length long").withColumn("offset", F.lit("old")).repartition(4)
    found = packing.pack(pieces, 100, most_open=10, per_task=1000).collect()
    assert sorted((r.id, r.length) for r in found) == sorted(rows)
    sequences = {}
    for r in sorted(found, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) == 100 and len(sequences) < 1.06 * sum(n for _, n in rows) / 100
    assert packing.pack(pieces.limit(0), 100).count() == 0


def test_the_tightest_open_sequence_is_taken_and_the_fullest_closed_first():
    rng = random.Random(6)
    own, rooms, made = packing.OpenSequences(50, 4), {}, 0
    for _ in range(2000):
        length = rng.randrange(1, 51)
        sequence, offset = own.place(length)
        fitting = [room for room in rooms.values() if room >= length]
        if fitting:
            assert rooms[sequence] == min(fitting) == 50 - offset
        else:
            assert (sequence, offset) == (made, 0)
            made += 1
            if len(rooms) == 4:
                closed = {s for s, room in rooms.items() if room == min(rooms.values())} - {s for level in own.by_room.values() for s in level}
                assert len(closed) == 1
                del rooms[closed.pop()]
        rooms[sequence] = 50 - offset - length
        if not rooms[sequence]:
            del rooms[sequence]
    with pytest.raises(ValueError):
        own.place(51)


def test_documents_are_packed_with_checksums_of_their_ids(spark, small_dir, vocabulary):
    rows = packing.packed_documents(spark, small_dir).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert {r.doc_id for r in rows} == set(texts)
    own = packing.WordTokens(vocabulary)
    for r in rows:
        ids = own.encode([(texts[r.doc_id] or "").encode()])[0] + bytes(4)
        assert r.ids_crc32 == zlib.crc32(ids[4 * r.start: 4 * (r.start + r.length)])
