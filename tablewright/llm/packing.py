"""Documents packed into token sequences of a fixed length, by bounded-space online best fit.

Every document becomes token ids and a closing id; only a document longer than a sequence is
cut. A task places its pieces one after the other: a fixed number of sequences is open, a bitset
says which amounts of free room occur among them, and its lowest bit that is large enough names
the tightest fit. If nothing fits and no more may be open, the fullest one is closed.

Text is only read where it is tokenized; placing needs a few numbers per piece, and each task
places about a million of them, so the sequences left open at its end hardly count.

Defined cases: NULL text is empty and holds the closing id alone; repeated rows are packed one by
one; an empty table gives an empty result; other columns of the documents are ignored.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tablewright.llm.storage import stored
from tablewright.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE, END = 2048, 0
#: Sequences open at once, and pieces placed per task.
OPEN, PLACED = 1024, 1 << 20
#: Remembered words per worker, and texts tokenized at a time.
WORDS, TEXTS = 400_000, 256
STOPS = b".,;:!?"


class WordTokens:
    """Token ids of texts, for a tokenizer that ignores letter case and never joins anything across
    white space.

    Words are encoded once each, many at a time, and remembered while they are in use.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _learn(self, words: set[bytes]) -> None:
        seen = words & self.older.keys()
        self.known.update((word, self.older[word]) for word in seen)
        words = words - seen
        # A letter and a stop after it are separate words to the tokenizer.
        stopped = {word for word in words if len(word) > 1 and word[-1] in STOPS and 97 <= word[-2] <= 122}
        alone = (words - stopped | {word[:-1] for word in stopped} | {word[-1:] for word in stopped}).difference(self.known)
        # Words of plain letters need no normalizing and no splitting.
        plain, merge = set(filter(bytes.isalpha, alone)), self.tokenizer.model.tokenize
        self.known.update((word, array("I", [token.id for token in merge(word.decode())]).tobytes()) for word in plain)
        others = list(alone - plain)
        for i in range(0, len(others), 4096):
            found = self.tokenizer.encode_batch_fast([word.decode() for word in others[i: i + 4096]], add_special_tokens=False)
            self.known.update((word, array("I", x.ids).tobytes()) for word, x in zip(others[i: i + 4096], found, strict=True))
        self.known.update((word, self.known[word[:-1]] + self.known[word[-1:]]) for word in stopped)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text as 32-bit integers."""
        parts = [text.lower().split() for text in texts]
        words = set().union(*parts)
        if len(self.known) > WORDS:
            self.known, self.older = {}, self.known
        self._learn(words.difference(self.known))
        return [b"".join(map(self.known.__getitem__, part)) for part in parts]


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    return WordTokens(path)


def token_pieces(docs: DataFrame, vocabulary: str, longest: int = SEQUENCE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids) for every piece of at most ``longest`` ids; ``ids`` holds
    little-endian 32-bit integers. All executors must be able to read the file ``vocabulary``."""
    closing = np.array([END], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_tokens(vocabulary)
        for batch in batches:
            for lo in range(0, len(batch), TEXTS):
                part = batch.slice(lo, TEXTS)
                coded = [ids + closing for ids in own.encode(part.column(1).cast(pa.binary()).fill_null(b"").to_pylist())]
                counts = np.array([-(-len(ids) // (4 * longest)) for ids in coded])
                piece = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                cut = [ids[at: at + 4 * longest] for ids in coded for at in range(0, len(ids), 4 * longest)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(np.repeat(np.arange(len(part)), counts))), pa.array(piece.astype(np.int32)), pa.array(piece * longest),
                     pa.array([len(ids) // 4 for ids in cut], pa.int64()), pa.array(cut, pa.binary())], [id_col, "piece", "start", "length", "ids"])

    return docs.select(id_col, text_col).mapInArrow(run, T.StructType([
        docs.schema[id_col], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())]))


class OpenSequences:
    """The open sequences by free room; bit ``f`` of ``rooms`` is set if one has exactly ``f`` left."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.rooms, self.open, self.made = 0, 0, 0
        self.by_room: dict[int, list[int]] = defaultdict(list)

    def _take(self, room: int) -> int:
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that a piece goes to, and its offset there."""
        if length > self.capacity:
            raise ValueError(f"a piece of {length} is longer than a sequence of {self.capacity}")
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            if self.open == self.most:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            sequence, room = self.made, self.capacity
            self.made += 1
        if room > length:
            self.by_room[room - length].append(sequence)
            self.rooms |= 1 << (room - length)
            self.open += 1
        return sequence, self.capacity - room


def pack(pieces: DataFrame, capacity: int = SEQUENCE, most_open: int = OPEN, per_task: int = PLACED) -> DataFrame:
    """``pieces``, which have a column length, with sequence_id and offset (replaced if present).

    The pieces are stored first, so that tasks can be few and a repeated task places them alike.
    """
    rows = stored(pieces.drop("sequence_id", "offset"))
    tasks = -(-rows.count() // per_task)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, own = TaskContext.get().partitionId() << 40, OpenSequences(capacity, most_open)
        for batch in batches:
            if len(batch):
                lengths = batch.column(batch.schema.get_field_index("length")).to_pylist()
                at = np.array([own.place(length) for length in lengths], np.int64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at[:, 0] + first), pa.array(at[:, 1])],
                                                 [*batch.schema.names, "sequence_id", "offset"])

    return rows.coalesce(max(1, tasks)).mapInArrow(run, T.StructType([
        *rows.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document's tokens lie in sequences of 2048, with a checksum of each piece's ids.

    The vocabulary lies in ``tokenizer_dir``, or where the environment's TOKENIZER_DIR says.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    pieces = token_pieces(read_table(spark, data_dir, "documents"), vocabulary)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
