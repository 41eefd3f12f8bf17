"""Byte-level BPE encoding and decoding of whole texts, exact and in linear time.

A text is cut by ``SPLIT``, and each piece is encoded on its own. An Aho-Corasick automaton,
over bytes written as Latin-1 characters, lists the tokens that begin at each byte. Encoding
takes the longest one that is compatible with the token before it, and steps back when none
is left. Two tokens are compatible if merging their joined bytes by rank gives the same two
tokens again: a sequence in which all neighbours are compatible is the one that the merges
produce. Compatibility and frequent pieces are remembered, in caches of bounded size.

Defined cases: NULL and empty text have no tokens; a lone id outside the vocabulary cannot be
decoded and fails; repeated rows and other columns are kept.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.blocks import cells
from tablewright.sources.tables import read_table

#: How the vocabulary's texts were cut into pieces before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Remembered spans and pairs per worker, and characters encoded at a time.
SPANS, PAIRS, CHARS = 250_000, 500_000, 1 << 20
#: A space beside other white space, and one between two other characters.
SPACES, ALONE = re.compile(r"\s | \s"), re.compile(r"(?<=\S) (?=\S)")


class Recent(dict):
    """What ``make`` returns for a key, remembered for at least the last ``size`` different keys."""

    def __init__(self, make: Callable[[str], bytes], size: int):
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        if len(key) < 64:
            self[key] = value
        return value


class Encoder:
    """Encodes text with a vocabulary; ids are packed 32-bit integers."""

    def __init__(self, tokens: tuple[bytes, ...]):
        self.tokens, self.ranks = tokens, {t: i for i, t in enumerate(tokens) if t}
        self.sizes, self.pairs = [len(t) for t in tokens], {}
        self.edges: dict[tuple[int, int], list[int]] = {}
        self.begins = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.begins.add_word(token.decode("latin-1"), rank)
        self.begins.make_automaton()
        self.split = regex.compile(SPLIT).findall
        self.spans = Recent(self.span, SPANS)

    def text(self, text: str) -> bytes:
        """A space between two other characters always begins a new piece, so what lies between such spaces is encoded on its own."""
        spans = text.split(" ") if SPACES.search(text) is None else ALONE.split(text)
        return self.spans[spans[0]] + b"".join([self.spans[" " + x] for x in spans[1:]])

    def span(self, span: str) -> bytes:
        if span[1:].isalpha() and (span[0] == " " or span[0].isalpha()):
            return self.piece(span)  # one word is one piece
        return b"".join(map(self.piece, self.split(span)))

    def piece(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.ranks.get(data)
        ids = self.encode(data) if whole is None else [whole]
        return array("i", ids).tobytes()

    def encode(self, data: bytes) -> list[int]:
        text, sizes, pairs = data.decode("latin-1"), self.sizes, self.pairs
        ids = [rank for _, rank in self.begins.iter_long(text)]
        for pair in zip(ids, ids[1:]):
            fits = pairs.get(pair)
            if not fits and (fits is not None or not self.compatible(*pair)):
                break
        else:
            return ids  # the longest tokens already fit each other
        options: list[list[int]] = [[] for _ in data]
        for end, rank in self.begins.iter(text):
            options[end + 1 - sizes[rank]].append(rank)  # the longest comes last
        ids, at, last = [], 0, -1
        while at < len(data):
            here = options[at]
            while here:
                rank = here.pop()
                if last < 0 or (fits := pairs.get((last, rank))) or fits is None and self.compatible(last, rank):
                    ids.append(rank)
                    at, last = at + sizes[rank], rank
                    break
            else:
                at -= sizes[ids.pop()]
                last = ids[-1] if ids else -1
        return ids

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging by rank never joins the end of ``left`` to the beginning of ``right``."""
        if len(self.pairs) >= PAIRS:
            self.pairs.clear()
        ends, begins, never = self.edge(left, -1), self.edge(right, 0), len(self.tokens)
        i = j = 0
        while True:
            joined = self.ranks.get(self.tokens[ends[i]] + self.tokens[begins[j]], never)
            grows_left, grows_right = (ends[i + 1] if i + 1 < len(ends) else never), (begins[j + 1] if j + 1 < len(begins) else never)
            if joined < grows_left and joined <= grows_right or grows_left == grows_right == never:
                known = self.pairs[left, right] = joined == never
                return known
            i, j = (i + 1, j) if grows_left <= grows_right else (i, j + 1)

    def edge(self, token: int, side: int) -> list[int]:
        """The tokens that stand at one end of ``token`` while it is merged, from a single byte to itself."""
        known = self.edges.get((token, side))
        if known is None:
            parts = self.merged(self.tokens[token], 2)
            known = self.edges[token, side] = [*(self.edge(parts[side], side) if len(parts) > 1 else []), token]
        return known

    def merged(self, data: bytes, least: int = 1) -> list[int]:
        """The plain definition: join the neighbours of lowest rank, leftmost first, until none can be or ``least`` parts are left."""
        parts = [data[i: i + 1] for i in range(len(data))]
        while len(parts) > least:
            rank, i = min((self.ranks.get(a + b, len(self.tokens)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.tokens):
                break
            parts[i: i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]


@lru_cache(maxsize=2)
def encoder(tokens: tuple[bytes, ...]) -> Encoder:
    return Encoder(tokens)


def read_ranks(path: str) -> tuple[bytes, ...]:
    """Token bytes by id, from a file with a base64 token and its id on each line."""
    with open(path, "rb") as file:
        found = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    return tuple(found.get(i, b"") for i in range(max(found) + 1))


def encode(docs: DataFrame, tokens: tuple[bytes, ...], text_col: str = "text") -> DataFrame:
    """``docs`` with the column ids: the text's tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            lo, held, size = 0, [], 0
            for i in range(len(batch)):
                held.append(own.text(texts[i].as_py() or ""))
                size += len(held[-1])
                if size >= CHARS or i + 1 == len(batch):
                    ends = np.cumsum([0, *(len(x) // 4 for x in held)]).astype(np.int32)
                    ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(held), np.int32)))
                    part = batch.slice(lo, len(held))
                    yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "ids"])
                    lo, held, size = i + 1, [], 0

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode(rows: DataFrame, tokens: tuple[bytes, ...], ids_col: str = "ids") -> DataFrame:
    """``rows`` with the column decoded: the bytes that the ids stand for."""
    shared = rows.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(t) for t in shared.value])
        letters, begins = np.frombuffer(b"".join(shared.value), np.uint8), np.cumsum(sizes) - sizes
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index(ids_col))
            ends, lo = np.append(0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())), 0
            while lo < len(batch):
                hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + CHARS, "right")) - 1)
                values = ids.slice(lo, hi - lo).flatten().to_numpy()
                size = sizes[values]
                at = np.append(0, np.cumsum(size))
                data = letters[np.arange(at[-1]) + np.repeat(begins[values] - at[:-1], size)]
                yield pa.RecordBatch.from_arrays([*batch.slice(lo, hi - lo).columns, cells(data, at[ends[lo: hi + 1] - ends[lo]])], [*batch.schema.names, "decoded"])
                lo = hi

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("decoded", T.BinaryType())]))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of what they decode to.

    The vocabulary lies in ``tokenizer_dir``, or where the environment's TOKENIZER_DIR says.
    """
    tokens = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rows = decode(encode(docs, tokens).drop("text"), tokens)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
