"""Toxicity scores that see through disguised spelling.

A disguised stretch of text (symbols or digits standing for letters, letters set apart, letters
repeated) is a lattice of the letters it may stand for. Viterbi decoding picks the likeliest
reading under a character trigram model of the whole corpus. The restored text is then scored:
a logistic regression over the words and word beginnings that mark toxic documents.

The trigram model counts all texts. The classifier is fitted on a bounded sample (``SAMPLE``
documents of each label), and keeps at most ``MARKERS`` words and beginnings.

Defined cases: NULL and empty text has no marker and gets the lowest score; without labelled
rows of both kinds every score is 0; documents with several labels count as toxic if one says
so; repeated rows are scored alike; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.ftrl import LinearModel, fit
from tablewright.llm.language import held_out
from tablewright.llm.words import Words, pieces, text_bytes
from tablewright.session import ensure_checkpoint_dir
from tablewright.sources.tables import read_table

SAMPLE, MARKERS, TOXIC_FROM = 4000, 4000, 0.3
#: How many times likelier a marker is in toxic documents, at least, and in how many it occurs.
LIKELIER, LEAST = 4.0, 4
BEGINNINGS = (4, 5, 6, 8)
#: Letters that a symbol or digit is used for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Log-probability of a disguise, and of a character without meaning.
DISGUISED, MEANINGLESS = np.log(0.1), np.log(1e-5)
NOISY = re.compile(r"[0-9@$!|+]+[a-z]|([a-z])\1\1|(?<!\S)[a-z0-9@$!|+](?:[ .*_-][a-z0-9@$!|+]){3,}(?!\S)")
#: Letters a-z as 1 to 26, everything else as 0; and lower case with punctuation as spaces.
LETTER = np.zeros(256, np.int64)
LETTER[97:123] = LETTER[65:91] = np.arange(1, 27)
PLAIN = np.array([ord(chr(i).lower()) if i > 127 or chr(i).isalnum() else 32 for i in range(128)] + list(range(128, 256)), np.uint8)


def letter_model(texts: DataFrame) -> np.ndarray:
    """Log-probability of a letter after two others, 27 x 27 x 27; 0 stands for a gap between words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27 ** 3, np.int64)
        for batch in batches:
            data, _ = text_bytes(batch.column(0))
            for lo in range(0, len(data), 1 << 20):
                x = LETTER[data[lo: lo + (1 << 20) + 2]]
                total += np.bincount(x[:-2] * 729 + x[1:-1] * 27 + x[2:], minlength=27 ** 3) if len(x) > 2 else 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(27 ** 3)), pa.array(total)], ["letters", "n"])

    found = texts.mapInArrow(count, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n")).toArrow()
    n = np.full(27 ** 3, 0.1)
    n[found["letters"].to_numpy()] += found["n"].to_numpy()
    n = n.reshape(27, 27, 27)
    return np.log(n / n.sum(axis=2, keepdims=True))


def read_noisy(span: str, model: list) -> str:
    """The likeliest letters behind a disguised span."""
    paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    for char, run in groupby(span):
        again = sum(1 for _ in run) > 1
        readings = [(char, 0.0)] if "a" <= char <= "z" else [(c, DISGUISED) for c in STANDS_FOR.get(char, "")] + [("", MEANINGLESS)]
        readings += [(c + c, cost) for c, cost in readings if c and again]
        ahead: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            for letters, cost in readings:
                x, y, now = a, b, score + cost
                for c in letters:
                    z = ord(c) - 96
                    now += model[x][y][z]
                    x, y = y, z
                if now > ahead.get((x, y), (-np.inf, ""))[0]:
                    ahead[x, y] = (now, text + letters)
        paths = ahead
    return max((score + model[a][b][0], text) for (a, b), (score, text) in paths.items())[1]


def restored(text: str, model: list, known: dict[str, str]) -> str:
    """``text`` in lower case with its disguised words read."""
    text = text.lower()
    out, at = [], 0
    for found in NOISY.finditer(text):
        if found.start() < at:
            continue
        begin, end = found.span()
        while begin > at and not text[begin - 1].isspace():
            begin -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        span = text[begin:end]
        if span not in known:
            if len(known) > 100_000:
                known.clear()
            known[span] = read_noisy(span, model)
        out += [text[at:begin], known[span]]
        at = end
    return "".join([*out, text[at:]]) if out else text


def features(texts: pa.Array, model: list, known: dict[str, str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Texts lo:hi, and the words and word beginnings of the restored texts with the text each is in."""
    lo = 0
    for step in range(0, len(texts), 256):
        own = pa.array([restored(x or "", model, known) for x in texts.slice(step, 256).to_pylist()], pa.string())
        data, ends = text_bytes(own)
        data = PLAIN[data]
        keep = np.append(True, data[1:] != data[:-1]) if len(data) else np.zeros(0, bool)  # repeated letters count once
        ends = np.append(0, np.cumsum(keep))[ends]
        words = Words(data[keep], ends, False)
        ids = [words.ids, *(words.beginnings(n) for n in BEGINNINGS)]
        yield lo, lo + len(own), np.concatenate(ids), np.tile(words.text_of_word(), len(ids))
        lo += len(own)


class ToxicityModel:
    def __init__(self, letters: np.ndarray, markers: np.ndarray, linear: LinearModel | None):
        self.letters, self.markers, self.linear = letters.tolist(), markers, linear
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(markers & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def marked(self, texts: pa.Array, known: dict[str, str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Texts lo:hi, and which markers occur in which text, each pair once."""
        for lo, hi, ids, text in features(texts, self.letters, known):
            likely = np.flatnonzero(self.maybe[(ids & np.uint64((1 << 20) - 1)).astype(np.int64)])
            at = np.searchsorted(self.markers, ids[likely])
            hit = self.markers[np.minimum(at, len(self.markers) - 1)] == ids[likely] if len(self.markers) else np.zeros(0, bool)
            pairs = np.unique(text[likely[hit]] * (len(self.markers) + 1) + at[hit])
            yield lo, hi, pairs // (len(self.markers) + 1), pairs % (len(self.markers) + 1)


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """(text, toxic) of about ``SAMPLE`` different texts per label, and how many texts each label has.

    The draw looks at ids and hashes only; the texts of what it picks, and no others, are fetched then.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("hash")).join(labels, "doc_id").groupBy("hash").agg(
        F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
    size = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, SAMPLE / size.get(1, 1))).otherwise(min(1.0, SAMPLE / size.get(0, 1)))
    picked = texts.filter(F.pmod("hash", F.lit(1_000_000)) < share * 1_000_000).select("doc_id", "toxic")
    return docs.join(F.broadcast(picked), "doc_id").select("text", "toxic"), size


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn spelling from all of ``docs(doc_id, text)`` and toxicity from those that ``labels(doc_id, toxic)`` names."""
    letters = letter_model(docs.select("text"))
    some, size = labelled_sample(docs, labels)
    if not size.get(0) or not size.get(1):
        return ToxicityModel(letters, np.zeros(0, np.uint64), None)
    model, some = letters.tolist(), some.checkpoint()

    def occurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for lo, _, ids, text in features(batch.column(0), model, {}):
                for label in (0, 1):
                    own = np.flatnonzero(toxic[lo + text] == label)
                    order = np.lexsort((text[own], ids[own]))
                    x, y = ids[own][order], text[own][order]
                    new = np.append(True, (x[1:] != x[:-1]) | (y[1:] != y[:-1])) if len(x) else np.zeros(0, bool)
                    found, n = np.unique(x[new], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n * label), pa.array(n * (1 - label))], ["id", "bad", "good"])

    totals = {r["toxic"]: r["count"] for r in some.groupBy("toxic").count().collect()}
    ratio = (F.col("bad") + 0.5) / (totals.get(1, 0) + 1) / ((F.col("good") + 0.5) / (totals.get(0, 0) + 1))
    chosen = (some.mapInArrow(occurring, "id long, bad long, good long").groupBy("id").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
              .filter((F.col("bad") >= LEAST) & (ratio >= LIKELIER)).orderBy((F.col("bad") * F.log(ratio)).desc(), "id").limit(MARKERS))
    result = ToxicityModel(letters, np.sort(chosen.toArrow()["id"].to_numpy().view(np.uint64)), None)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, text, marker in result.marked(batch.column(0), {}):
                cut = np.searchsorted(text, np.arange(hi - lo + 1))
                rows = [marker[a:b] for a, b in zip(cut[:-1], cut[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(lo, hi - lo).cast(pa.int32()), pa.array(rows, pa.list_(pa.int64()))], ["toxic", "markers"])

    rows = some.mapInArrow(examples, "toxic int, markers array<long>").orderBy(F.xxhash64("markers", "toxic")).toArrow()
    bias = len(result.markers)
    found = [np.append(x.values.to_numpy(), bias) for x in rows["markers"]]
    result.linear = fit([(x, np.ones(len(x))) for x in found], rows["toxic"].to_pylist(), bias + 1, passes=20, alpha=1.0, l1=0.05, l2=0.001)
    # the sample holds more toxic documents than the corpus does
    share = np.log(size[1] / size[0]) - np.log(totals[1] / totals[0])
    result.linear.weights[bias] += np.array([0, share * result.linear.temperature], np.float32)
    return result


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(id, score) for ``docs(id, text)``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        for batch in batches:
            for lo, hi, text, marker in model.marked(batch.column(1), known):
                score = np.zeros(hi - lo)
                if model.linear:
                    sums = np.stack([np.bincount(text, w[marker], hi - lo) + w[-1] for w in model.linear.weights.T], axis=1)
                    score = model.linear.probabilities(sums)[:, 1]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(score)], ["id", "score"])

    return docs.mapInArrow(run, f"id {docs.schema[0].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labels."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~held_out(2, 4) & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = fit_toxicity(docs, labels)
    found = with_toxicity(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out(2, 4).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
