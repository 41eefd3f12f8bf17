"""Language identification: sparse logistic regression on TF-IDF weighted character n-grams.

Document frequencies cover every labelled text; the classifier is fitted on a bounded sample
with equal shares of the languages (``SAMPLE``). A text's value for an n-gram is its share of
the text's n-grams times log inverse document frequency, over all of the text.

Defined cases: NULL text and text without a letter get ``und`` and score 0; rows without a
label only count as rows to predict; without any labelled row everything is ``und``; repeated
rows count as often as they occur; other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.ftrl import LinearModel, fit
from tablewright.llm.words import PIECE_BYTES, text_bytes
from tablewright.sources.tables import read_table

UNKNOWN, FEATURES, SAMPLE = "und", 1 << 16, 4000
#: Values are shares of a text and so are small; this brings them near 1.
SCALE = 50.0

_plane = [chr(i).lower() if chr(i).isalpha() else " " for i in range(1 << 16)]
#: Lower-case letters of the basic plane; anything that is no letter becomes a space.
LETTER = np.array([ord(x) if len(x) == 1 else ord(x[0]) for x in _plane], np.uint32)


def letters(chars: np.ndarray) -> np.ndarray:
    """Code points with everything that is no letter as a space."""
    found, rest = LETTER[np.minimum(chars, LETTER.size - 1)], chars >= LETTER.size
    if rest.any():
        kinds, at = np.unique(chars[rest], return_inverse=True)
        found[rest] = np.array([c if chr(c).isalpha() else 32 for c in kinds], np.uint32)[at]
    return found


def ngrams(texts: pa.Array) -> Iterator[tuple[int, int, list[np.ndarray], np.ndarray]]:
    """Texts lo:hi, where each begins among their characters, and per length of 1 to 3 the
    feature of the n-gram that begins at each character; 0 stands for none."""
    data, ends = text_bytes(texts)
    lo = 0
    while lo < len(ends) - 1:
        hi = min(max(int(np.searchsorted(ends, ends[lo] + PIECE_BYTES // 2, "right")) - 1, lo + 1), lo + 256, len(ends) - 1)
        own = data[ends[lo]: ends[hi]]
        chars = np.frombuffer(own.tobytes().decode().encode("utf-32-le"), np.uint32)
        chars = letters(chars)
        first = np.append(0, np.cumsum((own & 0xC0) != 0x80))[ends[lo: hi + 1] - ends[lo]]
        left, blank = first[1:], chars == 32
        keys, ids = np.zeros(len(chars), np.uint32), []
        for n in range(3):
            keys[: len(chars) - n] += chars[n:] + np.uint32(n)
            keys *= np.uint32(0x9E3779B1)
            keys ^= keys >> np.uint32(15)
            if n:
                blank[: len(chars) - n] &= chars[n:] == 32
            feature = np.maximum(keys * np.uint32(0x85EBCA6B) >> np.uint32(16), 1).astype(np.intp)
            feature[blank] = 0
            for i in range(1, n + 1):  # these reach into the next text
                feature[left[left >= i] - i] = 0
            ids.append(feature)
        yield lo, hi, ids, first
        lo = hi


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts, and of those that have each feature."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, docs = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for lo, hi, ids, first in ngrams(batch.column(0)):
                seen, text = np.zeros((hi - lo) * FEATURES, np.uint8), np.repeat(np.arange(hi - lo) * FEATURES, np.diff(first))
                for feature in ids:
                    seen[text + feature] = 1
                total += np.add.reduce(seen.reshape(-1, FEATURES), axis=0, dtype=np.uint16)
                docs += hi - lo
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(total[at], docs))], ["feature", "n"])

    found = texts.mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    at, n = found["feature"].to_numpy(), found["n"].to_numpy()
    out = np.zeros(FEATURES)
    out[at[at >= 0]] = n[at >= 0]
    return int(n[at < 0].sum()), out


def fit_languages(labelled: DataFrame, sample: int = SAMPLE) -> LinearModel:
    """A model from ``labelled(text, lang)``; its weights include the inverse document frequencies."""
    labelled = labelled.filter("text is not null and lang is not null")
    docs, df = document_frequencies(labelled.select("text"))
    idf = np.log((1 + docs) / (1 + df)) + 1
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    chosen = F.lit(False)
    for lang, n in counts.items():
        chosen = chosen | ((F.col("lang") == lang) & (chance < int(1_000_000 * min(1.0, sample / len(counts) / n))))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, ids, first in ngrams(batch.column(0)):
                text = np.repeat(np.arange(hi - lo) * FEATURES, np.diff(first))
                keys, n = np.unique(np.concatenate([text[x > 0] + x[x > 0] for x in ids]), return_counts=True)
                at = np.searchsorted(keys // FEATURES, np.arange(hi - lo + 1))
                rows = [(keys[a:b] % FEATURES, n[a:b] / max(1, n[a:b].sum())) for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(lo, hi - lo), pa.array([x.astype(np.int32) for x, _ in rows], pa.list_(pa.int32())),
                                                  pa.array([y.astype(np.float32) for _, y in rows], pa.list_(pa.float32()))], ["lang", "ids", "share"])

    some = labelled.filter(chosen).select("text", "lang").distinct()  # copies of a text would crowd out the rest
    rows = some.mapInArrow(features, "lang string, ids array<int>, share array<float>").orderBy(F.xxhash64("ids", "share")).toArrow()
    examples = [(at.values.to_numpy(), x.values.to_numpy() * idf[at.values.to_numpy()] * SCALE) for at, x in zip(rows["ids"], rows["share"], strict=True)]
    model = fit(examples, rows["lang"].to_pylist(), FEATURES)
    model.weights = (model.weights * idf[:, None] * SCALE).astype(np.float32)
    model.weights[0] = 0
    return model


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    out, full = np.zeros(len(first) - 1), np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = np.add.reduceat(values, first[full])
    return out


def with_language(docs: DataFrame, model: LinearModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns lang_pred and score, the calibrated probability of that language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weights = [np.ascontiguousarray(w, np.float64) for w in model.weights.T]
        for batch in batches:
            for lo, hi, ids, first in ngrams(batch.column(batch.schema.get_field_index(text_col))):
                n = sums_by_text(sum((x > 0).astype(np.float64) for x in ids), first)
                lang, score = np.full(hi - lo, UNKNOWN, object), np.zeros(hi - lo)
                if model.classes:
                    sums = np.stack([sums_by_text(sum(w[x] for x in ids), first) for w in weights], axis=1)
                    p = model.probabilities(sums / np.maximum(n, 1)[:, None])
                    lang = np.where(n > 0, np.array(model.classes, object)[p.argmax(axis=1)], UNKNOWN)
                    score = np.where(n > 0, p.max(axis=1), 0.0)
                own = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(lang, pa.string()), pa.array(score)], [*own.schema.names, "lang_pred", "score"])

    more = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.mapInArrow(predict, T.StructType([*docs.schema.fields, *more]))


def held_out(fold: int, folds: int, id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of training: one fold of the ids' checksums; rows without an id are in none."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.filter(~held_out(2, 4)).select("text", "lang"))
    return with_language(docs.select("doc_id", held_out(2, 4).alias("held_out"), "text"), model).drop("text")
