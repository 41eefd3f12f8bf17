"""Scores texts with a bigram language model held in log-frequency Bloom filters.

A filter stores how often words or word pairs occur, rounded down to a step of ``STEPS``: an
n-gram on step q is entered once for each step up to q. A count is read back by probing step
after step until one is missing. Filters are sized by what is entered, ``ROOM`` bits each. That
of words has them all, and so grows with the vocabulary (a few bytes a word). That of pairs has
those that make up at least about one part in ``FREQUENT_PAIRS`` of all tokens, and only their
upper steps; all other pairs are looked up by a shuffle, so none is lost in a large corpus.

The probability of a word is (1 - PAIR) times its share of all tokens plus PAIR times its
share of what follows the word before it. As in the baseline, half an occurrence is added to
every word, so a word that was never seen is less likely than any that was. A pair counts from
its second occurrence on: the first may be the very text that is scored.

So a score is the plain unigram baseline, which comes with it, plus what the pairs add. The
baseline uses exact counts: those of the most frequent words (at most ``FREQUENT``) are known
everywhere, all others are looked up by a shuffle too.

Defined cases: NULL and empty text is a single end token; rows with equal id and text are
scored alike; without training text every score is that of unknown words; an empty table gives
an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.blocks import dealt, gathered, pack, part_of, parts_of, unpack
from tablewright.llm.language import held_out
from tablewright.llm.words import Words, mix, pieces
from tablewright.session import ensure_checkpoint_dir
from tablewright.sources.tables import read_table

ROOM, PROBES, FREQUENT, FREQUENT_PAIRS, PAIR = 12, 3, 10_000, 1 << 26, 0.15
#: The smallest count of each step: 1, 2, 3, 4, 6, 8, 12, ...
STEPS = np.unique(np.ceil(1.5 ** np.arange(100)).astype(np.int64))
#: Stand for the end of a text, and for what comes before its first word.
END, BEGIN = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
PACKED = 1 << 21


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of all texts, each text's words and then END; where each text begins; the token before each."""
    first = words.first + np.arange(words.texts + 1)
    ids = np.insert(words.ids, words.first[1:], END)
    before = np.append(BEGIN, ids[:-1])
    before[first[:-1]] = BEGIN
    return ids, first, before


def pair_ids(before: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0xA0761D6478BD642F) + ids)


class FrequencyFilter:
    """Approximate counts of n-grams from step ``first`` on; part i of the fingerprints has its own range of bits."""

    def __init__(self, bits: np.ndarray, parts: int, first: int):
        self.bits, self.parts, self.first = bits, parts, first

    @staticmethod
    def cells(ids: np.ndarray, step: int | np.ndarray, size: int) -> Iterator[np.ndarray]:
        h = mix(ids + np.asarray(step, np.uint64) * np.uint64(0x8EBC6AF09C88C6E3))
        low, high = h & np.uint64(0xFFFFFFFF), h >> np.uint64(32) | np.uint64(1)
        for i in range(PROBES):
            yield ((low + np.uint64(i) * high & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)

    @staticmethod
    def segment(ids: np.ndarray, counts: np.ndarray, size: int, first: int) -> np.ndarray:
        """The bits of one part, from its n-grams."""
        bits = np.zeros(size, bool)
        steps = np.searchsorted(STEPS, counts, "right")
        for step in range(first, int(steps.max(initial=0)) + 1):
            for cell in FrequencyFilter.cells(ids[steps >= step], step, size):
                bits[cell] = True
        return np.packbits(bits, bitorder="little")

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """The middle of the step that each n-gram is on; 0 if it isn't entered."""
        size = len(self.bits) * 8 // self.parts
        step, alive, base = np.full(len(ids), self.first - 1), np.arange(len(ids)), part_of(ids, self.parts).astype(np.int64) * size
        while len(alive):
            kept = np.ones(len(alive), bool)
            for cell in self.cells(ids[alive], step[alive[0]] + 1, size):
                cell += base[alive]
                there = self.bits[cell >> 3] >> (cell & 7).astype(np.uint8) & 1 == 1
                kept &= there
            alive = alive[kept]
            step[alive] += 1
        return np.where(step >= self.first, (STEPS[step - 1] + STEPS[step] - 1) / 2, 0.0)


def ngram_counts(docs: DataFrame, parts: int) -> DataFrame:
    """(part, ids, counts, pair): exact counts of all words and all repeated word pairs of ``docs(text)``, packed by part."""
    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for _, _, words in pieces(batch.column(0), True):
                ids, first, before = tokens(words)
                yield ids, pair_ids(before, ids), np.full(words.texts, BEGIN)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, pairs, texts in gathered(both(batches), PACKED):
            for pair, found in enumerate((np.concatenate([ids, texts]), pairs)):
                found, n = np.unique(found, return_counts=True)
                rows = pack(part_of(found, parts), parts, {"ids": found, "counts": n.astype(np.uint32)})
                yield rows.append_column("pair", pa.array([pair] * len(rows), pa.int32()))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list] = [], []
        for batch in batches:
            for pair in (0, 1):
                held[pair].append(batch.filter(pa.array(batch.column(3).to_numpy() == pair)))
        for pair in (0, 1):
            x = unpack(held[pair], {"ids": np.uint64, "counts": np.uint32})
            if len(x["ids"]):
                order = np.argsort(x["ids"], kind="stable")
                ids, n = x["ids"][order], x["counts"][order].astype(np.int64)
                heads = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
                ids, n = ids[heads], np.add.reduceat(n, heads)
                often = n > 1 if pair else n > 0
                rows = pack(part_of(ids[often], parts), parts, {"ids": ids[often], "counts": n[often].astype(np.int64)})
                yield rows.append_column("pair", pa.array([pair] * len(rows), pa.int32()))

    packed = "part int, ids binary, counts binary, pair int"
    return dealt(docs.mapInArrow(own, packed), parts).mapInArrow(total, packed)


class Known:
    """Exact counts of some n-grams."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.n = ids[order], counts[order]

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """0 for all others."""
        if not len(self.ids):
            return np.zeros(len(ids), np.int64)
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return np.where(self.ids[at] == ids, self.n[at], 0)


class Model:
    """What every task needs for scoring: the filters, totals, and exact counts of the most frequent words."""

    def __init__(self, filter_: FrequencyFilter, pairs: FrequencyFilter, tokens_: int, distinct: int, texts: int, words: Known):
        self.filter, self.pairs, self.tokens, self.distinct, self.texts, self.words = filter_, pairs, tokens_, distinct, texts, words

    def pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        """Approximate counts of the pairs that the filter has; 0 for all others."""
        n = self.pairs.counts(pairs)
        return np.where(n >= STEPS[self.pairs.first], n, 0.0)  # the step before only guards against chance hits

    def word_counts(self, ids: np.ndarray) -> np.ndarray:
        """Exact counts of the most frequent words, approximate ones of all others."""
        n = self.words.counts(ids).astype(np.float64)
        n[(ids == END) | (ids == BEGIN)] = self.texts
        less = np.flatnonzero(n == 0)
        words, at = np.unique(ids[less], return_inverse=True)
        n[less] = self.filter.counts(words)[at]
        return n

    def weights(self, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """By what part each occurrence of a pair raises the probability that its second word has alone; 0 if the pair can't have occurred twice."""
        own, context = self.word_counts(ids), self.word_counts(before)
        alone = (own + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))
        return np.where(np.minimum(own, context) > 1, PAIR / (1 - PAIR) / np.maximum(context, 1) / alone, 0.0)


def train(counts: DataFrame, parts: int, texts: int) -> Model:
    """Build the model from packed counts; each part makes its own range of the filter."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in (batch.slice(i, 1) for i in range(len(batch))):
                x = unpack([one], {"ids": np.uint64, "counts": np.int64})
                n = x["counts"][x["ids"] != BEGIN]
                on, tokens_ = (np.bincount(np.searchsorted(STEPS, n, "right"), w, len(STEPS) + 1).astype(np.int64) for w in (None, n))
                at = np.flatnonzero(on)
                yield pa.RecordBatch.from_arrays([pa.array(one.column(3).to_pylist() * len(at), pa.int32()), *map(pa.array, (at, on[at], tokens_[at]))], ["pair", "step", "n", "tokens"])

    found = counts.mapInArrow(totals, "pair int, step long, n long, tokens long").groupBy("pair", "step").agg(F.sum("n").alias("n"), F.sum("tokens").alias("tokens")).collect()
    n, distinct = (sum(r[c] for r in found if not r.pair) for c in ("tokens", "n"))
    # pairs are entered from the step before the least one that counts
    firsts = 1, max(1, int(np.searchsorted(STEPS, n / FREQUENT_PAIRS)))
    sizes = [(sum(r.n * max(0, r.step - first + 1) for r in found if r.pair == pair) * ROOM // parts // 8 + 128) * 8 for pair, first in enumerate(firsts)]

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in (batch.slice(i, 1) for i in range(len(batch))):
                x, pair = unpack([one], {"ids": np.uint64, "counts": np.int64}), one.column(3)[0].as_py()
                often = (x["counts"] * FREQUENT >= n) & (x["ids"] != BEGIN) & (not pair)
                enter = x["counts"] >= (STEPS[firsts[1]] if pair else 1)
                bits = FrequencyFilter.segment(x["ids"][enter], x["counts"][enter], sizes[pair], firsts[pair])
                yield pa.RecordBatch.from_arrays([one.column(0), one.column(3), *(pa.array([v.tobytes()]) for v in (bits, x["ids"][often], x["counts"][often]))],
                                                 ["part", "pair", "bits", "ids", "counts"])

    bits, ids, own = [np.zeros(parts * size // 8, np.uint8) for size in sizes], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for row in counts.mapInArrow(segments, "part int, pair int, bits binary, ids binary, counts binary").toLocalIterator():
        size = sizes[row.pair] // 8
        bits[row.pair][row.part * size:][:size] = np.frombuffer(row.bits, np.uint8)
        ids.append(np.frombuffer(row.ids, np.uint64))
        own.append(np.frombuffer(row.counts, np.int64))
    filters = (FrequencyFilter(b, parts, first) for b, first in zip(bits, firsts, strict=True))
    return Model(*filters, n, distinct, texts, Known(np.concatenate(ids), np.concatenate(own)))


def looked_up(docs: DataFrame, counts: DataFrame, model, parts: int) -> DataFrame:
    """(row, logs, known, gain) for ``docs(row, text)``: over the less frequent words, sums of log10(count + 0.5) and of
    words seen in training; over the less frequent pairs, what they add to the score."""
    every_pair = model.value.pairs.first == 1  # the filter has all that occur twice

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        """Words with weight 0, and pairs with theirs."""
        for batch in batches:
            rows = batch.column(0).to_numpy().view(np.uint64)
            for lo, _, words in pieces(batch.column(1), True):
                keep = model.value.words.counts(words.ids) == 0
                if every_pair:
                    yield words.ids[keep], rows[lo + words.text_of_word()[keep]], np.zeros(keep.sum(), np.float32)
                    continue
                ids, first, before = tokens(words)
                pairs, weights = pair_ids(before, ids), model.value.weights(before, ids)
                asked = np.flatnonzero((weights > 0) & (model.value.pair_counts(pairs) == 0))
                text = np.repeat(np.arange(words.texts), np.diff(first))
                yield (np.concatenate([words.ids[keep], pairs[asked]]), np.concatenate([rows[lo + words.text_of_word()[keep]], rows[lo + text[asked]]]),
                       np.append(np.zeros(keep.sum(), np.float32), weights[asked].astype(np.float32)))

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for all_ids, all_rows, all_weights in gathered(rare(batches), PACKED):
            for pair in (0, 1):
                own = np.flatnonzero((all_weights > 0) == pair)
                if len(own):
                    part = part_of(all_ids[own], parts)
                    order = np.lexsort((all_rows[own], part))
                    own, part = own[order], part[order]
                    ids, rows = all_ids[own], all_rows[own]
                    head = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (part[1:] != part[:-1])))
                    x = pack(part, parts, {"low": ids.astype(np.uint32), "high": (ids >> np.uint64(32)).astype(np.uint32), "weights": all_weights[own]})
                    y = pack(part[head], parts, {"docs": rows[head], "runs": np.diff(np.append(head, len(ids))).astype(np.uint32)})
                    none = pa.nulls(len(x), pa.binary())
                    yield pa.RecordBatch.from_arrays([*x.columns[:3], x.column(3) if pair else none, *y.columns[1:], none, none, pa.array([pair] * len(x), pa.int32())], names)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list] = [], []
        for batch in batches:
            for pair in (0, 1):
                held[pair].append(batch.filter(pa.array(batch.column(8).to_numpy() == pair)))
        for pair in (0, 1):
            x = unpack(held[pair], {"low": np.uint32, "high": np.uint32, "weights": np.float32, "docs": np.uint64, "runs": np.uint32, "ids": np.uint64, "counts": np.int64})
            held[pair].clear()
            if len(x["docs"]):
                ids = x["high"].astype(np.uint64) << np.uint64(32) | x["low"]
                n = Known(x["ids"], x["counts"]).counts(ids)
                heads = np.cumsum(x["runs"], dtype=np.int64) - x["runs"]
                none = np.zeros(len(heads))
                logs, gain = (none, np.add.reduceat(np.log10(1 + n * x["weights"].astype(np.float64)), heads)) if pair else (np.add.reduceat(np.log10(n + 0.5), heads), none)
                known = none.astype(np.int64) if pair else np.add.reduceat((n > 0).astype(np.int64), heads)
                some = np.flatnonzero((gain > 0) | (not pair))
                docs = x["docs"][some]
                yield pack(part_of(mix(docs), parts), parts, {"docs": docs, "logs": logs[some], "known": known[some], "gain": gain[some]})

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x = unpack(batches, {"docs": np.uint64, "logs": np.float64, "known": np.int64, "gain": np.float64})
        if len(x["docs"]):
            order = np.argsort(x["docs"], kind="stable")
            docs = x.pop("docs")[order]
            heads = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
            sums = [np.add.reduceat(v[order], heads) for v in x.values()]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (docs[heads].view(np.int64), *sums)], ["row", *x])

    names = ["part", "low", "high", "weights", "docs", "runs", "ids", "counts", "pair"]
    none = F.lit(None).cast("binary")
    table = (counts.filter("pair = 0") if every_pair else counts).select("part", *(none.alias(c) for c in names[1:6]), "ids", "counts", "pair")
    columns = ", ".join(f"{c} {'int' if c in ('part', 'pair') else 'binary'}" for c in names)
    # Answers travel packed by the part of their document, as the questions do by that of their n-gram.
    answers = dealt(docs.mapInArrow(asked, columns).union(table), parts).mapInArrow(answer, "part int, docs binary, logs binary, known binary, gain binary")
    return dealt(answers, parts).mapInArrow(total, "row long, logs double, known long, gain double")


def scored(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``, learned from the texts of ``training``."""
    ensure_checkpoint_dir(docs.sparkSession)
    parts = parts_of(docs.sparkSession)
    counts = ngram_counts(training.select(text_col), parts).checkpoint()
    trained = train(counts, parts, training.count())
    model = docs.sparkSession.sparkContext.broadcast(trained)
    keyed = docs.select(F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"), F.col(id_col))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, words in pieces(batch.column(1), True):
                ids, first, before = tokens(words)
                n = model.value.words.counts(ids)
                n[first[1:] - 1] = model.value.texts
                pairs = model.value.pair_counts(pair_ids(before, ids))
                often, gain = np.flatnonzero(pairs), np.zeros(len(ids))
                gain[often] = np.log10(1 + pairs[often] * model.value.weights(before[often], ids[often]))
                values = (np.diff(first), *(np.add.reduceat(x, first[:-1]) for x in ((n > 0).astype(np.int64), np.log10(n + 0.5) * ((n > 0) | (ids == END)), gain)))
                own = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(2), *map(pa.array, values)], ["row", "id", "n_tokens", "often", "own_logs", "own_gain"])

    kind = keyed.schema[2].dataType.simpleString()
    rows = keyed.mapInArrow(score, f"row long, id {kind}, n_tokens long, often long, own_logs double, own_gain double").checkpoint()
    others = looked_up(keyed.select("row", "text"), counts, model, parts)
    copies = rows.groupBy("row").agg(F.count("*").alias("copies"))  # equal rows are looked up together
    others = others.join(copies, "row").select("row", *((F.col(c) / F.col("copies")).alias(c) for c in ("logs", "gain")), (F.col("known") / F.col("copies")).cast("long").alias("known"))
    scale = float(np.log10(trained.tokens + 0.5 * (trained.distinct + 1)))
    zero = F.lit(0)
    found = rows.join(others, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("often") + F.coalesce("known", zero)).alias("n_known"),
        F.lit(trained.tokens).cast("long").alias("train_tokens"),
        (F.col("own_logs") + F.coalesce("logs", zero) - F.col("n_tokens") * scale).alias("base_score"), (F.col("own_gain") + F.coalesce("gain", zero)).alias("gain"))
    # a token has as many known contexts before it as there are known tokens: each text's end is as known as its beginning
    return found.withColumn("score", F.col("base_score") + F.col("n_known") * float(np.log10(1 - PAIR)) + F.col("gain")).drop("gain")


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    found = scored(docs, docs.filter(~held_out(1, 5)))
    return found.select("doc_id", held_out(1, 5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
