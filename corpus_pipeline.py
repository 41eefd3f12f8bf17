"""Turns a raw document corpus into tokens for training a language model.

Every stage takes (spark, docs, sf_dir) and works on all that the stage before it kept:
documents without a recognisable language go; of near-duplicates one stays; passages that
occur more than once are cut out; documents that hold benchmark items go; the rest is tokenized.
Documents need the columns doc_id, text and lang; all others may have any name and are kept.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import bpe, contamination, jaccard, language, substrings
from tablewright.session import state_root
from tablewright.sources.tables import read_table

#: A document is rejected if the probability of its likeliest language is lower than this.
SURE = 0.5


def folded(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all columns but the text in one, where their names clash with nothing that a stage adds."""
    rest = [docs["`" + c.replace("`", "``") + "`"] for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", F.struct(*rest).alias("rest"))


def unfolded(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``found`` with the columns of ``docs``."""
    return found.select(*(F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; all of them if none has a label to learn from."""
    model = language.fit_languages(docs.select("text", "lang"))
    if not model.classes:
        return docs
    found = language.with_language(folded(docs), model)
    return unfolded(found.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= SURE)), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return unfolded(jaccard.without_near_duplicates(folded(docs)), docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the words of passages that start anywhere else too."""
    found = substrings.without_repeats(folded(docs))
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    found = unfolded(found.withColumn("text", text), docs)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return unfolded(contamination.without_leaks(folded(docs), read_table(spark, sf_dir, "benchmark")), docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as token ids instead of text: their other columns, then ids and n_tokens, which replace columns of that name."""
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    others = [F.col("rest").getField(c).alias(c) for c in docs.columns if c not in ("text", "ids", "n_tokens")]
    return bpe.encode(folded(docs), tokens).select(*others, "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("substring dedup", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_items),
    ("byte-level BPE", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored in the session's shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{state_root(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
