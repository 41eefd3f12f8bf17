"""The corpus pipeline on documents whose extra columns have the names that its stages use."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.llm import language

CLASHING = ["score", "lang_pred", "n_removed", "n_words", "kept", "_row", "row", "rest", "_starts", "a.b"]


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    return docs.select("*", *(F.lit(c).alias(c) for c in CLASHING))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_all_columns(spark, small_dir, docs, name, stage):
    kept = stage(spark, docs, small_dir)
    assert kept.columns == docs.columns and [f.dataType for f in kept.schema] == [f.dataType for f in docs.schema]
    rows = kept.select("doc_id", *(f"`{c}`" for c in CLASHING)).collect()
    assert 0 < len(rows) <= docs.count() and all(list(r[1:]) == CLASHING for r in rows)
    assert stage(spark, docs.limit(0), small_dir).count() == 0


def test_documents_without_labels_stay(spark, small_dir, docs):
    bare = docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang"))
    assert corpus_pipeline.known_language(spark, bare, small_dir).count() == docs.count()
    assert corpus_pipeline.without_repeated_passages(spark, bare, small_dir).columns == bare.columns


def test_symbols_beyond_the_basic_plane_are_no_letters(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de")] * 5, "text string, lang string")
    rows = spark.createDataFrame([("\U0001F600\U0001F600",), ("the dog \U0001F600",), ("\U00020000\U00020001",)], "text string")
    found = [r.lang_pred for r in language.with_language(rows, language.fit_languages(labelled)).collect()]
    assert found[:2] == [language.UNKNOWN, "en"] and found[2] != language.UNKNOWN
