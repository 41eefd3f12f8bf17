"""Scores and labels: exact baselines, held-out accuracy, and odd rows."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from tablewright.llm import fluency, language, pages, toxicity

ODD = [(1, None, "a", 1), (2, "", "b", 1), (3, "123 ... !!", None, 1), (None, "the end of it", "a", 1), (5, "the end of it", "a", 1), (5, "the end of it", "a", 1)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, lang string, row int")


def test_baseline_is_exact_and_the_model_beats_it(spark, odd):
    training = spark.createDataFrame([("the end of it all",), ("The END of days",), (None,)] * 3, "text string")
    count = collections.Counter(w for t in ("the end of it all", "the end of days", "") for w in [*t.split(), 0] for _ in range(3))
    n, v = sum(count.values()), len(count)
    rows = fluency.scored(odd, training).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        text = next(t for i, t, *_ in ODD if i == r.doc_id)
        words = [*(text or "").split(), 0]
        base = sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in count for w in words), n)
        assert abs(r.base_score - base) < 1e-9 and r.score <= 0
    assert all(r.score > r.base_score for r in rows if r.doc_id == 5)
    assert fluency.scored(odd.limit(0), training).count() == 0


@pytest.mark.parametrize("everywhere", [1, 1 << 26])
def test_no_ngram_is_lost_however_few_are_known_everywhere(spark, monkeypatch, everywhere):
    monkeypatch.setattr(fluency, "FREQUENT", everywhere)
    monkeypatch.setattr(fluency, "FREQUENT_PAIRS", everywhere)
    texts = ["a b c", "a b d", "c a b", "d e"]
    count, pairs = collections.Counter(), collections.Counter()
    for t in texts:
        words = ["<", *t.split(), ">"]
        count.update(words)
        pairs.update(zip(words, words[1:], strict=False))
    n = sum(count.values()) - len(texts)
    for r in fluency.scored(spark.createDataFrame(enumerate([*texts, "b a x b", ""]), "doc_id long, text string"), spark.createDataFrame([(t,) for t in texts], "text string")).collect():
        words, score = ["<", *[*texts, "b a x b", ""][r.doc_id].split(), ">"], 0.0
        for a, b in zip(words, words[1:], strict=False):
            alone, both = (count[b] + 0.5) / (n + 0.5 * len(count)), pairs[a, b] if pairs[a, b] > 1 else 0
            score += math.log10(0.85 * alone + 0.15 * both / count[a] if count[a] else alone)
        assert abs(r.score - score) < 0.05 * len(words) if everywhere == 1 else abs(r.score - score) < 1e-5


def test_garbled_text_scores_below_clean_text(spark, small_dir):
    docs = spark.read.parquet(small_dir + "/documents.parquet").select("doc_id", "text").filter("length(text) > 200")
    # words spelt backwards and marked, made up for the test
    garbled = docs.withColumn("text", F.regexp_replace(F.reverse("text"), r"(\S+)", "$1q#"))
    clean, worse = ({r.doc_id: r for r in fluency.scored(x, docs).collect()} for x in (docs, garbled))
    assert all(clean[i].n_tokens == worse[i].n_tokens and clean[i].score > worse[i].score for i in clean)


def test_languages_of_held_out_documents(spark, data_root):
    folder = data_root + "/sf0.01"
    truth = spark.read.parquet(folder + "/documents.parquet").select("doc_id", "lang")
    held = language.document_languages(spark, folder).filter("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in held) / len(held) > 0.97
    assert all(0 <= r.score <= 1 for r in held)


def test_texts_without_letters_have_no_language(spark, odd):
    model = language.fit_languages(spark.createDataFrame([("the cat", "en"), ("le chat", "fr"), (None, "fr"), ("x", None)] * 5, "text string, lang string"))
    rows = language.with_language(odd, model).collect()
    assert len(rows) == len(ODD) and all((r.lang_pred == "und") == (r.doc_id in (1, 2, 3)) for r in rows)
    untrained = language.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language.with_language(odd, untrained).collect()} == {"und"}


def test_toxicity_of_held_out_and_disguised_texts(spark, data_root):
    folder = data_root + "/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), labels.filter("doc_id % 4 <> 2").select("doc_id", "toxic"))
    held = docs.join(labels.filter("doc_id % 4 = 2"), "doc_id")
    score = {r.id: r.score for r in toxicity.with_toxicity(held.select("doc_id", "text"), model).collect()}
    truth = {r.doc_id: r.toxic for r in held.select("doc_id", "toxic").collect()}
    said = {i for i, s in score.items() if s >= toxicity.TOXIC_FROM}
    right = sum(truth[i] for i in said)
    assert right / len(said) > 0.9 and right / sum(truth.values()) > 0.85
    # disguised insults, made up for the test
    spelt = ["idiot", "1d10t", "i d i o t", "iiidiooot", "$tup1d", "m0r0n"]
    assert [toxicity.restored(x, model.letters, {}) for x in spelt[:4]] == ["idiot"] * 4
    rows = spark.createDataFrame([(i, f"and {x} the heat") for i, x in enumerate(spelt)] + [(90, None), (91, ""), (92, "the heat")], "doc_id long, text string")
    scores = {r.id: r.score for r in toxicity.with_toxicity(rows, model).collect()}
    assert all(scores[i] > 0.3 for i in range(len(spelt))) and max(scores[i] for i in (90, 91, 92)) < 0.3


def test_main_text_of_other_layouts(spark, data_root):
    found = spark.read.parquet(data_root + "/sf0.01/pages.parquet").limit(150).select("html").collect()
    model = pages.fit_blocks([r.html for r in found])
    page = """<html><head><title>T</title></head><body><div class="menu"><a href=x>Home</a> <a>News</a></div>
      <div class="post-content"><h1>A big&nbsp; title</h1><p>First &amp; long paragraph of the story,
      which goes on for a good while.<p>Another paragraph with <b>bo</b>ld words, and so on and on.</div>
      <div class="comments"><p>I really like this article, it is the best one that I have read.</p></div>
      <script>var a = "</p>";</script><footer>&copy; all</footer></body></html>"""
    rows = pages.main_texts(spark.createDataFrame([(1, page), (1, page), (2, None), (3, ""), (4, "<p")], "page_id int, html string"), model).collect()
    article = "A big title\nFirst & long paragraph of the story, which goes on for a good while.\nAnother paragraph with bold words, and so on and on."
    assert sorted((r.page_id, r.text) for r in rows)[:2] == [(1, article)] * 2 and all(not r.text for r in rows if r.page_id in (2, 3))


@pytest.mark.parametrize("start", ["<head><title>T</title><script>'<p>'</script><body>", "<head><title>T</title>", "<svg/>", "<svg viewBox='0 0 1 1' />", "<svg>", "<select>",
                                   "<iframe src=x>", "<noscript>", "<template>", "<textarea>", "<select><option>T</select>", "<svg><text>T</text></svg>", "<select><p></p><select>T</select>"])
def test_text_after_elements_without_an_end_tag(start):
    assert [b.text for b in pages.leaf_blocks(f"<html>{start}<p>The story.</p><p>Its end.</p>")] == ["The story.", "Its end."]
    assert [b.text for b in pages.leaf_blocks("<p>The story.</p><script>var a = 1;<p>no text</p>")] == ["The story."]


def test_long_pages_are_learned_from(spark, tmp_path):
    menu, story = "<li><a href=x>Menu</a></li>" * 300, "<p>A sentence of the story that goes on for quite a while.</p>" * 400
    rows = [(i, "u", f"<body><nav><ul>{menu}</ul></nav><article>{story}</article><footer>{i}</footer>") for i in range(8)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = pages.page_texts(spark, str(tmp_path)).collect()
    assert len(found) == 8 and all(r.text.count("story") == 400 and "Menu" not in r.text for r in found)
