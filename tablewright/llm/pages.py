"""Main text of web pages: a linear-chain conditional random field over the leaf blocks of the DOM.

A leaf block is a stretch of text between block-level tags. Its features are the tags and the
class and id words of its ancestors, and its length, links and punctuation. Viterbi decoding
finds the likeliest labels of all blocks of a page together; the main blocks make its text.

The model learns from pages that say what their article is, by an ``article`` or ``main``
element. Since other sites mark the same parts differently, every training page is also
used in other dresses: with its containers renamed to what such parts are commonly called
(``DRESSES``), nested in each other, or unmarked.

Defined cases: NULL and empty html, and pages without a main block, give empty text; unclosed
and stray tags are tolerated; without any page to learn from, no block is main; repeated pages
give repeated rows; other columns are ignored.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.sources.tables import read_table

SAMPLE, COPIES, STEPS = 200, 4, 100
#: The model learns from at most so many blocks in a row of each page, which bounds its memory.
STRETCH = 200
#: Only comments, scripts and styles run to the end of the page if they aren't closed; of other elements without
#: text of the page, just the tag goes then. The head needs no end tag, so its elements are left out one by one.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>"
                 r"|<(title|noscript|iframe|textarea|select)\b(?:(?!<\2\b).)*?</\2\s*>|<(template|svg)\b.*?</\3\s*>"
                 r"|<(/?)([a-z][a-z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that begin and end a block of text, and those that have no end tag.
BLOCKS = set("address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
#: What the main part and the other parts of pages are called, as tag or as tag.name.
DRESSES = {
    "main": "article main div.article div.post div.entry div.content div.story section.article div.body div.text section.main div.main section.content".split(),
    "other": "nav footer aside form header menu div.nav div.navigation div.menu div.breadcrumb div.sidebar div.widget div.footer div.header div.ad div.ads "
             "div.advert div.banner div.sponsor div.promo div.cookie div.consent div.notice div.alert div.comment div.comments section.comments ol.comments "
             "ul.comments div.reply div.replies div.disqus div.related div.recommended div.share div.social div.newsletter div.subscribe div.signup div.login "
             "div.form div.popup div.modal div.copyright div.legal div.tags div.pagination div.masthead div.toolbar div.search div.author".split(),
}
KNOWN = sorted({x for names in DRESSES.values() for name in names for x in ("<" + name.split(".")[0], *name.split(".")[1:])}
               | {"<" + x for x in "h1 h2 h3 p li td a blockquote pre figcaption button label dd".split()})
TEXT = ["any", "words>2", "words>8", "words>20", "words>50", "links>0", "links>half", "sentence", "©"]
FEATURE = {name: i for i, name in enumerate([*KNOWN, *TEXT])}


@dataclass
class Block:
    """A leaf block: its text, the names of each ancestor from the outside in, and how much of it is linked."""

    text: str
    path: list[tuple[str, ...]]
    linked: float


def leaf_blocks(page: str) -> list[Block]:
    blocks: list[Block] = []
    path: list[tuple[str, ...]] = []
    texts: list[str] = []
    linked, anchors, at = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            blocks.append(Block(text, list(path), linked / len(text)))
        texts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            texts.append(text)
            linked += len(text) if anchors else 0

    for found in TAG.finditer(page):
        add(page[at: found.start()])
        at = found.end()
        tag = (found[5] or "").lower()
        if tag == "a":
            anchors = max(0, anchors + (-1 if found[4] else 1))
        elif tag == "br":
            texts.append(" ")
        elif tag in BLOCKS:
            end_block()
            name = "<" + tag
            if found[4]:
                for i in range(len(path) - 1, -1, -1):
                    if path[i][0] == name:
                        del path[i:]
                        anchors = 0
                        break
            elif tag not in EMPTY:
                if path and path[-1][0] in ("<p", name if tag in ("li", "dd", "dt", "td", "th", "tr", "option") else "<p"):
                    path.pop()
                words = [w.lower() for x in NAMES.findall(found[6] or "") for w in WORD.findall("".join(x))]
                path.append((name, *words))
    add(page[at:])
    end_block()
    return blocks


def block_features(block: Block) -> list[int]:
    names = {x for element in block.path for x in element}
    names.add(block.path[-1][0] if block.path else "")
    words = block.text.count(" ") + 1
    names.update(["any", *(f"words>{n}" for n in (2, 8, 20, 50) if words > n)])
    names.update(x for x, on in (("links>0", block.linked > 0), ("links>half", block.linked > 0.5), ("sentence", block.text[-1] in ".!?\"”»"),
                                 ("©", "©" in block.text)) if on)
    return [FEATURE[x] for x in names if x in FEATURE]


def labelled(page: str) -> tuple[list[Block], list[int]] | None:
    """Blocks and whether each is main, of a page that marks its article; else None."""
    other, blocks = {"<nav", "<aside", "<footer", "<form", *(x.split(".")[1] for x in DRESSES["other"] if "." in x)}, leaf_blocks(page)
    labels = []
    for block in blocks:
        inside = next((i for i, x in enumerate(block.path) if x[0] in ("<article", "<main")), None)
        labels.append(int(inside is not None and not any(other & set(x) for x in block.path[inside:])))
    return (blocks, labels) if any(labels) else None


def dressed(blocks: list[Block], labels: list[int], rng: random.Random) -> list[Block]:
    """The same blocks with their outer containers called otherwise."""
    def container(kind: str) -> tuple[str, ...]:
        tag, *names = rng.choice(DRESSES[kind]).split(".")
        return "<" + tag, *names

    main, unmarked = container("main"), rng.random() < 0.1
    out, before, own = [], None, ()
    for block, label in zip(blocks, labels, strict=True):
        inner = [(x[0],) for x in block.path if x[0] in ("<p", "<li", "<ul", "<h1", "<h2", "<h3", "<td", "<blockquote")]
        key = (label, block.path[:3])
        if key != before:
            before, own, nested = key, container("other"), rng.random() < 0.5
        outer = ([("<div",)] if unmarked else [main]) if label else [main, own] if nested else [own]
        out.append(Block(block.text, outer + inner, block.linked))
    return out


@dataclass
class BlockModel:
    """Weights for 'main' by feature, and scores for the label after each label."""

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks together (Viterbi)."""
        (a, b), (c, d) = self.moves.tolist()
        weights, back = self.weights, []
        no, yes = 0.0, 0.0
        for i, block in enumerate(blocks):
            own = float(weights[block_features(block)].sum())
            if i:
                back.append((c + yes > a + no, d + yes > b + no))
                no, yes = max(a + no, c + yes), max(b + no, d + yes)
            yes += own
        labels = [yes > no] if blocks else []
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def fit_blocks(pages: list[str], seed: int = 5) -> BlockModel:
    """Maximise the likelihood of the labels, by gradients from the forward-backward algorithm."""
    rng, chains = random.Random(seed), []
    for found in filter(None, map(labelled, pages)):
        if len(found[1]) > STRETCH:  # around a main block, so that both kinds and their borders occur
            at = rng.choice(np.flatnonzero(found[1]).tolist())
            at = min(max(0, at - rng.randrange(STRETCH)), len(found[1]) - STRETCH)
            found = found[0][at: at + STRETCH], found[1][at: at + STRETCH]
        chains += [found, *((dressed(*found, rng), found[1]) for _ in range(COPIES))]
    weights, moves = np.zeros(len(FEATURE)), np.zeros((2, 2))
    if not chains:
        weights[:] = -1.0
        return BlockModel(weights, moves)
    long = max(len(labels) for _, labels in chains)
    x, y, on = np.zeros((len(chains), long, len(FEATURE)), np.float32), np.zeros((len(chains), long), int), np.zeros((len(chains), long), bool)
    for i, (blocks, labels) in enumerate(chains):
        for j, block in enumerate(blocks):
            x[i, j, block_features(block)] = 1
        y[i, : len(labels)], on[i, : len(labels)] = labels, True
    real = np.zeros((2, 2))
    both = on[:, 1:]
    np.add.at(real, (y[:, :-1][both], y[:, 1:][both]), 1)
    steps = [np.zeros(len(FEATURE) + 4), np.zeros(len(FEATURE) + 4)]
    for turn in range(1, STEPS + 1):
        own = np.stack([np.zeros(y.shape), x @ weights.astype(np.float32)], axis=2)
        ahead, behind = own.copy(), np.zeros_like(own)
        for j in range(1, long):
            ahead[:, j] += np.where(on[:, j, None], np.logaddexp.reduce(ahead[:, j - 1, :, None] + moves, axis=1), 0)
        for j in range(long - 2, -1, -1):
            behind[:, j] = np.where(on[:, j + 1, None], np.logaddexp.reduce(moves + (own[:, j + 1] + behind[:, j + 1])[:, None, :], axis=2), 0)
        total = np.logaddexp.reduce(ahead[:, 0] + behind[:, 0], axis=1)
        chance = np.exp(ahead + behind - total[:, None, None])[..., 1] * on
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (own + behind)[:, 1:, None, :] - total[:, None, None, None]) * both[..., None, None]
        slope = np.append(np.einsum("ij,ijk->k", (y * on - chance).astype(np.float32), x), (real - pairs.sum(axis=(0, 1))).ravel()) / len(chains)
        slope -= 0.002 * np.append(weights, moves.ravel())
        steps = [0.9 * steps[0] + 0.1 * slope, 0.999 * steps[1] + 0.001 * slope ** 2]
        change = 0.1 * steps[0] / (1 - 0.9 ** turn) / (np.sqrt(steps[1] / (1 - 0.999 ** turn)) + 1e-8)
        weights, moves = weights + change[:-4], moves + change[-4:].reshape(2, 2)
    return BlockModel(weights, moves)


def main_texts(pages: DataFrame, model: BlockModel) -> DataFrame:
    """``pages(..., html)`` without html but with the column text: the main blocks, one per line."""
    shared = pages.sparkSession.sparkContext.broadcast(model)
    fields = [x for x in pages.schema.fields if x.name != "html"]
    rest = [x.name for x in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column(batch.schema.get_field_index("html")):
                blocks = leaf_blocks(page.as_py() or "")
                texts.append("\n".join(b.text for b, main in zip(blocks, shared.value.decode(blocks), strict=True) if main))
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in rest), pa.array(texts, pa.string())], [*rest, "text"])

    return pages.mapInArrow(run, T.StructType([*fields, T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page; the model learns from a sample of the pages that mark theirs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    marked = pages.filter(F.col("html").rlike("(?i)<(article|main)[ >]"))
    sample = marked.orderBy(F.xxhash64("html")).select("html").limit(SAMPLE)
    model = fit_blocks([r.html for r in sample.collect()])
    found = main_texts(pages, model)
    return found.withColumn("n_chars", F.length("text").cast("long"))
