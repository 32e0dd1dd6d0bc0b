"""Main-text extraction from web pages by a recurrent block labeller.

A page is cut into leaf blocks of text.  Each block is described by the tags, classes and ids it
stands in, by its hashed words and by its length and share of link text; a bidirectional LSTM
reads the blocks of the whole page and decides which belong to the article.  The labeller is
trained on layouts composed here from the texts of sampled pages: articles surrounded and
interrupted by menus, adverts, notices, forms, comments and footers, so every label is known.
"""

from __future__ import annotations

import html
import re
import zlib
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.linear import sample_per_label
from tessera.llm.lstm import BiLstm
from tessera.llm.tables import read_text_table
from tessera.llm.textarrays import words

PATH_BINS, WORD_BINS, HIDDEN = 384, 16, 16
SAMPLE_PAGES, LAYOUTS = 300, 1500
BATCH_LEAVES = 20_000

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>"  # quotes count only after an equals sign
    r"|<[!?/][^>]*>",
    re.I | re.S,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub "
    "sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
HOLDERS = set("article aside blockquote dd div dl footer form header li main nav ol section table td th tr ul".split())

# Names of tags and of classes that page authors give to an article and to what surrounds it.
ARTICLE_PATHS = [
    "article", "main", "main article", "div content", "div post", "section article", "div entry content", "div story",
    "div article body", "div main text", "div post content", "div page content",
]
ARTICLE_TAGS = ["p"] * 8 + ["h2", "h3", "ul li", "ol li", "blockquote", "pre", "table tr td", "p b", "div", "p b p", "figure figcaption"]
NOISE_PATHS = [
    "nav", "nav ul li", "header nav ul li", "header", "div header", "div menu", "ul menu li", "div navbar", "div breadcrumb", "aside",
    "aside div", "div sidebar", "div widget", "aside p", "div ad", "div ads", "div advert", "div advertisement", "div banner", "div sponsored",
    "div promo", "div notice", "div cookie notice", "div cookie", "div consent", "div popup", "div newsletter", "div subscribe",
    "form", "form label", "form button", "form p", "form select option", "button", "div login", "div search", "div share", "div social",
    "div related", "div recommended", "div tags", "div alert", "section comments", "div comments", "div comment", "section comments div comment p",
    "ul comments li comment", "ol comment list li", "div comments article comment p", "div replies", "div reviews", "div disqus",
    "footer", "footer p", "footer ul li", "div footer", "div copyright", "div legal", "div pagination",
]


class Leaf(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: float  # share of the text inside links


def _names(attributes: str) -> list[str]:
    return [w for found in NAMES.findall(attributes) for w in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", "".join(found)).lower())]


def leaves(page: str) -> list[Leaf]:
    """Text blocks of a page in order, with references decoded and white space reduced to single spaces."""
    found: list[Leaf] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    linked = at = 0

    def close_block() -> None:
        nonlocal linked
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined:
                path = tuple(w for _, names in open_tags for w in names)
                found.append(Leaf(path, joined, min(1.0, linked / len(joined))))
            text.clear()
        linked = 0

    def read(piece: str) -> None:
        nonlocal linked
        if piece:
            text.append(piece)
            if any(name == "a" for name, _ in open_tags):
                linked += len(piece)

    for tag in MARKUP.finditer(page):
        read(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            text.append(" ")
        if not name or name in EMPTY:
            continue
        if name not in INLINE:
            close_block()
        if tag[2]:
            last = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
            if last is not None:
                del open_tags[last:]
        else:
            if name not in INLINE:  # a new block ends a paragraph left open in the same container
                for i in range(len(open_tags) - 1, -1, -1):
                    if open_tags[i][0] == "p":
                        del open_tags[i:]
                    elif open_tags[i][0] not in HOLDERS:
                        continue
                    break
            if name not in ("html", "body"):
                open_tags.append((name, (name, *_names(tag[4] or ""))))
    read(page[at:])
    close_block()
    return found


@lru_cache(maxsize=100_000)
def _bin(name: str) -> int:
    return zlib.crc32(name.encode()) % PATH_BINS


def describe(blocks: list[Leaf]) -> np.ndarray:
    """One input vector per block."""
    out = np.zeros((len(blocks), PATH_BINS + WORD_BINS + 3), np.float32)
    for row, leaf in zip(out, blocks):
        row[[_bin(name) for name in leaf.path]] = 1
    found = words(pa.array([leaf.text for leaf in blocks], pa.large_string()))
    counts = np.diff(found.offsets)
    rows = np.repeat(np.arange(len(blocks)), counts)
    hashed = np.bincount(rows * WORD_BINS + (found.hashes % np.uint64(WORD_BINS)).astype(np.int64), minlength=len(blocks) * WORD_BINS)
    out[:, PATH_BINS:-3] = hashed.reshape(-1, WORD_BINS) / np.maximum(counts, 1)[:, None]
    out[:, -3:] = np.column_stack([np.log1p(counts) / 6, [leaf.linked for leaf in blocks], np.ones(len(blocks))])
    return out


def compose(texts: list[str], draw: np.random.Generator) -> tuple[list[Leaf], list[int]]:
    """A made-up page layout filled with ``texts``, and which of its blocks are the article's."""
    blocks: list[Leaf] = []
    labels: list[int] = []
    outer = [(), (), ("div", "wrapper"), ("div", "page"), ("div", "container", "div", "row")][draw.integers(5)]

    def put(path: str, label: int, longest: int, inside: tuple[str, ...] = ()) -> None:
        text = texts[draw.integers(len(texts))].split()
        start = draw.integers(len(text))
        blocks.append(Leaf((*outer, *inside, *path.split()), " ".join(text[start : start + 1 + draw.integers(longest)]), 0.0))
        labels.append(label)

    def noise(inside: tuple[str, ...] = (), most: int = 4) -> None:
        for _ in range(draw.integers(most + 1)):
            path = NOISE_PATHS[draw.integers(len(NOISE_PATHS))]
            link = draw.random() < 0.3
            longest = int(draw.choice([3, 12, 60]))
            for _ in range(draw.integers(1, 6) if "li" in path or "comment" in path else 1):
                put(path + " a" * link, 0, longest, inside)
                blocks[-1] = blocks[-1]._replace(linked=float(link))

    noise()
    main = tuple(ARTICLE_PATHS[draw.integers(len(ARTICLE_PATHS))].split())
    if draw.random() < 0.8:
        put("header h1" if draw.random() < 0.2 else "h1", 1, 12, main)
    for _ in range(draw.integers(1, 12)):
        put(ARTICLE_TAGS[draw.integers(len(ARTICLE_TAGS))], 1, int(draw.choice([8, 40, 150])), main)
        if draw.random() < 0.12:
            noise(main, 1)
    noise()
    return blocks, labels


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, sequences))
    x = np.zeros((len(sequences), longest, sequences[0].shape[1]), np.float32)
    mask = np.zeros((len(sequences), longest), np.float32)
    for i, s in enumerate(sequences):
        x[i, : len(s)], mask[i, : len(s)] = s, 1
    return x, mask


def train(pages: list[str], layouts: int = LAYOUTS, seed: int = 5) -> BiLstm:
    """Train the labeller on ``layouts`` composed pages that use the texts of ``pages``."""
    texts = [leaf.text for page in pages for leaf in leaves(page)] or ["text"]
    draw = np.random.default_rng(seed)
    made = [compose(texts, draw) for _ in range(layouts)]
    made.sort(key=lambda m: len(m[0]))
    batches = []
    for i in range(0, layouts, 50):
        x, mask = _padded([describe(blocks) for blocks, _ in made[i : i + 50]])
        y = np.zeros_like(mask)
        for row, (_, labels) in zip(y, made[i : i + 50]):
            row[: len(labels)] = labels
        batches.append((x, mask, y))
    draw.shuffle(batches)
    model = BiLstm(PATH_BINS + WORD_BINS + 3, HIDDEN)
    model.fit(batches, epochs=8)
    return model


def article_texts(pages: list[str], model: BiLstm) -> list[str]:
    """Article blocks of every page, joined by single spaces; pages of similar length run together."""
    blocks = [leaves(page) for page in pages]
    order = [i for i in sorted(range(len(pages)), key=lambda i: len(blocks[i])) if blocks[i]]
    texts = [""] * len(pages)
    while order:
        size = max(1, BATCH_LEAVES // len(blocks[order[-1]]))
        group, order = order[-size:], order[:-size]
        x, mask = _padded([describe(blocks[i]) for i in group])
        for i, chance in zip(group, model.predict(x, mask)):
            texts[i] = " ".join(leaf.text for leaf, p in zip(blocks[i], chance) if p >= 0.5)
    return texts


def main_text(page: Column, model: BiLstm) -> Column:
    """Main text of a page's html; empty for a null or empty page and where no block qualifies."""

    @arrow_udf("string")
    def extract(page: pa.Array) -> pa.Array:
        texts: list[str] = []
        for start in range(0, len(page), 500):
            texts += article_texts([p or "" for p in page[start : start + 500].to_pylist()], model)
        return pa.array(texts, pa.string())

    return extract(page)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_text_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    sample = sample_per_label(pages.filter("html <> ''"), F.lit(1), F.col("url"), SAMPLE_PAGES)
    model = train(sorted(r["html"] for r in sample.select("html").collect()))
    return pages.select("page_id", "url", main_text(F.col("html"), model).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
