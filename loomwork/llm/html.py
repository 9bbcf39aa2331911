"""Main text of web pages: a recurrent network labels every block of a page in its context."""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.llm.lstm import BiLSTMLabeller
from loomwork.llm.samples import bounded_sample

# A quote opens a value only after an equals sign, and only if it is closed; all others are ordinary characters. Tags
# without an end match up to the end of the page, so that it is read once however many there are.
_ATTRIBUTES = r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)(?:>|\Z)"""
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+){_ATTRIBUTES}|<[!?/][^>]*+(?:>|\Z)", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_LETTERS = re.compile(r"[a-z]+")
#: Elements whose content is no text of the page. The first kind hides everything up to its end tag, also if that is missing.
_RAW, _SKIPPED = frozenset("script style textarea title".split()), frozenset("template noscript svg select iframe object".split())
#: The end tag of a page's head, or the first element that cannot stand in one.
_HEAD_END = re.compile(r"</head\b[^>]*+(?:>|\Z)|<(?!(?:base|link|meta|noscript|script|style|template|title)\b)[a-z]", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; all others begin a new block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that end at the next block, or at the next of their kind, without an end tag.
_ENDS_AT_BLOCK, _ENDS_AT_SAME = frozenset({"p", "h1", "h2", "h3", "h4", "h5", "h6"}), frozenset("li dt dd tr td th option".split())
_PATH_BUCKETS, _WORD_BUCKETS = 512, 64
_FEATURES = _PATH_BUCKETS + _WORD_BUCKETS + 2


@dataclass(frozen=True)
class Block:
    """A block's text, with the hash buckets of the tags and names around it."""

    text: str
    path: frozenset[int]
    link_share: float
    inside: frozenset[str]


def _bucket(token: str, buckets: int) -> int:
    return crc32(token.encode("utf-8", "replace")) % buckets


def _element_ends(page: str, tag: str) -> dict[int, int]:
    """Where each ``tag`` element ends, by the end of its start tag; without those that are never closed."""
    unclosed, ends = [], {}
    for found in re.finditer(rf"<(/?){tag}(?=[\s/>]){_ATTRIBUTES}", page, re.I):
        if page[found.end() - 1] != ">":
            break
        if not found[1]:
            if tag != "svg" or not found[2].endswith("/"):  # HTML lets only foreign elements close themselves
                unclosed.append(found.end())
        elif unclosed:
            ends[unclosed.pop()] = found.end()
    return ends


def page_blocks(page: str | None) -> list[Block]:
    """The leaf blocks of a page in order, without empty ones; broken and unclosed tags are allowed."""
    page = page or ""
    blocks: list[Block] = []
    parts: list[str] = []
    linked = at = 0
    root = ("", frozenset(), frozenset())
    stack = [root]

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, stack[-1][1], min(1.0, linked / len(text)), stack[-1][2]))
        parts.clear()
        linked = 0

    links = 0
    ends: dict[str, dict[int, int]] = {}
    while at < len(page):
        found = _MARKUP.search(page, at)
        if found and page[found.end() - 1] != ">" and not page.startswith("<!--", found.start()):
            found = None  # a tag that never ends is text
        text = page[at : found.start() if found else len(page)]
        parts.append(text)
        linked += len(text) if links else 0
        if not found:
            break
        at = found.end()
        ending, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag:
            continue
        if tag == "a":
            links = 0 if ending else 1
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        close()
        if ending:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            del stack[depth or len(stack) :]
        elif tag in _SKIPPED:
            if tag not in ends:
                ends[tag] = _element_ends(page, tag)
            at = ends[tag].get(at, at)
        elif tag == "head":  # its end tag may be left out
            end = _HEAD_END.search(page, at)
            at = end.end() if end and end[0].startswith("</") and end[0].endswith(">") else at
        elif tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*+(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _VOID:
            links = 0
            if stack[-1][0] in _ENDS_AT_BLOCK or tag in _ENDS_AT_SAME and stack[-1][0] == tag:
                stack.pop()
            names = [w for m in _NAMES.finditer(attributes) for w in _LETTERS.findall((m[1] or m[2] or m[3] or "").lower())]
            _, path, inside = stack[-1]
            own = {_bucket(f"<{tag}>", _PATH_BUCKETS), *(_bucket(w, _PATH_BUCKETS) for w in names)}
            stack.append((tag, path if own <= path else path | own, inside if {tag, *names} <= inside else inside | {tag, *names}))
    close()
    return blocks


def _features(blocks: list[Block]) -> np.ndarray:
    """Tag-path and hashed-word vectors, with the text's length and its share of link text."""
    found = np.zeros((len(blocks), _FEATURES), np.float32)
    for row, block in zip(found, blocks):
        row[list(block.path)] = 1
        words = np.bincount([_bucket(w, _WORD_BUCKETS) for w in block.text.lower().split()], minlength=_WORD_BUCKETS)
        row[_PATH_BUCKETS:-2] = words / np.sqrt((words**2).sum())
        row[-2:] = np.log1p(len(block.text)) / 5, block.link_share
    return found


# What surrounds the article on training pages, where it may stand, and what its text may lie in.
_AROUND = {
    "top": ["nav", "nav", "header", "header", 'div class="menu"', 'div id="navbar"', 'div class="breadcrumb"', 'ul class="nav"'],
    "any": [
        "aside", "aside", 'aside class="sidebar"', 'div class="sidebar"', 'div id="sidebar" class="widget"', "form", 'form class="newsletter subscribe"',
        'div class="cookie-notice"', 'div class="consent banner"', 'div role="alert" class="notice"', 'div class="ad"', 'div class="advert"',
        'section class="sponsored promo"', 'div class="related"', 'div class="popup"',
    ],
    "end": [
        "footer", "footer", 'div class="footer"', 'section class="comments"', 'div id="comments"', 'div class="comment"', 'article class="comment"',
        'ol class="comment-list"', 'div class="share social"', 'div class="replies"',
    ],
}
_INNER = ["", "p", "p", 'a href="#"', "li", "h3", "div", "span"]
_ARTICLES = ["article", "article", "main", 'div class="content"', 'div id="main"', 'div class="post entry"', 'div class="article body"', "section", "div"]
_KEPT_BLOCKS = ["p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td", "div"]
_MARK = "\x01"


def _training_page(rng: random.Random, content: list[str], other: list[str]) -> str:
    """A page in a random layout; texts of the article start with a mark."""
    def noise(place: str) -> str:
        outer = rng.choice(_AROUND[place] if rng.random() < 0.7 else _AROUND["any"])
        inner = rng.choice(_INNER)
        text = "".join(
            (f"<{inner}>" if inner else "") + html.escape(rng.choice(rng.choice((other, content)))) + (f"</{inner.split()[0]}>" if inner else " ")
            for _ in range(rng.randrange(1, 5))
        )
        return f"<{outer}>{text}</{outer.split()[0]}>"

    wrapper = rng.choice(_ARTICLES)
    tags = ["h1", *(rng.choice(_KEPT_BLOCKS) if rng.random() < 0.3 else "p" for _ in content[1:])]
    body = [f"<{t}>{_MARK}{html.escape(text)}</{t}>" for t, text in zip(tags, content)]
    if rng.random() < 0.3:
        body.insert(rng.randrange(1, len(body) + 1), noise("any"))
    if rng.random() < 0.3:
        body.append(noise("end"))
    if rng.random() < 0.2:
        body[0] = f"<header>{body[0]}</header>"
    top = "".join(noise("top") for _ in range(rng.randrange(4)))
    end = "".join(noise("end") for _ in range(rng.randrange(4)))
    return f"<body>{top}<{wrapper}>{''.join(body)}</{wrapper.split()[0]}>{end}</body>"


def fit_block_labeller(
    pages: DataFrame, html_col: str = "html", id_col: str = "page_id", training_pages: int = 400, longest: int = 100_000, epochs: int = 20
) -> BiLSTMLabeller:
    """Train on about ``training_pages`` pages of the corpus and on new layouts of their texts.

    Pages that mark their article supply texts: blocks inside and outside it. These are set
    into layouts with menus, notices, adverts, forms, sidebars and comments in many notations,
    so the network learns more ways to mark them than the corpus shows. Pages of more than
    ``longest`` characters are not used for training. Without usable pages, built-in phrases serve.
    """
    usable = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html")).where(F.char_length("html") <= longest)
    sample = sorted(r["html"] for r in bounded_sample(usable, training_pages, F.col("id")).select("html").collect())
    rng = random.Random(11)
    labelled: list[tuple[list[Block], list[int]]] = []
    texts: list[tuple[list[str], list[str]]] = []
    for page in sample[: 2 * training_pages]:
        blocks = page_blocks(page)
        kept = [int("article" in b.inside and not b.inside & {"nav", "footer", "aside", "form"}) for b in blocks]
        if any(kept):
            labelled.append((blocks, kept))
            texts.append(([b.text for b, k in zip(blocks, kept) if k], [b.text for b, k in zip(blocks, kept) if not k]))
    texts = texts or [(["A title", "The first paragraph of the text.", "More text follows here."], ["Home", "Contact us", "All rights reserved"])]
    everything = [t for _, other in texts for t in other] or ["Home", "Contact"]
    for content, _ in (texts * (1 + 2 * training_pages // len(texts)))[: 2 * training_pages]:
        first = rng.randrange(len(content))
        blocks = page_blocks(_training_page(rng, content[first : first + rng.randrange(2, 25)], everything))
        kept = [int(b.text.startswith(_MARK)) for b in blocks]
        labelled.append(([Block(b.text.removeprefix(_MARK), b.path, b.link_share, b.inside) for b in blocks], kept))
    labelled.sort(key=lambda page: len(page[0]))
    batches = []
    for at in range(0, len(labelled), 24):
        group = labelled[at : at + 24]
        shape = (max(len(b) for b, _ in group), len(group))
        x, mask, y = np.zeros((*shape, _FEATURES), np.float32), np.zeros(shape, np.float32), np.zeros(shape, np.float32)
        for n, (blocks, kept) in enumerate(group):
            x[: len(blocks), n], mask[: len(blocks), n], y[: len(blocks), n] = _features(blocks), 1, kept
        batches.append((x, mask, y))
    rng.shuffle(batches)
    model = BiLSTMLabeller(_FEATURES)
    model.fit(batches, epochs)
    return model


def main_texts(pages: list[list[Block]], model: BiLSTMLabeller, together: int = 16_384) -> Iterator[tuple[int, str]]:
    """``(index, main text)`` of each page, pages of similar length being labelled together."""
    order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
    while order:
        longest = max(1, len(pages[order[-1]]))
        group = [order.pop() for _ in range(min(len(order), max(1, together // longest)))]
        shape = (longest, len(group), 4 * model.hidden)
        gates, mask = {way: np.zeros(shape, np.float32) for way in ("f", "b")}, np.zeros(shape[:2], np.float32)
        for n, i in enumerate(group):
            mask[: len(pages[i]), n] = 1
            for at in range(0, len(pages[i]), 4096):
                part = model.project(_features(pages[i][at : at + 4096]))
                for way in part:
                    gates[way][at : at + len(part[way]), n] = part[way]
        kept = model.predict(gates, mask) >= 0.5
        for n, i in enumerate(group):
            yield i, "\n\n".join(block.text for block, keep in zip(pages[i], kept[:, n]) if keep)


def extract_main_text(pages: DataFrame, model: BiLSTMLabeller, html_col: str = "html", name: str = "text") -> DataFrame:
    """Add ``name``: the blocks labelled as article text, joined by blank lines.

    Character references are decoded and white space inside a block becomes one space.
    A page without such blocks, or null, gives an empty text. Other columns may be null,
    rows may repeat, and a column called ``name`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)  # some 300 kB, whatever the corpus

    @F.pandas_udf("string")
    def extract(sources: pd.Series) -> pd.Series:
        found = dict(main_texts([page_blocks(s) for s in sources], shared.value))
        return pd.Series([found[i] for i in range(len(sources))], dtype=object)

    return pages.withColumn(name, extract(F.col(html_col)))
