"""Main text of web pages by a linear-chain conditional random field.

A page becomes the sequence of its leaf blocks of text. Each block is described
by its ancestor tags with their class and id words, and by its text. The model
labels the sequence as content or not with the Viterbi algorithm. It is trained
on labelled pages that this module lays out from common page parts, so it
learns how parts are marked up and never sees the pages it is applied to.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript|svg|textarea|select)\b[^>]*>.*?(?:</\1\s*>|$)"
                   r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Tags that do not break a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A new block of these kinds closes an open one of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("article aside body div dl footer form header html main nav ol section table ul".split())


def blocks_of(page: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """Leaf blocks of a page in order: ancestor features, text, characters inside links.

    Character references are decoded and white space becomes one space.
    """
    out: list[tuple[tuple[str, ...], str, int]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = in_link = last = 0
    page = page or ""

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append((tuple(dict.fromkeys(f for _, fs in stack for f in fs)), text, linked))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if in_link:
            linked += len(text)

    for m in TOKEN.finditer(page):
        if m.start() > last:
            add(page[last:m.start()])
        last = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in INLINE:
            if tag == "a":
                in_link = int(not m[2])
            elif tag == "br":
                parts.append(" ")
            continue
        flush()
        in_link = 0
        if m[2]:
            at = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if at is not None:
                del stack[at:]
        elif tag not in VOID:
            while stack and stack[-1][0] not in CONTAINERS and stack[-1][0] in CLOSES.get(tag, {"p"}):
                stack.pop()
            words = re.findall(r"[a-z]+", " ".join(x or y or z for x, y, z in ATTRIBUTE.findall(m[4])).lower()) \
                if m[4] else ()
            stack.append((tag, (tag, *("." + w for w in words))))
    add(page[last:] if not page[last:].startswith("<") else "")
    flush()
    return out


def features(block: tuple[tuple[str, ...], str, int]) -> list[str]:
    """Names of what holds for a block: its ancestors and the shape of its text."""
    ancestors, text, linked = block
    return [*ancestors, f"links{min(4, 4 * linked // max(1, len(text)))}", f"length{min(4, len(text).bit_length() // 2)}",
            "sentence" if re.search(r"[.!?]\W*$", text) else "phrase", "copyright" if re.search("[©®]", text) else "plain",
            "bias"]


# Parts of pages as (opening markup, closing markup, block tags); the first list is the main text.
CONTENT = [("<article>", "</article>"), ("<main>", "</main>"), ('<div class="content">', "</div>"),
           ('<div id="main-content">', "</div>"), ('<div class="post-body">', "</div>"), ('<div class="article text">', "</div>"),
           ('<section class="entry">', "</section>"), ('<main><article class="story">', "</article></main>"), ("<div>", "</div>")]
OTHER_TOP = [("<nav><ul>", "</ul></nav>", "li a"), ("<header>", "</header>", "p"), ('<header class="site">', "</header>", "h1"),
             ('<div class="menu"><ul>', "</ul></div>", "li a"), ('<div id="navigation"><ul>', "</ul></div>", "li a"),
             ('<div class="ad">', "</div>", ""), ('<div class="advert banner">', "</div>", "p"),
             ('<div class="cookie notice">', "</div>", "p"), ('<div id="consent" role="dialog">', "</div>", "p"),
             ('<div class="breadcrumb">', "</div>", "a"), ('<form class="search">', "</form>", "label")]
OTHER_END = [("<footer>", "</footer>", ""), ('<div id="footer">', "</div>", "p"), ("<aside>", "</aside>", "p"),
             ('<aside class="sidebar">', "</aside>", "li a"), ('<div class="sidebar widget">', "</div>", "p"),
             ('<section class="comments">', "</section>", "p"), ('<div id="comments"><div class="comment">', "</div></div>", "p"),
             ('<ol class="comment list">', "</ol>", "li"), ('<div class="related posts"><ul>', "</ul></div>", "li a"),
             ('<div class="share social"><ul>', "</ul></div>", "li a"), ('<form id="subscribe newsletter">', "</form>", "p"),
             ('<div class="sponsored promo">', "</div>", "p"), ('<div class="ad">', "</div>", ""),
             ('<div class="notice legal">', "</div>", "p")]


def labelled_page(rng: random.Random) -> tuple[str, list[int]]:
    """A page laid out from the parts above, and for each of its blocks whether it is main text."""
    words = lambda low, high: " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high)))
    page, labels = ["<html><head><title>" + words(3, 9) + "</title></head><body>"], [0]

    def other(part: tuple[str, str, str]) -> None:
        opening, closing, inner = part
        page.append(opening)
        for _ in range(rng.randint(2, 7) if inner.startswith("li") else rng.randint(1, 2) if inner == "p" else 1):
            text = words(1, 3) if "a" in inner.split() else words(2, 40) + rng.choice([".", ".", "", " ©"])
            for tag in reversed(inner.split()):
                text = f"<{tag}>{text}</{tag}>"
            page.append(text)
            labels.append(0)
        page.append(closing)

    for part in rng.sample(OTHER_TOP, rng.randint(0, 4)):
        other(part)
    opening, closing = rng.choice(CONTENT)
    page.append(opening)
    inside = rng.randint(0, 9) if rng.random() < 0.3 else -1
    for k in range(rng.randint(1, 12)):
        tag = "h1" if k == 0 and rng.random() < 0.7 else rng.choice(["p"] * 9 + ["h2", "blockquote", "li", "pre", "td"])
        page.append(f"<{tag}>{words(1, 12) if tag[0] == 'h' else words(1, 90)}{rng.choice(['.', '.', '.', ''])}</{tag}>")
        labels.append(1)
        if k == inside:
            other(rng.choice([p for p in OTHER_TOP + OTHER_END if "header" not in p[0] and "footer" not in p[0]]))
    page.append(closing)
    for part in rng.sample(OTHER_END, rng.randint(0, 5)):
        other(part)
    return "".join([*page, "</body></html>"]), labels


class BlockField:
    """The chain model: a weight per feature and label, and one per pair of neighbouring labels."""

    def __init__(self) -> None:
        self.names: dict[str, int] = {}
        self.weights = np.zeros((0, 2))
        self.steps = np.zeros((2, 2))

    def _scores(self, page: list[list[int]]) -> np.ndarray:
        return np.array([self.weights[f].sum(axis=0) for f in page])

    def fit(self, pages: list[list[list[str]]], labels: list[list[int]], epochs: int = 6, rate: float = 0.2) -> BlockField:
        """Maximise the conditional likelihood by gradient steps over one page at a time."""
        for page in pages:
            for block in page:
                for f in block:
                    self.names.setdefault(f, len(self.names))
        self.weights = np.zeros((len(self.names), 2))
        coded = [[[self.names[f] for f in block] for block in page] for page in pages]
        for epoch in range(epochs):
            step = rate / (1 + epoch)
            for page, wanted in zip(coded, labels, strict=True):
                self._learn(page, wanted, step)
        return self

    def _learn(self, page: list[list[int]], wanted: list[int], rate: float) -> None:
        s, n = self._scores(page), len(page)
        ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
        ahead[0] = s[0]
        for k in range(1, n):
            ahead[k] = s[k] + np.logaddexp.reduce(ahead[k - 1][:, None] + self.steps, axis=0)
            j = n - 1 - k
            behind[j] = np.logaddexp.reduce(self.steps + s[j + 1] + behind[j + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        error = -np.exp(ahead + behind - total)
        error[np.arange(n), wanted] += 1
        for k in range(1, n):
            pair = np.exp(ahead[k - 1][:, None] + self.steps + s[k] + behind[k] - total)
            self.steps -= rate * pair
            self.steps[wanted[k - 1], wanted[k]] += rate
        for block, e in zip(page, error, strict=True):
            self.weights[block] += rate * (e - 0.0005 * self.weights[block])

    def decode(self, page: list[list[str]]) -> list[int]:
        """The likeliest labels; features that training never saw count for nothing."""
        if not page:
            return []
        w, t = self.table, self.steps.tolist()
        back: list[tuple[int, int]] = []
        a = b = 0.0
        for k, block in enumerate(page):
            x = y = 0.0
            for f in block:
                if f in w:
                    p, q = w[f]
                    x += p
                    y += q
            if k:
                aa, ba, ab, bb = a + t[0][0], b + t[1][0], a + t[0][1], b + t[1][1]
                back.append((int(ba > aa), int(bb > ab)))
                a, b = max(aa, ba) + x, max(ab, bb) + y
            else:
                a, b = x, y
        labels = [int(b > a)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    @property
    def table(self) -> dict[str, tuple[float, float]]:
        if not hasattr(self, "_table"):
            self._table = {f: tuple(self.weights[k].tolist()) for f, k in self.names.items()}
        return self._table


@lru_cache(maxsize=1)
def train(pages: int = 500, seed: int = 5) -> BlockField:
    """The model fitted to ``pages`` labelled pages."""
    rng = random.Random(seed)
    made = [labelled_page(rng) for _ in range(pages)]
    return BlockField().fit([[features(b) for b in blocks_of(page)] for page, _ in made], [labels for _, labels in made])


def main_text(page: str | None, model: BlockField) -> str:
    """The content blocks of a page, two line ends between them; empty if there are none."""
    blocks = blocks_of(page)
    labels = model.decode([features(b) for b in blocks])
    return "\n\n".join(text for (_, text, _), keep in zip(blocks, labels, strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page; null html counts as empty."""
    model = train()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page, model) for page in batch], dtype=object)

    return (pages.select("page_id", "url", extract(F.col("html").cast("string")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
