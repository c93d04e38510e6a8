"""Main text of web pages by maximum-scoring subsequence.

A page is a sequence of words and tags. Each word adds to the score and each
tag takes from it, by weights learned from pages that mark up their article
themselves; one linear scan finds the contiguous stretch with the highest sum.
Parts inside the stretch that are not the article's own text (scripts, forms,
adverts, notices, reader comments) weigh nothing and are left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A comment, an element whose content is not markup, a tag, or text.
PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>?|<[!?][^>]*>?|[^<]+|<", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role|itemprop|hidden|aria-hidden|style)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)

# Elements that run inside a line and so don't end a word.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold an article's own text.
ASIDE = frozenset("head nav aside footer form menu button select option dialog object canvas audio video".split())
# Words in class, id or role that say the same of any element.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo promoted promotion recommended related respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split())
# Elements and words that mark the article on pages used for training.
ARTICLE_WORDS = frozenset("article articlebody main".split())
CONTAINERS = frozenset("div section td".split())
# First words of a class that tells of an element's parts.
ABOUT_PARTS = frozenset("has no with without hide show".split())


@dataclass
class Weights:
    """Score of a word, of each start or end tag by its name, and of words under an element by its tag and class words."""

    word: float = 1.0
    tag: float = -3.0
    tags: dict[str, float] = field(default_factory=dict)
    labels: dict[str, float] = field(default_factory=dict)


@dataclass
class Piece:
    """``tag``: name with a leading slash for an end tag, empty for text; ``aside``: not the article's own.

    ``labels``: names and class words of the elements around it that hold less than half of the page.
    """

    tag: str
    text: str
    words: int
    aside: bool = False
    marked: bool = False
    labels: frozenset[str] = frozenset()


@dataclass
class Element:
    """An element from its start tag to the end tag that ends it."""

    name: str
    labels: frozenset[str]
    off: bool
    article: bool
    start: int
    end: int = 0
    words: int = 0
    holds_article: bool = False


def _labels(attributes: str) -> tuple[set[str], bool]:
    """The words that name an element, and whether it is hidden.

    ``has-sidebar`` and ``no-comments`` tell of an element's parts, not of itself.
    """
    words, hidden = set(), False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name in ("class", "id", "role", "itemprop"):
            for token in value.split():
                parts = [x for x in re.split(r"[^a-z]+", token) if x]
                words.update(() if parts[:1] and parts[0] in ABOUT_PARTS else parts)
        elif name == "style":
            hidden |= bool(re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value))
        else:
            hidden |= name == "hidden" or value == "true"
    return words, hidden


def _parsed(page: str) -> tuple[list[Piece], dict[int, Element]]:
    """The pieces of a page, and its elements by the number of their start tag."""
    out: list[Piece] = []
    elements: dict[int, Element] = {}
    stack: list[Element] = []

    def close() -> None:
        last = stack.pop()
        last.end = len(out)
        if stack:
            stack[-1].words += last.words
            stack[-1].holds_article |= last.article or last.holds_article

    for m in PIECE.finditer(page):
        name = (m[3] or "").lower()
        if name and not m[2]:
            words, hidden = _labels(m[4]) if m[4] else (set(), False)
            off = hidden or name in ASIDE or not ASIDE_WORDS.isdisjoint(words)
            article = name in ("article", "main") or (name in CONTAINERS and not ARTICLE_WORDS.isdisjoint(words))
            element = Element(name, frozenset(words | {name}), off, article, len(out))
            elements[len(out)] = element
            if name in VOID or m[4].endswith("/"):
                element.end = len(out)
            else:
                stack.append(element)
            out.append(Piece(name, "", 0))
        elif name:
            if any(x.name == name for x in stack):
                while stack[-1].name != name:
                    close()
                close()
            out.append(Piece("/" + name, "", 0))
        elif m[0][0] != "<" or m[0] == "<":
            count = len(m[0].split())
            out.append(Piece("", html.unescape(m[0]), count))
            if stack:
                stack[-1].words += count
    while stack:
        close()
    return out, elements


def pieces(page: str) -> list[Piece]:
    """The tags and texts of a page in order, told apart by the elements around them.

    An element that holds the article, or most of the text where no article is
    marked, is no aside whatever its classes say. A header counts as aside unless it
    is the article's.
    """
    out, elements = _parsed(page)
    total = sum(p.words for p in out)
    has_article = any(x.article for x in elements.values())
    open_elements: list[tuple[int, bool, bool, frozenset[str]]] = []
    aside = marked = False
    labels: frozenset[str] = frozenset()
    for at, piece in enumerate(out):
        while open_elements and open_elements[-1][0] < at:
            _, aside, marked, labels = open_elements.pop()
        piece.aside, piece.marked, piece.labels = aside, marked, labels
        if element := elements.get(at):
            off = element.off or (element.name == "header" and not marked)
            if element.holds_article or (not has_article and element.name not in ASIDE and 2 * element.words > total):
                off = False
            off = off and element.name not in ("html", "body", "article", "main")
            piece.aside, piece.marked = aside or off, (marked or element.article) and not (aside or off)
            if element.end > at:
                open_elements.append((element.end, aside, marked, labels))
                aside, marked = piece.aside, piece.marked
                labels = labels | element.labels if 2 * element.words < total else labels
    return out


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the highest sum; the first of equals, empty if none is above 0."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(page: str | None, weights: Weights) -> str:
    """The article's text: blocks in page order, joined by one space; empty if there is none.

    Where a page marks its article, and a fifth of its text or more is inside the
    mark, words outside take from the score. Elsewhere the words of each element
    weigh what its names do on pages that mark theirs.
    """
    parts = pieces(page or "")
    inside = sum(p.words for p in parts if p.marked and not p.aside)
    marks = inside and 5 * inside >= sum(p.words for p in parts if not p.aside)

    def score(p: Piece) -> float:
        if p.aside or (p.tag and p.tag.strip("/") in INLINE):
            return 0.0
        if p.tag:
            return weights.tags.get(p.tag, weights.tag)
        if marks:
            return p.words * (weights.word if p.marked else -weights.word)
        return p.words * weights.word * min((weights.labels.get(x, 1.0) for x in p.labels), default=1.0)

    start, end = best_stretch([score(p) for p in parts])
    text = "".join(p.text if not p.tag else "" if p.tag.strip("/") in INLINE else " "
                   for p in parts[start:end] if not (p.aside and not p.tag))
    return " ".join(text.split())


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each tag, and how many words under each label, lie inside and outside of marked articles."""
    for batch in batches:
        found: Counter = Counter()
        for page in batch["html"]:
            parts = [p for p in pieces(page) if not p.aside]
            if any(p.words and p.marked for p in parts):
                for p in parts:
                    if p.tag:
                        found["tag", p.tag, p.marked] += 1
                    for label in p.labels if p.words else ():
                        found["label", label, p.marked] += p.words
        yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["kind", "name", "inside", "n"])


def learn_weights(pages: DataFrame, sample: int = 2000, least: int = 50, seed: int = 5) -> Weights:
    """Weights from about ``sample`` pages that mark their article (``article``, ``main``, ``articleBody``).

    A tag seen mostly inside articles costs about as much as one word, so that
    short paragraphs stay; one seen as often outside costs one or two, and one seen
    nowhere else a hundred. Tags
    never seen, and all tags where no page marks its article, cost three words.
    Words under an element count from 1 to -1, by how much of the text under its
    names lies inside articles; names with less than ``least`` words count nothing.
    """
    marked = pages.where("html is not null").where(F.col("html").rlike("(?i)<article|<main|articlebody"))
    rate = min(1.0, sample / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("page_id", F.lit(seed)), F.lit(1_000_000)) < F.lit(rate * 1e6)).select("html")
    # The sample bounds the number of names.
    counts = (chosen.mapInPandas(_counts, "kind string, name string, inside boolean, n long")
              .groupBy("kind", "name", "inside").agg(F.sum("n").alias("n")).collect())
    seen: dict[str, dict[str, list[float]]] = {"tag": {}, "label": {}}
    for r in counts:
        seen[r["kind"]].setdefault(r["name"], [0.0, 0.0])[int(r["inside"])] += r["n"]
    return Weights(tags={t: -max(0.01, 100 * ((out + 0.1) / (out + inside + 1.1)) ** 6) for t, (out, inside) in seen["tag"].items()},
                   labels={x: (inside - out) / (inside + out) for x, (out, inside) in seen["label"].items() if inside + out >= least})


def extracted(pages: DataFrame, weights: Weights) -> DataFrame:
    """Every row of ``pages`` with ``text``, the main text of its ``html``, and ``n_chars``, its code points.

    A missing or empty page, or one without an article, gives an empty text. A
    tag that is cut off at the end of a page is markup. Columns of those names
    are replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page, shared.value)).astype(object)

    return pages.withColumn("text", text(F.col("html"))).withColumn("n_chars", F.length("text").cast("long"))
