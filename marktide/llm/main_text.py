"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped and every block element becomes a line. The article lies
where the text length summed over a sliding window of lines surges and ends
where it dives. Parts whose element or class says that they are menus, adverts,
forms, notices or comments carry no text. Where the text between surge and dive
lies in article or main elements, these settle the edges: their short headings
and last lines belong to the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marktide.llm.words import slices

#: Lines in a window, and the text length in characters that a surge must reach.
WINDOW = 3
SURGE = 80

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never hold article text.
DROPPED = frozenset(
    "aside button datalist dialog fieldset footer form header iframe input label menu nav noscript option select textarea "
    "object svg canvas audio video template head math".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
#: Elements that hold an article.
ARTICLES = frozenset(("article", "main"))

#: Words in class, id or role of page parts around the article. Outside articles, one in a compound name is enough.
AROUND = re.compile(
    r"banner|breadcrumbs?|captcha|complementary|consent|contentinfo|cookies?|footer|gdpr|header|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|popup|sidebar|signup|subscribe|toolbar|widget",
    re.I,
)
#: Words that also occur in names of article parts: all words of the name must be of these kinds.
MARKS = re.compile(
    r"ads?|advert\w*|comments?|disqus|notice|promo\w*|related|replies|responses|search|share|sharing|social|sponsor\w*", re.I
)
#: Words that say nothing about what a part holds.
NEUTRAL = re.compile(
    r"area|articles?|bar|block|bottom|box|buttons?|container|content|form|icons?|inner|items?|left|links?|list|main|outer|page|"
    r"panel|posts?|right|section|site|slot|thread|top|unit|wrap|wrapper|\w?\d\w*",
    re.I,
)
#: A quote opens a value only behind an equals sign.
TAG = re.compile(
    r"""<(?:!--.*?(?:-->|$)|[!?][^>]*(?:>|$)|(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"?|=\s*'[^']*'?|[^>])*+)(?:>|$))""", re.S
)
NAMED = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden|style)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
SPACES = re.compile(r"\s+")


def _names_other_part(value: str, in_article: bool) -> bool:
    """Whether a class, id or role names a part that is not article text."""
    for name in value.split():
        words = [word for word in re.split(r"[_-]+", name) if word]
        around = [bool(AROUND.fullmatch(word)) for word in words]
        marked = [a or bool(MARKS.fullmatch(word)) for a, word in zip(around, words)]
        if any(around) and not in_article:
            return True
        if any(marked) and all(m or NEUTRAL.fullmatch(word) for m, word in zip(marked, words)):
            return True
    return False


def _unwanted(name: str, attributes: str, in_article: bool) -> bool:
    if name in DROPPED:
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    for key, value in NAMED.findall(attributes):
        key, value = key.lower(), value.strip("\"'")
        if key == "hidden" or key == "aria-hidden" and value == "true":
            return True
        if key == "style":
            if re.search(r"display\s*:\s*none", value, re.I):
                return True
        elif _names_other_part(value, in_article or name == "article"):
            return True
    return False


def lines_of(html: str) -> list[tuple[str, int]]:
    """Text lines of a page in order, each with the number of the article element around it (0: none)."""
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    open_: list[tuple[str, bool]] = []
    dropped = article = articles = depth = 0

    def end_line() -> None:
        if parts:
            text = SPACES.sub(" ", unescape("".join(parts))).strip()
            parts.clear()
            if text:
                lines.append((text, article))

    at = 0
    while found := TAG.search(html, at):
        if not dropped and found.start() > at:
            parts.append(html[at : found.start()])
        at = found.end()
        closing, name, attributes = found.groups()
        if not name:
            continue
        name = name.lower()
        if name in BLOCKS:
            end_line()
        elif name == "br":
            parts.append(" ")
        if closing:
            if name in (x for x, _ in open_):
                while open_:
                    top, unwanted = open_.pop()
                    dropped -= unwanted
                    if top in ARTICLES:
                        depth -= 1
                        article = article if depth else 0
                    if top == name:
                        break
            continue
        if name in RAW:
            end = re.compile(rf"</{name}\s*(?:>|$)", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in VOID or attributes.endswith("/"):
            continue
        if name in BLOCKS and open_ and open_[-1][0] == "p":
            dropped -= open_.pop()[1]
        unwanted = _unwanted(name, attributes, depth > 0)
        # a header inside an article holds its title
        if name == "header" and depth and not dropped:
            unwanted = False
        open_.append((name, unwanted))
        dropped += unwanted
        if name in ARTICLES and not dropped:
            if not depth:
                articles += 1
                article = articles
            depth += 1
        elif name in ARTICLES:
            depth += 1
    if not dropped and at < len(html):
        parts.append(html[at:])
    end_line()
    return lines


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if the page has no text."""
    lines = lines_of(html) if html else []
    if not lines:
        return ""
    lengths = np.array([len(text) for text, _ in lines])
    sums = np.convolve(lengths, np.ones(WINDOW, np.int64))[WINDOW - 1 :]  # from each line on
    surges = np.flatnonzero(sums >= min(SURGE, sums.max()))
    # stretches between a surge and the following dive; the one with the most text is the article
    stretches = np.split(surges, np.flatnonzero(np.diff(surges) > WINDOW) + 1)
    start, end = max(((s[0], s[-1] + 1) for s in stretches), key=lambda s: lengths[s[0] : s[1]].sum())
    # the window sees a surge before its line comes
    while start < end - 1 and lengths[start] * 2 < SURGE:
        start += 1
    inside = np.array([article for _, article in lines])
    if lengths[start:end][inside[start:end] > 0].sum() * 2 < lengths[start:end].sum():
        return "\n".join(text for text, _ in lines[start:end])
    # the text lies in article elements: those in which it surges are whole
    whole = set(inside[surges].tolist()) | set(inside[start:end].tolist())
    return "\n".join(text for text, article in lines if article and article in whole)


def extract(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add ``into`` with the main text of each page.

    All rows and columns stay; a column already called ``into`` is replaced. A
    null or empty page has the text ''. Broken markup is read as browsers do: an
    open tag or quote reaches to the end of the page.
    """
    pages = pages.drop(into) if into != html else pages
    kept = [c for c in pages.columns if c != into]
    schema = T.StructType([*(pages.schema[c] for c in kept), T.StructField(into, T.StringType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, html):
                texts = pa.array([main_text(x) for x in rows.column(html).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), texts], [*kept, into])

    return pages.mapInArrow(run, schema)
