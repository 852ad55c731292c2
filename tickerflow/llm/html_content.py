"""Main text of web pages: a tree-structured graphical model over the page's elements.

Every block element and every block of text is a node that is either content or not. A node's own
potential comes from its kind of tag, what its class, id and role hint at, and for text its length and
share of links; a potential between parent and child says how often content holds content. Messages
passed from the leaves to the root and back give each text block's marginal probability, exactly, in
time proportional to the page's size.

The potentials are counts from labelled pages: those whose own markup tells the article (``article``,
``main``) from the rest, added to small prior counts that stand in for what such pages lack. At most
about ``LABELLED_PAGES`` pages are used to fit; all pages are extracted.

Null and empty pages have an empty text, and so have pages without content. A page cut off inside a tag
or comment loses that tag or comment. Line breaks within a block are white space. Extra columns are
ignored, repeated rows are all returned.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.tables import read

LABELLED_PAGES = 2_000

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/a-zA-Z][^>]*(?:>|\Z)""", re.S)
HINTS = re.compile(r"""(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)
#: Words in class, id or role names of parts other than the article, and of the article.
AGAINST = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|forms?|header|login|masthead|menu|modal|nav\w*|"
    r"newsletter|notices?|notification|pagination|popup|promo\w*|recommended|related|replies|respond|search|share|sharing|sidebar|signup|social|"
    r"sponsor\w*|subscribe|toolbar|widgets?)(?![a-z])", re.I)
FOR = re.compile(r"(?<![a-z])(?:article\w*|body|content|entry|main|post|story|text)(?![a-z])", re.I)


#: Elements whose content is never text of the page.
RAW = {"script", "style", "noscript", "template", "title", "textarea", "svg", "iframe", "select", "canvas", "audio", "video"}
KINDS = {"article": "article", "main": "article"}
KINDS |= dict.fromkeys(("nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "fieldset", "head"), "frame")
KINDS |= dict.fromkeys(("h1", "h2", "h3", "h4", "h5", "h6"), "heading")
KINDS |= dict.fromkeys(("p", "blockquote", "pre", "figure", "figcaption"), "prose")
KINDS |= dict.fromkeys(("ul", "ol", "li", "dl", "dt", "dd"), "list")
KINDS |= dict.fromkeys(("table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"), "table")
KINDS |= dict.fromkeys(("html", "body", "div", "section", "address", "center", "details", "summary", "hgroup", "hr"), "box")
#: An element that the start of another one ends, if it is open in the same container.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "body": {"head"}}

#: Prior counts of (feature, content or not), as if seen on labelled pages.
PRIOR = {
    ("article", 1): 200, ("frame", 0): 200, ("against", 0): 200, ("for", 1): 20, ("for", 0): 0.5,
    ("prose", 1): 3, ("prose", 0): 1, ("heading", 1): 3, ("heading", 0): 1, ("long", 1): 3, ("long", 0): 1, ("links", 0): 3, ("links", 1): 1,
    ("doubt", 0): 2, ("doubt", 1): 1,
}
#: How far a feature's log-odds may go: what marks a part may decide alone, while boxes, lists and tables
#: serve menus on some sites and articles on others, whatever the labelled pages hold.
LIMITS = {"article": 6.0, "frame": 6.0, "against": 6.0, "for": 3.0, "box": 0.3, "list": 0.3, "table": 0.3}
#: Chance, at least, that a part without content has a child with some, and the reverse.
CHANGE = (0.05, 0.1)
#: Chance that a part which is marked as something else holds content.
EXCEPTION = 0.001


def names_other_part(hints: str) -> bool:
    """Whether a whole name, like "ad" or "cookie-notice", says so; that a part of "market-share" does is only a weak sign."""
    return any(all(map(AGAINST.fullmatch, re.split("[-_]+", name))) for name in re.split("[\\s\"']+", hints))


def parse(html: str) -> list[list]:
    """The page's nodes in page order: [parent index, features, text or None]."""
    nodes: list[list] = [[-1, ("box",), None]]
    open_, names = [0], [""]  # the path of open block elements
    parts, linked, link, position = [], 0, 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            long = "long" if len(text) >= 80 else "short"
            nodes.append([open_[-1], (long, "links" if 2 * linked > len(text) else "plain"), text])
        parts.clear()
        linked = 0

    while (tag := TAG.search(html, position)) is not None:
        piece = html[position : tag.start()]
        parts.append(piece)
        linked += len(piece) if link else 0
        position = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            if name == "a":
                link = 0
            elif name in names and name in KINDS:
                flush()
                at = len(names) - 1 - names[::-1].index(name)
                del open_[at:], names[at:]
            elif name in KINDS:
                flush()
        elif name in RAW:
            if not tag[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(html, position)
                position = end.end() if end else len(html)
        elif name == "a":
            link = 1
        elif name == "br":
            parts.append(" ")
        elif name in KINDS:
            flush()
            link = 0
            if names[-1] == "p" or names[-1] in ENDED_BY.get(name, ()):
                open_.pop(), names.pop()
            hints = " ".join(HINTS.findall(tag[3])) if tag[3] else ""
            features = ["box" if name == "header" and "article" in names else KINDS[name]]
            if tag[3] and (names_other_part(hints) or HIDDEN.search(tag[3])):
                features.append("against")
            elif hints and AGAINST.search(hints):
                features.append("doubt")
            elif hints and FOR.search(hints):
                features.append("for")
            nodes.append([open_[-1], tuple(features), None])
            if name != "hr":
                open_.append(len(nodes) - 1)
                names.append(name)
    parts.append(html[position:])
    flush()
    return nodes


def labels(nodes: list[list]) -> list[int] | None:
    """Content or not as the page's own markup has it; None if it marks no article."""
    if not any("article" in features for _, features, _ in nodes):
        return None
    out: list[int] = []
    for parent, features, _ in nodes:
        inside = parent >= 0 and out[parent]
        out.append(int((inside or "article" in features) and "frame" not in features and "against" not in features))
    return out


def potentials(counts: dict[tuple, float]) -> tuple[dict[str, float], list[list[float]]]:
    """Each feature's log-odds of content, and the probability of a child's label under its parent's."""
    counts = Counter(PRIOR) + Counter(counts)
    own = {}
    for name in {key[0] for key in counts if key[0] != "within"}:
        limit = LIMITS.get(name, 1.0)
        own[name] = max(-limit, min(limit, math.log((counts[name, 1] + 0.5) / (counts[name, 0] + 0.5))))
    change = [max(CHANGE[a], counts["within", a, 1 - a] / (counts["within", a, 0] + counts["within", a, 1] + 1)) for a in (0, 1)]
    return own, [[1 - change[0], change[0]], [change[1], 1 - change[1]]]


def marginals(nodes: list[list], own: dict[str, float], within: list[list[float]]) -> list[float]:
    """Each node's probability of being content, by sum-product messages up and down the tree."""
    odds = [math.exp(sum(own.get(f, 0.0) for f in features)) for _, features, _ in nodes]
    marked = ["frame" in features or "against" in features for _, features, _ in nodes]
    # (parent not content, parent content) x (child not content, child content); a part that is marked as
    # something else tells nothing about what surrounds it.
    exception, even = [[1 - EXCEPTION, EXCEPTION], within[1]], [[0.5, 0.5], [0.5, 0.5]]
    pairs = [exception if marked[node[0]] else even if own_mark else within for node, own_mark in zip(nodes, marked, strict=True)]
    up = [1.0] * len(nodes)  # what a node tells its parent, as odds for content
    for i in range(len(nodes) - 1, 0, -1):
        (n0, n1), (c0, c1) = pairs[i]
        up[i] = (c0 + c1 * odds[i]) / (n0 + n1 * odds[i])
        odds[nodes[i][0]] = min(1e100, max(1e-100, odds[nodes[i][0]] * up[i]))
    for i in range(1, len(nodes)):
        (n0, n1), (c0, c1) = pairs[i]
        parent = odds[nodes[i][0]] / up[i]
        odds[i] = min(1e100, max(1e-100, odds[i] * (n1 + c1 * parent) / (n0 + c0 * parent)))
    return [x / (1 + x) for x in odds]


def main_text(html: str | None, own: dict[str, float], within: list[list[float]]) -> str:
    nodes = parse(html or "")
    return "\n".join(text for (_, _, text), p in zip(nodes, marginals(nodes, own, within), strict=True) if text is not None and p >= 0.5)


def _count(batches):
    counts: Counter = Counter()
    for batch in batches:
        for html in batch.column("html").to_pylist():
            nodes = parse(html or "")
            content = labels(nodes)
            for (parent, features, _), label in zip(nodes, content or (), strict=False):
                counts.update((name, label, -1) for name in features)
                if parent >= 0:
                    counts["within", content[parent], label] += 1
    names, a, b = zip(*counts, strict=True) if counts else ((), (), ())
    yield pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(list(counts.values()), pa.int64())],
        ["name", "a", "b", "n"])


def learn(pages: DataFrame) -> tuple[dict[str, float], list[list[float]]]:
    """Potentials from pages (html) whose markup labels the article."""
    rows = pages.select("html").mapInArrow(_count, "name string, a int, b int, n long").groupBy("name", "a", "b").agg(F.sum("n").alias("n")).collect()
    return potentials({(r.name, r.a) if r.b < 0 else (r.name, r.a, r.b): r.n for r in rows})


def extract_main_text(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row (page_id, url, text) for each page (page_id, url, html)."""
    own, within = learn(labelled)

    def run(batches):
        for batch in batches:
            texts = [main_text(html, own, within) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, tables_dir, "pages")
    share = LABELLED_PAGES / max(1, pages.count())
    labelled = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < share * 1_000_000)
    return extract_main_text(pages, labelled).withColumn("n_chars", F.length("text").cast("long"))
