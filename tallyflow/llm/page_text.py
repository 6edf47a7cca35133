"""Main text of web pages by page differencing.

A page is first cut into text blocks, without scripts, markup and the elements that hold
navigation, adverts, forms or comments.  Pages of a host are then put in order of their
URL paths, and each is compared with the nearest one: blocks that both share, aligned by
a longest common subsequence, belong to the site and not to the page, and are deleted.
Blocks inside an article element are the author's own text and stay even when shared, and
so do the blocks of two pages that are mostly equal, which are copies of one article.
"""

from __future__ import annotations

import html
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.common import read_corpus_table, whole_text

# A tag ends at the next "<" at the latest, so that text with many of them is read in one go.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)"""
    r"""|<(?P<raw>script|style|template|noscript|textarea|iframe|svg|title)\b(?:[^<>"']|"[^"]*"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^<>]*>""",
    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements whose text runs on in the surrounding block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that end where the next block begins, closed or not.
OPEN_ENDED = {"p", "li", "dt", "dd", "option", "tr", "td", "th"}
NOT_CONTENT = {"nav", "footer", "aside", "form", "head", "button", "select", "menu", "dialog"}
#: Whole class names, ids and roles that mark text around the article.
AROUND = {"ad", "ads", "advert", "adverts", "advertisement", "sponsored", "promo", "banner", "cookie", "cookies", "consent",
          "notice", "popup", "modal", "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs",
          "header", "masthead", "footer", "comment", "comments", "disqus", "share", "social", "related", "subscribe",
          "newsletter", "login", "search", "complementary", "contentinfo", "side-bar", "site-header", "site-footer",
          "page-footer", "main-menu", "nav-menu", "ad-slot", "ad-container", "ad-banner", "cookie-banner", "cookie-notice",
          "cookie-consent", "comment-list", "comment-body", "comments-area", "comments-section", "social-share", "share-buttons",
          "related-posts", "related-articles", "newsletter-signup"}
ARTICLE = {"article", "main"}


class Block(NamedTuple):
    text: str
    in_article: bool


def text_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, without those around the article."""
    blocks: list[Block] = []
    pieces: list[str] = []
    article, skipped, depth, at = 0, "", 0, 0
    lower = page.lower() if "<" in page else ""
    last_end: dict[str, int] = {}

    def never_closed(tag: str) -> bool:
        if tag not in last_end:
            last_end[tag] = lower.rfind(f"</{tag}")
        return last_end[tag] < at

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append(Block(text, article > 0))

    for token in TOKEN.finditer(page):
        if not skipped:
            pieces.append(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        closes = bool(token["close"])
        if skipped:
            if tag == skipped:
                depth += -1 if closes else 1
            if depth <= 0 or (skipped in OPEN_ENDED and tag not in INLINE and tag != "br"):
                skipped = ""
                if tag in OPEN_ENDED or closes:
                    continue
            elif tag in ARTICLE and not closes and skipped in NOT_CONTENT and never_closed(skipped):
                skipped = ""  # an unclosed element before the article, not one around a teaser or comment
            else:
                continue
        if tag == "br":
            pieces.append(" ")
            continue
        if tag not in INLINE:
            end_block()
        if not closes and tag not in VOID:
            names = ({name for found in NAMES.findall(token["attributes"]) for name in "".join(found).lower().split()}
                     if "=" in token["attributes"] else set()) & AROUND
            if article:
                names.discard("header")
            outside_header = tag == "header" and not article
            if tag in NOT_CONTENT or outside_header or (names and tag not in ("html", "body", "main")):
                if tag in INLINE:
                    pieces.append(" ")
                skipped, depth = tag, 1
                continue
        if tag in ARTICLE:
            article = max(0, article + (-1 if closes else 1))
    if not skipped:
        pieces.append(page[at:])
    end_block()
    return blocks


def common_lines(one: list[str], other: list[str]) -> set[int]:
    """Places in ``one`` of a longest common subsequence with ``other``."""
    places: dict[str, list[int]] = {}
    for j in range(len(other) - 1, -1, -1):
        places.setdefault(other[j], []).append(j)
    ends: list[int] = []
    chains: list[tuple | None] = []
    for i, line in enumerate(one):
        for j in places.get(line, ()):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[k], chains[k] = j, chain
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def main_text(blocks: list[Block], nearest: list[Block] | None) -> str:
    """The blocks of a page's article; without one, those not shared with the nearest page."""
    if any(block.in_article for block in blocks):
        return "\n\n".join(block.text for block in blocks if block.in_article)
    lines = [block.text for block in blocks]
    shared = common_lines(lines, [block.text for block in nearest]) if nearest else set()
    if 2 * sum(len(lines[i]) for i in shared) > sum(map(len, lines)):
        shared = set()
    return "\n\n".join(line for i, line in enumerate(lines) if i not in shared)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    A null or empty page has an empty text.  Pages with a null URL form a host of their
    own; repeated rows are extracted alike; an empty table gives no rows.
    """
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    host = F.lower(F.substring_index(address, "/", 1))
    # Ranges of hosts and paths: neighbours lie together, and a large host spreads over many tasks.
    ordered = (pages.select("page_id", "url", whole_text(F.col("html")).alias("html"), host.alias("host"),
                            F.substring(address, F.length(host) + 1, 2 ** 30).alias("path"))
               .repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parsed() -> Iterator[tuple]:
            for batch in batches:
                for i in range(batch.num_rows):
                    page_id, url, page, host, path = (column[i] for column in batch.columns)
                    yield page_id, url, host.as_py(), path.as_py(), text_blocks(page.as_py())

        def texts() -> Iterator[tuple]:
            before, page = None, None
            for after in _with_end(parsed()):
                if page:
                    near = [x for x in (before, after) if x and x[2] == page[2]]
                    nearest = max(near, key=lambda x: len(os.path.commonprefix([x[3], page[3]])), default=None)
                    yield page[0], page[1], main_text(page[4], nearest[4] if nearest else None)
                before, page = page, after

        rows: list[tuple] = []
        for row in texts():
            rows.append(row)
            if len(rows) == 1000:
                yield _page_batch(rows)
                rows = []
        if rows:
            yield _page_batch(rows)

    id_type = pages.schema["page_id"].dataType.simpleString()
    return ordered.mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long")


def _with_end(rows: Iterator[tuple]) -> Iterator[tuple | None]:
    yield from rows
    yield None


def _page_batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, urls, texts = zip(*rows)
    return pa.RecordBatch.from_pydict({
        "page_id": pa.array([x.as_py() for x in ids], ids[0].type), "url": pa.array([x.as_py() for x in urls], pa.string()),
        "text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())})


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page, ready to become a document."""
    return extract_text(read_corpus_table(spark, folder, "pages"))
