"""The article text of web pages, found by how text lengths spread over a page's lines.

Markup is stripped into one line per block of text. Menus, headers, footers,
sidebars, notices, adverts, forms, scripts and reader comments are stripped with
their text and leave a gap of empty lines, as do the edges of an article element.
Summed over a sliding window of lines, text length then surges where the
article starts and dives to nothing where it ends; the text between is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glowmart.sources.html import Element, descendants, parse

# Lines per window, and the summed length at which an article surges on a page without an article element.
WINDOW = 3
SURGE = 86

# Elements that are never part of an article.
INVISIBLE = frozenset("script style template noscript title iframe object svg math audio video canvas datalist".split())
BOILERPLATE = frozenset("nav header footer aside form dialog menu button select textarea".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar".split())
# The last part of a class or id that names such an element, as in "site-footer" or "cookieNotice".
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner banners sponsor sponsored promo promotion "
    "nav navbar navigation menu menus breadcrumb breadcrumbs pagination pager toolbar header masthead footer copyright "
    "sidebar aside widget widgets related recommended share sharing social login signup newsletter subscribe search "
    "cookie cookies consent gdpr notice notices notification popup modal overlay "
    "comment comments commentlist disqus respond replies".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li listing main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead tr ul xmp".split()
)
# These may name a page's whole layout in their class ("with-sidebar").
LAYOUT = frozenset("html body main".split())

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_article(node: Element) -> bool:
    return node.tag in ("article", "main") or node.attrs.get("role") == "main" or node.attrs.get("itemprop") == "articleBody"


def _is_named_boilerplate(node: Element) -> bool:
    """Whether role, class, id or a hidden mark say that ``node`` is no part of an article."""
    if node.tag in LAYOUT:
        return False
    if "hidden" in node.attrs or node.attrs.get("role") in BOILERPLATE_ROLES:
        return True
    names = [*node.classes, *node.attrs.get("id", "").split()]
    parts = (_NAME_PARTS.findall(name) for name in names)
    return any(found and found[-1].lower() in BOILERPLATE_NAMES for found in parts)


def _article_holders(root: Element) -> set[int]:
    """Identities of the elements around an article, which no unclosed menu around it may take along.

    Without an article, these are the forms that hold most of the page's paragraphs.
    """
    holders: set[int] = set()
    path = [(root, iter(root.children))]
    while path:
        child = next((c for c in path[-1][1] if isinstance(c, Element)), None)
        if child is None:
            path.pop()
            continue
        if _is_article(child) and not _is_named_boilerplate(child):
            for node, _ in reversed(path):
                if id(node) in holders:
                    break
                holders.add(id(node))
        path.append((child, iter(child.children)))
    if not holders:
        forms = [node for node in descendants(root) if node.tag == "form"]
        paragraphs = sum(node.tag == "p" for node in descendants(root)) if forms else 0
        holders = {id(form) for form in forms if 2 * sum(node.tag == "p" for node in descendants(form)) > paragraphs}
    return holders


def text_lines(root: Element) -> list[tuple[str, int, bool]]:
    """The page's lines as (text, characters outside links, inside an article); gaps are runs of empty lines."""
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    plain = 0

    def end_line(in_article: bool) -> None:
        nonlocal plain
        text = " ".join("".join(parts).split())
        if text:
            lines.append((text, min(plain, len(text)), in_article))
        parts.clear()
        plain = 0

    gap = [("", 0, False)] * WINDOW
    holders = _article_holders(root)
    # Per open element: its children, then whether they are in an article, in a link, and only headings count.
    stack = [(iter(root.children), root, False, False, False)]
    while stack:
        children, node, in_article, in_link, headings_only = stack[-1]
        child = next(children, None)
        if child is None:
            stack.pop()
            if node.tag in BLOCKS:
                end_line(in_article)
                if _is_article(node):
                    lines += gap
        elif isinstance(child, str):
            if not headings_only:
                parts.append(child)
                plain += 0 if in_link else len("".join(child.split()))
        elif child.tag == "br":
            parts.append(" ")
        elif child.tag not in INVISIBLE:
            article = _is_article(child)
            only = headings_only and child.tag not in HEADINGS
            if child.tag in BOILERPLATE or _is_named_boilerplate(child):
                if in_article and "header" in (child.tag, *child.classes):
                    only = True  # an article's own header holds its title
                elif id(child) not in holders:
                    end_line(in_article)
                    lines += gap
                    continue
            if child.tag in BLOCKS:
                end_line(in_article)
                if article:
                    lines += gap
            stack.append((iter(child.children), child, in_article or article, in_link or child.tag == "a", only))
    end_line(False)
    return lines


def between_surge_and_dive(lengths: list[int], surge: int) -> Iterator[tuple[int, int]]:
    """Ranges of lines over which the windowed length reaches ``surge`` and has not yet dived to 0."""
    start = last = None
    reached = False
    total = 0
    for i in range(len(lengths) + WINDOW):
        total += (lengths[i] if i < len(lengths) else 0) - (lengths[i - WINDOW] if i >= WINDOW else 0)
        if i < len(lengths) and lengths[i]:
            start, last = i if start is None else start, i
        reached = reached or total >= surge
        if total == 0 and start is not None:
            if reached:
                yield start, last + 1
            start, reached = None, False


def article_text(html: str | None) -> str:
    """The page's main text, one line per block; empty if it has none."""
    if not html:
        return ""
    lines = text_lines(parse(html))
    if any(text and in_article for text, _, in_article in lines):
        # The page marks its article: every line of it counts, and no other.
        lengths, surge = [len(text) * in_article for text, _, in_article in lines], 1
    else:
        # Lines that are mostly links count as empty. A short page's article surges lower.
        lengths = [plain if 2 * plain > len("".join(text.split())) else 0 for text, plain, _ in lines]
        most = max((sum(lengths[i : i + WINDOW]) for i in range(len(lengths))), default=0)
        surge = max(1, min(SURGE, most // 2))
    return "\n".join(text for a, b in between_surge_and_dive(lengths, surge) for text, _, _ in lines[a:b] if text)


def with_main_text(pages: DataFrame, html: str = "html", carry: list[str] | None = None) -> DataFrame:
    """``pages`` with ``text`` (its article, blocks joined by line breaks) and ``n_chars`` (code points).

    ``carry`` names the columns to keep (all but ``html`` by default); columns that
    are already called text or n_chars are replaced. A NULL or empty page has an
    empty text, as has one without an article. Pages of any length are read
    whole; repeated rows give equal results. White space inside a block is
    one space.
    """
    kept = [c for c in pages.columns if c != html] if carry is None else carry
    kept = [c for c in kept if c not in ("text", "n_chars")]
    source = pages.select(*kept, F.col(html).alias("__html"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    rows = 64  # of a batch at a time, so that few texts are held at once

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                texts = [article_text(page.as_py()) for page in part.column(len(kept))]
                columns = [*part.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "text", "n_chars"])

    return source.mapInArrow(extract, schema)
