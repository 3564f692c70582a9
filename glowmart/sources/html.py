"""Card extraction from stored web pages.

Runs inside a UDF on executors: each task parses the pages of its own
partition one by one with the standard-library ``html.parser`` and emits one
record per card, so pages never leave their partition and nothing passes
through the driver. Only the small per-page helper lives here; ordering,
joins and loads are Spark jobs in ``glowmart.plans``.

Tree building follows the lenient rules browsers use for ordinary markup:
void elements never hold children, a block-level start tag closes an open
paragraph, a link or list item closes an open one of its kind, an end tag
closes the nearest open element of the same name, and an end tag with no
open match is ignored. Field text
is every descendant text node (scripts and styles excluded) with entities
decoded, white-space runs collapsed to one space and the ends trimmed. In review
cards, line breaks and block edges count as white space too.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tags that close an open <p> (as browsers do), unless a scope
# boundary element lies between them.
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl dd dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li listing main "
    "menu nav ol p pre section summary table ul xmp".split()
)
PARAGRAPH_SCOPE = frozenset("applet button caption html marquee object table td template th".split())
# Elements that a start tag of the same name closes when one is still open
# (links and list items never nest in a browser's tree).
SELF_CLOSING_SIBLINGS = frozenset(("a", "li"))
# Elements that stand on lines of their own.
BLOCK_ELEMENTS = CLOSES_PARAGRAPH | frozenset("body caption dd dt html legend optgroup option tbody td tfoot th thead tr".split())
# Elements whose text is not page text.
NON_TEXT_ELEMENTS = frozenset(("script", "style", "template"))

# Default selectors, by record kind.
CATEGORY_LIST, CATEGORY_COLUMN = "category-landing-list", "category-landing-column"
PRODUCT_CARD = "product-card"
PRODUCT_FIELDS = (  # (field, tag, classes that must all be present)
    ("brand_name", "p", ("fd-body-md-bold",)),
    ("product_name", "p", ("fd-body-md-regular",)),
    ("rating", "span", ("fd-body-sm-regular",)),
    ("reviews", "span", ("fd-body-sm-regular", "grey")),
)
PRICE = "product-price"
REVIEW_CARD = "review-card"
PROFILE_LINK = "card-profile-wrapper"
REVIEW_TEXT_FIELDS = (  # (field, class)
    ("reviewer_name", "profile-username"),
    ("reviewer_age", "profile-age"),
    ("review_text", "text-content"),
    ("review_date", "review-date"),
)
INFORMATION = "information-wrapper"
DESCRIPTION = "profile-description"
RECOMMEND = "recommend"
FULL_STAR = "icon-ic_big_star_full"
MORE_BUTTON = "btn-load-more"

# Required fields in the order a rejected card lists them.
PRODUCT_REQUIRED = ("product_url", "brand_name", "product_name", "rating", "reviews")
REVIEW_REQUIRED = (
    "reviewer_url", "reviewer_name", "reviewer_age", "review_text",
    "review_date", "usage_period", "purchase_point",
)


class Element:
    """One element of a parsed page: tag, attributes, class set and children."""
    __slots__ = ("tag", "attrs", "classes", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.classes = frozenset((attrs.get("class") or "").split())
        self.children: list = []

    def has(self, *classes: str) -> bool:
        return all(c in self.classes for c in classes)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.open = [self.root]

    def _close_open(self, name: str):
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.open[i].tag
            if tag == name:
                del self.open[i:]
                return
            if tag in PARAGRAPH_SCOPE:
                return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_PARAGRAPH:
            self._close_open("p")
        if tag in SELF_CLOSING_SIBLINGS:
            self._close_open(tag)
        node = Element(tag, {k: ("" if v is None else v) for k, v in reversed(attrs)})
        self.open[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.open.append(node)

    def parse_marked_section(self, i, report=1):
        """Read a ``<![...`` section as a comment, as browsers do, whatever its keyword."""
        return self.parse_bogus_comment(i)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str) -> Element:
    """The element tree of a page."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def descendants(node: Element):
    """Element descendants of ``node`` in document order (iterative)."""
    stack = [iter(node.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, Element):
                yield child
                stack.append(iter(child.children))
                break
        else:
            stack.pop()


def first(node: Element, *classes: str, tag: str | None = None):
    """First descendant (document order) with all ``classes`` and, if given, the ``tag``."""
    for el in descendants(node):
        if (tag is None or el.tag == tag) and el.has(*classes):
            return el
    return None


def first_of_each(node: Element, wanted: dict) -> dict:
    """One pass over ``node``'s descendants: the first element matching each selector.

    ``wanted`` maps a key to (tag or None, classes), with at least one class
    each; the result maps each key to its first match in document order, or
    None. Elements are looked up by class, so each costs only its own classes.
    """
    found = dict.fromkeys(wanted)
    by_class: dict = {}
    for key, (_, classes) in wanted.items():
        by_class.setdefault(classes[0], []).append(key)
    remaining = len(wanted)
    for el in descendants(node):
        for cls in el.classes:
            for key in by_class.get(cls, ()):
                tag, classes = wanted[key]
                if found[key] is None and (tag is None or el.tag == tag) and el.has(*classes):
                    found[key] = el
                    remaining -= 1
        if not remaining:
            break
    return found


def text(node: Element | None, spaced: bool = False) -> str | None:
    """Normalised text content of ``node``; None when the node is absent.

    With ``spaced``, line breaks and the edges of block elements are white space, as a reader sees them.
    """
    if node is None:
        return None
    parts = []
    stack = [(iter(node.children), "")]
    while stack:
        children, edge = stack[-1]
        for child in children:
            if isinstance(child, str):
                parts.append(child)
            elif child.tag not in NON_TEXT_ELEMENTS:
                edge = " " if spaced and (child.tag == "br" or child.tag in BLOCK_ELEMENTS) else ""
                parts.append(edge)
                stack.append((iter(child.children), edge))
                break
        else:
            parts.append(edge)
            stack.pop()
    return " ".join("".join(parts).split())


def _resolve(base: str, href: str | None) -> str | None:
    """The absolute link; one that can't be resolved, such as ``http://[x``, stays as written."""
    try:
        return None if href is None else urljoin(base, href)
    except ValueError:
        return href


def category_links(root: Element, page_url: str):
    """(name, url) of each link inside a category column inside a category list."""
    out = []
    # (children iterator, inside a list, inside a column that is inside a list)
    stack = [(iter(root.children), False, False)]
    while stack:
        it, in_list, in_column = stack[-1]
        for child in it:
            if not isinstance(child, Element):
                continue
            if child.tag == "a" and in_column:
                out.append((text(child), _resolve(page_url, child.attrs.get("href"))))
            stack.append((
                iter(child.children),
                in_list or child.has(CATEGORY_LIST),
                in_column or (in_list and child.has(CATEGORY_COLUMN)),
            ))
            break
        else:
            stack.pop()
    return out


_PRODUCT_SELECTORS = {field: (tag, classes) for field, tag, classes in PRODUCT_FIELDS}


def product_cards(root: Element, page_url: str):
    """One dict per product card, with the names of its missing fields."""
    cards = []
    for card in descendants(root):
        if not card.has(PRODUCT_CARD):
            continue
        rec = {"product_url": _resolve(page_url, card.attrs.get("href"))}
        for field, el in first_of_each(card, _PRODUCT_SELECTORS).items():
            rec[field] = text(el)
        rec["missing"] = [f for f in PRODUCT_REQUIRED if rec[f] is None]
        cards.append(rec)
    return cards


def _information(wrapper: Element | None):
    if wrapper is None:
        return None, None
    paragraphs = [c for c in wrapper.children if isinstance(c, Element) and c.tag == "p"]
    values = []
    for p in paragraphs[:2]:
        values.append(text(first(p, tag="b"), spaced=True))
    values += [None] * (2 - len(values))
    return values[0], values[1]


_REVIEW_SELECTORS = {
    **{field: (None, (cls,)) for field, cls in REVIEW_TEXT_FIELDS},
    "link": (None, (PROFILE_LINK,)),
    "information": (None, (INFORMATION,)),
    "reviewer_description": (None, (DESCRIPTION,)),
    "recommend": (None, (RECOMMEND,)),
}


def review_cards(root: Element, page_url: str):
    """One dict per review card, with the names of its missing fields."""
    cards = []
    for card in descendants(root):
        if not card.has(REVIEW_CARD):
            continue
        found = first_of_each(card, _REVIEW_SELECTORS)
        link = found["link"]
        rec = {"reviewer_url": _resolve(page_url, None if link is None else link.attrs.get("href"))}
        for field, _ in REVIEW_TEXT_FIELDS:
            rec[field] = text(found[field], spaced=True)
        rec["usage_period"], rec["purchase_point"] = _information(found["information"])
        rec["reviewer_description"] = text(found["reviewer_description"], spaced=True)
        rec["rating"] = sum(1 for el in descendants(card) if FULL_STAR in el.classes)
        recommend = text(found["recommend"], spaced=True)
        rec["thumb"] = None if recommend is None else (
            "thumb_up" if "recommends" in recommend else "thumb_down"
        )
        rec["missing"] = [f for f in REVIEW_REQUIRED if rec[f] is None]
        cards.append(rec)
    return cards


def first_price(root: Element):
    """Text of the page's first price element, None without one."""
    return text(first(root, PRICE))


# ---------------------------------------------------------------------------
# The records of one page, as dicts that match the schemas in glowmart.plans.extract.

def category_records(page_id, url, html):
    """Category links of a page."""
    links = category_links(parse(html), url) if html else []
    return [
        {"page_id": page_id, "pos": pos, "category_name": name, "category_url": link}
        for pos, (name, link) in enumerate(links)
    ]


def _card_records(page_id, url, cards):
    return [{**rec, "page_id": page_id, "pos": pos, "page_url": url} for pos, rec in enumerate(cards)]


def product_records(page_id, url, html):
    """Product cards of a page."""
    return _card_records(page_id, url, product_cards(parse(html), url) if html else [])


def review_records(page_id, url, html):
    """Review cards of a page."""
    return _card_records(page_id, url, review_cards(parse(html), url) if html else [])


def price_records(page_id, url, html):
    """First price of a page, None without one."""
    return [{"page_id": page_id, "product_url": url, "price": first_price(parse(html)) if html else None}]


def marker_records(url, html, marker):
    """Whether a page has an element of the class ``marker``, as 0 or 1."""
    return [{"url": url, "more": int(first(parse(html), marker) is not None)}]


PAGE_MARKERS = (CATEGORY_COLUMN, PRODUCT_CARD, REVIEW_CARD)


def page_records(page_id, url, html, is_product_page):
    """Every record kind of a page from a single parse.

    Records have a ``kind`` of 'category', 'product', 'review' or 'price' and
    only that kind's fields.
    """
    rows = []
    markers = [m for m in PAGE_MARKERS if html and m in html]
    root = parse(html) if markers or (is_product_page and html) else None
    base = {"page_id": page_id, "page_url": url}
    if CATEGORY_COLUMN in markers:
        for pos, (name, link) in enumerate(category_links(root, url)):
            rows.append({**base, "kind": "category", "pos": pos, "category_name": name, "category_url": link})
    if PRODUCT_CARD in markers:
        for pos, rec in enumerate(product_cards(root, url)):
            rec["rating_text"] = rec.pop("rating")
            rows.append({**base, **rec, "kind": "product", "pos": pos})
    if REVIEW_CARD in markers:
        for pos, rec in enumerate(review_cards(root, url)):
            rec["stars"] = rec.pop("rating")
            rows.append({**base, **rec, "kind": "review", "pos": pos})
    if is_product_page:
        price = first_price(root) if root is not None else None
        rows.append({**base, "kind": "price", "pos": 0, "product_url": url, "price": price})
    return rows
