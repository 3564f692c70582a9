"""Article text of web pages. All pages are made up for the test."""

import random

import pytest

from glowmart.llm.main_text import article_text, between_surge_and_dive, with_main_text

WORDS = "river stone quiet morning letter garden window market copper violet".split()
BOILERPLATE = [
    '<nav><ul><li><a href="/a">Menu {0}</a></li></ul></nav>', "<header><p>Site {0}</p></header>", "<aside>Side {0}</aside>",
    '<div class="ad">Buy {0} now, it is cheap.</div>', '<div id="cookieNotice"><p>We use cookies {0}</p></div>',
    '<form action="/s"><label>Find {0}</label><input></form>', '<script>var t="</p>{0}";</script>', "<style>p{{color:{0}}}</style>",
    "<!-- {0} -->", '<section class="post-comments"><h3>Comments</h3><article class="comment"><p>Nice {0}!</p></article></section>',
    "<footer>&copy; {0}</footer>", '<div role="complementary">More {0}</div>', "<noscript>No {0}</noscript>",
]


def _page(rng):
    """A page and its article: blocks of random length between and around boilerplate."""
    blocks = [" ".join(rng.choices(WORDS, k=rng.choice([1, 3, 40]))) + " <& é" for _ in range(rng.randint(1, 8))]
    parts = []
    for i, block in enumerate(blocks):
        half = len(block) // 2
        markup = block.replace("&", "&amp;").replace("<", "&lt;").replace("é", "&#233;").replace(" ", "\n \t", 1)
        tag = "h1" if i == 0 else rng.choice(["p", "div", "li", "blockquote"])
        parts.append(f"<{tag}>{markup if half % 2 else '<b><i>' + markup + '</b></i>'}<br>" + ("" if tag == "p" else f"</{tag}>"))
        if rng.random() < 0.3:
            parts.append(rng.choice(BOILERPLATE).format(rng.choice(WORDS)))
    around = [rng.choice(BOILERPLATE).format(rng.choice(WORDS)) for _ in range(8)]
    return f"<html><body class='with-sidebar'>{''.join(around[:4])}<article>{''.join(parts)}</article>{''.join(around[4:])}", "\n".join(blocks)


def test_articles_between_boilerplate_come_back_whole(spark):
    rng = random.Random(3)
    pages = [_page(rng) for _ in range(150)]
    rows = [(i, html, "clash", -1, "kept") for i, (html, _) in enumerate(pages)]
    got = with_main_text(spark.createDataFrame(rows, "page_id long, html string, text string, n_chars int, url string")).collect()
    assert len(got) == 150 and got[0].asDict().keys() == {"page_id", "url", "text", "n_chars"}
    for row in got:
        assert row.text == pages[row.page_id][1]
        assert row.n_chars == len(row.text) and row.url == "kept"


def test_page_without_article_element():
    links = "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in WORDS)
    prose = " ".join(WORDS * 3)
    page = f"<body><ul>{links}</ul><form><div><h2>Title</h2><p>{prose}</p><p>Short.</p></div></form><ul>{links}</ul><p>Imprint</p>"
    assert article_text(page) == f"Title\n{prose}\nShort."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("  ", ""), ("just text", "just text"), ("<p>a<p>b", "a\nb"), ("<article></article>", ""),
    ("<nav>menu <article><p>Inside an unclosed menu.", "Inside an unclosed menu."),
    ("<article><header><h1>Title</h1><p>By me</p></header><p>Text</p></article>", "Title\nText"),
    ("<p>&nbsp;a&nbsp; b</p>", "a b"), ("<![if x]><p>a &notit; &#xD800;</p>", "a \u00acit; \ufffd"),
])
def test_odd_pages(html, text):
    assert article_text(html) == text


def test_very_long_page_is_read_whole():
    page = "<article>" + "<p>" + "word " * 400_000 + "</p><p>end</p>" * 20_000 + "</article>"
    assert len(article_text(page)) == 5 * 400_000 - 1 + 4 * 20_000


def test_ranges_between_surge_and_dive():
    assert list(between_surge_and_dive([0, 5, 90, 0, 3, 0, 0, 0, 4, 0, 0, 0, 99], 80)) == [(1, 5), (12, 13)]


def test_no_pages(spark):
    assert with_main_text(spark.createDataFrame([], "page_id long, html string")).collect() == []
