"""Card extraction from hand-written pages.

Every page below is made up for the test: nesting, extra classes, entities,
<br>, unclosed tags, missing fields, relative and absolute links.
"""

import datetime as dt

import pytest

from glowmart.plans import extract as X
from glowmart.schemas import CRAWL_PAGES

SITE = "https://shop.example"
WHEN = dt.datetime(2025, 3, 16, 1, 0, 0)

LANDING = f"""<html><body><nav><a href="/">Home</a></nav>
<div class="jsx-1 category-landing-list"><div class="category-landing-column extra">
  <a href="/products/care/toner-3">Toner</a>
  <a href="{SITE}/products/care/serum-essence-114">Serum &amp; <b>Essence</b></a>
  <a>No link</a>
</div><p>not a column <a href="/products/care/x-1">skip</a></p>
<div class="category-landing-column"><span><a href="/products/makeup/blush-338/">  Blush
  Pink </a></span></div></div>
<div class="category-landing-column"><a href="/products/care/outside-9">Outside list</a></div>
</body></html>"""

LISTING = f"""<html><body><div class="product-list">
<a class="jsx-37 product-card" href="/products/care/toner/acme/rose-mist">
  <p class="fd-body-md-bold">Acme</p><p class="fd-body-md-regular">Rose&nbsp;Mist <i>Toner</i></p>
  <div><span class="fd-body-sm-regular">4.6</span><span class="fd-body-sm-regular grey">(128)</span></div></a>
<a class="product-card" href="{SITE}/products/care/toner/acme/no-brand">
  <p class="fd-body-md-regular">No Brand</p>
  <span class="fd-body-sm-regular">4.1</span><span class="fd-body-sm-regular grey">(3)</span></a>
<a class="product-card" href="/products/care/toner/beta/grey-first">
  <p class="fd-body-md-bold">Beta</p><p class="fd-body-md-regular">Grey First</p>
  <span class="grey fd-body-sm-regular">(9)</span></a>
<div class="product-card"><p class="fd-body-md-bold">B</p><p class="fd-body-md-regular">N</p>
  <span class="fd-body-sm-regular">1</span><span class="fd-body-sm-regular grey">(1)</span></div>
</div></body></html>"""

PRODUCT_PAGE = """<html><body><h1>Rose Mist</h1><div class="product-price"><span>Rp. 125.000</span></div>
<div class="product-price old">Rp. 150.000</div></body></html>"""
PRODUCT_PAGE_NO_PRICE = "<html><body><h1>Nothing</h1></body></html>"

REVIEWS = """<html><body><section class="reviews">
<div class="jsx-88 review-card"><a class="card-profile-wrapper" href="/user/ana">
  <p class="profile-username">Ana</p><p class="profile-age">25 - 29</p>
  <p class="profile-description">Oily, Medium Light, Warm</p></a>
  <i class="icon-ic_big_star_full"></i><i class="icon-ic_big_star_full"></i><i class="icon-ic_big_star_empty"></i>
  <p class="recommend"><b>Ana</b> recommends this</p><p class="review-date">3 days ago</p>
  <div class="text-content">Light &amp; fresh<br><br>would buy</div>
  <div class="information-wrapper"><p>Used <b>1 month</b></p><p>From <b> Shopee </b></p></div></div>
<div class="review-card"><a class="card-profile-wrapper" href="https://shop.example/user/bo">
  <p class="profile-username">Bo</p><p class="profile-age">18 - 24</p></a>
  <p class="recommend">Bo doesn't recommend this</p><p class="review-date">5 Feb 2025</p>
  <div class="text-content"></div>
  <div class="information-wrapper"><p>Used <b>1 week</b></p><p>From <b>Lazada</b></p></div></div>
<div class="review-card"><a class="card-profile-wrapper" href="/user/cy">
  <p class="profile-username">Cy</p><p class="profile-age">30 - 34</p></a>
  <div class="information-wrapper"><p>Used <b>1 week</b></p></div></div>
<div class="review-card"><a class="card-profile-wrapper" href="/user/dee"><p class="profile-username">Dee
  <p class="profile-age">35 - 39</a><p class="review-date">a day ago<div class="text-content">unclosed tags
  <div class="information-wrapper"><p>Used <b>2 weeks</b><p>From <b>Sociolla</b></div></div>
</section></body></html>"""


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        (1, f"{SITE}/category/care", WHEN, LANDING),
        (2, f"{SITE}/products/care/toner-3?page=1", WHEN, LISTING),
        (3, f"{SITE}/products/care/toner/acme/rose-mist", WHEN, PRODUCT_PAGE),
        (4, f"{SITE}/products/care/toner/acme/no-brand", WHEN, PRODUCT_PAGE_NO_PRICE),
        (5, f"{SITE}/products/care/toner/acme/rose-mist{X.REVIEW_PAGE_SUFFIX}1", WHEN, REVIEWS),
        (6, f"{SITE}/products/care/toner/acme/rose-mist", WHEN, None),
        (7, f"{SITE}/products/care/toner/acme/gone", WHEN, ""),
        (8, f"{SITE}/products/care/toner/acme/rose-mist", WHEN, PRODUCT_PAGE_NO_PRICE),
    ]
    return spark.createDataFrame(rows, CRAWL_PAGES)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_category_links(pages):
    got = rows(X.extract_categories(pages), "page_id", "pos", "category_name", "category_url")
    assert got == [
        (1, 0, "Toner", f"{SITE}/products/care/toner-3"),
        (1, 1, "Serum & Essence", f"{SITE}/products/care/serum-essence-114"),
        (1, 2, "No link", None),
        (1, 3, "Blush Pink", f"{SITE}/products/makeup/blush-338/"),
    ]


def test_product_cards_and_rejects(pages):
    got = rows(X.extract_products(pages), "page_id", "pos", "product_url", "brand_name", "product_name",
               "rating", "reviews", "category_url")
    assert got == [
        (2, 0, f"{SITE}/products/care/toner/acme/rose-mist", "Acme", "Rose Mist Toner", "4.6", "(128)",
         f"{SITE}/products/care/toner-3"),
        (2, 2, f"{SITE}/products/care/toner/beta/grey-first", "Beta", "Grey First", "(9)", "(9)",
         f"{SITE}/products/care/toner-3"),
    ]
    rejects = rows(X.card_rejects(pages), "kind", "page_id", "pos", "missing")
    assert ("product", 2, 1, ["brand_name"]) in rejects
    assert ("product", 2, 2, ["brand_name", "product_name"]) not in rejects
    assert ("product", 2, 3, ["product_url"]) in rejects


def test_rating_selector_takes_first_span(pages):
    cards = X.product_cards(pages).where("pos = 2").collect()
    assert len(cards) == 1
    assert cards[0]["rating"] == "(9)" and cards[0]["reviews"] == "(9)"
    assert cards[0]["missing"] == []


def test_prices_first_element_and_default(pages):
    got = rows(X.extract_prices(pages), "page_id", "price")
    assert got == [(3, "Rp. 125.000"), (4, "Price not available"), (6, "Price not available"),
                   (7, "Price not available"), (8, "Price not available")]


def test_attach_prices_uses_first_fetch_and_keeps_every_card(pages):
    products = X.extract_products(pages)
    attached = X.attach_prices(products, X.extract_prices(pages))
    assert attached.count() == products.count()
    assert rows(attached, "pos", "price") == [(0, "Rp. 125.000"), (2, "Price not available")]


def test_review_cards(pages):
    got = {r["pos"]: r.asDict() for r in X.extract_reviews(pages).collect()}
    assert sorted(got) == [0, 1, 3]
    ana = got[0]
    assert ana["product_url"] == f"{SITE}/products/care/toner/acme/rose-mist"
    assert ana["reviewer_url"] == f"{SITE}/user/ana"
    assert (ana["rating"], ana["thumb"], ana["review_text"]) == (2, "thumb_up", "Light & fresh would buy")
    assert (ana["usage_period"], ana["purchase_point"], ana["reviewer_description"]) == ("1 month", "Shopee", "Oily, Medium Light, Warm")
    bo = got[1]
    assert (bo["rating"], bo["thumb"], bo["review_text"], bo["reviewer_description"]) == (0, "thumb_down", "", None)
    dee = got[3]  # unclosed <p> and <div>: paragraphs close as in a browser
    assert (dee["reviewer_name"], dee["reviewer_age"], dee["review_date"]) == ("Dee", "35 - 39", "a day ago")
    assert (dee["usage_period"], dee["purchase_point"]) == ("2 weeks", "Sociolla")
    rejects = rows(X.card_rejects(pages).where("kind = 'review'"), "page_id", "pos", "missing")
    assert rejects == [(5, 2, ["review_text", "review_date", "purchase_point"])]


def test_unclosed_links_do_not_nest(spark):
    # Made-up landing page whose links lack their end tags.
    page = ('<div class="category-landing-list"><div class="category-landing-column">'
            '<a href="/products/care/a-1">First<a href="/products/care/b-2">Second</div></div>')
    df = spark.createDataFrame([(9, f"{SITE}/category/care", WHEN, page)], CRAWL_PAGES)
    got = rows(X.extract_categories(df), "pos", "category_name", "category_url")
    assert got == [(0, "First", f"{SITE}/products/care/a-1"), (1, "Second", f"{SITE}/products/care/b-2")]


def test_every_card_lands_in_exactly_one_output(pages):
    products = X.product_cards(pages).count()
    reviews = X.review_cards(pages).count()
    extracted = X.extract_products(pages).count() + X.extract_reviews(pages).count()
    assert extracted + X.card_rejects(pages).count() == products + reviews


def test_listing_and_review_urls(spark):
    # Category and product rows made up for the test, including blank and NULL links.
    cats = spark.createDataFrame(
        [(1, "Toner", f"{SITE}/products/care/toner-3", WHEN), (2, "x", "", WHEN), (3, "y", None, WHEN),
         (4, "Foundation", f"{SITE}/products/makeup/foundation-310?page=1", WHEN)],
        "id bigint, category_name string, category_url string, created_at timestamp_ntz",
    )
    got = rows(X.listing_urls(cats, max_page=2), "category_id", "page", "url")
    assert got == [
        (1, 1, f"{SITE}/products/care/toner-3?page=1"), (1, 2, f"{SITE}/products/care/toner-3?page=2"),
        (4, 1, f"{SITE}/products/makeup/foundation-310?page=1?page=1"),
        (4, 2, f"{SITE}/products/makeup/foundation-310?page=1?page=2"),
    ]
    assert X.listing_urls(cats, max_page=0).count() == 0
    prods = spark.createDataFrame([(9, f"{SITE}/p/a/b/c/")], "id bigint, product_url string")
    assert rows(X.review_urls(prods), "product_id", "page", "url") == [
        (9, 1, f"{SITE}/p/a/b/c/{X.REVIEW_PAGE_SUFFIX}1")
    ]


def _same(a, b):
    key = str
    assert sorted(a.collect(), key=key) == sorted(b.select(*a.columns).collect(), key=key)


def test_single_pass_parse_equals_per_kind_extractors(spark, pages, sf001):
    from glowmart.sources.tables import read_input

    for source in (pages, read_input(spark, sf001, "crawl_pages")):
        parsed = X.parse_pages(source).cache()
        _same(X.product_cards(source), X.product_cards_from_parsed(parsed))
        _same(X.review_cards(source), X.review_cards_from_parsed(parsed))
        _same(X.extract_categories(source), X.categories_from_parsed(parsed))
        _same(X.extract_prices(source), X.prices_from_parsed(parsed))
        parsed.unpersist()


def test_markup_edge_cases(spark):
    # Made-up listing page: upper-case markup, entities in links, comments and
    # scripts inside a card, look-alike classes and a card nested in a card.
    page = (
        '<DIV CLASS="list"><A CLASS="product-card" HREF="/products/a/b/c/d?x=1&amp;y=2">'
        '<P CLASS="fd-body-md-bold">Br<!-- hidden -->and</P><p class="fd-body-md-regular">N&eacute;e<script>var x="<p>";</script></p>'
        '<span class="fd-body-sm-regular">4.5</span><span class="fd-body-sm-regular grey">(2)</span></A>'
        '<a class="product-card-wide" href="/products/x/y/z/w"><p class="fd-body-md-bold">Nope</p></a>'
        '<div class="product-card" href="/products/outer/o/o/o"><p class="fd-body-md-bold">Outer</p>'
        '<a class="product-card" href="/products/inner/i/i/i"><p class="fd-body-md-bold">Inner</p>'
        '<p class="fd-body-md-regular">In</p><span class="fd-body-sm-regular">5.0</span>'
        '<span class="fd-body-sm-regular grey">(1)</span></a>'
        '<p class="fd-body-md-regular">Out</p></div></DIV>'
    )
    df = spark.createDataFrame([(7, f"{SITE}/products/care/toner-3?page=2", WHEN, page)], CRAWL_PAGES)
    got = {r["pos"]: r for r in X.product_cards(df).collect()}
    assert sorted(got) == [0, 1, 2]
    first = got[0]
    assert first["product_url"] == f"{SITE}/products/a/b/c/d?x=1&y=2"
    assert (first["brand_name"], first["product_name"], first["missing"]) == ("Brand", "Née", [])
    assert first["category_url"] == f"{SITE}/products/care/toner-3"
    outer, inner = got[1], got[2]
    assert outer["brand_name"] == "Outer" and outer["product_name"] == "In" and outer["rating"] == "5.0"
    assert inner["brand_name"] == "Inner" and inner["missing"] == []


def test_extraction_does_not_depend_on_partitioning(spark, sf001):
    from glowmart.sources.tables import read_input

    pages = read_input(spark, sf001, "crawl_pages")
    for extractor in (X.extract_products, X.extract_reviews, X.extract_categories):
        a = sorted(map(tuple, extractor(pages).collect()), key=str)
        b = sorted(map(tuple, extractor(pages.repartition(13, "url")).collect()), key=str)
        assert a == b, extractor.__name__


def test_review_texts_part_words_where_a_reader_sees_a_break(spark):
    card = ("<div class='review-card'><a class='card-profile-wrapper' href='/u'><p class='profile-username'>A<i>n</i>a</p><p class='profile-age'>20</p></a>"
            "<div class='text-content'><p>so fresh<br><br>would</p><div>buy</div>ag<b>ain</b><ul><li>one<li>two</ul></div><p class='review-date'>1 day<br>ago</p>"
            "<div class='information-wrapper'><p>Used<b>1<br/>week</b></p><p>From<b>Shop<span>ee</span></b></p></div></div>")
    pages = spark.createDataFrame([(1, SITE + "/p?page=1", WHEN, card)], CRAWL_PAGES)
    for cards in (X.extract_reviews(pages), X.review_cards_from_parsed(X.parse_pages(pages))):
        row = cards.first()
        assert row.review_text == "so fresh would buy again one two"
        assert (row.reviewer_name, row.review_date, row.usage_period, row.purchase_point) == ("Ana", "1 day ago", "1 week", "Shopee")


def test_parser_gets_few_pages_at_a_time(spark, sf001):
    from glowmart.sources.tables import read_input

    # Whole pages in Arrow batches would make a worker's memory grow with the crawl.
    pages = read_input(spark, sf001, "crawl_pages")
    for df in (X.parse_pages(pages), X.product_cards(pages), X.review_cards(pages), X.extract_prices(pages), X.extract_categories(pages)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "MapInArrow" not in plan and "ArrowEvalPython" not in plan
        assert plan.count("BatchEvalPython") == 1  # each page is parsed once
