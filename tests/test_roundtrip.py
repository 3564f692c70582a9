"""Round trips: rows of the sample tables rendered into shop markup extract back unchanged."""

import datetime as dt
import html

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from glowmart.plans import daily, extract as X
from glowmart.schemas import CRAWL_PAGES
from glowmart.sources.tables import TableStore, read_input

SITE = "https://shop.example"
WHEN = dt.datetime(2025, 3, 16)


def norm(text):
    return None if text is None else " ".join(text.split())


def esc(text):
    return html.escape(text or "", quote=True)


def listing_page(cards):
    body = "".join(
        f'<a class="jsx-1 product-card" href="{esc(c["product_url"])}"><img src="/i.jpg">'
        f'<p class="fd-body-md-bold">{esc(c["brand_name"])}</p>'
        f'<p class="fd-body-md-regular">{esc(c["product_name"])}</p>'
        f'<div><span class="fd-body-sm-regular">{esc(c["rating"])}</span>'
        f'<span class="fd-body-sm-regular grey">{esc(c["reviews"])}</span></div></a>\n'
        for c in cards
    )
    return f"<html><head><script>var s = '<p>';</script></head><body><div class=\"list\">{body}</div></body></html>"


def review_page(cards):
    def card(c):
        stars = '<i class="icon-ic_big_star_full"></i>' * c["rating"] + '<i class="icon-ic_big_star_empty"></i>'
        desc = "" if c["reviewer_description"] is None else f'<p class="profile-description">{esc(c["reviewer_description"])}</p>'
        rec = "" if c["thumb"] is None else (
            f'<p class="recommend"><b>{esc(c["reviewer_name"])}</b> '
            + ("recommends this" if c["thumb"] == "thumb_up" else "doesn't recommend this") + "</p>"
        )
        return (
            f'<div class="jsx-2 review-card"><a class="card-profile-wrapper" href="{esc(c["reviewer_url"])}">'
            f'<p class="profile-username">{esc(c["reviewer_name"])}</p><p class="profile-age">{esc(c["reviewer_age"])}</p>'
            f'{desc}</a><div class="rating">{stars}</div>{rec}<p class="review-date">{esc(c["review_date"])}</p>'
            f'<div class="text-content">{esc(c["review_text"])}</div>'
            f'<div class="information-wrapper"><p>Usage <b>{esc(c["usage_period"])}</b></p>'
            f'<p>Shop <b>{esc(c["purchase_point"])}</b></p></div></div>'
        )
    return "<html><body><section>" + "".join(card(c) for c in cards) + "</section></body></html>"


def test_product_cards_round_trip(spark, sf001):
    rows = read_input(spark, sf001, "scraped_products").dropDuplicates(["page_id", "pos"]).collect()
    by_page = {}
    for r in rows:
        by_page.setdefault((r["page_id"], r["category_url"]), []).append(r.asDict())
    pages, want = [], []
    for (page_id, category_url), cards in by_page.items():
        cards.sort(key=lambda c: c["pos"])
        pages.append((page_id, f"{category_url}?page=1", WHEN, listing_page(cards)))
        for pos, c in enumerate(cards):
            # a missing value is rendered as an empty element, which is present
            fields = [norm(c[k] or "") for k in ("brand_name", "product_name", "rating", "reviews")]
            want.append((page_id, pos, c["product_url"], *fields, category_url))
    got = X.extract_products(spark.createDataFrame(pages, CRAWL_PAGES)).collect()
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_review_cards_round_trip(spark, sf001):
    rows = read_input(spark, sf001, "scraped_reviews").dropDuplicates(["page_id", "pos"]).collect()
    by_page = {}
    for r in rows:
        by_page.setdefault((r["page_id"], r["product_url"]), []).append(r.asDict())
    pages, want = [], []
    for (page_id, product_url), cards in by_page.items():
        cards.sort(key=lambda c: c["pos"])
        pages.append((page_id, f"{product_url}{X.REVIEW_PAGE_SUFFIX}1", WHEN, review_page(cards)))
        for pos, c in enumerate(cards):
            want.append((
                page_id, pos, product_url, c["reviewer_url"], norm(c["reviewer_name"] or ""),
                norm(c["reviewer_age"] or ""), norm(c["reviewer_description"]), c["rating"], c["thumb"],
                norm(c["review_text"] or ""), norm(c["usage_period"] or ""), norm(c["purchase_point"] or ""),
                norm(c["review_date"] or ""),
            ))
    got = X.extract_reviews(spark.createDataFrame(pages, CRAWL_PAGES)).collect()
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_category_links_round_trip(spark, sf001):
    rows = read_input(spark, sf001, "bronze_category").orderBy("id").collect()
    links = "".join(f'<a href="{esc(r["category_url"])}">{esc(r["category_name"])}</a>'
                    for r in rows if r["category_url"] is not None)
    page = f'<div class="category-landing-list"><div class="category-landing-column">{links}</div></div>'
    pages = spark.createDataFrame([(1, f"{SITE}/category/care", WHEN, page)], CRAWL_PAGES)
    got = [(r["category_name"], r["category_url"]) for r in X.extract_categories(pages).orderBy("pos").collect()]
    want = [(norm(r["category_name"]) or "", r["category_url"]) for r in rows if r["category_url"] is not None]
    assert got == want


def test_dashboard_cards_equal_the_single_cards(spark, sf001):
    from glowmart import entrypoints as E

    store = TableStore.fresh(spark, "test_dashboard")
    c = E.silver.clean_categories(read_input(spark, sf001, "bronze_category"))
    p = E.silver.clean_products(read_input(spark, sf001, "bronze_product"))
    r = E.silver.clean_reviews(read_input(spark, sf001, "bronze_review"))
    counts = dict(daily.dashboard_cards(store, c, p, r, **E.DASHBOARD_FILTERS, **E.DASHBOARD_DATES).collect())
    assert set(counts) == {"headline", "breakdown", "platform", "trend", "brands", "top_products", "cheapest_high_rated"}
    pairs = {
        "headline": E.filtered_overview(spark, sf001),
        "breakdown": E.filtered_review_breakdown(spark, sf001),
        "top_products": E.top_products_per_category(spark, sf001),
        "cheapest_high_rated": E.cheapest_high_rated_per_category(spark, sf001),
    }
    for card, single in pairs.items():
        written = store.read("dashboard", card)
        assert sorted(map(tuple, written.select(*single.columns).collect()), key=str) == \
            sorted(map(tuple, single.collect()), key=str), card
    total = E.filtered_overview(spark, sf001).first()["total_reviews"]
    assert store.read("dashboard", "platform").agg(F.sum("reviews")).first()[0] == total
    assert store.read("dashboard", "brands").agg(F.sum("reviews")).first()[0] == total
    dated = E.filter_reviews(spark, sf001).where("review_date BETWEEN '2024-12-01' AND '2025-02-28'").count()
    assert store.read("dashboard", "trend").agg(F.sum("reviews")).first()[0] == dated


CARD_TEXT = st.lists(
    st.sampled_from(list("ab Zé&<>\"'\n\t;#") + ["&amp;", "  ", "ü", "\u00a0", "🌸", "&lt;p&gt;"]),
    max_size=25,
).map("".join)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(CARD_TEXT, CARD_TEXT, CARD_TEXT), min_size=5, max_size=25))
def test_generated_card_texts_round_trip(spark, texts):
    cards = [
        {"product_url": f"{SITE}/products/a/b/c/p-{i}", "brand_name": b, "product_name": n,
         "rating": r, "reviews": "(1)"}
        for i, (b, n, r) in enumerate(texts)
    ]
    pages = spark.createDataFrame([(1, f"{SITE}/products/a/b?page=1", WHEN, listing_page(cards))], CRAWL_PAGES)
    got = sorted(tuple(r) for r in X.extract_products(pages).select(
        "pos", "brand_name", "product_name", "rating").collect())
    want = [(i, norm(b), norm(n), norm(r)) for i, (b, n, r) in enumerate(texts)]
    assert got == want
