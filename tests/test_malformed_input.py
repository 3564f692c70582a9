"""Values and markup that must not stop a job or pass as valid. All rows are made up for the test."""

from glowmart import functions as fn
from glowmart.plans import extract, reports

CARD = (
    '<a class="product-card" href="{href}" href="/second"><p class="fd-body-md-bold">Acme</p>'
    '<p class="fd-body-md-regular">Toner</p><span class="fd-body-sm-regular">4.5</span>'
    '<span class="fd-body-sm-regular grey">(12)</span></a>'
)


def _product_urls(spark, body):
    url = "https://shop.example/products/care/toner-1?page=1"
    pages = spark.createDataFrame([(1, url, f"<html><body>{body}</body></html>")], "page_id long, url string, html string")
    return sorted(r.product_url for r in extract.extract_products(pages).collect())


def test_unresolvable_link_stays_as_written_beside_good_cards(spark):
    got = _product_urls(spark, CARD.format(href="http://[x") + CARD.format(href="/a"))
    assert got == ["http://[x", "https://shop.example/a"]


def test_unknown_marked_sections_are_comments(spark):
    assert _product_urls(spark, "<![foo[ x ]]>" + CARD.format(href="/a") + "<![ y>" + CARD.format(href="/b")) == [
        "https://shop.example/a", "https://shop.example/b"]


def test_numbers_end_where_the_text_ends(spark):
    row = spark.createDataFrame([("Rp. 125.000\n", "4.6\n")], "price string, rating string").select(
        fn.price("price"), fn.product_rating("rating")).first()
    assert tuple(row) == (None, None)


def test_empty_reviewer_name_counts_as_a_name(spark):
    rows = spark.createDataFrame([(1, "", "2025-01-01"), (1, "a", "2025-01-01"), (2, "b", "2025-01-01"), (2, None, "2025-01-01")],
                                 "product_id long, reviewer_name string, created_at string")
    assert reports.approx_overview_from_sketches(reports.review_sketches(rows)).first().reviewers == 3
