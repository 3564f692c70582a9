"""Crawl planning, product refresh and audiences. All rows and pages are made up for the test."""

import datetime as dt

import pytest

from glowmart import entrypoints as E
from glowmart.__main__ import main
from glowmart.operators.filters import checked_filters
from glowmart.plans import crawl, refresh
from glowmart.plans.extract import REVIEW_PAGE_SUFFIX
from glowmart.schemas import BRONZE_CATEGORY, BRONZE_PRODUCT, CRAWL_PAGES, SCRAPED_PRODUCTS
from glowmart.sources.tables import TableStore

DAY = dt.datetime(2025, 3, 1)
MORE, LAST = "<div><button class='x btn-load-more'>more</button></div>", "<script>'btn-load-more'</script><p>btn-load-more</p>"


def _products(spark, rows):
    return spark.createDataFrame([(i, "n", "b", rating, reviews, price, url, 1, DAY) for i, url, rating, reviews, price in rows], BRONZE_PRODUCT)


def test_next_crawl_stops_at_the_end_of_a_list(spark):
    c, p = "http://s/products/c-1", "http://s/products/a/b/c/d-1"
    review = p + REVIEW_PAGE_SUFFIX
    pages = [
        (f"{c}?page=1", MORE), (f"{c}?page=2", None), (f"{c}?page=2", ""), (f"{c}?page=3", LAST),
        (review + "1", "<div class='review-card'></div>"), (review + "2", "<p>none</p>"), (None, MORE),
    ]
    pages = spark.createDataFrame([(i, url, DAY, html) for i, (url, html) in enumerate(pages)], CRAWL_PAGES)
    categories = spark.createDataFrame([(1, "c", c, DAY), (2, "again", c, DAY), (3, "x", None, DAY), (4, "x", "", DAY)], BRONZE_CATEGORY)
    products = _products(spark, [(1, p, None, None, None), (2, p, None, None, None), (3, None, None, None, None)])
    plans = {n: {(r.kind, r.url, r.page, r.failed_fetches) for r in crawl.next_crawl(categories, products, pages, n).collect()} for n in (0, 1, 5)}
    assert plans[5] == {("listing", f"{c}?page=2", 2, 2), ("product", p, 1, 0)}
    assert plans[0] == plans[1] == {("product", p, 1, 0)}
    nothing = crawl.next_crawl(categories, products, pages.limit(0), 2).collect()
    assert sorted((r.kind, r.page) for r in nothing) == [("listing", 1), ("listing", 2), ("product", 1), ("review", 1), ("review", 2)]


def test_refresh_takes_the_newest_card_and_logs_changes_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    stored = [(1, "u", "4.0", "(1)", "Rp 1"), (2, "u", "4.0", None, "Rp 2"), (3, None, "1.0", "(3)", "Rp 3"), (4, "v", "2.0", "(4)", "Rp 4")]
    store.replace(_products(spark, stored), "bronze", "product")
    later = DAY + dt.timedelta(days=1)
    cards = [("u", "4.9", "(9)", "old", 9, 9, DAY), ("u", "3.0", "(7)", "", 1, 0, later), ("u", "4.5", "(8)", None, 2, 0, later), ("new", "5", "(1)", "x", 1, 1, later)]
    cards = spark.createDataFrame([("b", "n", r, n, url, "c", price, page, pos, at) for url, r, n, price, page, pos, at in [*cards, cards[0]]], SCRAPED_PRODUCTS)
    for _ in range(2):
        rows = refresh.refresh_products(store, cards).collect()
        assert {r.id: (r.rating, r.reviews, r.price) for r in rows} == {
            1: ("4.5", "(8)", "Rp 1"), 2: ("4.5", "(8)", "Rp 2"), 3: ("1.0", "(3)", "Rp 3"), 4: ("2.0", "(4)", "Rp 4")}
        log = store.read("bronze", "product_changes")
        assert {(r.id, r.column, r.old_text, r.new_text, r.scraped_at) for r in log.collect()} == {
            (1, "rating", "4.0", "4.5", later), (1, "reviews", "(1)", "(8)", later), (2, "rating", "4.0", "4.5", later), (2, "reviews", None, "(8)", later)}
        assert log.count() == 4


def test_an_audience_does_not_depend_on_the_others(spark, tiny, tmp_path):
    all_rows = {r.audience: r for r in E.compare_audiences(spark, tiny).collect()}
    main(["compare_audiences", tiny, "--set", 'audiences={"dry winter": {"skin_type": ["Dry"], "start": "2024-12-01", "end": "2025-02-28"}, "none": {"platform": []}}',
          "--output", str(tmp_path / "out")])
    own = {r.audience: r for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert own["dry winter"] == all_rows["dry winter"] and tuple(own["none"]) == ("none", 0, 0, 0, None, None)


@pytest.mark.parametrize("wrong", [{"skin": ["Dry"]}, {"start": "2025-02-31"}, {"end": 5}, {"skin_type": "Dry"}, {"undertone": [1]}])
def test_wrong_filters_are_refused(wrong):
    with pytest.raises(ValueError, match="filter"):
        checked_filters(wrong)


@pytest.mark.parametrize("setting", ["max_pages=3", "max_page"])
def test_runner_refuses_unknown_parameters(setting, capsys):
    with pytest.raises(SystemExit):
        main(["next_crawl", "/nowhere", "--set", setting])
    assert "it takes max_page" in capsys.readouterr().err
