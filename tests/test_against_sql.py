"""Each job against the equivalent SQL kept beside its code, over the sample tables."""

import pytest

from glowmart import entrypoints as E
from glowmart.operators import filters, quality, rankings
from glowmart.plans import bronze, cleanup, crawl, extract, gold, opinions, prices, refresh, reports, silver, unify
from glowmart.streaming import reviews as stream
from tests.helpers import assert_same_rows, duck

CASES = {
    "category_name_backfill": (E.category_name_backfill, silver.CATEGORY_NAME_BACKFILL_SQL),
    "product_name_backfill": (E.product_name_backfill, silver.PRODUCT_NAME_BACKFILL_SQL),
    "parse_review_count": (E.parse_review_count, silver.PARSE_REVIEW_COUNT_SQL),
    "parse_price": (E.parse_price, silver.PARSE_PRICE_SQL),
    "reviewer_profile": (E.reviewer_profile, silver.REVIEWER_PROFILE_SQL),
    "purchase_channel": (E.purchase_channel, silver.PURCHASE_CHANNEL_SQL),
    "parse_review_date": (E.parse_review_date, silver.PARSE_REVIEW_DATE_SQL),
    "review_flags": (E.review_flags, silver.REVIEW_FLAGS_SQL),
    "surrogate_keys": (E.surrogate_keys, bronze.SURROGATE_KEYS_SQL),
    "clean_categories": (E.clean_categories, silver.CLEAN_CATEGORIES_SQL),
    "clean_products": (E.clean_products, silver.CLEAN_PRODUCTS_SQL),
    "clean_reviews": (E.clean_reviews, silver.CLEAN_REVIEWS_SQL),
    "bronze_to_silver": (E.bronze_to_silver, silver.BRONZE_TO_SILVER_SQL),
    "high_rated_products": (E.high_rated_products, filters.HIGH_RATED_PRODUCTS_SQL),
    "preview_table": (E.preview_table, rankings.PREVIEW_TABLE_SQL),
    "build_star_schema": (E.build_star_schema, gold.FACT_PRODUCT_REVIEW_SQL),
    "review_mart": (E.review_mart, gold.REVIEW_MART_SQL),
    "filter_reviews": (E.filter_reviews, reports.FILTER_REVIEWS_SQL),
    "filter_review_dates": (E.filter_review_dates, reports.FILTER_REVIEW_DATES_SQL),
    "overview": (E.overview, reports.OVERVIEW_SQL),
    "filtered_overview": (E.filtered_overview, reports.FILTERED_OVERVIEW_SQL),
    "filtered_review_breakdown": (E.filtered_review_breakdown, reports.FILTERED_REVIEW_BREAKDOWN_SQL),
    "reviews_by_undertone": (E.reviews_by_undertone, reports.REVIEWS_BY_UNDERTONE_SQL),
    "reviews_by_skin_tone": (E.reviews_by_skin_tone, reports.REVIEWS_BY_SKIN_TONE_SQL),
    "reviews_by_skin_type": (E.reviews_by_skin_type, reports.REVIEWS_BY_SKIN_TYPE_SQL),
    "reviews_by_usage_period": (E.reviews_by_usage_period, reports.REVIEWS_BY_USAGE_PERIOD_SQL),
    "reviews_by_rating": (E.reviews_by_rating, reports.REVIEWS_BY_RATING_SQL),
    "reviews_by_reviewer_age": (E.reviews_by_reviewer_age, reports.REVIEWS_BY_REVIEWER_AGE_SQL),
    "reviews_by_platform": (E.reviews_by_platform, reports.REVIEWS_BY_PLATFORM_SQL),
    "category_review_summary": (E.category_review_summary, reports.CATEGORY_REVIEW_SUMMARY_SQL),
    "product_review_summary": (E.product_review_summary, reports.PRODUCT_REVIEW_SUMMARY_SQL),
    "top_products_per_category": (E.top_products_per_category, rankings.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "cheapest_high_rated_per_category": (
        E.cheapest_high_rated_per_category, rankings.CHEAPEST_HIGH_RATED_PER_CATEGORY_SQL),
    "listing_urls": (E.listing_urls, extract.LISTING_URLS_SQL),
    "review_urls": (E.review_urls, extract.REVIEW_URLS_SQL),
    "load_products": (E.load_products, bronze.LOAD_PRODUCTS_SQL),
    "load_counts": (E.load_counts, bronze.LOAD_COUNTS_SQL),
    "dedupe_review_history": (E.dedupe_review_history, bronze.DEDUPE_REVIEW_HISTORY_SQL),
    "load_history": (E.load_history, bronze.LOAD_HISTORY_SQL),
    "key_violations": (E.key_violations, quality.KEY_VIOLATIONS_SQL),
    "orphan_references": (E.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    "length_violations": (E.length_violations, quality.LENGTH_VIOLATIONS_SQL),
    "next_crawl": (E.next_crawl, crawl.NEXT_CRAWL_SQL),
    "refresh_products": (E.refresh_products, refresh.REFRESH_PRODUCTS_SQL),
    "compare_audiences": (E.compare_audiences, reports.COMPARE_AUDIENCES_SQL),
    "reviewer_activity": (E.reviewer_activity, reports.REVIEWER_ACTIVITY_SQL),
    "unify_reviews": (E.unify_reviews, unify.UNIFY_REVIEWS_SQL),
    "pros_and_cons": (E.pros_and_cons, opinions.PROS_AND_CONS_SQL),
    "cascade_delete": (E.cascade_delete, cleanup.CASCADE_DELETE_SQL),
    "review_trend": (E.review_trend, reports.REVIEW_TREND_SQL),
    "brand_review_summary": (E.brand_review_summary, reports.BRAND_REVIEW_SUMMARY_SQL),
    "stream_review_counts": (E.stream_review_counts, stream.STREAM_REVIEW_COUNTS_SQL),
    "stream_dedupe_reviews": (E.stream_dedupe_reviews, stream.STREAM_DEDUPE_REVIEWS_SQL),
    "ingest_reviews_stream": (E.ingest_reviews_stream, stream.INGEST_REVIEWS_STREAM_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_dir):
    """The sf0.01 sample and, when present, the copy with nulls and repeated rows and keys."""
    folder = data_dir / request.param
    if not folder.exists():
        pytest.skip(f"no {request.param} tables")
    return str(folder), duck(str(folder))


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_equivalent_sql(spark, sample, name):
    folder, con = sample
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), con, sql)


def test_price_history_matches_equivalent_sql(spark, sample):
    folder, con = sample
    pages = spark.read.parquet(f"{folder}/crawl_pages.parquet")
    page_prices = extract.extract_prices(pages).join(pages.select("page_id", "fetched_at"), "page_id").toPandas()
    con.register("page_prices", page_prices)
    assert_same_rows(E.price_history(spark, folder), con, prices.PRICE_HISTORY_SQL)
