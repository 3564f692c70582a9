"""Physical plan shape: no Python outside page parsing, no cartesian products,
pruned scans, and partial per-task top-k before the ranking shuffle."""

import contextlib
import io

from glowmart import entrypoints as E

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
BAD_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


REPORTS = [
    E.review_mart, E.reviews_by_rating, E.filtered_review_breakdown, E.category_review_summary,
    E.product_review_summary, E.top_products_per_category, E.cheapest_high_rated_per_category,
    E.dedupe_review_history, E.load_history, E.orphan_references, E.load_counts,
]


def test_reports_stay_in_the_jvm(spark, sf001):
    for job in REPORTS:
        text = plan(job(spark, sf001))
        assert not any(node in text for node in PYTHON_NODES), job.__name__
        assert not any(node in text for node in BAD_JOINS), job.__name__


def test_card_scan_reads_only_needed_columns(spark, sf001):
    text = plan(E.reviews_by_rating(spark, sf001))
    review_scans = [line for line in text.splitlines() if line.startswith("ReadSchema") and "reviewer_name" in line]
    assert review_scans == []
    assert "review_text" not in text


def test_rankings_limit_each_task_before_the_shuffle(spark, sf001):
    text = plan(E.top_products_per_category(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_page_parsing_is_the_only_python(spark, sf001):
    text = plan(E.extract_products(spark, sf001))
    assert "BatchEvalPython" in text
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("fetched_at" not in line for line in schemas)


def test_ranking_windows_are_partitioned_by_category(spark, sf001):
    for job in (E.top_products_per_category, E.cheapest_high_rated_per_category):
        text = plan(job(spark, sf001))
        assert "hashpartitioning(category_id" in text, job.__name__
        assert "SinglePartition" not in text, job.__name__


READ_ONLY_JOBS = [
    "category_name_backfill", "product_name_backfill", "parse_review_count", "parse_price",
    "reviewer_profile", "purchase_channel", "parse_review_date", "review_flags", "surrogate_keys",
    "high_rated_products", "preview_table", "review_mart", "filter_reviews", "filter_review_dates",
    "overview", "filtered_overview", "filtered_review_breakdown", "reviews_by_undertone",
    "reviews_by_skin_tone", "reviews_by_skin_type", "reviews_by_usage_period", "reviews_by_rating",
    "reviews_by_reviewer_age", "reviews_by_platform", "category_review_summary",
    "product_review_summary", "brand_review_summary", "review_trend", "top_products_per_category",
    "cheapest_high_rated_per_category", "approx_overview", "listing_urls", "review_urls",
    "load_counts", "dedupe_review_history", "load_history", "key_violations",
    "orphan_references", "length_violations",
]
PAGE_JOBS = ["extract_categories", "extract_products", "extract_prices", "attach_prices", "extract_reviews"]


def test_every_read_only_job_plans_without_python_or_cartesian_joins(spark, sf001):
    for name in READ_ONLY_JOBS + PAGE_JOBS:
        text = plan(getattr(E, name)(spark, sf001))
        assert not any(node in text for node in BAD_JOINS), name
        python = [node for node in PYTHON_NODES if node in text]
        assert python == ([] if name in READ_ONLY_JOBS else ["BatchEvalPython"]), (name, python)
