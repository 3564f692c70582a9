"""Loads write only their own rows, and the daily run recovers from a failed day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from glowmart.plans import bronze, daily, gold, silver
from glowmart.schemas import FACT_PRODUCT_REVIEW, SILVER_REVIEW, conform
from glowmart.sources.tables import TableStore, read_input


def test_a_load_adds_its_own_partition_and_replaces_itself(spark, tiny, tmp_path):
    store = TableStore(spark, str(tmp_path))
    scraped, products, history = (read_input(spark, tiny, n) for n in ("scraped_reviews", "bronze_product", "bronze_review"))
    sizes = []
    for day in (1, 2, 2):
        before = {p: p.stat().st_mtime_ns for p in (tmp_path / "bronze").rglob("*.parquet")}
        batch = store.add_load(bronze.load_reviews(scraped, products, dt.datetime(2025, 4, day), history), "bronze", "review")
        sizes.append(batch.count())
        kept = {p for p in before if p.exists() and p.stat().st_mtime_ns == before[p]}
        assert kept == {p for p in before if "2025-04-01" in str(p) and day == 2}
    stored = store.read("bronze", "review")
    assert stored.count() == sizes[0] + sizes[1] < history.count()
    assert stored.select("load").distinct().count() == 2


def test_the_day_after_a_failure_equals_a_full_build(spark, tiny, monkeypatch):
    store = TableStore.fresh(spark, "test_failed_day")
    pages = read_input(spark, tiny, "crawl_pages").withColumn("fetched_at", F.lit(dt.datetime(2025, 3, 16)).cast("timestamp_ntz"))
    later = read_input(spark, tiny, "deep_pages").withColumn("page_id", F.col("page_id") + 10**9)
    seeds = [read_input(spark, tiny, n) for n in ("bronze_category", "bronze_product", "bronze_review")]
    daily.daily_refresh(store, pages.where("false"), *seeds).collect()

    def fail(*args):
        raise RuntimeError("lost")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError, match="lost"):
        broken.setattr(daily, "_gold", fail)
        daily.daily_refresh(store, pages, *seeds)
    stored = store.read("bronze", "review").count()
    assert stored > seeds[2].count()
    daily.daily_refresh(store, later, *seeds).collect()

    assert store.read("bronze", "review").count() > stored
    cleaned = silver.clean_reviews(store.read("bronze", "review"))
    assert sorted(map(str, conform(store.read("silver", "review_transformed"), SILVER_REVIEW).collect())) == sorted(map(str, cleaned.collect()))
    full = gold.fact_product_review(cleaned, store.read("silver", "product_transformed"), store.read("silver", "category_transformed"))
    assert sorted(map(str, conform(store.read("gold", "fact_product_review"), FACT_PRODUCT_REVIEW).collect())) == sorted(map(str, full.collect()))


def test_the_daily_run_parses_pages_once_and_few_at_a_time(spark, tiny):
    plans = []

    class Watched(TableStore):
        def _written(self, df, layer, name):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return super()._written(df, layer, name)

    tables = [read_input(spark, tiny, n) for n in ("crawl_pages", "bronze_category", "bronze_product", "bronze_review")]
    daily.daily_refresh(Watched.fresh(spark, "test_daily_parse"), *tables)
    # Whole pages in Arrow batches would make a worker's memory grow with the crawl.
    assert not [plan for plan in plans if "MapInArrow" in plan or "ArrowEvalPython" in plan]
    assert sum(plan.count("BatchEvalPython") for plan in plans) == 1
