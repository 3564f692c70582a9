"""Laws the jobs must keep, checked on the sample tables."""

import datetime as dt

from pyspark.sql import functions as F

from glowmart import entrypoints as E
from glowmart.operators import filters
from glowmart.plans import bronze, gold, reports, silver
from glowmart.sources.tables import TableStore, read_input


def _silver(spark, folder):
    return (
        silver.clean_categories(read_input(spark, folder, "bronze_category")),
        silver.clean_products(read_input(spark, folder, "bronze_product")),
        silver.clean_reviews(read_input(spark, folder, "bronze_review")),
    )


def test_breakdowns_sum_to_headline(spark, sf001):
    total = E.filtered_overview(spark, sf001).first()["total_reviews"]
    sums = dict(E.filtered_review_breakdown(spark, sf001).groupBy("dimension").agg(F.sum("reviews")).collect())
    assert set(sums) == set(reports.BREAKDOWN_DIMENSIONS)
    assert all(v == total for v in sums.values()), (total, sums)


def test_cards_sum_to_mart(spark, sf001):
    mart_rows = E.review_mart(spark, sf001).count()
    for card in (E.reviews_by_rating, E.reviews_by_undertone, E.reviews_by_usage_period, E.reviews_by_reviewer_age):
        assert card(spark, sf001).agg(F.sum("reviews")).first()[0] == mart_rows
    shares = E.reviews_by_platform(spark, sf001).agg(F.sum("share"), F.sum("reviews")).first()
    assert abs(shares[0] - 1.0) < 1e-9 and shares[1] == mart_rows


def test_no_filter_returns_whole_mart(spark, sf001):
    c, p, r = _silver(spark, sf001)
    mart = gold.review_mart(r, p, c)
    assert filters.filter_reviews(mart).count() == mart.count()
    assert filters.filter_dates(mart).count() == mart.count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = read_input(spark, sf001, "bronze_product")
    shuffled = raw.repartition(7, F.rand(seed=3))
    a = sorted(silver.clean_products(raw).collect())
    b = sorted(silver.clean_products(shuffled).collect())
    assert a == b
    reviews = read_input(spark, sf001, "bronze_review")
    a = sorted(bronze.dedupe_review_history(reviews).select("id", "copies").collect())
    b = sorted(bronze.dedupe_review_history(reviews.repartition(5, F.rand(seed=1))).select("id", "copies").collect())
    assert a == b


def test_clean_categories_laws(spark, sf001):
    out = silver.clean_categories(read_input(spark, sf001, "bronze_category"))
    assert out.groupBy("category_name", "category_url").count().where("count > 1").count() == 0
    assert sorted(out.collect()) == sorted(silver.clean_categories(read_input(spark, sf001, "bronze_category")).collect())


def test_bronze_to_silver_laws(spark, sf001):
    counts = dict(E.bronze_to_silver(spark, sf001).collect())
    assert counts["category_transformed"] <= read_input(spark, sf001, "bronze_category").count()
    assert counts["product_transformed"] <= read_input(spark, sf001, "bronze_product").count()
    assert counts["review_transformed"] == read_input(spark, sf001, "bronze_review").count()


def test_reloading_products_inserts_nothing(spark, sf001):
    cards = read_input(spark, sf001, "scraped_products")
    cats = read_input(spark, sf001, "bronze_category")
    stored = read_input(spark, sf001, "bronze_product")
    ts = dt.datetime(2025, 3, 16)
    first = bronze.load_products(cards, cats, stored, ts)
    assert first.count() == first.select("product_url").distinct().count() > 0
    again = bronze.load_products(cards, cats, stored.unionByName(first), ts)
    assert again.count() == 0


def test_load_counts_laws(spark, sf001):
    counts = {(r["entity"], r["outcome"]): r["row_count"] for r in E.load_counts(spark, sf001).collect()}
    assert sum(v for (e, _), v in counts.items() if e == "product") == read_input(spark, sf001, "scraped_products").count()
    assert sum(v for (e, _), v in counts.items() if e == "review") == read_input(spark, sf001, "scraped_reviews").count()
    assert counts[("product", "loaded")] == E.load_products(spark, sf001).count()


def test_review_ids_are_new_and_distinct(spark, sf001):
    history = read_input(spark, sf001, "bronze_review")
    batch = bronze.load_reviews(
        read_input(spark, sf001, "scraped_reviews"), read_input(spark, sf001, "bronze_product"),
        "2025-03-16 00:00:00", history,
    )
    n = batch.count()
    assert batch.select("id").distinct().count() == n
    assert batch.join(history.select("id"), "id", "left_semi").count() == 0
    combined = E.accumulate_reviews(spark, sf001)
    assert combined.count() == history.count() + n
    assert combined.select("id").distinct().count() == combined.count()


def test_load_history_law(spark, sf001):
    new_total = E.load_history(spark, sf001).agg(F.sum("new_reviews")).first()[0]
    assert new_total == E.dedupe_review_history(spark, sf001).count()


def test_approx_overview_within_five_percent(spark, sf001):
    est = E.approx_overview(spark, sf001).first()
    raw = read_input(spark, sf001, "bronze_review")
    exact = raw.agg(F.count(F.lit(1)), F.countDistinct("product_id"), F.countDistinct("reviewer_name")).first()
    assert est["reviews"] == exact[0]
    assert abs(est["products"] - exact[1]) <= 0.05 * exact[1]
    assert abs(est["reviewers"] - exact[2]) <= 0.05 * exact[2]


def test_pages_to_bronze_loads_each_url_once(spark, tiny):
    store = TableStore.fresh(spark, "test_pages_to_bronze")
    products = bronze.pages_to_bronze(store, read_input(spark, tiny, "crawl_pages"), "2025-03-16 00:00:00")
    assert products.count() == products.select("product_url").distinct().count()
    categories = store.read("bronze", "category")
    assert products.join(categories.select(F.col("id").alias("category_id")), "category_id", "left_anti").count() == 0
    reviews = store.read("bronze", "review")
    assert reviews.join(products.select(F.col("id").alias("product_id")), "product_id", "left_anti").count() == 0
    assert reviews.select("id").distinct().count() == reviews.count()


def test_cascade_delete_partitions_rows(spark, sf001):
    store = TableStore.fresh(spark, "test_cascade")
    c, p, r = (read_input(spark, sf001, n) for n in ("bronze_category", "bronze_product", "bronze_review"))
    from glowmart.plans.cleanup import cascade_delete

    removed = cascade_delete(store, c, p, r, [1, 2])
    by_table = dict(removed.groupBy("table_name").count().collect())
    assert store.read("bronze", "category").count() + by_table.get("bronze_category", 0) == c.count()
    assert store.read("bronze", "product").count() + by_table.get("bronze_product", 0) == p.count()
    assert store.read("bronze", "review").count() + by_table.get("bronze_review", 0) == r.count()


def test_daily_refresh_keeps_history(spark, tiny):
    counts = {(r["layer"], r["table_name"]): r["row_count"] for r in E.daily_refresh(spark, tiny).collect()}
    assert counts[("bronze", "review")] >= read_input(spark, tiny, "bronze_review").count()
    assert counts[("bronze", "product")] >= read_input(spark, tiny, "bronze_product").count()
    assert counts[("silver", "review_transformed")] == counts[("bronze", "review")]


def test_accumulate_with_dedupe_ignores_a_replayed_batch(spark, sf001):
    history = read_input(spark, sf001, "bronze_review")
    replay = history.limit(50)
    assert bronze.accumulate_reviews(history, replay, dedupe=True).count() == history.count()
    assert bronze.accumulate_reviews(history, replay).count() == history.count() + 50


def test_silver_tables_have_declared_schemas(spark, sf001):
    from glowmart.schemas import SILVER_CATEGORY, SILVER_PRODUCT, SILVER_REVIEW

    c, p, r = _silver(spark, sf001)
    for df, schema in ((c, SILVER_CATEGORY), (p, SILVER_PRODUCT), (r, SILVER_REVIEW)):
        assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]


def test_daily_refresh_rerun_appends_nothing_twice(spark, tiny):
    from glowmart.plans import daily

    store = TableStore.fresh(spark, "test_daily_rerun")
    pages = read_input(spark, tiny, "crawl_pages")
    seeds = [read_input(spark, tiny, n) for n in ("bronze_category", "bronze_product", "bronze_review")]
    first = {(r["layer"], r["table_name"]): r["row_count"] for r in daily.daily_refresh(store, pages, *seeds).collect()}
    again = {(r["layer"], r["table_name"]): r["row_count"] for r in daily.daily_refresh(store, pages, *seeds).collect()}
    assert first == again
    assert first[("bronze", "review")] > seeds[2].count()


def test_empty_inputs_give_zeros_and_no_rows(spark, sf001):
    c = read_input(spark, sf001, "bronze_category").where("false")
    p = read_input(spark, sf001, "bronze_product").where("false")
    r = read_input(spark, sf001, "bronze_review").where("false")
    sc, sp, sr = silver.clean_categories(c), silver.clean_products(p), silver.clean_reviews(r)
    assert tuple(reports.overview(spark, sc, sp, sr).first()) == (0, 0, 0)
    assert tuple(reports.headline(sr, sp, sc).first()) == (0, 0, 0)
    assert reports.breakdown(sr, sp, sc).count() == 0
    assert reports.reviews_by_platform(sr, sp, sc).count() == 0
    assert reports.category_review_summary(sr, sp, sc).count() == 0
    assert gold.review_mart(sr, sp, sc).count() == 0
    from glowmart.operators import rankings

    assert rankings.top_products(sp, sc).count() == 0
    assert rankings.cheapest_high_rated(sp, sc).count() == 0
    assert tuple(reports.approx_overview(r).first()) == (0.0, 0.0, 0.0)


def test_daily_silver_reviews_equal_a_full_clean(spark, tiny):
    from glowmart.plans import daily
    from glowmart.schemas import SILVER_REVIEW, conform

    store = TableStore.fresh(spark, "test_daily_silver")
    pages = read_input(spark, tiny, "crawl_pages")
    seeds = [read_input(spark, tiny, n) for n in ("bronze_category", "bronze_product", "bronze_review")]
    daily.daily_refresh(store, pages, *seeds).collect()
    incremental = conform(store.read("silver", "review_transformed"), SILVER_REVIEW)
    full = silver.clean_reviews(store.read("bronze", "review"))
    assert sorted(map(tuple, incremental.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)


def test_sketches_merge_like_one_pass(spark, sf001):
    raw = read_input(spark, sf001, "bronze_review")
    by_load = reports.review_sketches(raw)
    merged = reports.approx_overview_from_sketches(by_load).first()
    whole = reports.approx_overview(raw).first()
    assert tuple(merged) == tuple(whole)
    halves = [raw.where("id % 2 = 0"), raw.where("id % 2 = 1")]
    union = reports.approx_overview_from_sketches(
        reports.review_sketches(halves[0]).unionByName(reports.review_sketches(halves[1]))
    ).first()
    assert union["reviews"] == whole["reviews"]
    assert abs(union["products"] - whole["products"]) <= 0.05 * whole["products"]
    assert abs(union["reviewers"] - whole["reviewers"]) <= 0.05 * whole["reviewers"]


def test_daily_gold_equals_a_full_build(spark, tiny):
    from glowmart.plans import daily
    from glowmart.schemas import FACT_PRODUCT_REVIEW, SILVER_REVIEW, conform

    store = TableStore.fresh(spark, "test_daily_gold")
    pages = read_input(spark, tiny, "crawl_pages")
    seeds = [read_input(spark, tiny, n) for n in ("bronze_category", "bronze_product", "bronze_review")]
    # Seed a store with everything but this crawl, then run the day incrementally.
    daily.daily_refresh(store, pages.where("false"), *seeds, batch_ts="2025-03-15 00:00:00").collect()
    daily.daily_refresh(store, pages, *seeds).collect()
    incremental = conform(store.read("gold", "fact_product_review"), FACT_PRODUCT_REVIEW)
    full = gold.fact_product_review(
        conform(store.read("silver", "review_transformed"), SILVER_REVIEW),
        store.read("silver", "product_transformed"),
        store.read("silver", "category_transformed"),
    )
    assert sorted(map(tuple, incremental.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
    assert incremental.count() > 0


def test_violations_report_unions_the_three_checks(spark, sf001):
    from glowmart.operators import quality

    tables = {n: read_input(spark, sf001, n) for n in ("bronze_category", "bronze_product", "bronze_review")}
    counts = dict(quality.violations(tables).groupBy("check").count().collect())
    assert counts.get("unique", 0) == quality.key_violations(tables).count()
    assert counts.get("reference", 0) == quality.orphan_references(tables).count()
    assert counts.get("length", 0) == quality.length_violations(tables).count()
