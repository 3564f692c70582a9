"""Composed runs: the dashboard refresh and the daily end-to-end job.

Both stage their shared inputs as written tables first, so every card or
layer reads a short plan from storage instead of recomputing the cleaning
for each output, and a lost executor re-runs only the stage it was in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowmart.operators.joins import new_rows
from glowmart.operators.rankings import cheapest_high_rated, top_products
from glowmart.plans import bronze, extract, gold, reports, silver
from glowmart.plans.silver import table_counts
from glowmart.schemas import FACT_PRODUCT_REVIEW, SILVER_REVIEW, conform
from glowmart.sources.tables import TableStore


def dashboard_cards(
    store: TableStore,
    categories: DataFrame,
    products: DataFrame,
    reviews: DataFrame,
    platform=None,
    skin_type=None,
    skin_tone=None,
    undertone=None,
    start=None,
    end=None,
) -> DataFrame:
    """Write every card for one filter set under ``dashboard/``; return (card, row_count).

    Cards: headline, the long breakdown of six dimensions, reviews per
    platform, the monthly trend per category, the brand summary, and both
    product rankings. The passing reviews are written once and every card
    reads them.
    """
    cats = store.replace(categories, "dashboard_input", "categories")
    prods = store.replace(products, "dashboard_input", "products")
    picked = reports.filtered_fact_reviews(reviews, platform, skin_type, skin_tone, undertone, start, end)
    passing = store.replace(
        picked.select("product_id", "platform", "review_date", "thumb", *reports.BREAKDOWN_DIMENSIONS),
        "dashboard_input", "reviews",
    )
    cards = {
        "headline": reports.headline(passing, prods, cats),
        "breakdown": reports.breakdown(passing, prods, cats),
        "platform": reports.reviews_by_platform(passing, prods, cats),
        "trend": reports.review_trend(passing, prods, cats),
        "brands": reports.brand_review_summary(passing, prods, cats),
        "top_products": top_products(prods, cats),
        "cheapest_high_rated": cheapest_high_rated(prods, cats),
    }
    written = {name: store.replace(df, "dashboard", name) for name, df in cards.items()}
    return table_counts(store.spark, written).withColumnRenamed("table_name", "card")


def _cleaned_by_load(bronze_reviews: DataFrame) -> DataFrame:
    return silver.clean_reviews(bronze_reviews.withColumn("load_ts", F.col("created_at")), keep=["load_ts"])


def _unfinished_loads(store: TableStore, reviews: DataFrame, batch_ts) -> list | None:
    """Load times whose reviews have not yet reached gold, ``batch_ts`` among them; None if no run ever finished."""
    if not store.exists("control", "finished_loads"):
        return None
    loads = reviews.select(F.col("created_at").alias("load_ts")).where("load_ts IS NOT NULL").distinct()
    left = loads.join(store.read("control", "finished_loads"), "load_ts", "left_anti")
    this = store.spark.range(1).select(bronze.load_time(batch_ts).alias("load_ts"))
    return [row["load_ts"] for row in left.unionByName(this).distinct().collect()]  # a value per load


def _gold(store: TableStore, categories: DataFrame, products: DataFrame, loads: list | None) -> DataFrame:
    """Write the star schema; the fact and review dimension only for ``loads``.

    Products and categories are never updated and new ones get fresh
    URL-derived ids, so the set of known products only grows by products
    that no earlier review can name: earlier loads' fact rows stay as they
    are. Without ``loads`` every load's partition is built.
    """
    store.replace(gold.dim_category(categories), "gold", "dim_category")
    store.replace(gold.dim_product(products), "gold", "dim_product")
    reviews = store.read("silver", "review_transformed")
    if loads is None:
        store.replace(gold.dim_review(reviews, keep=["load_ts"]), "gold", "dim_review", partition_by="load_ts")
        fact = store.replace(
            gold.fact_product_review(reviews, products, categories, keep=["load_ts"]),
            "gold", "fact_product_review", partition_by="load_ts",
        )
    else:
        this_load = reviews.where(F.col("load_ts").isin(loads))
        store.replace_partitions(gold.dim_review(this_load, keep=["load_ts"]), "gold", "dim_review", "load_ts")
        fact = store.replace_partitions(
            gold.fact_product_review(this_load, products, categories, keep=["load_ts"]),
            "gold", "fact_product_review", "load_ts",
        )
    return conform(fact, FACT_PRODUCT_REVIEW)


def daily_refresh(
    store: TableStore,
    pages: DataFrame,
    stored_categories: DataFrame,
    stored_products: DataFrame,
    stored_reviews: DataFrame,
    batch_ts=None,
    full_gold: bool = False,
) -> DataFrame:
    """Load newly fetched pages into bronze, rebuild silver and gold, refresh the dashboard.

    The store's bronze tables are the history; ``stored_*`` only seed them
    when the store has none yet. New category links and products are
    appended only when their URL is not stored; new review cards of stored
    or newly loaded products are appended with ids derived from their page
    position, so re-running a partly finished day appends nothing twice. Loads that
    reach the end are recorded; one that failed on the way is taken up by the next run.
    Without pages nothing is loaded, but everything is brought up to date.
    Silver categories and products are rebuilt; silver reviews are kept
    partitioned by load time and only this load's partition is rewritten.
    Gold dimensions of categories and products are rebuilt; the fact and the
    review dimension are partitioned by load time too, see ``_gold``.
    Returns (layer, table_name, row_count).
    """
    if batch_ts is None:
        # One value: the latest fetch time, as a literal so that filters on the
        # load time reach the Parquet scans.
        batch_ts = pages.agg(F.max("fetched_at")).first()[0] or stored_reviews.agg(F.max("created_at")).first()[0] or dt.datetime(1970, 1, 1)
    categories = store.seeded(stored_categories, "bronze", "category")
    products = store.seeded(stored_products, "bronze", "product")
    reviews = store.seeded(stored_reviews, "bronze", "review")

    parsed = store.replace(extract.parse_pages(pages), "staging", "parsed_pages", partition_by="kind")
    product_cards = extract.product_cards_from_parsed(parsed)
    review_cards = extract.review_cards_from_parsed(parsed)
    prices = extract.prices_from_parsed(parsed)
    links = extract.categories_from_parsed(parsed)
    store.replace(extract.rejects_from_cards(product_cards, review_cards), "quarantine", "card_rejects")

    new_categories = new_rows(bronze.load_categories(links, batch_ts), categories, "category_url")
    staged = store.replace(new_categories, "staging", "new_categories")
    categories = store.append(staged.select(*categories.columns), "bronze", "category")

    cards = extract.attach_prices(product_cards.where(F.size("missing") == 0).drop("missing", "page_url"), prices)
    added = store.replace(bronze.load_products(cards, categories, products, batch_ts), "staging", "new_products")
    products = store.append(added.select(*products.columns), "bronze", "product")

    batch = bronze.card_reviews(review_cards.where(F.size("missing") == 0), products, batch_ts)
    # Card ids come from page positions, so only rows of this same load (an
    # earlier attempt of this run) can repeat them; the created_at filter lets
    # Parquet statistics skip every other day's files.
    this_load = reviews.where(F.col("created_at") == bronze.load_time(batch_ts)).select("id")
    batch = store.replace(batch.join(this_load, "id", "left_anti"), "staging", "new_reviews")
    reviews = store.append(batch.select(*reviews.columns), "bronze", "review")

    s_cat = store.replace(silver.clean_categories(categories), "silver", "category_transformed")
    s_prod = store.replace(silver.clean_products(products), "silver", "product_transformed")
    loads = _unfinished_loads(store, reviews, batch_ts)
    if loads is None:
        # No run has finished yet: build every load's partition.
        s_rev = store.replace(_cleaned_by_load(reviews), "silver", "review_transformed", partition_by="load_ts")
        sketches = store.replace(reports.review_sketches(reviews), "gold", "review_sketches", partition_by="load_ts")
    else:
        # Reviews are cleaned row by row, so only unfinished loads are rewritten.
        rows = reviews.where(F.col("created_at").isin(loads))
        s_rev = store.replace_partitions(_cleaned_by_load(rows), "silver", "review_transformed", "load_ts")
        sketches = store.replace_partitions(reports.review_sketches(rows), "gold", "review_sketches", "load_ts")
    s_rev = conform(s_rev, SILVER_REVIEW)
    fact = _gold(store, s_cat, s_prod, None if full_gold else loads)
    dashboard_cards(store, s_cat, s_prod, s_rev)
    store.replace(reports.approx_overview_from_sketches(sketches), "dashboard", "approx_overview")

    finished = reviews.select(F.col("created_at").alias("load_ts")).where("load_ts IS NOT NULL").distinct()
    store.replace(finished, "control", "finished_loads")

    layers = {
        ("bronze", "category"): categories, ("bronze", "product"): products, ("bronze", "review"): reviews,
        ("silver", "category_transformed"): s_cat, ("silver", "product_transformed"): s_prod,
        ("silver", "review_transformed"): s_rev, ("gold", "fact_product_review"): fact,
    }
    counts = table_counts(store.spark, {f"{layer}.{name}": df for (layer, name), df in layers.items()})
    return counts.select(
        F.split("table_name", "[.]").getItem(0).alias("layer"),
        F.split("table_name", "[.]").getItem(1).alias("table_name"),
        "row_count",
    )
