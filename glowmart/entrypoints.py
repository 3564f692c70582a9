"""One function per job, each taking ``(spark, folder)``.

``folder`` holds the raw input tables as ``<name>.parquet`` (bronze_category,
bronze_product, bronze_review, scraped_products, scraped_reviews,
crawl_pages, deep_pages, archived_reviews). Further parameters have defaults. Jobs that write tables write them under a fresh folder below
the session's ``spark.checkpoint.dir`` and return a DataFrame that reads
the written result; the others return a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowmart import streaming as S
from glowmart.functions import surrogate_key
from glowmart.operators import filters, quality, rankings
from glowmart.plans import bronze, crawl, daily, extract, gold, opinions, prices, refresh, reports, sentiment, silver, unify
from glowmart.plans.cleanup import cascade_delete as _cascade_delete
from glowmart.sources.tables import TableStore, new_run_folder, read_input

# The dashboard's standard filter set.
DASHBOARD_FILTERS = {
    "platform": ["E-commerce", "Official Website"],
    "skin_type": ["Oily", "Combination"],
    "skin_tone": None,
    "undertone": None,
}
DASHBOARD_DATES = {"start": "2024-12-01", "end": "2025-02-28"}
DASHBOARD_CHOICE = {**DASHBOARD_FILTERS, **DASHBOARD_DATES}
CASCADE_CATEGORY_IDS = (1, 2)
# Who is compared side by side unless the caller says otherwise: a name and its filters each.
AUDIENCES = {
    "everyone": {},
    "oily online": {"platform": ["E-commerce"], "skin_type": ["Oily", "Combination"]},
    "light warm": {"skin_tone": ["Light"], "undertone": ["Warm"]},
    "dry winter": {"skin_type": ["Dry"], "start": "2024-12-01", "end": "2025-02-28"},
}
# Sentiment is learned from reviews posted before this day; later ones show how well it works.
LEARN_BEFORE = "2024-07-01"


def _read(spark, folder, name):
    return read_input(spark, folder, name)


def _bronze(spark, folder):
    return (
        _read(spark, folder, "bronze_category"),
        _read(spark, folder, "bronze_product"),
        _read(spark, folder, "bronze_review"),
    )


def _silver(spark, folder):
    c, p, r = _bronze(spark, folder)
    return silver.clean_categories(c), silver.clean_products(p), silver.clean_reviews(r)


def _mart(spark, folder):
    c, p, r = _silver(spark, folder)
    return gold.review_mart(r, p, c)


def _filtered_reviews(spark, folder, chosen):
    c, p, r = _silver(spark, folder)
    return c, p, r.where(filters.passes(chosen))


# -- column rules over bronze -------------------------------------------------

def category_name_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Category names with blanks filled from the URL slug."""
    return silver.category_name_backfill(_read(spark, folder, "bronze_category"))


def product_name_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Brand and product names with blanks filled from the last two URL pieces, upper-cased."""
    return silver.product_name_backfill(_read(spark, folder, "bronze_product"))


def parse_review_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored product's displayed review count as a number."""
    return silver.parse_review_count(_read(spark, folder, "bronze_product"))


def parse_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored product's displayed rupiah price as a whole number."""
    return silver.parse_price(_read(spark, folder, "bronze_product"))


def reviewer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Skin type, skin tone and undertone labels from each reviewer's profile text."""
    return silver.reviewer_profile(_read(spark, folder, "bronze_review"))


def purchase_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical shop name and sales channel of each stored review."""
    return silver.purchase_channel(_read(spark, folder, "bronze_review"))


def parse_review_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored review's date text as a date, counted back from its load day."""
    return silver.parse_review_date(_read(spark, folder, "bronze_review"))


def review_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendation as 0/1 and missing star ratings as zero."""
    return silver.review_flags(_read(spark, folder, "bronze_review"))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct crawled product URL with its stable 60-bit MD5 id."""
    urls = _read(spark, folder, "scraped_products").select("product_url").where(F.col("product_url").isNotNull()).distinct()
    return urls.select("product_url", surrogate_key("product_url").alias("id"))


# -- silver ---------------------------------------------------------------------

def clean_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the silver category table."""
    store = TableStore.fresh(spark, "clean_categories")
    return store.replace(silver.clean_categories(_read(spark, folder, "bronze_category")), "silver", "category_transformed")


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the silver product table."""
    store = TableStore.fresh(spark, "clean_products")
    return store.replace(silver.clean_products(_read(spark, folder, "bronze_product")), "silver", "product_transformed")


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the silver review table."""
    store = TableStore.fresh(spark, "clean_reviews")
    return store.replace(silver.clean_reviews(_read(spark, folder, "bronze_review")), "silver", "review_transformed")


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the three silver tables; return their row counts."""
    return silver.bronze_to_silver(TableStore.fresh(spark, "bronze_to_silver"), *_bronze(spark, folder))


def high_rated_products(spark: SparkSession, folder: str) -> DataFrame:
    """Silver products rated strictly above 4.5."""
    return filters.high_rated(silver.clean_products(_read(spark, folder, "bronze_product")))


def preview_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 silver products with the smallest ids."""
    return rankings.preview(silver.clean_products(_read(spark, folder, "bronze_product")))


# -- gold and reports -------------------------------------------------------------

def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver and the gold star schema; return the fact rows."""
    store = TableStore.fresh(spark, "star_schema")
    c, p, r = _silver(spark, folder)
    # Silver is written once, so each gold table reads it instead of re-cleaning bronze.
    c = store.replace(c, "silver", "category_transformed")
    p = store.replace(p, "silver", "product_transformed")
    r = store.replace(r, "silver", "review_transformed")
    return gold.build_star_schema(store, c, p, r)


def review_mart(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per fact review with profile, channel, product and category attributes."""
    return _mart(spark, folder)


def filter_reviews(spark: SparkSession, folder: str, chosen: Mapping = DASHBOARD_FILTERS) -> DataFrame:
    """Mart rows of the dashboard's channel and skin-type selection."""
    return _mart(spark, folder).where(filters.passes(chosen))


def filter_review_dates(spark: SparkSession, folder: str, start: str | None = DASHBOARD_DATES["start"], end: str | None = DASHBOARD_DATES["end"]) -> DataFrame:
    """Mart rows of the dashboard's date range."""
    return _mart(spark, folder).where(filters.passes({"start": start, "end": end}))


def overview(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of silver products, categories and reviews."""
    return reports.overview(spark, *_silver(spark, folder))


def filtered_overview(spark: SparkSession, folder: str, chosen: Mapping = DASHBOARD_CHOICE) -> DataFrame:
    """Fact reviews, products and categories under the dashboard's filters."""
    c, p, r = _filtered_reviews(spark, folder, chosen)
    return reports.headline(r, p, c)


def filtered_review_breakdown(spark: SparkSession, folder: str, chosen: Mapping = DASHBOARD_CHOICE) -> DataFrame:
    """All six breakdown cards under the dashboard's filters, as one long table."""
    c, p, r = _filtered_reviews(spark, folder, chosen)
    return reports.breakdown(r, p, c)


def _card(column):
    def card(spark: SparkSession, folder: str) -> DataFrame:
        c, p, r = _silver(spark, folder)
        return reports.reviews_by(r, p, c, column)
    card.__name__ = f"reviews_by_{column}"
    card.__doc__ = f"Dashboard card: fact reviews per {column.replace('_', ' ')}."
    return card


reviews_by_undertone = _card("undertone")
reviews_by_skin_tone = _card("skin_tone")
reviews_by_skin_type = _card("skin_type")
reviews_by_usage_period = _card("usage_period")
reviews_by_rating = _card("rating")
reviews_by_reviewer_age = _card("reviewer_age")


def reviews_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Fact reviews and share per sales channel."""
    c, p, r = _silver(spark, folder)
    return reports.reviews_by_platform(r, p, c)


def category_review_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: reviewed products, reviews, mean stars, share recommending."""
    c, p, r = _silver(spark, folder)
    return reports.category_review_summary(r, p, c)


def product_review_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewed product: reviews, mean stars, share recommending, first and last date."""
    c, p, r = _silver(spark, folder)
    return reports.product_review_summary(r, p, c)


def compare_audiences(spark: SparkSession, folder: str, audiences: Mapping[str, Mapping] = AUDIENCES) -> DataFrame:
    """Each audience's reviews, products, categories, mean stars and share recommending, side by side."""
    c, p, r = _silver(spark, folder)
    return reports.compare_audiences(r, p, c, audiences)


def review_sentiment(spark: SparkSession, folder: str, learn_before: str = LEARN_BEFORE) -> DataFrame:
    """How positive every archived review sounds, by a model learned from those posted before ``learn_before``.

    The model and a report on how well it ranks the later reviews are written beside the scores.
    """
    archived = _read(spark, folder, "archived_reviews")
    earlier = F.col("posted_at") < F.lit(learn_before).cast("timestamp_ntz")
    store = TableStore.fresh(spark, "review_sentiment")
    model = sentiment.train(archived.where(earlier))
    if model is not None:
        model.write().save(store.path("models", "review_sentiment"))
        model = PipelineModel.load(store.path("models", "review_sentiment"))
    store.replace(sentiment.ranking_quality(archived.where(~earlier), model), "reports", "sentiment_quality")
    return store.replace(sentiment.score(archived, model), "gold", "review_sentiment")


def reviewer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer name: reviews written, products reviewed and the spread of star ratings."""
    return reports.reviewer_activity(_read(spark, folder, "bronze_review"))


def unify_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Merge stored, crawled and archived reviews into one table, each review once; count skipped rows."""
    sources = [_read(spark, folder, name) for name in ("bronze_product", "bronze_review", "scraped_reviews", "archived_reviews")]
    return unify.unify_reviews(TableStore.fresh(spark, "unify_reviews"), *sources)


def pros_and_cons(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per category, the ``k`` wordings most typical of recommending and of rejecting reviews of all sources."""
    return opinions.pros_and_cons(unify_reviews(spark, folder), _read(spark, folder, "bronze_product"), k)


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every period in which a product kept one price, across stored loads and crawls."""
    pages = _read(spark, folder, "crawl_pages")
    page_prices = extract.extract_prices(pages).join(pages.select("page_id", "fetched_at"), "page_id")
    return prices.price_history(prices.observed_prices(_read(spark, folder, "bronze_product"), _read(spark, folder, "scraped_products"), page_prices))


def brand_review_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand: reviewed products, reviews, mean stars, share recommending."""
    c, p, r = _silver(spark, folder)
    return reports.brand_review_summary(r, p, c)


def review_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and month: reviews, mean stars, share recommending."""
    c, p, r = _silver(spark, folder)
    return reports.review_trend(r, p, c)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-rated products of each category."""
    c, p, _ = _silver(spark, folder)
    return rankings.top_products(p, c)


def cheapest_high_rated_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest product rated above 4.5 in each category."""
    c, p, _ = _silver(spark, folder)
    return rankings.cheapest_high_rated(p, c)


def approx_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Exact review count and estimated distinct products and reviewers."""
    return reports.approx_overview(_read(spark, folder, "bronze_review"))


# -- extraction from stored pages -----------------------------------------------

def extract_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category links found on stored landing pages."""
    return extract.extract_categories(_read(spark, folder, "crawl_pages"))


def extract_products(spark: SparkSession, folder: str) -> DataFrame:
    """Complete product cards found on stored listing pages."""
    return extract.extract_products(_read(spark, folder, "crawl_pages"))


def extract_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The displayed price of each stored product page."""
    return extract.extract_prices(_read(spark, folder, "crawl_pages"))


def attach_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Product cards with their product page's price."""
    pages = _read(spark, folder, "crawl_pages")
    return extract.attach_prices(extract.extract_products(pages), extract.extract_prices(pages))


def extract_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Complete review cards found on stored review pages."""
    return extract.extract_reviews(_read(spark, folder, "crawl_pages"))


def card_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the incomplete cards with their missing fields."""
    store = TableStore.fresh(spark, "card_rejects")
    return store.replace(extract.card_rejects(_read(spark, folder, "crawl_pages")), "quarantine", "card_rejects")


def listing_urls(spark: SparkSession, folder: str, max_page: int = 1) -> DataFrame:
    """Listing-page URLs to fetch, one per stored category and page."""
    return extract.listing_urls(_read(spark, folder, "bronze_category"), max_page)


def review_urls(spark: SparkSession, folder: str, max_page: int = 1) -> DataFrame:
    """Newest-first review-page URLs to fetch, one per stored product and page."""
    return extract.review_urls(_read(spark, folder, "bronze_product"), max_page)


def next_crawl(spark: SparkSession, folder: str, max_page: int = 5) -> DataFrame:
    """Pages up to number ``max_page`` that no crawl has fetched yet, with failed attempts."""
    pages = _read(spark, folder, "crawl_pages").unionByName(_read(spark, folder, "deep_pages"))
    return crawl.next_crawl(_read(spark, folder, "bronze_category"), _read(spark, folder, "bronze_product"), pages, max_page)


# -- bronze loads -------------------------------------------------------------------

def load_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Load the category links of stored landing pages as a bronze category table."""
    pages = _read(spark, folder, "crawl_pages")
    store = TableStore.fresh(spark, "load_categories")
    rows = bronze.load_categories(extract.extract_categories(pages), bronze.latest(pages, "fetched_at"))
    return store.replace(rows, "bronze", "category")


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Append crawled products not stored yet to bronze; return the inserted rows."""
    cards = _read(spark, folder, "scraped_products")
    c, p, _ = _bronze(spark, folder)
    store = TableStore.fresh(spark, "load_products")
    rows = store.add_load(bronze.load_products(cards, c, p, bronze.latest(cards, "scraped_at")), "bronze", "product")
    store.replace(bronze.product_outcome_counts(cards, c, p), "bronze", "load_counts")
    return rows


def refresh_products(spark: SparkSession, folder: str) -> DataFrame:
    """Bring stored products' rating, review count and price up to date with the latest crawl; log the changes."""
    store = TableStore.fresh(spark, "refresh_products")
    store.replace(_read(spark, folder, "bronze_product"), "bronze", "product")
    return refresh.refresh_products(store, _read(spark, folder, "scraped_products"))


def load_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Append crawled reviews of stored products to bronze; return the new rows."""
    scraped = _read(spark, folder, "scraped_reviews")
    _, p, history = _bronze(spark, folder)
    store = TableStore.fresh(spark, "load_reviews")
    batch = store.add_load(bronze.load_reviews(scraped, p, bronze.latest(scraped, "scraped_at"), history), "bronze", "review")
    outcomes = bronze.review_outcomes(scraped, p).groupBy("outcome").agg(F.count(F.lit(1)).alias("row_count"))
    store.replace(outcomes, "bronze", "review_load_counts")
    return batch


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Crawled rows per entity and load outcome."""
    c, p, _ = _bronze(spark, folder)
    return bronze.load_counts(_read(spark, folder, "scraped_products"), _read(spark, folder, "scraped_reviews"), c, p)


def accumulate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Append the new review batch to the review history; return the whole history."""
    scraped = _read(spark, folder, "scraped_reviews")
    _, p, history = _bronze(spark, folder)
    store = TableStore.fresh(spark, "accumulate_reviews")
    batch = store.add_load(bronze.load_reviews(scraped, p, bronze.latest(scraped, "scraped_at"), history), "bronze", "review")
    return bronze.accumulate_reviews(history, batch)


def dedupe_review_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per review identity: its earliest copy, copies and last load."""
    return bronze.dedupe_review_history(_read(spark, folder, "bronze_review"))


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily load: rows, new reviews and repeats of earlier reviews."""
    return bronze.load_history(_read(spark, folder, "bronze_review"))


def pages_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Extract and load stored pages as fresh bronze tables; return the products."""
    return bronze.pages_to_bronze(TableStore.fresh(spark, "pages_to_bronze"), _read(spark, folder, "crawl_pages"))


# -- data quality ---------------------------------------------------------------------

def _bronze_tables(spark, folder):
    c, p, r = _bronze(spark, folder)
    return {"bronze_category": c, "bronze_product": p, "bronze_review": r}


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values of declared unique bronze columns held by more than one row."""
    return quality.key_violations(_bronze_tables(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows whose foreign key names no parent row."""
    return quality.orphan_references(_bronze_tables(spark, folder))


def length_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze text values longer than their declared length."""
    return quality.length_violations(_bronze_tables(spark, folder))


def cascade_delete(spark: SparkSession, folder: str, category_ids: Sequence[int] = CASCADE_CATEGORY_IDS) -> DataFrame:
    """Delete the chosen categories with their products and reviews; return the removed rows."""
    return _cascade_delete(TableStore.fresh(spark, "cascade_delete"), *_bronze(spark, folder), category_ids)


# -- streaming ------------------------------------------------------------------------

def _card_source(folder: str) -> str:
    # A glob that names exactly the one stored file: file streams list a
    # directory or a pattern, never a bare file.
    return f"{folder}/scraped_reviews[.]parquet"


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the review-card stream to its end; return counts per crawl day and channel."""
    run = new_run_folder(spark, "stream_review_counts")
    query = S.start_review_counts(S.review_card_stream(spark, _card_source(folder)), f"{run}/sink", f"{run}/checkpoint")
    _run_to_end(query)
    return S.read_review_counts(spark, f"{run}/sink")


def stream_dedupe_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Run the review-card stream to its end; return the first copy of each review."""
    run = new_run_folder(spark, "stream_dedupe_reviews")
    cards = S.review_card_stream(S.disk_backed(spark), _card_source(folder))
    query = S.start_dedupe_reviews(cards, f"{run}/sink", f"{run}/checkpoint")
    _run_to_end(query)
    return S.read_first_copies(spark, f"{run}/sink")


def ingest_reviews_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the review-card stream to its end; return the cleaned reviews of stored products."""
    run = new_run_folder(spark, "ingest_reviews_stream")
    cards = S.review_card_stream(spark, _card_source(folder))
    _run_to_end(S.start_ingest_reviews(cards, _read(spark, folder, "bronze_product"), f"{run}/sink", f"{run}/checkpoint"))
    return S.read_ingested(spark, f"{run}/sink")


# -- composed runs ----------------------------------------------------------------------

def dashboard_cards(spark: SparkSession, folder: str, chosen: Mapping = DASHBOARD_CHOICE) -> DataFrame:
    """Write every dashboard card for the chosen filters; return rows per card."""
    store = TableStore.fresh(spark, "dashboard_cards")
    return daily.dashboard_cards(store, *_silver(spark, folder), **filters.checked_filters(chosen))


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run one daily load end to end; return rows per layer and table."""
    store = TableStore.fresh(spark, "daily_refresh")
    return daily.daily_refresh(store, _read(spark, folder, "crawl_pages"), *_bronze(spark, folder))
