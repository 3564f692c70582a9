"""Bronze loads: extracted cards into the raw category, product and review tables.

First-seen rules use the crawl order ``(page_id, pos)`` and are resolved by
map-side-combined aggregations keyed on the URL, never by a sort of a whole
URL group. Product and category ids are MD5-derived surrogate keys, so a
re-run assigns the same ids; review ids are fresh numbers above every
stored id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glowmart.functions import surrogate_key
from glowmart.operators.dedupe import first_seen, keep_first_counted
from glowmart.operators.joins import lowest_id_per, new_products, resolve_category, resolve_product, sized_broadcast
from glowmart.plans import extract as X
from glowmart.sources.tables import TableStore

REVIEW_IDENTITY = ("product_id", "reviewer_name", "review_text")
BRONZE_REVIEW_COLUMNS = (
    "id", "product_id", "reviewer_name", "reviewer_age", "reviewer_description",
    "rating", "thumb", "review_text", "usage_period", "purchase_point",
    "review_date", "created_at",
)
BRONZE_PRODUCT_COLUMNS = (
    "id", "product_name", "brand_name", "rating", "reviews", "price",
    "product_url", "category_id", "created_at",
)


def load_time(batch_ts) -> Column:
    """A load time literal without time zone, from a datetime or ISO text."""
    if isinstance(batch_ts, Column):
        return batch_ts.cast("timestamp_ntz")
    if isinstance(batch_ts, dt.datetime):
        batch_ts = batch_ts.isoformat(sep=" ")
    return F.lit(str(batch_ts)).cast("timestamp_ntz")


def stamp(df: DataFrame, batch_ts, col: str = "created_at") -> DataFrame:
    """One load time for every row of a load."""
    return df.withColumn(col, load_time(batch_ts))


def latest(df: DataFrame, col: str) -> Column:
    """The latest ``col`` value of ``df`` as a scalar (a default load time)."""
    return df.select(F.max(col)).scalar()


def load_categories(links: DataFrame, batch_ts) -> DataFrame:
    """One bronze category per distinct link URL, from its first link in page order."""
    usable = links.where(F.col("category_url").isNotNull() & (F.col("category_url") != ""))
    first = first_seen(usable.select("category_url", "page_id", "pos", "category_name"), "category_url")
    return first.select(
        surrogate_key("category_url").alias("id"), "category_name", "category_url",
        load_time(batch_ts).alias("created_at"),
    )


def _category_ids(bronze_category: DataFrame) -> DataFrame:
    return sized_broadcast(lowest_id_per(bronze_category, "category_url", out="category_id"))


def load_products(cards: DataFrame, bronze_category: DataFrame, bronze_product: DataFrame, batch_ts) -> DataFrame:
    """Product cards whose URL is not stored yet, one per URL, first card with a known category wins.

    Stored products are never updated, so a new price of a stored product is ignored.
    """
    known = resolve_category(new_products(cards, bronze_product), bronze_category)
    first = first_seen(
        known.select(
            "product_url", "page_id", "pos", "product_name", "brand_name", "rating",
            "reviews", "price", "category_id",
        ),
        "product_url",
    )
    return first.select(
        surrogate_key("product_url").alias("id"), "product_name", "brand_name", "rating",
        "reviews", "price", "product_url", "category_id", load_time(batch_ts).alias("created_at"),
    )


def product_outcome_counts(cards: DataFrame, bronze_category: DataFrame, bronze_product: DataFrame) -> DataFrame:
    """Cards per load outcome: already_stored, repeated, unknown_category or loaded.

    A card is 'already_stored' when its URL is stored; 'repeated' when an
    earlier card (page order) of its URL was loaded; 'unknown_category' when
    its category link is unknown; else it is the card that loads. Only
    aggregations are used, so a URL repeated on a third of all cards is
    folded on the map side rather than gathered into one task.
    """
    stored = bronze_product.where(F.col("product_url").isNotNull()).select("product_url").distinct()
    cats = _category_ids(bronze_category)
    marked = (
        cards.join(stored.withColumn("_stored", F.lit(True)), "product_url", "left")
        .join(cats.select("category_url", F.lit(True).alias("_known")), "category_url", "left")
        .withColumn("_at", F.struct("page_id", "pos"))
    )
    firsts = (
        marked.where(F.col("_stored").isNull() & F.col("_known").isNotNull())
        .groupBy("product_url")
        .agg(F.min("_at").alias("_first"))
    )
    staged = marked.join(firsts, "product_url", "left").select(
        "product_url",
        F.when(F.col("_stored"), F.lit("already_stored"))
        .when(F.col("_at") > F.col("_first"), F.lit("repeated"))
        .when(F.col("_at") == F.col("_first"), F.lit("first"))
        .otherwise(F.lit("unknown_category")).alias("outcome"),
    )
    others = staged.where(F.col("outcome") != "first").groupBy("outcome").agg(F.count(F.lit(1)).alias("row_count"))
    # Exact copies of a URL's chosen card share its position: one loads, the rest repeat.
    chosen = staged.where(F.col("outcome") == "first").groupBy("product_url").agg(F.count(F.lit(1)).alias("n"))
    split = chosen.agg(F.count(F.lit(1)).alias("loaded"), F.sum(F.col("n") - 1).alias("repeated"))
    split = split.selectExpr("stack(2, 'loaded', loaded, 'repeated', repeated) as (outcome, row_count)")
    return (
        others.unionByName(split)
        .groupBy("outcome").agg(F.sum("row_count").cast("bigint").alias("row_count"))
        .where(F.col("row_count") > 0)
    )


def review_outcomes(reviews: DataFrame, bronze_product: DataFrame) -> DataFrame:
    """Each review card marked 'loaded' (its product URL is stored) or 'unknown_product'."""
    stored = bronze_product.where(F.col("product_url").isNotNull()).select("product_url").distinct()
    return reviews.join(stored.withColumn("_stored", F.lit(True)), "product_url", "left").select(
        "*", F.when(F.col("_stored"), F.lit("loaded")).otherwise(F.lit("unknown_product")).alias("outcome")
    ).drop("_stored")


def load_counts(
    cards: DataFrame, reviews: DataFrame, bronze_category: DataFrame, bronze_product: DataFrame
) -> DataFrame:
    """Rows per entity and load outcome; outcomes with no rows are absent."""
    products = product_outcome_counts(cards, bronze_category, bronze_product).select(
        F.lit("product").alias("entity"), "outcome", "row_count"
    )
    review_rows = (
        review_outcomes(reviews, bronze_product)
        .groupBy("outcome").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("review").alias("entity"), "outcome", "row_count")
    )
    return products.unionByName(review_rows)


def next_review_ids(rows: DataFrame, history: DataFrame | None) -> DataFrame:
    """Give every row a new id above all ids in ``history``.

    The sequence is taken straight off the scan (a fixed position per file
    split), so a retried task reproduces the same ids.
    """
    base = F.lit(0).cast("bigint") if history is None else F.coalesce(
        history.select(F.max("id")).scalar(), F.lit(0).cast("bigint")
    )
    return rows.withColumn("id", base + F.lit(1) + F.monotonically_increasing_id())


def load_reviews(
    scraped_reviews: DataFrame, bronze_product: DataFrame, batch_ts, history: DataFrame | None = None
) -> DataFrame:
    """Review cards of stored products with resolved product ids, every repeat kept."""
    numbered = next_review_ids(scraped_reviews, history)
    return resolve_product(numbered, bronze_product).select(
        "id", "product_id", "reviewer_name", "reviewer_age", "reviewer_description",
        "rating", "thumb", "review_text", "usage_period", "purchase_point", "review_date",
        load_time(batch_ts).alias("created_at"),
    )


def accumulate_reviews(history: DataFrame, batch: DataFrame, dedupe: bool = False) -> DataFrame:
    """The stored review history plus a new batch; nothing is merged or removed.

    With ``dedupe``, batch rows whose id is already stored are left out (a
    replayed load then adds nothing).
    """
    if dedupe:
        batch = batch.join(history.select("id"), "id", "left_anti")
    return history.select(*BRONZE_REVIEW_COLUMNS).unionByName(batch.select(*BRONZE_REVIEW_COLUMNS))


def dedupe_review_history(bronze_review: DataFrame) -> DataFrame:
    """One row per review identity: its earliest copy, plus copies and last_seen."""
    return keep_first_counted(bronze_review, REVIEW_IDENTITY, ["created_at", "id"], "created_at")


def load_history(bronze_review: DataFrame) -> DataFrame:
    """Per load time: rows, new reviews and repeats of a review stored earlier."""
    # An identity's first row (earliest created_at, then lowest id) always
    # lies in the load of its earliest created_at, so that time is enough and
    # the aggregation stays hash-based.
    first_loads = (
        bronze_review.groupBy(*REVIEW_IDENTITY)
        .agg(F.min("created_at").alias("load_ts"))
        .groupBy("load_ts")
        .agg(F.count(F.lit(1)).alias("new_reviews"))
    )
    loads = bronze_review.groupBy(F.col("created_at").alias("load_ts")).agg(F.count(F.lit(1)).alias("reviews"))
    joined = loads.join(first_loads, "load_ts", "left").withColumn(
        "new_reviews", F.coalesce("new_reviews", F.lit(0)).cast("bigint")
    )
    return joined.select(
        "load_ts", "reviews", "new_reviews", (F.col("reviews") - F.col("new_reviews")).alias("repeats")
    )


def card_review_id() -> Column:
    """Stable id of an extracted review card, from its page position."""
    return surrogate_key(F.concat_ws(":", F.lit("review"), F.col("page_id").cast("string"), F.col("pos").cast("string")))


def card_reviews(review_cards: DataFrame, products: DataFrame, batch_ts) -> DataFrame:
    """Bronze review rows for extracted cards of known products, ids from page position."""
    return resolve_product(review_cards, products).select(
        card_review_id().alias("id"), "product_id", "reviewer_name", "reviewer_age",
        "reviewer_description", "rating", "thumb", "review_text", "usage_period", "purchase_point",
        "review_date", load_time(batch_ts).alias("created_at"),
    )


def pages_to_bronze(store: TableStore, pages: DataFrame, batch_ts=None) -> DataFrame:
    """Extract every record kind from stored pages and write fresh bronze tables.

    Every page is scanned and parsed once; the parsed records are written to
    ``staging`` (partitioned by kind) and every later step reads them back,
    which also keeps lineage short. Returns the bronze product rows.
    """
    batch_ts = latest(pages, "fetched_at") if batch_ts is None else batch_ts
    parsed = store.replace(X.parse_pages(pages), "staging", "parsed_pages", partition_by="kind")
    product_cards = X.product_cards_from_parsed(parsed)
    review_cards = X.review_cards_from_parsed(parsed)
    prices = X.prices_from_parsed(parsed)
    links = X.categories_from_parsed(parsed)
    store.replace(X.rejects_from_cards(product_cards, review_cards), "quarantine", "card_rejects")

    categories = store.replace(load_categories(links, batch_ts), "bronze", "category")
    cards = X.attach_prices(
        product_cards.where(F.size("missing") == 0).drop("missing", "page_url"), prices
    )
    cat_ids = sized_broadcast(categories.select("category_url", F.col("id").alias("category_id")))
    known = cards.join(cat_ids, "category_url", "inner")
    first = first_seen(
        known.select("product_url", "page_id", "pos", "product_name", "brand_name", "rating", "reviews", "price", "category_id"),
        "product_url",
    )
    products = store.replace(
        first.select(
            surrogate_key("product_url").alias("id"), "product_name", "brand_name", "rating", "reviews",
            "price", "product_url", "category_id", load_time(batch_ts).alias("created_at"),
        ),
        "bronze", "product",
    )
    store.replace(card_reviews(review_cards.where(F.size("missing") == 0), products, batch_ts), "bronze", "review")

    report = _extract_report(product_cards, review_cards, links, categories, products, store)
    store.replace(report, "bronze", "load_report")
    return products


def _extract_report(product_cards, review_cards, links, categories, products, store) -> DataFrame:
    """Extracted, loaded and skipped counts per entity for one page load."""
    reviews = store.read("bronze", "review")

    def n(df):
        return df.select(F.count(F.lit(1))).scalar()

    rows = store.spark.range(1).select(
        n(links).alias("category_extracted"), n(categories).alias("category_loaded"),
        n(product_cards).alias("product_extracted"), n(products).alias("product_loaded"),
        n(review_cards).alias("review_extracted"), n(reviews).alias("review_loaded"),
    )
    return rows.selectExpr(
        "stack(3, 'category', category_extracted, category_loaded,"
        " 'product', product_extracted, product_loaded,"
        " 'review', review_extracted, review_loaded) as (entity, extracted, loaded)"
    ).withColumn("skipped", F.col("extracted") - F.col("loaded"))


# -- equivalent SQL (DuckDB) ---------------------------------------------------

SURROGATE_KEY_SQL = "('0x' || substr(md5({}), 1, 15))::BIGINT"

SURROGATE_KEYS_SQL = f"""
SELECT DISTINCT product_url, {SURROGATE_KEY_SQL.format('product_url')} AS id
FROM scraped_products WHERE product_url IS NOT NULL"""

LOAD_PRODUCTS_SQL = f"""
WITH cats AS (
  SELECT category_url, min(id) AS category_id FROM bronze_category
  WHERE category_url IS NOT NULL GROUP BY category_url),
candidates AS (
  SELECT s.*, c.category_id, row_number() OVER (PARTITION BY s.product_url ORDER BY s.page_id, s.pos) AS rn
  FROM scraped_products s JOIN cats c ON s.category_url = c.category_url
  WHERE s.product_url NOT IN (SELECT product_url FROM bronze_product WHERE product_url IS NOT NULL))
SELECT {SURROGATE_KEY_SQL.format('product_url')} AS id, product_name, brand_name, rating, reviews, price,
       product_url, category_id, (SELECT max(scraped_at) FROM scraped_products) AS created_at
FROM candidates WHERE rn = 1"""

LOAD_COUNTS_SQL = """
WITH stored AS (SELECT DISTINCT product_url FROM bronze_product WHERE product_url IS NOT NULL),
cats AS (SELECT DISTINCT category_url FROM bronze_category WHERE category_url IS NOT NULL),
cards AS (
  SELECT product_url, page_id, pos,
         product_url IN (SELECT product_url FROM stored) AS is_stored,
         coalesce(category_url IN (SELECT category_url FROM cats), false) AS known
  FROM scraped_products),
outcomes AS (
  SELECT CASE
    WHEN is_stored THEN 'already_stored'
    WHEN coalesce(sum(CASE WHEN known THEN 1 ELSE 0 END) OVER (
           PARTITION BY product_url ORDER BY page_id, pos
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 THEN 'repeated'
    WHEN known THEN 'loaded'
    ELSE 'unknown_category' END AS outcome
  FROM cards)
SELECT 'product' AS entity, outcome, count(*)::BIGINT AS row_count FROM outcomes GROUP BY outcome
UNION ALL
SELECT 'review' AS entity,
       CASE WHEN product_url IN (SELECT product_url FROM stored) THEN 'loaded' ELSE 'unknown_product' END AS outcome,
       count(*)::BIGINT AS row_count
FROM scraped_reviews GROUP BY 2"""

DEDUPE_REVIEW_HISTORY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *,
    row_number() OVER (PARTITION BY product_id, reviewer_name, review_text ORDER BY created_at, id) AS rn,
    count(*) OVER (PARTITION BY product_id, reviewer_name, review_text)::BIGINT AS copies,
    max(created_at) OVER (PARTITION BY product_id, reviewer_name, review_text) AS last_seen
  FROM bronze_review)
WHERE rn = 1"""

LOAD_HISTORY_SQL = """
SELECT created_at AS load_ts, count(*)::BIGINT AS reviews,
       count(*) FILTER (WHERE rn = 1)::BIGINT AS new_reviews,
       count(*) FILTER (WHERE rn > 1)::BIGINT AS repeats
FROM (
  SELECT created_at,
    row_number() OVER (PARTITION BY product_id, reviewer_name, review_text ORDER BY created_at, id) AS rn
  FROM bronze_review)
GROUP BY created_at"""
