"""Extraction of categories, product cards, prices and review cards from stored pages.

Pages are first narrowed with built-in string tests on ``url``/``html`` so
that only pages that can hold a record kind reach Python; the parse itself
runs per page in a UDF. Results keep each card's page order
``(page_id, pos)``, which later loads use for first-seen rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from pyspark import cloudpickle

from glowmart.sources import html as cards

# Ship the per-page parser with each task by value, so executors need only
# the standard library and pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(cards)

S, L, I = StringType(), LongType(), IntegerType()

PRICE_NOT_AVAILABLE = "Price not available"
# Review-page query string, newest first; the page number is appended.
REVIEW_PAGE_SUFFIX = (
    "?cat=&cat_id=0&age_range=&skin_type=&skin_tone=&skin_undertone="
    "&hair_texture=&hair_type=&order=newest&page="
)
LISTING_PAGE_SUFFIX = "?page="
# A product detail page: /products/ and exactly four non-empty segments, no query.
PRODUCT_PAGE_URL = r"^[^?]*://[^/?]*/products/[^/?]+/[^/?]+/[^/?]+/[^/?]+$"


def _struct(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


_CATEGORY_OUT = _struct(("page_id", L), ("pos", I), ("category_name", S), ("category_url", S))
_PRODUCT_OUT = _struct(
    ("page_id", L), ("pos", I), ("page_url", S), ("product_url", S), ("brand_name", S),
    ("product_name", S), ("rating", S), ("reviews", S), ("missing", ArrayType(S)),
)
_REVIEW_OUT = _struct(
    ("page_id", L), ("pos", I), ("page_url", S), ("reviewer_url", S), ("reviewer_name", S),
    ("reviewer_age", S), ("reviewer_description", S), ("rating", I), ("thumb", S),
    ("review_text", S), ("usage_period", S), ("purchase_point", S), ("review_date", S),
    ("missing", ArrayType(S)),
)
_PRICE_OUT = _struct(("page_id", L), ("product_url", S), ("price", S))


def spread(pages: DataFrame) -> DataFrame:
    """Give the CPU-heavy parse at least one task per core.

    A large crawl already scans as many splits as the cluster has cores and
    is left untouched; a small one (few Parquet row groups) is hashed on its
    unique page_id over the default parallelism, which costs one shuffle of
    its already filtered pages and is reproducible when a task is retried.
    """
    try:
        cores = pages.sparkSession.sparkContext.defaultParallelism
        splits = pages.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan's splits.
        return pages
    if splits < cores:
        return pages.repartition(cores, "page_id")
    return pages


def records(pages: DataFrame, find: Callable[..., list[dict]], schema: StructType) -> DataFrame:
    """The records that ``find`` returns for each row of ``pages``, whose columns are its arguments.

    A plain UDF gets its rows a hundred or so at a time, so the memory of a
    Python worker depends neither on the size of the crawl nor on how many
    pages fit an Arrow batch.
    """
    # Marked as non-deterministic, so that no filter makes Spark parse a page twice.
    found = F.udf(find, ArrayType(schema), useArrow=False).asNondeterministic()
    return pages.select(found(*pages.columns).alias("found")).select(F.inline("found"))


def _pages_with(pages: DataFrame, marker: str) -> DataFrame:
    """Pages whose markup mentions ``marker`` (a class name), pruned to three columns."""
    return spread(pages.select("page_id", "url", "html").where(F.col("html").contains(marker)))


def extract_categories(pages: DataFrame) -> DataFrame:
    """Category links of landing pages: page_id, pos, category_name, category_url."""
    src = _pages_with(pages, cards.CATEGORY_COLUMN)
    return records(src, cards.category_records, _CATEGORY_OUT)


def product_cards(pages: DataFrame) -> DataFrame:
    """Every product card on listing pages, complete or not (``missing`` lists gaps)."""
    src = _pages_with(pages, cards.PRODUCT_CARD)
    out = records(src, cards.product_records, _PRODUCT_OUT)
    return out.withColumn(
        "category_url", F.regexp_replace("page_url", r"\?page=\d+$", "")
    )


def extract_products(pages: DataFrame) -> DataFrame:
    """Complete product cards with the listing's category link."""
    return product_cards(pages).where(F.size("missing") == 0).select(
        "page_id", "pos", "product_url", "brand_name", "product_name", "rating",
        "reviews", "category_url",
    )


def review_cards(pages: DataFrame) -> DataFrame:
    """Every review card on review pages, complete or not (``missing`` lists gaps)."""
    src = _pages_with(pages, cards.REVIEW_CARD)
    out = records(src, cards.review_records, _REVIEW_OUT)
    return out.withColumn("product_url", F.substring_index("page_url", "?", 1))


def extract_reviews(pages: DataFrame) -> DataFrame:
    """Complete review cards with star count, recommendation and product URL."""
    return review_cards(pages).where(F.size("missing") == 0).select(
        "page_id", "pos", "product_url", "reviewer_url", "reviewer_name",
        "reviewer_age", "reviewer_description", "rating", "thumb", "review_text",
        "usage_period", "purchase_point", "review_date",
    )


def card_rejects(pages: DataFrame) -> DataFrame:
    """Cards lacking a required field: kind, page_id, pos, missing (in field order)."""
    return rejects_from_cards(product_cards(pages), review_cards(pages))


def extract_prices(pages: DataFrame) -> DataFrame:
    """First displayed price of each product page, else 'Price not available'."""
    src = spread(pages.select("page_id", "url", "html").where(F.col("url").rlike(PRODUCT_PAGE_URL)))
    out = records(src, cards.price_records, _PRICE_OUT)
    return out.select(
        "page_id", "product_url", F.coalesce("price", F.lit(PRICE_NOT_AVAILABLE)).alias("price")
    )


_PAGE_OUT = _struct(
    ("kind", S), ("page_id", L), ("pos", I), ("page_url", S), ("category_name", S), ("category_url", S),
    ("product_url", S), ("brand_name", S), ("product_name", S), ("rating_text", S), ("reviews", S),
    ("price", S), ("reviewer_url", S), ("reviewer_name", S), ("reviewer_age", S),
    ("reviewer_description", S), ("stars", I), ("thumb", S), ("review_text", S),
    ("usage_period", S), ("purchase_point", S), ("review_date", S), ("missing", ArrayType(S)),
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """All record kinds from one scan and one parse per page (for multi-kind loads).

    Rows carry ``kind`` ('category', 'product', 'review', 'price'); the
    ``*_from_parsed`` helpers below turn them into each kind's usual shape.
    """
    marked = pages.select(
        "page_id", "url", "html", F.coalesce(F.col("url").rlike(PRODUCT_PAGE_URL), F.lit(False)).alias("is_product_page")
    )
    useful = F.col("is_product_page")
    for marker in cards.PAGE_MARKERS:
        useful = useful | F.coalesce(F.col("html").contains(marker), F.lit(False))
    return records(spread(marked.where(useful)), cards.page_records, _PAGE_OUT)


def categories_from_parsed(parsed: DataFrame) -> DataFrame:
    """Category links from single-pass parsed pages."""
    return parsed.where(F.col("kind") == "category").select("page_id", "pos", "category_name", "category_url")


def product_cards_from_parsed(parsed: DataFrame) -> DataFrame:
    """Product cards (complete or not) from single-pass parsed pages."""
    return parsed.where(F.col("kind") == "product").select(
        "page_id", "pos", "page_url", "product_url", "brand_name", "product_name",
        F.col("rating_text").alias("rating"), "reviews", "missing",
        F.regexp_replace("page_url", r"\?page=\d+$", "").alias("category_url"),
    )


def review_cards_from_parsed(parsed: DataFrame) -> DataFrame:
    """Review cards (complete or not) from single-pass parsed pages."""
    return parsed.where(F.col("kind") == "review").select(
        "page_id", "pos", "page_url", "reviewer_url", "reviewer_name", "reviewer_age",
        "reviewer_description", F.col("stars").alias("rating"), "thumb", "review_text",
        "usage_period", "purchase_point", "review_date", "missing",
        F.substring_index("page_url", "?", 1).alias("product_url"),
    )


def prices_from_parsed(parsed: DataFrame) -> DataFrame:
    """Product-page prices from single-pass parsed pages."""
    return parsed.where(F.col("kind") == "price").select(
        "page_id", "product_url", F.coalesce("price", F.lit(PRICE_NOT_AVAILABLE)).alias("price")
    )


def split_rejects(cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(complete cards, cards lacking a required field); every card is in exactly one."""
    return cards.where(F.size("missing") == 0), cards.where(F.size("missing") > 0)


def rejects_from_cards(product_cards: DataFrame, review_cards: DataFrame) -> DataFrame:
    """Incomplete product and review cards as (kind, page_id, pos, missing)."""
    cols = ["page_id", "pos", "missing"]
    return (
        product_cards.where(F.size("missing") > 0).select(F.lit("product").alias("kind"), *cols)
        .unionByName(review_cards.where(F.size("missing") > 0).select(F.lit("review").alias("kind"), *cols))
    )


def attach_prices(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Each card plus the price of its product page (first fetch wins).

    Prices are reduced to one row per URL before the join, so the lookup can
    neither drop nor repeat a card.
    """
    first_price = (
        prices.groupBy("product_url")
        .agg(F.min(F.struct("page_id", "price")).alias("p"))
        .select("product_url", F.col("p.price").alias("price"))
    )
    return products.join(first_price, "product_url", "left").select(
        *products.columns,
        F.coalesce("price", F.lit(PRICE_NOT_AVAILABLE)).alias("price"),
    )


def listing_urls(categories: DataFrame, max_page: int = 1) -> DataFrame:
    """One listing URL per stored category and page number 1..max_page."""
    rows = categories.where(F.col("category_url").isNotNull() & (F.col("category_url") != ""))
    if max_page < 1:
        rows = rows.where(F.lit(False))
    pages = rows.select(
        F.col("id").alias("category_id"), "category_url",
        F.explode(F.sequence(F.lit(1), F.lit(max(max_page, 1)))).alias("page"),
    )
    return pages.select(
        "category_id", "page",
        F.concat("category_url", F.lit(LISTING_PAGE_SUFFIX), F.col("page").cast("string")).alias("url"),
    )


def review_urls(products: DataFrame, max_page: int = 1) -> DataFrame:
    """One newest-first review URL per stored product and page number 1..max_page."""
    rows = products.where(F.col("product_url").isNotNull() & (F.col("product_url") != ""))
    if max_page < 1:
        rows = rows.where(F.lit(False))
    pages = rows.select(
        F.col("id").alias("product_id"), "product_url",
        F.explode(F.sequence(F.lit(1), F.lit(max(max_page, 1)))).alias("page"),
    )
    return pages.select(
        "product_id", "page",
        F.concat("product_url", F.lit(REVIEW_PAGE_SUFFIX), F.col("page").cast("string")).alias("url"),
    )


# -- equivalent SQL (DuckDB) ---------------------------------------------------

LISTING_URLS_SQL = """
SELECT id AS category_id, 1 AS page, category_url || '?page=1' AS url
FROM bronze_category WHERE category_url IS NOT NULL AND category_url <> ''"""

REVIEW_URLS_SQL = f"""
SELECT id AS product_id, 1 AS page, product_url || '{REVIEW_PAGE_SUFFIX}1' AS url
FROM bronze_product WHERE product_url IS NOT NULL AND product_url <> ''"""
