"""Cleaning stage: bronze display texts into typed silver tables.

``clean_reviews`` is a pure projection (no shuffle, one output row per
input row). ``clean_categories`` and ``clean_products`` collapse duplicate
rows with one map-side-combined aggregation that keeps the lowest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowmart import functions as R
from glowmart.schemas import SILVER_CATEGORY, SILVER_PRODUCT, SILVER_REVIEW, conform
from glowmart.sources.tables import TableStore

SILVER_TABLES = ("category_transformed", "product_transformed", "review_transformed")


# -- single-rule projections ------------------------------------------------

def category_name_backfill(bronze_category: DataFrame) -> DataFrame:
    """id and category name, blanks filled from the URL slug."""
    return bronze_category.select("id", R.category_name("category_name", "category_url").alias("category_name"))


def product_name_backfill(bronze_product: DataFrame) -> DataFrame:
    """id, brand and product name, blanks filled from the URL."""
    return bronze_product.select(
        "id",
        R.brand_name("brand_name", "product_url").alias("brand_name"),
        R.product_name("product_name", "product_url").alias("product_name"),
    )


def parse_review_count(bronze_product: DataFrame) -> DataFrame:
    """id and the displayed review count as a number."""
    return bronze_product.select("id", R.review_count("reviews").alias("reviews"))


def parse_price(bronze_product: DataFrame) -> DataFrame:
    """id and the displayed rupiah price as a whole number."""
    return bronze_product.select("id", R.price("price").alias("price"))


def reviewer_profile(bronze_review: DataFrame) -> DataFrame:
    """id and the skin type, skin tone and undertone labels."""
    d = "reviewer_description"
    return bronze_review.select(
        "id", R.skin_type(d).alias("skin_type"), R.skin_tone(d).alias("skin_tone"),
        R.undertone(d).alias("undertone"),
    )


def purchase_channel(bronze_review: DataFrame) -> DataFrame:
    """id, canonical shop and sales channel."""
    shop = R.purchase_point("purchase_point")
    return bronze_review.select("id", shop.alias("purchase_point"), R.platform(shop).alias("platform"))


def parse_review_date(bronze_review: DataFrame) -> DataFrame:
    """id and the review date, relative forms counted back from the load day."""
    as_of = F.to_date("created_at")
    return bronze_review.select("id", R.review_date("review_date", as_of).alias("review_date"))


def review_flags(bronze_review: DataFrame) -> DataFrame:
    """id, recommendation as 0/1 and stars with missing read as zero."""
    return bronze_review.select(
        "id", R.thumb_flag("thumb").alias("thumb"), R.review_rating("rating").alias("rating")
    )


# -- table cleaners -----------------------------------------------------------

def dedupe_categories(categories: DataFrame) -> DataFrame:
    """One row per (name, URL), NULL equal to NULL: the one with the lowest id."""
    return categories.groupBy("category_name", "category_url").agg(F.min("id").alias("id"))


def clean_categories(bronze_category: DataFrame) -> DataFrame:
    """Fill blank names from the URL slug, then one row per (name, URL), lowest id."""
    filled = bronze_category.select(
        "id", R.category_name("category_name", "category_url").alias("category_name"), "category_url"
    )
    return conform(dedupe_categories(filled), SILVER_CATEGORY)


PRODUCT_DUPLICATE_KEY = ("brand_name", "product_name", "price_text", "product_url")


def dedupe_products(products: DataFrame) -> DataFrame:
    """One row per (brand, name, price text, URL), NULL equal to NULL: the lowest id.

    Returns the key columns plus ``s``, the survivor's id, rating, review
    count and category.
    """
    return products.groupBy(*PRODUCT_DUPLICATE_KEY).agg(
        F.min(F.struct("id", "rating", "reviews", "category_id")).alias("s")
    )


def clean_products(bronze_product: DataFrame) -> DataFrame:
    """Names filled from the URL, duplicates collapsed to the lowest id, numbers parsed.

    Duplicates are rows equal in (brand, name, price text without 'Rp.' and
    dots, URL). The survivor's own rating, count and category are kept.
    """
    filled = bronze_product.select(
        "id",
        R.brand_name("brand_name", "product_url").alias("brand_name"),
        R.product_name("product_name", "product_url").alias("product_name"),
        R.price_digits("price").alias("price_text"),
        "product_url", "rating", "reviews", "category_id",
    )
    survivors = dedupe_products(filled)
    return conform(survivors.select(
        F.col("s.id").alias("id"),
        "product_name",
        "brand_name",
        R.product_rating("s.rating").alias("rating"),
        R.review_count("s.reviews").alias("reviews"),
        R.whole_number("price_text").alias("price"),
        "product_url",
        F.col("s.category_id").alias("category_id"),
    ), SILVER_PRODUCT)


def clean_reviews(bronze_review: DataFrame, keep=()) -> DataFrame:
    """Profile labels, canonical shop and channel, flags and a real review date.

    One row per input row; relative dates count back from the day the row
    was loaded. ``keep`` names input columns to carry after the silver ones
    (such as the load time a table is partitioned by).
    """
    d = "reviewer_description"
    shop = R.purchase_point("purchase_point")
    return conform(bronze_review.select(
        "id", "product_id", "reviewer_name", "reviewer_age",
        R.review_rating("rating").alias("rating"),
        R.thumb_flag("thumb").alias("thumb"),
        "review_text",
        R.skin_type(d).alias("skin_type"),
        R.skin_tone(d).alias("skin_tone"),
        R.undertone(d).alias("undertone"),
        "usage_period",
        shop.alias("purchase_point"),
        R.platform(shop).alias("platform"),
        R.review_date("review_date", F.to_date("created_at")).alias("review_date"),
        *keep,
    ), SILVER_REVIEW, keep)


def bronze_to_silver(
    store: TableStore, category: DataFrame, product: DataFrame, review: DataFrame
) -> DataFrame:
    """Replace the three silver tables and report their row counts."""
    written = {
        "category_transformed": store.replace(clean_categories(category), "silver", "category_transformed"),
        "product_transformed": store.replace(clean_products(product), "silver", "product_transformed"),
        "review_transformed": store.replace(clean_reviews(review), "silver", "review_transformed"),
    }
    return table_counts(store.spark, written)


def table_counts(spark, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for already written tables, one scalar count each."""
    rows = spark.range(1).select(*[
        df.select(F.count(F.lit(1))).scalar().alias(name) for name, df in tables.items()
    ])
    stack = ", ".join(f"'{name}', `{name}`" for name in tables)
    return rows.selectExpr(f"stack({len(tables)}, {stack}) as (table_name, row_count)")


# -- equivalent SQL (DuckDB) ---------------------------------------------------
# The same results stated as plain SQL over the raw tables; the test suite
# compares the Spark jobs with them. Each silver table is a CTE so that
# report queries can build on it.

FILLED_CATEGORY_CTE = r"""
filled_category AS (
  SELECT id, category_url,
    CASE WHEN category_name IS NULL OR category_name = '' THEN
      array_to_string(list_transform(
        string_split(lower(regexp_replace(regexp_extract(category_url, '/products/[^/]+/([^/?]+)', 1), '-\d+$', '')), ' '),
        lambda w: upper(w[1:1]) || w[2:]), ' ')
    ELSE category_name END AS category_name
  FROM bronze_category)"""

SILVER_CATEGORY_CTE = FILLED_CATEGORY_CTE + r""",
silver_category AS (
  SELECT min(id) AS id, category_name, category_url FROM filled_category
  GROUP BY category_name, category_url)"""

SILVER_PRODUCT_CTE = r"""
silver_product AS (
  SELECT id, product_name, brand_name,
    CASE WHEN regexp_full_match(rating, ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *')
         THEN TRY_CAST(trim(rating) AS DECIMAL(3,2)) END AS rating,
    TRY_CAST(NULLIF(regexp_extract(reviews, '\((\d+)\)', 1), '') AS BIGINT) AS reviews,
    CASE WHEN regexp_full_match(price_text, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(price_text) AS BIGINT) END AS price,
    product_url, category_id
  FROM (
    SELECT *, row_number() OVER (PARTITION BY brand_name, product_name, price_text, product_url ORDER BY id) AS rn
    FROM (
      SELECT id, product_url, rating, reviews, category_id,
        CASE WHEN brand_name IS NULL OR brand_name = '' THEN upper(string_split(product_url, '/')[-2]) ELSE brand_name END AS brand_name,
        CASE WHEN product_name IS NULL OR product_name = '' THEN upper(string_split(product_url, '/')[-1]) ELSE product_name END AS product_name,
        regexp_replace(price, 'Rp\.\s?|[.]', '', 'g') AS price_text
      FROM bronze_product))
  WHERE rn = 1)"""

CHANNEL_SQL = r"""
    CASE WHEN regexp_matches({pp}, 'Lazada|Bukalapak|Shopee|JD.id|Blibli.com', 'i') THEN 'E-commerce'
         WHEN regexp_matches({pp}, 'Carrefour|Giant|Hypermart', 'i') THEN 'Supermarket'
         WHEN regexp_matches({pp}, 'Brand Website|Official Brand Store', 'i') THEN 'Official Website'
         WHEN regexp_matches({pp}, 'Beauty Fest|Azarine event|Female Daily Event', 'i') THEN 'Event'
         ELSE 'Other' END"""

CANONICAL_SHOP_SQL = r"""
    CASE WHEN regexp_matches({shop}, 'FD Flash Sale', 'i') THEN 'FD Flash Sale'
         WHEN regexp_matches({shop}, 'Borma', 'i') THEN 'Borma'
         WHEN regexp_matches({shop}, 'Lazada', 'i') THEN 'Lazada'
         ELSE {shop} END"""

REVIEW_DATE_SQL = r"""
    CASE WHEN contains(review_date, 'a day ago') THEN CAST({as_of} AS DATE) - 1
         WHEN regexp_matches(review_date, '\d+ days ago')
           THEN CAST({as_of} AS DATE) - TRY_CAST(regexp_extract(review_date, '(\d+) days ago', 1) AS INTEGER)
         WHEN regexp_matches(review_date, '\d+ hours ago') THEN CAST({as_of} AS DATE)
         WHEN regexp_full_match(review_date, '\d{{1,2}} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{{4}}')
           THEN CAST(try_strptime(review_date, '%d %b %Y') AS DATE)
    END"""

REVIEW_CLEANING_CTE = r"""
{name} AS (
  SELECT {leading}reviewer_name, reviewer_age,
    CAST(coalesce(rating, 0) AS INTEGER) AS rating,
    CASE WHEN thumb = 'thumb_up' THEN 1 ELSE 0 END AS thumb,
    review_text,
    CASE WHEN contains(d, 'Combination') THEN 'Combination' WHEN contains(d, 'Dry') THEN 'Dry'
         WHEN contains(d, 'Oily') THEN 'Oily' WHEN contains(d, 'Normal') THEN 'Normal' ELSE 'Unknown' END AS skin_type,
    CASE WHEN contains(d, 'Dark') THEN 'Dark' WHEN contains(d, 'Light') THEN 'Light'
         WHEN contains(d, 'Medium') THEN 'Medium' ELSE 'Unknown' END AS skin_tone,
    CASE WHEN contains(d, 'Neutral') THEN 'Neutral' WHEN contains(d, 'Warm') THEN 'Warm'
         WHEN contains(d, 'Cool') THEN 'Cool' ELSE 'Unknown' END AS undertone,
    usage_period,
    pp AS purchase_point,
    {channel} AS platform,
    {date} AS review_date{trailing}
  FROM (
    SELECT *,
      trim(regexp_replace(reviewer_description, '^\s*,|\s*,\s*$', '', 'g')) AS d,
      {shop} AS pp
    FROM {source}))"""


def review_cleaning_cte(name: str, source: str, as_of: str, leading: str = "", trailing: str = "") -> str:
    """A CTE applying the review cleaning rules to ``source`` (equivalent SQL)."""
    return REVIEW_CLEANING_CTE.format(
        name=name, source=source, date=REVIEW_DATE_SQL.format(as_of=as_of), leading=leading, trailing=trailing,
        channel=CHANNEL_SQL.format(pp="pp"), shop=CANONICAL_SHOP_SQL.format(shop="purchase_point"),
    )


SILVER_REVIEW_CTE = review_cleaning_cte("silver_review", "bronze_review", "created_at", leading="id, product_id, ")

SILVER_CTES = "WITH" + SILVER_CATEGORY_CTE + "," + SILVER_PRODUCT_CTE + "," + SILVER_REVIEW_CTE

CLEAN_CATEGORIES_SQL = "WITH" + SILVER_CATEGORY_CTE + "\nSELECT * FROM silver_category"
CLEAN_PRODUCTS_SQL = "WITH" + SILVER_PRODUCT_CTE + "\nSELECT * FROM silver_product"
CLEAN_REVIEWS_SQL = "WITH" + SILVER_REVIEW_CTE + "\nSELECT * FROM silver_review"
CATEGORY_NAME_BACKFILL_SQL = "WITH" + FILLED_CATEGORY_CTE + "\nSELECT id, category_name FROM filled_category"
PRODUCT_NAME_BACKFILL_SQL = r"""
SELECT id,
  CASE WHEN brand_name IS NULL OR brand_name = '' THEN upper(string_split(product_url, '/')[-2]) ELSE brand_name END AS brand_name,
  CASE WHEN product_name IS NULL OR product_name = '' THEN upper(string_split(product_url, '/')[-1]) ELSE product_name END AS product_name
FROM bronze_product"""
PARSE_REVIEW_COUNT_SQL = r"""
SELECT id, TRY_CAST(NULLIF(regexp_extract(reviews, '\((\d+)\)', 1), '') AS BIGINT) AS reviews FROM bronze_product"""
PARSE_PRICE_SQL = r"""
SELECT id, CASE WHEN regexp_full_match(t, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(t) AS BIGINT) END AS price
FROM (SELECT id, regexp_replace(price, 'Rp\.\s?|[.]', '', 'g') AS t FROM bronze_product)"""
REVIEWER_PROFILE_SQL = "WITH" + SILVER_REVIEW_CTE + "\nSELECT id, skin_type, skin_tone, undertone FROM silver_review"
PURCHASE_CHANNEL_SQL = "WITH" + SILVER_REVIEW_CTE + "\nSELECT id, purchase_point, platform FROM silver_review"
PARSE_REVIEW_DATE_SQL = "WITH" + SILVER_REVIEW_CTE + "\nSELECT id, review_date FROM silver_review"
REVIEW_FLAGS_SQL = "WITH" + SILVER_REVIEW_CTE + "\nSELECT id, thumb, rating FROM silver_review"

BRONZE_TO_SILVER_SQL = SILVER_CTES + """
SELECT 'category_transformed' AS table_name, count(*)::BIGINT AS row_count FROM silver_category
UNION ALL SELECT 'product_transformed', count(*)::BIGINT FROM silver_product
UNION ALL SELECT 'review_transformed', count(*)::BIGINT FROM silver_review"""
