"""Gold layer: the star schema and the wide review mart the dashboard reads.

A review belongs to the fact when its product is a silver product whose
category is a silver category. Categories are a small dimension and are
broadcast after a size check; the review-to-product join is left to the
planner, with adaptive execution splitting the partition of a hot product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowmart.operators.joins import sized_broadcast
from glowmart.plans.silver import SILVER_CTES
from glowmart.sources.tables import TableStore

MART_COLUMNS = (
    "review_id", "product_id", "category_id", "category_name", "brand_name",
    "product_name", "product_rating", "price", "rating", "thumb", "review_date",
    "reviewer_age", "usage_period", "purchase_point", "platform", "skin_type",
    "skin_tone", "undertone",
)


def dim_category(categories: DataFrame) -> DataFrame:
    """Category dimension: id, name, URL."""
    return categories.select("id", "category_name", "category_url")


def dim_product(products: DataFrame) -> DataFrame:
    """Product dimension: id, names, price, URL."""
    return products.select("id", "product_name", "brand_name", "price", "product_url")


def dim_review(reviews: DataFrame, keep=()) -> DataFrame:
    """Review dimension: id, text, stars, date (plus ``keep`` columns)."""
    return reviews.select("id", "review_text", "rating", "review_date", *keep)


def known_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products whose category is a known category, keyed ``product_id``, with ``category_name``."""
    cats = sized_broadcast(categories.select(F.col("id").alias("category_id"), "category_name"))
    return products.withColumnRenamed("id", "product_id").join(cats, "category_id", "inner")


def _product_side(known: DataFrame) -> DataFrame:
    """The product side of a review join: broadcast only when it is proven small.

    Otherwise both sides shuffle on product_id and adaptive execution splits
    the partition of a product holding a large share of the reviews.
    """
    return sized_broadcast(known)


def fact_product_review(reviews: DataFrame, products: DataFrame, categories: DataFrame, keep=()) -> DataFrame:
    """One row per review of a known product in a known category.

    ``keep`` names review columns to carry after the fact columns (such as
    the load time a table is partitioned by).
    """
    known = _product_side(known_products(products, categories).select("product_id", "category_id"))
    return reviews.join(known, "product_id", "inner").select(
        "product_id", F.col("id").alias("review_id"), "category_id", "rating", "thumb", "review_date", *keep
    )


def review_mart(reviews: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """The fact widened with profile, channel, product and category attributes."""
    known = _product_side(known_products(products, categories).select(
        "product_id", "category_id", "category_name", "brand_name", "product_name",
        F.col("rating").alias("product_rating"), "price",
    ))
    return (
        reviews.withColumnRenamed("id", "review_id")
        .join(known, "product_id", "inner")
        .select(*MART_COLUMNS)
    )


def build_star_schema(
    store: TableStore, categories: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Replace dim_category, dim_product, dim_review and the fact; return the fact."""
    store.replace(dim_category(categories), "gold", "dim_category")
    store.replace(dim_product(products), "gold", "dim_product")
    store.replace(dim_review(reviews), "gold", "dim_review")
    return store.replace(fact_product_review(reviews, products, categories), "gold", "fact_product_review")


# -- equivalent SQL (DuckDB) ---------------------------------------------------

KNOWN_PRODUCT_CTE = r"""
known_product AS (
  SELECT p.id AS product_id, p.category_id, c.category_name, p.brand_name, p.product_name,
         p.rating AS product_rating, p.price
  FROM silver_product p JOIN silver_category c ON p.category_id = c.id)"""

REVIEW_MART_CTE = r"""
review_mart AS (
  SELECT r.id AS review_id, r.product_id, k.category_id, k.category_name, k.brand_name, k.product_name,
         k.product_rating, k.price, r.rating, r.thumb, r.review_date, r.reviewer_age, r.usage_period,
         r.purchase_point, r.platform, r.skin_type, r.skin_tone, r.undertone
  FROM silver_review r JOIN known_product k ON r.product_id = k.product_id)"""

GOLD_CTES = SILVER_CTES + "," + KNOWN_PRODUCT_CTE + "," + REVIEW_MART_CTE

REVIEW_MART_SQL = GOLD_CTES + "\nSELECT * FROM review_mart"
FACT_PRODUCT_REVIEW_SQL = GOLD_CTES + "\nSELECT product_id, review_id, category_id, rating, thumb, review_date FROM review_mart"
