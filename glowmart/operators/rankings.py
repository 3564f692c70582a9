"""Per-category rankings and table previews.

Rankings filter on ``row_number()``, which Spark executes with a partial
per-task group limit before the shuffle: each task forwards at most k rows
per category, so a category holding most products does not funnel all of
them into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glowmart.operators.filters import HIGH_RATING, high_rated
from glowmart.plans.silver import SILVER_CTES

TOP_K = 3
PREVIEW_ROWS = 20


def _with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    cats = categories.select(F.col("id").alias("category_id"), "category_name")
    return products.join(cats, "category_id", "inner")


def top_products(products: DataFrame, categories: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k best-rated products per category.

    Order: rating desc, reviews desc (NULL last), id asc; ranks never tie.
    Products without a rating or a known category take no part.
    """
    rated = _with_category(products.where(F.col("rating").isNotNull()), categories)
    order = Window.partitionBy("category_id").orderBy(
        F.col("rating").desc(), F.col("reviews").desc_nulls_last(), F.col("id").asc()
    )
    return (
        rated.withColumn("product_rank", F.row_number().over(order))
        .where(F.col("product_rank") <= k)
        .select(
            "category_id", "category_name", "product_rank",
            F.col("id").alias("product_id"), "brand_name", "product_name",
            "rating", "reviews", "price",
        )
    )


def cheapest_high_rated(
    products: DataFrame, categories: DataFrame, above: float = HIGH_RATING
) -> DataFrame:
    """Per category, the cheapest product rated above ``above`` (ties: higher rating, lower id)."""
    candidates = _with_category(
        high_rated(products, above).where(F.col("price").isNotNull()), categories
    )
    order = Window.partitionBy("category_id").orderBy(
        F.col("price").asc(), F.col("rating").desc(), F.col("id").asc()
    )
    return (
        candidates.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select(
            "category_id", "category_name", F.col("id").alias("product_id"),
            "brand_name", "product_name", "rating", "price",
        )
    )


def preview(df: DataFrame, n: int = PREVIEW_ROWS, order: str = "id") -> DataFrame:
    """The ``n`` rows with the smallest ``order`` value (a per-task top-n, then a merge)."""
    return df.orderBy(F.col(order).asc()).limit(n)


# -- equivalent SQL (DuckDB) ---------------------------------------------------

TOP_PRODUCTS_PER_CATEGORY_SQL = SILVER_CTES + """
SELECT category_id, category_name, product_rank::INTEGER AS product_rank, product_id, brand_name, product_name,
       rating, reviews, price
FROM (
  SELECT p.category_id, c.category_name, p.id AS product_id, p.brand_name, p.product_name, p.rating, p.reviews, p.price,
         row_number() OVER (PARTITION BY p.category_id ORDER BY p.rating DESC, p.reviews DESC NULLS LAST, p.id) AS product_rank
  FROM silver_product p JOIN silver_category c ON p.category_id = c.id
  WHERE p.rating IS NOT NULL)
WHERE product_rank <= 3"""

CHEAPEST_HIGH_RATED_PER_CATEGORY_SQL = SILVER_CTES + """
SELECT category_id, category_name, product_id, brand_name, product_name, rating, price
FROM (
  SELECT p.category_id, c.category_name, p.id AS product_id, p.brand_name, p.product_name, p.rating, p.price,
         row_number() OVER (PARTITION BY p.category_id ORDER BY p.price, p.rating DESC, p.id) AS rn
  FROM silver_product p JOIN silver_category c ON p.category_id = c.id
  WHERE p.rating > 4.5 AND p.price IS NOT NULL)
WHERE rn = 1"""

PREVIEW_TABLE_SQL = SILVER_CTES + "\nSELECT * FROM silver_product ORDER BY id LIMIT 20"
