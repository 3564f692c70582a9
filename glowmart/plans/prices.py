"""Product prices over time, from every load and crawl that displayed one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glowmart.functions import price


def observed_prices(products: DataFrame, cards: DataFrame, page_prices: DataFrame) -> DataFrame:
    """One price per product_url and time ``at``, the lowest of several; texts that are no price are left out.

    ``page_prices`` needs product_url, price and fetched_at.
    """
    seen = [df.select("product_url", F.col(at).alias("at"), price("price").alias("price"))
            for df, at in ((products, "created_at"), (cards, "scraped_at"), (page_prices, "fetched_at"))]
    rows = seen[0].unionByName(seen[1]).unionByName(seen[2])
    return rows.where("price IS NOT NULL AND product_url != ''").groupBy("product_url", "at").agg(F.min("price").alias("price"))


def price_history(observed: DataFrame) -> DataFrame:
    """The periods in which a product kept one price: valid_from, last_seen, valid_to (NULL for the latest) and price.

    Only a period's first and last observation are kept for the second look at
    neighbours; both looks share one shuffle and hold a few rows at a time.
    """
    by_time = Window.partitionBy("product_url").orderBy("at")
    marked = observed.select(
        "*", (~F.lag("price").over(by_time).eqNullSafe(F.col("price"))).alias("starts"),
        (~F.lead("price").over(by_time).eqNullSafe(F.col("price"))).alias("ends"),
    )
    following, second = F.lead("at").over(by_time), F.lead("at", 2).over(by_time)
    edges = marked.where("starts OR ends").select(
        "product_url", F.col("at").alias("valid_from"), F.when(F.col("ends"), F.col("at")).otherwise(following).alias("last_seen"),
        F.when(F.col("ends"), following).otherwise(second).alias("valid_to"), "price", "starts",
    )
    return edges.where("starts").drop("starts")


# -- equivalent SQL (DuckDB), with the prices of product pages in the view page_prices --

PRICE_HISTORY_SQL = r"""
WITH texts AS (
  SELECT product_url, created_at AS seen_at, price FROM bronze_product
  UNION ALL SELECT product_url, scraped_at, price FROM scraped_products
  UNION ALL SELECT product_url, fetched_at, price FROM page_prices),
digits AS (SELECT product_url, seen_at, regexp_replace(price, 'Rp\.\s?|[.]', '', 'g') AS t FROM texts WHERE product_url != ''),
seen AS (
  SELECT product_url, seen_at, min(TRY_CAST(trim(t) AS BIGINT)) AS price
  FROM digits WHERE regexp_full_match(t, ' *[+-]?[0-9]+ *') GROUP BY 1, 2 HAVING price IS NOT NULL),
changes AS (
  SELECT *, CAST(lag(price) OVER (PARTITION BY product_url ORDER BY seen_at) IS DISTINCT FROM price AS INTEGER) AS changed FROM seen),
runs AS (SELECT *, sum(changed) OVER (PARTITION BY product_url ORDER BY seen_at) AS run FROM changes),
periods AS (SELECT product_url, run, min(seen_at) AS valid_from, max(seen_at) AS last_seen, min(price) AS price FROM runs GROUP BY 1, 2)
SELECT product_url, valid_from, last_seen, lead(valid_from) OVER (PARTITION BY product_url ORDER BY valid_from) AS valid_to, price
FROM periods"""
