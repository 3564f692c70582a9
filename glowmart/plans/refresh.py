"""Bringing stored products up to date with what the latest crawl displays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowmart.sources.tables import TableStore

# Displayed texts that change over time; everything else about a stored product stays.
REFRESHED = ("rating", "reviews", "price")


def newest_cards(cards: DataFrame) -> DataFrame:
    """Per product_url the displayed texts of its newest card, by (scraped_at, page_id, pos)."""
    # Folded before the shuffle, so a product listed on very many pages costs a row per task.
    newest = F.max(F.struct("scraped_at", "page_id", "pos", *REFRESHED)).alias("card")
    return cards.where("product_url IS NOT NULL").groupBy("product_url").agg(newest)


def refreshed_products(products: DataFrame, cards: DataFrame) -> DataFrame:
    """``products`` with the newest texts, and ``changes``: an array of column, old_text, new_text and scraped_at.

    A text that the newest card lacks stays as stored, as do products without a card.
    """
    joined = products.join(newest_cards(cards), "product_url", "left")
    new = {c: F.when(F.col(f"card.{c}") != "", F.col(f"card.{c}")).otherwise(F.col(c)) for c in REFRESHED}
    changes = F.array_compact(F.array(*[
        F.when(~new[c].eqNullSafe(F.col(c)), F.struct(
            F.lit(c).alias("column"), F.col(c).alias("old_text"), new[c].alias("new_text"), F.col("card.scraped_at").alias("scraped_at")
        ))
        for c in REFRESHED
    ]))
    return joined.select(*[new.get(c, F.col(c)).alias(c) for c in products.columns], changes.alias("changes"))


def refresh_products(store: TableStore, cards: DataFrame) -> DataFrame:
    """Refresh the stored product table, append what changed to ``bronze/product_changes``; return the products.

    The new table is complete in ``staging`` before the stored one is replaced, and stays there. The
    log is written first, one partition per crawl (its latest scraped_at), so repeating a run
    that failed replaces its own entries; a run that changes nothing logs nothing.
    """
    products = store.read("bronze", "product")
    staged = store.replace(refreshed_products(products, cards), "staging", "refreshed_products")
    log = staged.select("id", F.explode("changes").alias("change")).select("id", "change.*")
    if not log.isEmpty():
        crawl = cards.select(F.max("scraped_at")).scalar()
        store.replace_partitions(log.withColumn("crawl", crawl), "bronze", "product_changes", "crawl")
        store.replace(staged.drop("changes"), "bronze", "product")
    return store.read("bronze", "product").select(*products.columns)


# -- equivalent SQL (DuckDB) ---------------------------------------------------

REFRESH_PRODUCTS_SQL = """
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_url ORDER BY scraped_at DESC, page_id DESC, pos DESC) AS rn
    FROM scraped_products WHERE product_url IS NOT NULL)
  WHERE rn = 1)
SELECT p.id, p.product_name, p.brand_name, coalesce(nullif(n.rating, ''), p.rating) AS rating,
       coalesce(nullif(n.reviews, ''), p.reviews) AS reviews, coalesce(nullif(n.price, ''), p.price) AS price,
       p.product_url, p.category_id, p.created_at
FROM bronze_product p LEFT JOIN newest n ON p.product_url = n.product_url"""
