"""Cascading deletes along the declared references."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowmart.operators.joins import cascade, keep_ids, sized_broadcast
from glowmart.sources.tables import TableStore


def removed_by_category_delete(
    categories: DataFrame, products: DataFrame, reviews: DataFrame, category_ids: Iterable[int]
) -> dict[str, DataFrame]:
    """The rows of each bronze table that deleting ``category_ids`` removes."""
    ids = list(category_ids)
    gone_categories = keep_ids(categories, ids, "id")
    gone_products = keep_ids(products, ids, "category_id")
    gone_reviews = cascade(reviews, gone_products, "product_id")
    return {
        "bronze_category": gone_categories,
        "bronze_product": gone_products,
        "bronze_review": gone_reviews,
    }


def cascade_delete(
    store: TableStore, categories: DataFrame, products: DataFrame, reviews: DataFrame, category_ids: Iterable[int]
) -> DataFrame:
    """Rewrite the three bronze tables without the removed rows; list the removed rows.

    What stays is told by the same keys as what goes: the removed categories' ids, and
    for reviews the ids of the removed products. Few of those are broadcast, so the review
    history is filtered where it is read instead of shuffled.
    """
    ids = list(category_ids)
    removed = removed_by_category_delete(categories, products, reviews, ids)
    listing = None
    for table, df in removed.items():
        part = df.select(F.lit(table).alias("table_name"), "id")
        listing = part if listing is None else listing.unionByName(part)
    listing = store.replace(listing, "bronze", "deleted_rows")
    gone = removed["bronze_product"].select(F.col("id").alias("product_id")).where("product_id IS NOT NULL").distinct()
    store.replace(reviews.join(sized_broadcast(gone), "product_id", "left_anti").select(*reviews.columns), "bronze", "review")
    for table, source, key in (("category", categories, "id"), ("product", products, "category_id")):
        store.replace(source.where(~F.coalesce(F.col(key).isin(ids), F.lit(False))), "bronze", table)
    return listing


# -- equivalent SQL (DuckDB) ---------------------------------------------------

CASCADE_DELETE_SQL = """
SELECT 'bronze_category' AS table_name, id FROM bronze_category WHERE id IN (1, 2)
UNION ALL
SELECT 'bronze_product' AS table_name, id FROM bronze_product WHERE category_id IN (1, 2)
UNION ALL
SELECT 'bronze_review' AS table_name, id FROM bronze_review
WHERE product_id IN (SELECT id FROM bronze_product WHERE category_id IN (1, 2))"""
