"""One review table from every source: stored, newly crawled and archived reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowmart.functions import review_date
from glowmart.operators.joins import lowest_id_per, sized_broadcast
from glowmart.plans.bronze import REVIEW_IDENTITY
from glowmart.plans.silver import REVIEW_DATE_SQL
from glowmart.sources.tables import TableStore

# Sources in the order in which a review's values are taken from them.
SOURCES = ("stored", "crawled", "archived")
# Texts that only some sources have.
DETAILS = ("reviewer_age", "reviewer_description", "rating", "thumb", "usage_period", "purchase_point", "review_date")


def _rows(df: DataFrame, source: str, at: str, place: tuple[str, ...]) -> DataFrame:
    """A source's rows with its rank, time ``at`` and ``place`` among rows of one time; details that it lacks are NULL."""
    places = [F.col(c).cast("bigint") for c in place] + [F.lit(0).cast("bigint")]
    details = [F.col(c) if c in df.columns else F.lit(None).cast("int" if c == "rating" else "string").alias(c) for c in DETAILS]
    return df.select(
        F.lit(SOURCES.index(source)).alias("source"), F.col(at).alias("at"), places[0].alias("place"), places[1].alias("pos"),
        "product_id", "reviewer_name", "review_text", *details,
    )


def all_reviews(products: DataFrame, stored: DataFrame, crawled: DataFrame, archived: DataFrame) -> DataFrame:
    """The rows of all sources with the lowest id of their product's URL, NULL if the URL is missing or not stored."""
    by_url = lowest_id_per(products, "product_url", out="product_id")
    by_id = products.select("id", "product_url").join(by_url, "product_url").select(F.col("id").alias("stored_id"), "product_id")
    by_url, by_id = sized_broadcast(by_url), sized_broadcast(by_id)
    known = stored.withColumnRenamed("product_id", "stored_id").join(by_id, "stored_id", "left")
    return (
        _rows(known, "stored", "created_at", ("id",))
        .unionByName(_rows(crawled.join(by_url, "product_url", "left"), "crawled", "scraped_at", ("page_id", "pos")))
        .unionByName(_rows(archived.join(by_url, "product_url", "left"), "archived", "posted_at", ("review_id",)))
    )


def merged(rows: DataFrame) -> DataFrame:
    """One row per product, reviewer and text, with its values from the earliest row of the first source that has it."""
    first = F.min(F.struct("source", "at", "place", "pos", *DETAILS)).alias("first")
    counts = [F.count_if(F.col("source") == i).alias(name) for i, name in enumerate(SOURCES)]
    # The fingerprint lets the sort behind the aggregation compare numbers before long texts.
    groups = rows.where("product_id IS NOT NULL").groupBy(F.xxhash64(*REVIEW_IDENTITY).alias("fingerprint"), *REVIEW_IDENTITY).agg(first, *counts)
    day = F.to_date("first.at")
    posted = F.when(F.col("first.source") == SOURCES.index("archived"), day).otherwise(review_date(F.col("first.review_date"), day))
    return groups.select(*REVIEW_IDENTITY, *[f"first.{c}" for c in DETAILS if c != "review_date"], posted.alias("review_date"), *SOURCES)


def skipped(rows: DataFrame) -> DataFrame:
    """Per source the rows left out because their product is not stored."""
    names = F.array(*map(F.lit, SOURCES))
    return rows.groupBy(F.get(names, F.col("source")).alias("source")).agg(F.count_if(F.col("product_id").isNull()).alias("skipped"))


def unify_reviews(store: TableStore, products: DataFrame, stored: DataFrame, crawled: DataFrame, archived: DataFrame) -> DataFrame:
    """Write the merged reviews to ``silver/review_unified`` and the skipped rows per source to ``reports/unify_skipped``."""
    rows = all_reviews(products, stored, crawled, archived)
    store.replace(skipped(rows), "reports", "unify_skipped")
    return store.replace(merged(rows), "silver", "review_unified")


# -- equivalent SQL (DuckDB) ---------------------------------------------------

UNIFY_REVIEWS_CTES = f"""
WITH by_url AS (SELECT product_url, min(id) AS product_id FROM bronze_product WHERE product_url IS NOT NULL GROUP BY 1),
every AS (
  SELECT 0 AS source, r.created_at AS seen_at, r.id AS place, 0 AS pos, p.product_url, reviewer_name, review_text, reviewer_age,
         reviewer_description, r.rating, thumb, usage_period, purchase_point, review_date
  FROM bronze_review r JOIN bronze_product p ON r.product_id = p.id
  UNION ALL
  SELECT 1, scraped_at, page_id, pos, product_url, reviewer_name, review_text, reviewer_age,
         reviewer_description, rating, thumb, usage_period, purchase_point, review_date
  FROM scraped_reviews
  UNION ALL
  SELECT 2, posted_at, review_id, 0, product_url, reviewer_name, review_text, NULL, NULL, rating, thumb, NULL, NULL, NULL
  FROM archived_reviews),
ranked AS (
  SELECT *, row_number() OVER (same ORDER BY source, seen_at, place, pos) AS rn,
         count(*) FILTER (WHERE source = 0) OVER same AS stored, count(*) FILTER (WHERE source = 1) OVER same AS crawled,
         count(*) FILTER (WHERE source = 2) OVER same AS archived
  FROM every JOIN by_url USING (product_url)
  WINDOW same AS (PARTITION BY product_id, reviewer_name, review_text)),
unified AS (
  SELECT product_id, reviewer_name, review_text, reviewer_age, reviewer_description, rating, thumb, usage_period, purchase_point,
         CASE WHEN source = 2 THEN CAST(seen_at AS DATE) ELSE {REVIEW_DATE_SQL.format(as_of="seen_at")} END AS review_date, stored, crawled, archived
  FROM ranked WHERE rn = 1)"""
UNIFY_REVIEWS_SQL = UNIFY_REVIEWS_CTES + "\nSELECT * FROM unified"
