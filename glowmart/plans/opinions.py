"""What reviewers praise and criticise, in their own wordings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glowmart.operators.joins import sized_broadcast
from glowmart.plans.unify import UNIFY_REVIEWS_CTES

WORD = r"[\p{L}\p{M}]+"


def _pairs(words: str) -> Column:
    """The distinct pairs of successive words in the array column ``words``."""
    before_last = F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.array_distinct(F.transform(before_last, lambda word, i: F.concat_ws(" ", word, F.get(F.col(words), i + 1))))


def pros_and_cons(reviews: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Per category the ``k`` wordings most typical of recommending reviews, and of rejecting ones.

    ``reviews`` holds each review once. A wording is two successive words; its
    lead is its share of the recommending reviews less its share of the
    rejecting ones. Categories need reviews of both kinds.
    """
    categories = sized_broadcast(products.where("category_id IS NOT NULL").select(F.col("id").alias("product_id"), "category_id"))
    judged = (
        reviews.where(F.col("thumb").isin("thumb_up", "thumb_down") & F.col("review_text").isNotNull())
        .select("product_id", (F.col("thumb") == "thumb_up").alias("up"), "review_text").join(categories, "product_id")
    )
    totals = judged.groupBy("category_id").agg(F.count_if("up").alias("all_ups"), F.count_if(~F.col("up")).alias("all_downs"))
    words = judged.select("category_id", "up", F.regexp_extract_all(F.lower("review_text"), F.lit(WORD), F.lit(0)).alias("words"))
    counts = (
        words.select("category_id", "up", F.explode(_pairs("words")).alias("wording"))
        .groupBy("category_id", "wording").agg(F.count_if("up").alias("ups"), F.count_if(~F.col("up")).alias("downs"))
        .join(F.broadcast(totals.where("all_ups > 0 AND all_downs > 0")), "category_id")  # a row per category
    )
    # Within a category leads compare like these whole numbers, without rounding.
    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("ups", "downs", "all_ups", "all_downs")}
    ranked = counts.withColumn("exact", whole["ups"] * whole["all_downs"] - whole["downs"] * whole["all_ups"]).where("exact != 0")
    ranked = ranked.withColumn("side", F.when(F.col("exact") > 0, "pro").otherwise("con"))
    place = F.row_number().over(Window.partitionBy("category_id", "side").orderBy(F.abs("exact").desc(), "wording"))
    lead = F.col("ups") / F.col("all_ups") - F.col("downs") / F.col("all_downs")
    return ranked.withColumn("place", place).where(F.col("place") <= k).select(
        "category_id", "side", "place", "wording", "ups", "downs", lead.alias("lead")
    )


# -- equivalent SQL (DuckDB) ---------------------------------------------------

PROS_AND_CONS_SQL = UNIFY_REVIEWS_CTES + r""",
judged AS (
  SELECT category_id, thumb = 'thumb_up' AS up, regexp_extract_all(lower(review_text), '[\p{L}\p{M}]+') AS words
  FROM unified JOIN bronze_product ON id = product_id
  WHERE thumb IN ('thumb_up', 'thumb_down') AND review_text IS NOT NULL AND category_id IS NOT NULL),
totals AS (SELECT category_id, count(*) FILTER (WHERE up) AS all_ups, count(*) FILTER (WHERE NOT up) AS all_downs FROM judged GROUP BY 1),
wordings AS (
  SELECT category_id, up,
         unnest(list_distinct(list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1]))) AS wording
  FROM judged),
counts AS (
  SELECT category_id, wording, count(*) FILTER (WHERE up) AS ups, count(*) FILTER (WHERE NOT up) AS downs FROM wordings GROUP BY 1, 2),
leads AS (
  SELECT *, ups * all_downs - downs * all_ups AS exact FROM counts JOIN totals USING (category_id) WHERE all_ups > 0 AND all_downs > 0),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY category_id, exact > 0 ORDER BY abs(exact) DESC, wording) AS place FROM leads WHERE exact != 0)
SELECT category_id, CASE WHEN exact > 0 THEN 'pro' ELSE 'con' END AS side, place, wording, ups, downs, ups / all_ups - downs / all_downs AS lead
FROM placed WHERE place <= 10"""
