"""Dashboard reports: headline counts, breakdown cards, summaries and rankings.

Card counts aggregate reviews per (product, value) *before* meeting the
product table: the map-side partial aggregation folds a hot product's
millions of reviews into a few rows, and only those rows are joined to the
known-product list. The answer equals counting the mart itself, because
every known product belongs to exactly one category.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowmart.functions import review_rating
from glowmart.operators.dedupe import keep_first
from glowmart.operators.filters import filter_dates, filter_reviews, passes
from glowmart.plans.bronze import REVIEW_IDENTITY
from glowmart.plans.gold import GOLD_CTES, known_products
from glowmart.plans.silver import SILVER_CTES

BREAKDOWN_DIMENSIONS = ("undertone", "skin_tone", "skin_type", "usage_period", "rating", "reviewer_age")
HLL_LG_K = 14  # log2 of the HLL sketch registers: relative standard error about 0.8 %


def _scalar_count(df: DataFrame):
    return df.select(F.count(F.lit(1))).scalar()


def overview(spark: SparkSession, categories: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Total silver products, categories and reviews (zeros on empty input)."""
    return spark.range(1).select(
        _scalar_count(products).alias("total_products"),
        _scalar_count(categories).alias("total_categories"),
        _scalar_count(reviews).alias("total_reviews"),
    )


def filtered_fact_reviews(
    reviews: DataFrame,
    platform: Sequence[str] | None = None,
    skin_type: Sequence[str] | None = None,
    skin_tone: Sequence[str] | None = None,
    undertone: Sequence[str] | None = None,
    start=None,
    end=None,
) -> DataFrame:
    """Silver reviews passing the dashboard filters (all are review columns)."""
    return filter_dates(filter_reviews(reviews, platform, skin_type, skin_tone, undertone), start, end)


def counts_by(reviews: DataFrame, products: DataFrame, categories: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Fact reviews counted per ``dims`` (NULL is its own group), pre-aggregated per product."""
    dims = list(dims)
    per_product = reviews.groupBy("product_id", *dims).agg(F.count(F.lit(1)).alias("n"))
    known = known_products(products, categories).select("product_id")
    # Known product ids are unique, so an inner join keeps exactly the
    # semi-join's rows; unlike a semi-join the optimizer does not move it
    # below the aggregation, so raw reviews are never shuffled by product.
    return (
        per_product.join(known, "product_id", "inner")
        .groupBy(*dims)
        .agg(F.sum("n").alias("reviews"))
    )


def reviews_by(reviews: DataFrame, products: DataFrame, categories: DataFrame, column: str) -> DataFrame:
    """One dashboard card: fact reviews per value of ``column``."""
    return counts_by(reviews, products, categories, [column]).select(column, "reviews")


def reviews_by_platform(reviews: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Fact reviews per sales channel with each channel's share of all fact reviews."""
    counts = reviews_by(reviews, products, categories, "platform")
    total = counts.select(F.sum("reviews")).scalar()
    return counts.select("platform", "reviews", (F.col("reviews") / total).cast("double").alias("share"))


def breakdown(reviews: DataFrame, products: DataFrame, categories: DataFrame, dims=BREAKDOWN_DIMENSIONS) -> DataFrame:
    """All breakdown cards in one long table: dimension, dim_value, reviews.

    One pass: each review is unpivoted into one row per dimension before the
    shared aggregation.
    """
    long = reviews.select(
        "product_id",
        F.explode(F.array(*[
            F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dim_value"))
            for d in dims
        ])).alias("d"),
    ).select("product_id", "d.dimension", "d.dim_value")
    return counts_by(long, products, categories, ["dimension", "dim_value"])


def headline(reviews: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Fact reviews, distinct products and distinct categories among ``reviews``."""
    per_product = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    known = known_products(products, categories).select("product_id", "category_id")
    joined = per_product.join(known, "product_id", "inner")
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_reviews"),
        F.count("product_id").alias("total_products"),
        F.countDistinct("category_id").alias("total_categories"),
    )


def compare_audiences(reviews: DataFrame, products: DataFrame, categories: DataFrame, audiences: Mapping[str, Mapping]) -> DataFrame:
    """Per audience (a name and its filters): fact reviews, products, categories, mean stars, share recommending.

    Reviews are read once for any number of audiences; each counts in every one whose
    filters it passes. An audience without reviews has zeros and no means.
    """
    names = list(audiences)
    member_of = F.array_compact(F.array(*[F.when(passes(dict(audiences[name])), F.lit(i)) for i, name in enumerate(names)]).cast("array<int>"))
    per_product = (
        reviews.select("product_id", "rating", "thumb", F.explode(member_of).alias("audience_no"))
        .groupBy("audience_no", "product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"), F.sum("thumb").alias("ups"))
    )
    known = known_products(products, categories).select("product_id", "category_id")
    found = per_product.join(known, "product_id", "inner").groupBy("audience_no").agg(
        F.sum("n").alias("reviews"), F.count("product_id").alias("products"), F.countDistinct("category_id").alias("categories"),
        (F.sum("stars") / F.sum("n")).cast("double").alias("avg_rating"), (F.sum("ups") / F.sum("n")).cast("double").alias("recommend_share"),
    )
    listed = reviews.sparkSession.createDataFrame(list(enumerate(names)), "audience_no int, audience string")
    return listed.join(found, "audience_no", "left").select(
        "audience", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("reviews", "products", "categories")], "avg_rating", "recommend_share"
    )


def category_review_summary(reviews: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: reviewed products, reviews, mean stars and share recommending."""
    per_product = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"), F.sum("thumb").alias("ups")
    )
    known = known_products(products, categories).select("product_id", "category_id", "category_name")
    return (
        per_product.join(known, "product_id", "inner")
        .groupBy("category_id", "category_name")
        .agg(
            F.count("product_id").alias("products"),
            F.sum("n").alias("reviews"),
            (F.sum("stars") / F.sum("n")).cast("double").alias("avg_rating"),
            (F.sum("ups") / F.sum("n")).cast("double").alias("recommend_share"),
        )
    )


def product_review_summary(reviews: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per reviewed known product: reviews, mean stars, share recommending, date span."""
    per_product = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").cast("double").alias("avg_rating"),
        F.avg("thumb").cast("double").alias("recommend_share"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
    )
    known = known_products(products, categories).select("product_id", "brand_name", "product_name")
    return per_product.join(known, "product_id", "inner").select(
        "product_id", "brand_name", "product_name", "reviews", "avg_rating",
        "recommend_share", "first_review", "last_review",
    )


def brand_review_summary(reviews: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per brand across categories: reviewed products, reviews, mean stars, share recommending.

    The brand is the product's (filled) brand name; NULL forms its own group.
    """
    per_product = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"), F.sum("thumb").alias("ups")
    )
    known = known_products(products, categories).select("product_id", "brand_name")
    return (
        per_product.join(known, "product_id", "inner")
        .groupBy("brand_name")
        .agg(
            F.count("product_id").alias("products"),
            F.sum("n").alias("reviews"),
            (F.sum("stars") / F.sum("n")).cast("double").alias("avg_rating"),
            (F.sum("ups") / F.sum("n")).cast("double").alias("recommend_share"),
        )
    )


def review_trend(reviews: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category and calendar month of review_date: reviews, mean stars, share recommending.

    Reviews without a date are left out. Aggregated per (product, month)
    first, so a hot product folds on the map side before any join.
    """
    per_product = (
        reviews.where(F.col("review_date").isNotNull())
        .groupBy("product_id", F.trunc("review_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"), F.sum("thumb").alias("ups"))
    )
    known = known_products(products, categories).select("product_id", "category_id", "category_name")
    return (
        per_product.join(known, "product_id", "inner")
        .groupBy("category_id", "category_name", "month")
        .agg(
            F.sum("n").alias("reviews"),
            (F.sum("stars") / F.sum("n")).cast("double").alias("avg_rating"),
            (F.sum("ups") / F.sum("n")).cast("double").alias("recommend_share"),
        )
    )


def reviewer_activity(bronze_review: DataFrame) -> DataFrame:
    """Per reviewer name: reviews, products and the spread of stars, to spot heavy or one-note reviewers.

    A review stored several times counts once, with the stars of its first copy.
    """
    stars = review_rating("rating").cast("bigint").alias("stars")
    named = bronze_review.where("reviewer_name IS NOT NULL").select(*REVIEW_IDENTITY, "created_at", "id", stars)
    # Folded per product first: a name's distinct products are then its rows, however many reviews it has.
    return (
        keep_first(named, REVIEW_IDENTITY, ["created_at", "id"])
        .groupBy("reviewer_name", "product_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"), F.sum(F.col("stars") * F.col("stars")).alias("squares"),
            F.min("stars").alias("lowest"), F.max("stars").alias("highest"))
        .groupBy("reviewer_name").agg(
            F.sum("n").alias("reviews"), F.count("product_id").alias("products"), F.sum("total").alias("total"), F.sum("squares").alias("squares"),
            F.min("lowest").cast("int").alias("lowest_rating"), F.max("highest").cast("int").alias("highest_rating"))
        .select(
            "reviewer_name", "reviews", "products", (F.col("total") / F.col("reviews")).alias("avg_rating"),
            # Whole numbers until the root, so that equal stars give exactly 0.
            (F.sqrt((_whole("reviews") * _whole("squares") - _whole("total") * _whole("total")).cast("double")) / F.col("reviews")).alias("rating_stddev"),
            "lowest_rating", "highest_rating")
    )


def _whole(column: str):
    return F.col(column).cast("decimal(19,0)")


def review_sketches(bronze_review: DataFrame, lg_config_k: int = HLL_LG_K) -> DataFrame:
    """Per load time: row count and mergeable distinct-count sketches of products and reviewers.

    Sketches of different loads union exactly, so a daily job sketches only
    its new load and the overview merges the stored sketch rows. Sketches skip
    empty strings, so names are sketched behind a constant.
    """
    return bronze_review.groupBy(F.col("created_at").alias("load_ts")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.hll_sketch_agg("product_id", lg_config_k).alias("product_sketch"),
        F.hll_sketch_agg(F.concat(F.lit("="), "reviewer_name"), lg_config_k).alias("reviewer_sketch"),
    )


def approx_overview_from_sketches(sketches: DataFrame) -> DataFrame:
    """Exact review count and estimated distinct products and reviewers from sketch rows."""
    return sketches.agg(
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("double").alias("reviews"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("product_sketch")), F.lit(0)).cast("double").alias("products"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("reviewer_sketch")), F.lit(0)).cast("double").alias("reviewers"),
    )


def approx_overview(bronze_review: DataFrame, lg_config_k: int = HLL_LG_K) -> DataFrame:
    """Exact row count and sketch estimates of distinct products and reviewers.

    NULLs are not counted; values compare exactly. With 2^14 registers the
    relative standard error is below 1 %, well inside a 5 % tolerance.
    """
    return approx_overview_from_sketches(review_sketches(bronze_review, lg_config_k))


# -- equivalent SQL (DuckDB) ---------------------------------------------------

DASHBOARD_FILTER_SQL = (
    "platform IN ('E-commerce', 'Official Website') AND skin_type IN ('Oily', 'Combination')"
)
DASHBOARD_DATES_SQL = "review_date BETWEEN DATE '2024-12-01' AND DATE '2025-02-28'"
FILTERED_CTE = f"""
filtered AS (SELECT * FROM review_mart WHERE {DASHBOARD_FILTER_SQL} AND {DASHBOARD_DATES_SQL})"""

OVERVIEW_SQL = SILVER_CTES + """
SELECT (SELECT count(*) FROM silver_product)::BIGINT AS total_products,
       (SELECT count(*) FROM silver_category)::BIGINT AS total_categories,
       (SELECT count(*) FROM silver_review)::BIGINT AS total_reviews"""

FILTERED_OVERVIEW_SQL = GOLD_CTES + "," + FILTERED_CTE + """
SELECT count(*)::BIGINT AS total_reviews, count(DISTINCT product_id)::BIGINT AS total_products,
       count(DISTINCT category_id)::BIGINT AS total_categories
FROM filtered"""

FILTERED_REVIEW_BREAKDOWN_SQL = GOLD_CTES + "," + FILTERED_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS dim_value, count(*)::BIGINT AS reviews FROM filtered GROUP BY 2"
    for d in BREAKDOWN_DIMENSIONS
)


def _reviews_by_sql(column: str) -> str:
    return GOLD_CTES + f"\nSELECT {column}, count(*)::BIGINT AS reviews FROM review_mart GROUP BY {column}"


REVIEWS_BY_UNDERTONE_SQL = _reviews_by_sql("undertone")
REVIEWS_BY_SKIN_TONE_SQL = _reviews_by_sql("skin_tone")
REVIEWS_BY_SKIN_TYPE_SQL = _reviews_by_sql("skin_type")
REVIEWS_BY_USAGE_PERIOD_SQL = _reviews_by_sql("usage_period")
REVIEWS_BY_RATING_SQL = _reviews_by_sql("rating")
REVIEWS_BY_REVIEWER_AGE_SQL = _reviews_by_sql("reviewer_age")

REVIEWS_BY_PLATFORM_SQL = GOLD_CTES + """
SELECT platform, count(*)::BIGINT AS reviews,
       count(*)::DOUBLE / (SELECT count(*) FROM review_mart) AS share
FROM review_mart GROUP BY platform"""

CATEGORY_REVIEW_SUMMARY_SQL = GOLD_CTES + """
SELECT category_id, category_name, count(DISTINCT product_id)::BIGINT AS products, count(*)::BIGINT AS reviews,
       avg(rating)::DOUBLE AS avg_rating, avg(thumb)::DOUBLE AS recommend_share
FROM review_mart GROUP BY category_id, category_name"""

PRODUCT_REVIEW_SUMMARY_SQL = GOLD_CTES + """
SELECT product_id, brand_name, product_name, count(*)::BIGINT AS reviews, avg(rating)::DOUBLE AS avg_rating,
       avg(thumb)::DOUBLE AS recommend_share, min(review_date) AS first_review, max(review_date) AS last_review
FROM review_mart GROUP BY product_id, brand_name, product_name"""

BRAND_REVIEW_SUMMARY_SQL = GOLD_CTES + """
SELECT brand_name, count(DISTINCT product_id)::BIGINT AS products, count(*)::BIGINT AS reviews,
       avg(rating)::DOUBLE AS avg_rating, avg(thumb)::DOUBLE AS recommend_share
FROM review_mart GROUP BY brand_name"""

REVIEW_TREND_SQL = GOLD_CTES + """
SELECT category_id, category_name, CAST(date_trunc('month', review_date) AS DATE) AS month, count(*)::BIGINT AS reviews,
       avg(rating)::DOUBLE AS avg_rating, avg(thumb)::DOUBLE AS recommend_share
FROM review_mart WHERE review_date IS NOT NULL GROUP BY 1, 2, 3"""

FILTER_REVIEWS_SQL = GOLD_CTES + f"\nSELECT * FROM review_mart WHERE {DASHBOARD_FILTER_SQL}"
FILTER_REVIEW_DATES_SQL = GOLD_CTES + f"\nSELECT * FROM review_mart WHERE {DASHBOARD_DATES_SQL}"

REVIEWER_ACTIVITY_SQL = """
SELECT reviewer_name, count(*) AS reviews, count(DISTINCT product_id) AS products, avg(stars) AS avg_rating,
       stddev_pop(stars) AS rating_stddev, min(stars) AS lowest_rating, max(stars) AS highest_rating
FROM (
  SELECT *, coalesce(rating, 0) AS stars,
         row_number() OVER (PARTITION BY product_id, reviewer_name, review_text ORDER BY created_at, id) AS rn
  FROM bronze_review)
WHERE rn = 1 AND reviewer_name IS NOT NULL GROUP BY 1"""

COMPARE_AUDIENCES_SQL = GOLD_CTES + """
SELECT n.audience, count(m.product_id)::BIGINT AS reviews, count(DISTINCT m.product_id)::BIGINT AS products,
       count(DISTINCT m.category_id)::BIGINT AS categories, avg(m.rating) AS avg_rating, avg(m.thumb) AS recommend_share
FROM (VALUES ('everyone'), ('oily online'), ('light warm'), ('dry winter')) n(audience)
LEFT JOIN review_mart m ON CASE n.audience
  WHEN 'everyone' THEN true
  WHEN 'oily online' THEN platform = 'E-commerce' AND skin_type IN ('Oily', 'Combination')
  WHEN 'light warm' THEN skin_tone = 'Light' AND undertone = 'Warm'
  ELSE skin_type = 'Dry' AND review_date BETWEEN DATE '2024-12-01' AND DATE '2025-02-28' END
GROUP BY n.audience"""
