"""Declared schemas of every table the warehouse reads or writes.

Readers apply these instead of inferring, so a drifted file fails loudly
and the scan only reads the declared columns.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def conform(df, schema: StructType, keep=()):
    """``df`` with exactly the columns of ``schema``, in its order and types.

    Helper and consumed columns are dropped (except those named in ``keep``,
    which follow unchanged); a missing column fails.
    """
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *keep)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, TS = StringType(), LongType(), IntegerType(), TimestampNTZType()

# Raw layer ("bronze"): display texts exactly as scraped.
BRONZE_CATEGORY = _schema(
    ("id", L), ("category_name", S), ("category_url", S), ("created_at", TS)
)
BRONZE_PRODUCT = _schema(
    ("id", L), ("product_name", S), ("brand_name", S), ("rating", S),
    ("reviews", S), ("price", S), ("product_url", S), ("category_id", L),
    ("created_at", TS),
)
BRONZE_REVIEW = _schema(
    ("id", L), ("product_id", L), ("reviewer_name", S), ("reviewer_age", S),
    ("reviewer_description", S), ("rating", I), ("thumb", S),
    ("review_text", S), ("usage_period", S), ("purchase_point", S),
    ("review_date", S), ("created_at", TS),
)

# Cards extracted by a crawl, with their first-seen order (page_id, pos).
SCRAPED_PRODUCTS = _schema(
    ("brand_name", S), ("product_name", S), ("rating", S), ("reviews", S),
    ("product_url", S), ("category_url", S), ("price", S), ("page_id", L),
    ("pos", I), ("scraped_at", TS),
)
SCRAPED_REVIEWS = _schema(
    ("product_url", S), ("reviewer_url", S), ("reviewer_name", S),
    ("reviewer_age", S), ("reviewer_description", S), ("rating", I),
    ("thumb", S), ("review_text", S), ("usage_period", S),
    ("purchase_point", S), ("review_date", S), ("page_id", L), ("pos", I),
    ("scraped_at", TS),
)
CRAWL_PAGES = _schema(("page_id", L), ("url", S), ("fetched_at", TS), ("html", S))
# Reviews exported from the shop's archive.
ARCHIVED_REVIEWS = _schema(
    ("review_id", L), ("product_url", S), ("reviewer_name", S), ("rating", I), ("thumb", S),
    ("review_text", S), ("posted_at", TS),
)

INPUT_SCHEMAS = {
    "bronze_category": BRONZE_CATEGORY,
    "bronze_product": BRONZE_PRODUCT,
    "bronze_review": BRONZE_REVIEW,
    "scraped_products": SCRAPED_PRODUCTS,
    "scraped_reviews": SCRAPED_REVIEWS,
    "crawl_pages": CRAWL_PAGES,
    "deep_pages": CRAWL_PAGES,
    "archived_reviews": ARCHIVED_REVIEWS,
}

# Cleaned layer ("silver").
SILVER_CATEGORY = _schema(("id", L), ("category_name", S), ("category_url", S))
SILVER_PRODUCT = _schema(
    ("id", L), ("product_name", S), ("brand_name", S),
    ("rating", DecimalType(3, 2)), ("reviews", L), ("price", L),
    ("product_url", S), ("category_id", L),
)
SILVER_REVIEW = _schema(
    ("id", L), ("product_id", L), ("reviewer_name", S), ("reviewer_age", S),
    ("rating", I), ("thumb", I), ("review_text", S), ("skin_type", S),
    ("skin_tone", S), ("undertone", S), ("usage_period", S),
    ("purchase_point", S), ("platform", S), ("review_date", DateType()),
)

# Star schema ("gold").
FACT_PRODUCT_REVIEW = _schema(
    ("product_id", L), ("review_id", L), ("category_id", L), ("rating", I), ("thumb", I),
    ("review_date", DateType()),
)

# Extracted cards (one row per card on a stored page).
EXTRACTED_CATEGORY = _schema(
    ("page_id", L), ("pos", I), ("category_name", S), ("category_url", S)
)
EXTRACTED_PRODUCT = _schema(
    ("page_id", L), ("pos", I), ("product_url", S), ("brand_name", S),
    ("product_name", S), ("rating", S), ("reviews", S), ("category_url", S),
)
EXTRACTED_REVIEW = _schema(
    ("page_id", L), ("pos", I), ("product_url", S), ("reviewer_url", S),
    ("reviewer_name", S), ("reviewer_age", S), ("reviewer_description", S),
    ("rating", I), ("thumb", S), ("review_text", S), ("usage_period", S),
    ("purchase_point", S), ("review_date", S),
)
CARD_REJECT = StructType([
    StructField("kind", S, True),
    StructField("page_id", L, True),
    StructField("pos", I, True),
    StructField("missing", ArrayType(S, True), True),
])

# Report shapes that several modules share.
COUNT_SHARE = _schema(("platform", S), ("reviews", L), ("share", DoubleType()))
