"""Column rules: each function takes Columns (or names) and returns a Column.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python at run time.
"""

from glowmart.functions.channel import platform, purchase_point
from glowmart.functions.dates import review_date
from glowmart.functions.keys import surrogate_key
from glowmart.functions.names import (
    brand_name,
    category_name,
    is_blank,
    product_name,
    slug_name,
    url_segment,
)
from glowmart.functions.numbers import (
    price,
    price_digits,
    product_rating,
    review_count,
    whole_number,
)
from glowmart.functions.profile import (
    clean_description,
    recommendation,
    review_rating,
    skin_tone,
    skin_type,
    star_rating,
    thumb_flag,
    undertone,
)

__all__ = [
    "brand_name", "category_name", "clean_description", "is_blank", "platform",
    "price", "price_digits", "product_name", "product_rating", "purchase_point",
    "recommendation", "review_count", "review_date", "review_rating",
    "skin_tone", "skin_type", "slug_name", "star_rating", "surrogate_key", "thumb_flag",
    "undertone", "url_segment", "whole_number",
]
