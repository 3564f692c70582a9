"""Name backfills: recover blank category, brand and product names from URLs.

"Blank" means NULL or the empty string; white space alone is a real value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category slug inside a category link, e.g. /products/care/eye-cream-12.
CATEGORY_SLUG = r"/products/[^/]+/([^/?]+)"
# Numeric suffix that the site appends to a category slug.
SLUG_NUMBER_SUFFIX = r"-\d+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True for NULL or the empty string (white space is not blank)."""
    c = _col(c)
    return c.isNull() | (c == "")


def slug_name(url) -> Column:
    """Readable name from a category URL slug: 'eye-cream-12' -> 'Eye-cream'.

    No match gives '', a NULL URL gives NULL.
    """
    slug = F.regexp_extract(_col(url), CATEGORY_SLUG, 1)
    return F.initcap(F.regexp_replace(slug, SLUG_NUMBER_SUFFIX, ""))


def category_name(name, url) -> Column:
    """Keep a non-blank category name, else derive it from the URL slug."""
    name = _col(name)
    return F.when(is_blank(name), slug_name(url)).otherwise(name)


def url_segment(url, from_end: int) -> Column:
    """Piece ``from_end`` (1 = last) of the URL split on '/', NULL if too short.

    A trailing slash makes the last piece the empty string.
    """
    return F.try_element_at(F.split(_col(url), "/"), F.lit(-from_end))


def brand_name(name, url) -> Column:
    """Keep a non-blank brand, else the upper-cased second-last URL piece."""
    name = _col(name)
    return F.when(is_blank(name), F.upper(url_segment(url, 2))).otherwise(name)


def product_name(name, url) -> Column:
    """Keep a non-blank product name, else the upper-cased last URL piece."""
    name = _col(name)
    return F.when(is_blank(name), F.upper(url_segment(url, 1))).otherwise(name)
