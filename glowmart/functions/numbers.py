"""Numbers shown as display text: review counts, rupiah prices, ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from glowmart.functions.names import _col

# A digit run directly inside parentheses: "(128)".
COUNT_IN_PARENS = r"\((\d+)\)"
# Rupiah prefix (with one optional white-space character) and thousands dots.
RUPIAH_NOISE = r"Rp\.\s?|[.]"
# What must remain of a price: optional sign and digits, optional padding.
PLAIN_INTEGER = r"^ *[+-]?[0-9]+ *\z"
# A plain decimal number, as the site shows a product score.
PLAIN_DECIMAL = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *\z"


def review_count(text) -> Column:
    """'(128)' -> 128; '(1.234)', '12', '' and NULL -> NULL; overflow -> NULL."""
    digits = F.regexp_extract(_col(text), COUNT_IN_PARENS, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def price_digits(text) -> Column:
    """The price text with every 'Rp.' prefix and every '.' removed."""
    return F.regexp_replace(_col(text), RUPIAH_NOISE, "")


def whole_number(text) -> Column:
    """Text that is an optional sign and digits (space padded) as a bigint, else NULL."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_INTEGER), F.trim(t).try_cast("bigint"))


def price(text) -> Column:
    """'Rp. 125.000' -> 125000; 'Rp 9.500', ranges and other text -> NULL."""
    return whole_number(price_digits(text))


def product_rating(text) -> Column:
    """Displayed score '4.6' as decimal(3,2); '(128)', '' and NULL -> NULL."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_DECIMAL), F.trim(t).try_cast("decimal(3,2)"))
