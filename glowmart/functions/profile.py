"""Reviewer profile labels and review flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from glowmart.functions.names import _col

# Label vocabularies, in priority order: the first word found in the
# profile text wins ("Normal to Dry" is Dry, "Medium Light" is Light).
SKIN_TYPES = ("Combination", "Dry", "Oily", "Normal")
SKIN_TONES = ("Dark", "Light", "Medium")
UNDERTONES = ("Neutral", "Warm", "Cool")
UNKNOWN = "Unknown"

# One leading comma (with white space before it) or one trailing comma
# (with white space around it).
STRAY_COMMAS = r"^\s*,|\s*,\s*$"


def clean_description(text) -> Column:
    """Strip a stray leading and trailing comma, then trim spaces."""
    return F.trim(F.regexp_replace(_col(text), STRAY_COMMAS, ""))


def first_label(text, words, default: str = UNKNOWN) -> Column:
    """First word of ``words`` contained in ``text`` (case-sensitive)."""
    t = _col(text)
    out = None
    for w in words:
        out = F.when(t.contains(w), F.lit(w)) if out is None else out.when(t.contains(w), F.lit(w))
    return out.otherwise(F.lit(default))


def skin_type(description) -> Column:
    """Skin type label (Combination, Dry, Oily, Normal or Unknown) of a profile text."""
    return first_label(clean_description(description), SKIN_TYPES)


def skin_tone(description) -> Column:
    """Skin tone label (Dark, Light, Medium or Unknown) of a profile text."""
    return first_label(clean_description(description), SKIN_TONES)


def undertone(description) -> Column:
    """Undertone label (Neutral, Warm, Cool or Unknown) of a profile text."""
    return first_label(clean_description(description), UNDERTONES)


def thumb_flag(thumb) -> Column:
    """1 for exactly 'thumb_up', 0 otherwise (NULL included)."""
    return F.when(_col(thumb) == "thumb_up", F.lit(1)).otherwise(F.lit(0))


def review_rating(rating) -> Column:
    """Star count with a missing rating read as zero stars."""
    return F.coalesce(_col(rating), F.lit(0)).cast("int")


# Class of a filled star icon in a review card's markup.
FULL_STAR_CLASS = "icon-ic_big_star_full"


def star_rating(card_markup) -> Column:
    """Filled-star icons in a review card's markup (0 when there are none)."""
    return F.coalesce(F.regexp_count(_col(card_markup), F.lit(FULL_STAR_CLASS)), F.lit(0)).cast("int")


def recommendation(text) -> Column:
    """Recommendation text to 'thumb_up' / 'thumb_down'; NULL stays NULL."""
    t = _col(text)
    return F.when(t.isNull(), F.lit(None).cast("string")).when(
        t.contains("recommends"), F.lit("thumb_up")
    ).otherwise(F.lit("thumb_down"))
