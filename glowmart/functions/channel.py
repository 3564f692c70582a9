"""Sales channel: canonical shop name and its channel class."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from glowmart.functions.names import _col

# Shop names that are canonicalised, in priority order (case-insensitive
# match anywhere in the text); other shop texts are kept as typed.
CANONICAL_SHOPS = ("FD Flash Sale", "Borma", "Lazada")

# Channel classes, in priority order, with the shop patterns that select
# them (case-insensitive regex alternatives; '.' matches any character).
CHANNELS = (
    ("E-commerce", "Lazada|Bukalapak|Shopee|JD.id|Blibli.com"),
    ("Supermarket", "Carrefour|Giant|Hypermart"),
    ("Official Website", "Brand Website|Official Brand Store"),
    ("Event", "Beauty Fest|Azarine event|Female Daily Event"),
)
OTHER_CHANNEL = "Other"


def purchase_point(shop) -> Column:
    """Canonical shop: 'LAZADA mall' -> 'Lazada'; unknown shops unchanged."""
    s = _col(shop)
    out = None
    for name in CANONICAL_SHOPS:
        cond = s.rlike("(?i)" + name)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(s)


def platform(canonical_shop) -> Column:
    """Channel class of an already canonicalised shop name."""
    s = _col(canonical_shop)
    out = None
    for label, pattern in CHANNELS:
        cond = s.rlike("(?i)" + pattern)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(OTHER_CHANNEL))
