"""Stable surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from glowmart.functions.names import _col

KEY_HEX_DIGITS = 15  # 60 bits: always a non-negative bigint


def surrogate_key(value) -> Column:
    """First 15 hex digits of MD5(value) read as a number: 0 <= id < 2**60.

    The same value gets the same id in every run and partitioning; NULL
    stays NULL.
    """
    digest = F.substring(F.md5(_col(value)), 1, KEY_HEX_DIGITS)
    return F.conv(digest, 16, 10).cast("bigint")
