"""First-row-wins deduplication.

Each helper is one hash-partitioned aggregation: rows are combined on the
map side first, so a key that repeats many times never ships all of its
copies through the shuffle, and the survivor does not depend on how the
input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` (NULL equal to NULL): the smallest in ``order``.

    ``order`` columns are compared left to right; remaining columns are only
    tie-breakers, so a fully ordered key gives a fixed survivor.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*order, *rest)).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, "_first.*").select(*df.columns)


def first_seen(df: DataFrame, key: str, order=("page_id", "pos")) -> DataFrame:
    """One row per ``key`` value: the first in crawl order (page, then position)."""
    return keep_first(df, [key], list(order))


def keep_first_counted(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], last_of: str
) -> DataFrame:
    """``keep_first`` plus ``copies`` (rows per key) and ``last_seen`` (max of ``last_of``).

    A 64-bit fingerprint of the key leads the grouping: it is a function of
    the key, so groups are unchanged, but the sort behind the aggregation then
    orders rows by a fixed-width prefix instead of comparing long texts
    (such as review bodies) whenever a leading key column repeats.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    agg = [
        F.min(F.struct(*order, *rest)).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
        F.max(last_of).alias("last_seen"),
    ]
    return (
        df.groupBy(F.xxhash64(*keys).alias("_fingerprint"), *keys).agg(*agg)
        .select(*keys, "_first.*", "copies", "last_seen")
        .select(*df.columns, "copies", "last_seen")
    )
