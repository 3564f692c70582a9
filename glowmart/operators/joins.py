"""Key lookups between layers, written as joins instead of per-row queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowmart.sources.tables import scratch_root

# Largest dimension that a lookup will broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, materialize: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Larger inputs are returned
    unmarked and join by shuffle (AQE may still broadcast them at run time
    when their real size turns out small). With ``materialize``, ``df`` is
    first checkpointed to the session's shared checkpoint folder, so an
    expensive small side is computed once for both the check and the join.
    """
    if materialize:
        scratch_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lowest_id_per(df: DataFrame, key: str, id_col: str = "id", out: str | None = None) -> DataFrame:
    """One row per non-NULL ``key`` with the lowest ``id_col`` holding it."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(id_col).alias(out or id_col))
    )


def new_rows(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not stored yet (stored rows are never updated)."""
    return rows.join(stored.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def new_products(cards: DataFrame, stored_products: DataFrame) -> DataFrame:
    """Product cards whose URL is not among the stored products."""
    return new_rows(cards, stored_products, "product_url")


def resolve_category(rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Rows with the id of their category link as ``category_id``; unknown links drop out.

    A link stored under several ids resolves to the lowest. Categories are a
    small dimension, broadcast after a size check.
    """
    ids = sized_broadcast(lowest_id_per(categories, "category_url", out="category_id"))
    return rows.join(ids, "category_url", "inner")


def resolve_product(rows: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    """Rows with the id of their product URL as ``product_id`` (lowest id when stored twice).

    With ``how="inner"`` rows of unknown products drop out; with "left" they
    keep a NULL ``product_id``.
    """
    return rows.join(lowest_id_per(products, "product_url", out="product_id"), "product_url", how)


def cascade(children: DataFrame, removed_parents: DataFrame, key: str, parent_key: str = "id") -> DataFrame:
    """Children that a cascading delete of ``removed_parents`` removes.

    NULL keys never match, so such children stay. The removed keys are
    broadcast when few (after a size check), so the children are not shuffled.
    """
    parents = removed_parents.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return children.join(sized_broadcast(parents), key, "left_semi")


def keep_ids(df: DataFrame, ids: Iterable[int], col: str) -> DataFrame:
    """Rows whose ``col`` is one of ``ids``."""
    return df.where(F.col(col).isin(list(ids)))


# Hot keys: at most this many of the most frequent keys are spread out.
HOT_KEYS = 64
# Tasks a hot key's rows are spread over.
SALT_BUCKETS = 32


def top_keys(df: DataFrame, key: str, n: int = HOT_KEYS) -> DataFrame:
    """The ``n`` most frequent non-NULL values of ``key`` (a bounded set)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col(key))
        .limit(n)
        .select(key)
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    hot: DataFrame,
    how: str = "inner",
    buckets: int = SALT_BUCKETS,
    salt_columns: list[str] | None = None,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``key`` with the rows of hot keys spread over ``buckets`` tasks.

    Rows of ``big`` whose key is in ``hot`` get a salt from a hash of
    ``salt_columns`` (stable under retries); the matching ``small`` rows are
    copied once per salt. Other keys join as usual under salt 0. Use it where
    adaptive skew handling cannot be relied on, such as streaming micro-batches.
    ``how`` may be inner or left (``big`` on the left).
    """
    flags = sized_broadcast(hot.select(key).distinct().withColumn("_hot", F.lit(True)), max_rows=10 * HOT_KEYS)
    salt_from = salt_columns or big.columns
    salted_big = big.join(flags, key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*salt_from), F.lit(buckets))).otherwise(F.lit(0))
    ).drop("_hot")
    salted_small = small.join(flags, key, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("_hot")
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")
