"""Declared-constraint checks: unique keys, references and column lengths.

Each check is a single scan (plus one aggregation or anti-join) and
returns only violating rows, so a clean table yields an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowmart.operators.joins import sized_broadcast

# Declared unique columns per bronze table.
UNIQUE_COLUMNS = {
    "bronze_category": ("id", "category_url"),
    "bronze_product": ("id", "product_url"),
    "bronze_review": ("id",),
}
# Declared references: (child table, column, parent table, parent column).
REFERENCES = (
    ("bronze_product", "category_id", "bronze_category", "id"),
    ("bronze_review", "product_id", "bronze_product", "id"),
)
# Declared text column lengths, in characters.
LENGTH_LIMITS = {
    "bronze_category": (("category_name", 255),),
    "bronze_product": (
        ("product_name", 255), ("brand_name", 255), ("rating", 50),
        ("reviews", 50), ("price", 50),
    ),
    "bronze_review": (
        ("reviewer_name", 255), ("reviewer_age", 50), ("thumb", 50),
        ("usage_period", 100), ("purchase_point", 100),
    ),
}


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"), "occurrences",
        )
    )


def key_violations(tables: dict[str, DataFrame], unique=UNIQUE_COLUMNS) -> DataFrame:
    """Repeated values of the declared unique columns, one row per table, column and value."""
    return _union([
        duplicate_values(tables[t], t, c) for t, cols in unique.items() for c in cols
    ])


def missing_parents(
    child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_column: str = "id"
) -> DataFrame:
    """Child rows whose non-NULL key names no parent row (each repeat reported).

    The child's distinct keys are checked first (map-side combined, so a key
    held by a third of the rows costs one row); only the missing keys are
    then matched back to the child rows, broadcast when their count is small.
    """
    parents = parent.select(F.col(parent_column).alias(column), F.lit(True).alias("_found"))
    keys = child.select(column).where(F.col(column).isNotNull()).distinct()
    # An outer join filtered on the missing side, not an anti-join: the
    # optimizer would move an anti-join below the distinct, onto raw rows.
    missing = sized_broadcast(
        keys.join(parents, column, "left").where(F.col("_found").isNull()).select(column), materialize=True
    )
    return (
        child.select("id", column)
        .join(missing, column, "left_semi")
        .select(
            F.lit(child_table).alias("table_name"), F.col("id").alias("row_id"),
            F.lit(column).alias("column_name"), F.col(column).alias("missing_id"),
        )
    )


def orphan_references(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Child rows of every declared reference whose key names no parent."""
    return _union([
        missing_parents(tables[c], c, col, tables[p], pcol) for c, col, p, pcol in references
    ])


def too_long(df: DataFrame, table: str, limits) -> DataFrame:
    """One row per row and limited column whose value exceeds its limit (one scan)."""
    checks = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.length(c).alias("value_length"), F.lit(n).alias("limit"))
        for c, n in limits
    ])
    return (
        df.select(F.col("id").alias("row_id"), F.explode(F.filter(checks, lambda c: c["value_length"] > c["limit"])).alias("c"))
        .select(
            F.lit(table).alias("table_name"), "row_id", "c.column_name",
            F.col("c.value_length").cast("int").alias("value_length"),
        )
    )


def length_violations(tables: dict[str, DataFrame], limits=LENGTH_LIMITS) -> DataFrame:
    """Text values longer than their declared limit, one row per row and column."""
    return _union([too_long(tables[t], t, lim) for t, lim in limits.items()])


def violations(
    tables: dict[str, DataFrame], unique=UNIQUE_COLUMNS, references=REFERENCES, limits=LENGTH_LIMITS
) -> DataFrame:
    """Every declared-constraint violation in one long table.

    Columns: check ('unique', 'reference' or 'length'), table_name,
    column_name, row_id (NULL for unique checks), value (the repeated value,
    missing key or offending length, as text) and occurrences (rows holding a
    repeated value, else 1).
    """
    keys = key_violations(tables, unique).select(
        F.lit("unique").alias("check"), "table_name", "column_name",
        F.lit(None).cast("bigint").alias("row_id"), "value", "occurrences",
    )
    refs = orphan_references(tables, references).select(
        F.lit("reference").alias("check"), "table_name", "column_name", "row_id",
        F.col("missing_id").cast("string").alias("value"), F.lit(1).cast("bigint").alias("occurrences"),
    )
    lengths = length_violations(tables, limits).select(
        F.lit("length").alias("check"), "table_name", "column_name", "row_id",
        F.col("value_length").cast("string").alias("value"), F.lit(1).cast("bigint").alias("occurrences"),
    )
    return keys.unionByName(refs).unionByName(lengths)


# -- equivalent SQL (DuckDB) ---------------------------------------------------

KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*)::BIGINT AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, cols in UNIQUE_COLUMNS.items() for c in cols
)

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS table_name, id AS row_id, '{col}' AS column_name, {col} AS missing_id FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {p} WHERE {pcol} IS NOT NULL)"
    for c, col, p, pcol in REFERENCES
)

LENGTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, id AS row_id, '{c}' AS column_name, length({c})::INTEGER AS value_length "
    f"FROM {t} WHERE length({c}) > {n}"
    for t, limits in LENGTH_LIMITS.items() for c, n in limits
)
