"""Dashboard filters over the review mart and product filters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glowmart.plans.silver import SILVER_CTES

HIGH_RATING = 4.5


def filter_reviews(
    mart: DataFrame,
    platform: Sequence[str] | None = None,
    skin_type: Sequence[str] | None = None,
    skin_tone: Sequence[str] | None = None,
    undertone: Sequence[str] | None = None,
) -> DataFrame:
    """Rows whose value is in every given list; a list not given sets no condition."""
    for col, values in (
        ("platform", platform), ("skin_type", skin_type),
        ("skin_tone", skin_tone), ("undertone", undertone),
    ):
        if values is not None:
            mart = mart.where(F.col(col).isin(list(values)))
    return mart


def _date(value):
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    return value


def filter_dates(
    mart: DataFrame, start=None, end=None, col: str = "review_date"
) -> DataFrame:
    """Rows with start <= date <= end; an omitted bound is open, NULL dates fail."""
    if start is not None:
        mart = mart.where(F.col(col) >= F.lit(_date(start)))
    if end is not None:
        mart = mart.where(F.col(col) <= F.lit(_date(end)))
    return mart


# Filters that take a list of values, each on the column of its name.
VALUE_FILTERS = ("platform", "skin_type", "skin_tone", "undertone")


def checked_filters(filters: dict) -> dict:
    """``filters`` with dates parsed; unknown names, malformed dates and values that are no lists are refused."""
    checked = {}
    for name, value in filters.items():
        if name not in (*VALUE_FILTERS, "start", "end"):
            raise ValueError(f"unknown filter {name!r}; known are {', '.join(VALUE_FILTERS)}, start and end")
        if value is None:
            continue
        if name in VALUE_FILTERS:
            if isinstance(value, str) or not all(isinstance(v, str) for v in value):
                raise ValueError(f"filter {name!r} takes a list of texts, not {value!r}")
        else:
            try:
                value = _date(value)
            except ValueError:
                value = None
            if not isinstance(value, dt.date):
                raise ValueError(f"filter {name!r} takes a date such as 2025-01-31, not {filters[name]!r}")
        checked[name] = value
    return checked


def passes(filters: dict) -> Column:
    """Whether a review passes all of ``filters``, with the meaning of ``filter_reviews`` and ``filter_dates``."""
    conditions = F.lit(True)
    for name, value in checked_filters(filters).items():
        if name in VALUE_FILTERS:
            conditions = conditions & F.col(name).isin(list(value))
        else:
            conditions = conditions & (F.col("review_date") >= F.lit(value) if name == "start" else F.col("review_date") <= F.lit(value))
    return conditions


def high_rated(products: DataFrame, above: float = HIGH_RATING) -> DataFrame:
    """Products rated strictly above ``above`` (4.6 passes 4.5, 4.5 does not)."""
    return products.where(F.col("rating") > F.lit(Decimal(str(above))))


# -- equivalent SQL (DuckDB) ---------------------------------------------------

HIGH_RATED_PRODUCTS_SQL = SILVER_CTES + "\nSELECT * FROM silver_product WHERE rating > 4.5"
