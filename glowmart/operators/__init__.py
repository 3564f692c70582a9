"""Reusable DataFrame operators."""

from glowmart.operators.dedupe import first_seen, keep_first, keep_first_counted
from glowmart.operators.filters import filter_dates, filter_reviews, high_rated
from glowmart.operators.joins import (
    cascade,
    lowest_id_per,
    new_products,
    new_rows,
    resolve_category,
    resolve_product,
    salted_join,
    sized_broadcast,
    top_keys,
)
from glowmart.operators.quality import key_violations, length_violations, orphan_references, violations
from glowmart.operators.rankings import cheapest_high_rated, preview, top_products

__all__ = [
    "cascade", "cheapest_high_rated", "filter_dates", "filter_reviews", "first_seen", "high_rated",
    "keep_first", "keep_first_counted", "key_violations", "length_violations",
    "lowest_id_per", "new_products", "new_rows", "orphan_references", "preview",
    "resolve_category", "resolve_product", "salted_join", "sized_broadcast", "top_keys",
    "top_products", "violations",
]
