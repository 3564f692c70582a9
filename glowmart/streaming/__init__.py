"""Structured Streaming jobs over arriving review cards."""

from glowmart.streaming.reviews import (
    cleaned_reviews,
    disk_backed,
    earliest_copies,
    read_first_copies,
    read_ingested,
    read_review_counts,
    review_card_stream,
    review_counts,
    skipped_counts,
    start_dedupe_reviews,
    start_ingest_reviews,
    start_review_counts,
)

__all__ = [
    "cleaned_reviews", "disk_backed", "earliest_copies", "read_first_copies", "read_ingested", "read_review_counts",
    "review_card_stream", "review_counts", "skipped_counts", "start_dedupe_reviews",
    "start_ingest_reviews", "start_review_counts",
]
