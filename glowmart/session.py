"""Spark settings the warehouse jobs are designed for.

Pass them to your own session builder; nothing in the library changes
session settings on its own.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    # Re-plan at run time: merge small shuffle partitions, split skewed ones
    # (a single product can hold a large share of all reviews).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Texts can be large: bound the Arrow batches handed to the text jobs.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    "spark.sql.execution.arrow.maxBytesPerBatch": "67108864",
    # Let Spark remove the checkpoint files it wrote once nothing uses them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Timestamps carry no zone; keep date arithmetic in UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
}


def builder(app_name: str = "glowmart", master: str | None = None, settings: dict | None = None):
    """A session builder with ``SCALE_SETTINGS`` (plus ``settings``) applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in {**SCALE_SETTINGS, **(settings or {})}.items():
        b = b.config(key, value)
    return b
