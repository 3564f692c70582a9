"""glowmart: a Spark-native warehouse for beauty-product catalogues and reviews.

The package turns stored web pages and raw load tables into typed bronze,
silver and gold tables and answers the dashboard's reporting questions.
Everything is a composable function over DataFrames or Columns:

* ``glowmart.functions`` - column rules (name backfill, number, date and
  profile parsing, channel classification, surrogate keys).
* ``glowmart.sources`` - declared table schemas, table readers/writers and
  the HTML card extractor, which parses page by page.
* ``glowmart.operators`` - reusable DataFrame operators (first-row-wins
  deduplication, key lookups, filters, rankings, data-quality checks).
* ``glowmart.plans`` - the composed jobs: page extraction, bronze loads,
  cleaning into silver, the gold star schema and the dashboard reports.
* ``glowmart.streaming`` - Structured Streaming ingestion of review cards.
* ``glowmart.entrypoints`` - one ``(spark, folder)`` function per job, reading
  the raw tables from ``folder``.
"""

__version__ = "0.1.0"
