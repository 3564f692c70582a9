"""Structured Streaming over arriving review cards.

Sources are file directories of extracted cards read with their declared
schema. State (running counts, seen review identities) lives in Spark's
checkpointed state store; sinks are written per micro-batch into
``batch_id=<n>`` folders that a replayed batch overwrites, so a restart from the checkpoint never doubles a row.
No watermark is set: late cards are counted on their own day, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glowmart import functions as R
from glowmart.operators.dedupe import keep_first
from glowmart.operators.joins import BROADCAST_MAX_ROWS, lowest_id_per, salted_join, top_keys
from glowmart.plans.silver import CANONICAL_SHOP_SQL, CHANNEL_SQL, review_cleaning_cte
from glowmart.schemas import SCRAPED_REVIEWS
from glowmart.sources.tables import scratch_root

STREAM_IDENTITY = ("product_url", "reviewer_name", "review_text")
SCRAPED_REVIEW_COLUMNS = tuple(f.name for f in SCRAPED_REVIEWS.fields)


def review_card_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the review-card files under ``source`` (a directory or a glob)."""
    reader = spark.readStream.schema(SCRAPED_REVIEWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def _start(df: DataFrame, sink: str, checkpoint: str, output_mode: str, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(sink))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# -- running counts per crawl day and channel ------------------------------------

def review_counts(cards: DataFrame) -> DataFrame:
    """Streaming aggregation: reviews per (scrape_day, platform), every copy counted."""
    return (
        cards.select(
            F.to_date("scraped_at").alias("scrape_day"),
            R.platform(R.purchase_point("purchase_point")).alias("platform"),
        )
        .groupBy("scrape_day", "platform")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def start_review_counts(cards: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the counts in checkpointed state; each batch writes the groups it changed."""
    return _start(review_counts(cards), sink, checkpoint, "update", available_now)


def read_review_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current counts: per group, the value written by the latest batch."""
    return (
        spark.read.parquet(sink)
        .groupBy("scrape_day", "platform")
        .agg(F.max_by("reviews", "batch_id").alias("reviews"))
    )


# -- first copy of each review --------------------------------------------------------

def disk_backed(spark: SparkSession) -> SparkSession:
    """A session of the same application whose streams keep their state on disk instead of in the heap."""
    session = spark.newSession()
    session.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    return session


def earliest_copies(cards: DataFrame) -> DataFrame:
    """Streaming aggregation: identities whose earliest copy is new or has changed, with that copy.

    Earliest means smallest (scraped_at, page_id, pos), so the answer does
    not depend on the order in which copies arrive. Each copy carries the time of
    the batch that brought it, which a replayed batch repeats; of equal copies the
    first to arrive is kept. An earliest copy that came with another batch is not news.
    """
    order = ["scraped_at", "page_id", "pos"]
    rest = [c for c in SCRAPED_REVIEW_COLUMNS if c not in STREAM_IDENTITY and c not in order]
    return (
        cards.withColumn("arrived", F.current_timestamp())
        .groupBy(*STREAM_IDENTITY)
        .agg(F.min(F.struct(*order, "arrived", *rest)).alias("first"))
        .where(F.col("first.arrived") == F.current_timestamp())
        .select(*STREAM_IDENTITY, "first.*")
        .select(*SCRAPED_REVIEW_COLUMNS)
    )


def start_dedupe_reviews(cards: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Seen identities live in checkpointed state; batches write only first copies that are new or earlier."""
    return _start(earliest_copies(cards), sink, checkpoint, "update", available_now)


def read_first_copies(spark: SparkSession, sink: str) -> DataFrame:
    """One row per identity from the sink: the earliest copy any batch wrote."""
    rows = spark.read.parquet(sink).select(*SCRAPED_REVIEW_COLUMNS)
    return keep_first(rows, STREAM_IDENTITY, ["scraped_at", "page_id", "pos"])


# -- cleaned reviews of stored products ---------------------------------------------

def cleaned_reviews(cards: DataFrame) -> DataFrame:
    """Cards that have a ``product_id``, cleaned as silver reviews."""
    d = "reviewer_description"
    shop = R.purchase_point("purchase_point")
    return cards.select(
        "product_id", "reviewer_name", "reviewer_age",
        R.review_rating("rating").alias("rating"),
        R.thumb_flag("thumb").alias("thumb"),
        "review_text",
        R.skin_type(d).alias("skin_type"),
        R.skin_tone(d).alias("skin_tone"),
        R.undertone(d).alias("undertone"),
        "usage_period",
        shop.alias("purchase_point"),
        R.platform(shop).alias("platform"),
        R.review_date("review_date", F.to_date("scraped_at")).alias("review_date"),
        "page_id", "pos", "scraped_at",
    )


def start_ingest_reviews(
    cards: DataFrame, bronze_product: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the cleaned reviews of stored products to ``sink``, and count what each batch read and skipped.

    A batch writes its rows to ``reviews/batch_id=N`` and its counts to ``counts/batch_id=N``;
    after a failure it replaces both, so neither is ever lost or doubled. Product ids are
    looked up in a table made once per start. If that is too large to broadcast, the rows of
    the products that a batch names most are spread over many tasks.
    """
    scratch_root(bronze_product.sparkSession)
    ids = lowest_id_per(bronze_product, "product_url", out="product_id").checkpoint(eager=True)
    small = ids.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS

    def write(batch: DataFrame, batch_id: int) -> None:
        if small:
            known = batch.join(F.broadcast(ids), "product_url")
        else:
            known = salted_join(batch, ids, "product_url", top_keys(batch, "product_url"), salt_columns=["page_id", "pos", "scraped_at"])
        rows = f"{sink}/reviews/batch_id={batch_id}"
        cleaned_reviews(known).write.mode("overwrite").parquet(rows)
        read, kept = batch.count(), batch.sparkSession.read.schema("product_id long").parquet(rows).count()
        counts = batch.sparkSession.createDataFrame([(read, read - kept)], "rows long, skipped_unknown_product long")
        counts.coalesce(1).write.mode("overwrite").parquet(f"{sink}/counts/batch_id={batch_id}")

    writer = cards.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """The cleaned reviews of all batches."""
    return spark.read.parquet(f"{sink}/reviews").drop("batch_id")


def skipped_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Per batch ever run: rows read and rows skipped for unknown products."""
    return spark.read.parquet(f"{sink}/counts").select("batch_id", "rows", "skipped_unknown_product")


# -- equivalent SQL (DuckDB): the whole stream read as one batch ------------------

STREAM_REVIEW_COUNTS_SQL = f"""
SELECT CAST(scraped_at AS DATE) AS scrape_day,
       {CHANNEL_SQL.format(pp=CANONICAL_SHOP_SQL.format(shop='purchase_point'))} AS platform,
       count(*)::BIGINT AS reviews
FROM scraped_reviews GROUP BY 1, 2"""

STREAM_DEDUPE_REVIEWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY product_url, reviewer_name, review_text ORDER BY scraped_at, page_id, pos) AS rn
  FROM scraped_reviews)
WHERE rn = 1"""

STREAM_ROWS_CTE = """
stream_rows AS (
  SELECT s.*, p.product_id FROM scraped_reviews s
  JOIN (SELECT product_url, min(id) AS product_id FROM bronze_product
        WHERE product_url IS NOT NULL GROUP BY product_url) p ON s.product_url = p.product_url)"""

INGEST_REVIEWS_STREAM_SQL = (
    "WITH" + STREAM_ROWS_CTE + ","
    + review_cleaning_cte("ingested", "stream_rows", "scraped_at", leading="product_id, ", trailing=", page_id, pos, scraped_at")
    + "\nSELECT * FROM ingested"
)
