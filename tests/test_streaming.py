"""Streaming jobs: restarts from a checkpoint, arrival order and batching."""

import datetime as dt
import shutil

from pyspark.sql import functions as F

from glowmart import streaming as S
from glowmart.schemas import SCRAPED_REVIEWS
from glowmart.sources.tables import read_input
from glowmart.streaming import reviews as stream
from tests.helpers import assert_same_rows, duck


def _write_parts(df, folder, parts):
    """Write ``df`` as several files under ``folder``, one per part, in the order given."""
    for i, cond in enumerate(parts):
        df.where(cond).coalesce(1).write.mode("append").parquet(str(folder))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_counts_survive_restart(spark, sf001, tmp_path):
    cards = read_input(spark, sf001, "scraped_reviews")
    source = tmp_path / "source"
    _write_parts(cards, source, ["page_id % 3 = 0", "page_id % 3 = 1"])
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _run(S.start_review_counts(S.review_card_stream(spark, str(source), 1), sink, ckpt))
    _write_parts(cards, source, ["page_id % 3 = 2"])
    _run(S.start_review_counts(S.review_card_stream(spark, str(source), 1), sink, ckpt))
    # a third start with nothing new must not change anything
    _run(S.start_review_counts(S.review_card_stream(spark, str(source), 1), sink, ckpt))
    assert_same_rows(S.read_review_counts(spark, sink), duck(sf001), stream.STREAM_REVIEW_COUNTS_SQL)


def test_dedupe_ignores_arrival_order(spark, sf001, tmp_path):
    cards = read_input(spark, sf001, "scraped_reviews")
    source = tmp_path / "source"
    # newest crawl days arrive first, so earlier copies come late
    _write_parts(cards, source, ["scraped_at >= '2025-03-10'", "scraped_at < '2025-03-10'"])
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _run(S.start_dedupe_reviews(S.review_card_stream(spark, str(source), 1), sink, ckpt))
    out = S.read_first_copies(spark, sink)
    assert out.count() == out.select(*stream.STREAM_IDENTITY).distinct().count()
    assert_same_rows(out, duck(sf001), stream.STREAM_DEDUPE_REVIEWS_SQL)


def test_ingest_is_exactly_once_across_restarts(spark, sf001, tmp_path):
    cards = read_input(spark, sf001, "scraped_reviews")
    products = read_input(spark, sf001, "bronze_product")
    source = tmp_path / "source"
    _write_parts(cards, source, ["pos % 2 = 0"])
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _run(S.start_ingest_reviews(S.review_card_stream(spark, str(source), 1), products, sink, ckpt))
    _write_parts(cards, source, ["pos % 2 = 1"])
    _run(S.start_ingest_reviews(S.review_card_stream(spark, str(source), 1), products, sink, ckpt))
    rows = S.read_ingested(spark, sink)
    assert_same_rows(rows, duck(sf001), stream.INGEST_REVIEWS_STREAM_SQL)
    counts = S.skipped_counts(spark, sink).agg(F.sum("rows"), F.sum("skipped_unknown_product")).first()
    assert tuple(counts) == (cards.count(), cards.count() - rows.count())
    assert rows.where(F.col("product_id").isNull()).count() == 0


def test_counts_are_complete_over_many_batches_and_a_restart(spark, tiny, tmp_path):
    cards, products = read_input(spark, tiny, "scraped_reviews").limit(3).cache(), read_input(spark, tiny, "bronze_product")
    source, sink, ckpt = tmp_path / "source", str(tmp_path / "sink"), str(tmp_path / "ckpt")
    cards.coalesce(1).write.parquet(str(source))
    file = next(source.glob("*.parquet"))
    for files in (60, 105):  # more batches than a query's recent progress lists
        for i in range(files):
            if not (source / f"copy-{i}.parquet").exists():
                shutil.copy(file, source / f"copy-{i}.parquet")
        _run(S.start_ingest_reviews(S.review_card_stream(spark, str(source), 1), products, sink, ckpt))
    counts = S.skipped_counts(spark, sink)
    assert counts.count() == 106 and counts.agg(F.sum("rows")).first()[0] == 3 * 106
    assert counts.agg(F.sum(F.col("rows") - F.col("skipped_unknown_product"))).first()[0] == S.read_ingested(spark, sink).count()


def test_hot_products_are_spread_when_the_lookup_is_large(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(stream, "BROADCAST_MAX_ROWS", 5)
    cards = S.review_card_stream(spark, f"{sf001}/scraped_reviews[.]parquet")
    _run(S.start_ingest_reviews(cards, read_input(spark, sf001, "bronze_product"), str(tmp_path / "sink"), str(tmp_path / "ckpt")))
    assert_same_rows(S.read_ingested(spark, str(tmp_path / "sink")), duck(sf001), stream.INGEST_REVIEWS_STREAM_SQL)


def test_dedupe_writes_only_what_changes(spark, tmp_path):
    # Review cards made up for the test.
    def deliver(*rows):
        full = [{**dict.fromkeys(stream.SCRAPED_REVIEW_COLUMNS), "product_url": "p", "reviewer_name": name, "review_text": "t", "page_id": 1, "pos": pos,
                 "scraped_at": dt.datetime(2025, 3, day)} for name, day, pos in rows]
        spark.createDataFrame(full, SCRAPED_REVIEWS).coalesce(1).write.mode("append").parquet(str(tmp_path / "source"))
        _run(S.start_dedupe_reviews(S.review_card_stream(S.disk_backed(spark), str(tmp_path / "source"), 1), sink, str(tmp_path / "ckpt")))
        return spark.read.parquet(sink).count()

    sink = str(tmp_path / "sink")
    first = [("ana", 5, 0), ("budi", 6, 1), ("ana", 7, 0)]
    assert deliver(*first) == 2
    assert deliver(*first) == 2  # the same file again
    assert deliver(("ana", 9, 3), ("citra", 9, 4)) == 3
    assert deliver(("ana", 2, 8), ("budi", 8, 8)) == 4  # an earlier copy that comes late
    kept = {(r.reviewer_name, r.scraped_at.day, r.pos) for r in S.read_first_copies(spark, sink).collect()}
    assert kept == {("ana", 2, 8), ("budi", 6, 1), ("citra", 9, 4)}


def test_stream_ingest_equals_batch_cleaning(spark, sf001, tmp_path):
    """The streaming ingest and the batch cleaner agree on the same cards."""
    from glowmart.operators.joins import lowest_id_per
    from glowmart.plans import silver

    cards = read_input(spark, sf001, "scraped_reviews")
    products = read_input(spark, sf001, "bronze_product")
    source = tmp_path / "source"
    _write_parts(cards, source, ["true"])
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _run(S.start_ingest_reviews(S.review_card_stream(spark, str(source)), products, sink, ckpt))
    streamed = S.read_ingested(spark, sink)

    as_bronze = cards.join(lowest_id_per(products, "product_url", out="product_id"), "product_url").select(
        F.monotonically_increasing_id().alias("id"), "product_id", "reviewer_name", "reviewer_age",
        "reviewer_description", "rating", "thumb", "review_text", "usage_period", "purchase_point",
        "review_date", F.col("scraped_at").alias("created_at"),
    )
    batch = silver.clean_reviews(as_bronze).drop("id")
    cols = batch.columns
    assert sorted(map(tuple, streamed.select(*cols).collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
