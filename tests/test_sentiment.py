"""Review sentiment: ranking quality, a reloaded model, odd texts. Small reviews are made up for the test."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from glowmart import entrypoints as E
from glowmart.plans import sentiment
from glowmart.sources.tables import read_input

SCHEMA = "review_id long, review_text string, thumb string"


@pytest.fixture(scope="module")
def archived(spark, sf001):
    return read_input(spark, sf001, "archived_reviews")


def test_later_reviews_are_ranked_and_reloaded_models_agree(spark, archived, tmp_path):
    earlier = F.col("posted_at") < F.lit("2024-07-01").cast("timestamp_ntz")
    model = sentiment.train(archived.where(earlier))
    quality = sentiment.ranking_quality(archived.where(~earlier), model).first()
    assert quality.reviews > 100 and quality.ranked_right >= 0.8
    model.write().save(str(tmp_path / "model"))
    again = sentiment.score(archived, PipelineModel.load(str(tmp_path / "model"))).collect()
    assert sorted(again) == sorted(sentiment.score(archived, model).collect())


def test_job_scores_every_review_by_its_text_alone(spark, sf001, archived):
    got = archived.select("review_id", "review_text").join(E.review_sentiment(spark, sf001), "review_id").collect()
    assert len(got) == archived.count()
    by_text = {}
    for row in got:
        assert (row.sentiment is None) == (not (row.review_text or "").strip())
        assert row.sentiment is None or 0 <= row.sentiment <= 1
        by_text.setdefault(row.review_text, set()).add(row.sentiment)
    assert all(len(scores) == 1 for scores in by_text.values())


def test_pairs_ranked_right_counts_ties_half(spark):
    texts = [(1, "love it", "thumb_up"), (2, "hate it", "thumb_down"), (3, "love it", "thumb_up"), (4, "love it", "thumb_down"), (5, " \n", "thumb_up")]
    rows = spark.createDataFrame(texts * 3, SCHEMA)
    quality = sentiment.ranking_quality(rows, sentiment.train(rows)).first()
    assert (quality.reviews, quality.ranked_right) == (12, pytest.approx(0.75))


def test_without_examples_of_both_kinds_texts_are_neutral(spark):
    rows = spark.createDataFrame([(1, "fine", "thumb_up"), (2, " ", None), (3, None, "thumb_down")], SCHEMA)
    assert sentiment.train(rows) is None
    assert sorted(sentiment.score(rows, None).collect()) == [(1, 0.5), (2, None), (3, None)]
    assert sentiment.ranking_quality(rows.limit(0), None).first() == (0, None)
