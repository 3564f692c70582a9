"""How positive a review sounds, learned from reviews that say whether they recommend.

The model is an ordinary Spark ML pipeline (words and word pairs, weighted by
rarity, into a logistic regression), so a fitted one is saved, loaded and applied
like any other. Word pairs carry negations: "not sticky" is learned apart from "sticky".
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, NGram, Normalizer, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}']+"
FEATURES = 1 << 18
REGULARIZATION = 0.001


def has_text(column: str = "review_text"):
    """Whether a text is neither NULL, empty nor only white space."""
    return F.coalesce(F.col(column).rlike(r"(?U)\S"), F.lit(False))


def labelled(reviews: DataFrame) -> DataFrame:
    """Texts of reviews that recommend (``label`` 1) or reject (0) their product."""
    known = reviews.where(has_text() & F.col("thumb").isin("thumb_up", "thumb_down"))
    return known.select("review_text", (F.col("thumb") == "thumb_up").cast("double").alias("label"))


def train(reviews: DataFrame) -> PipelineModel | None:
    """A model learned from ``reviews`` (review_text, thumb); None without reviews of both kinds."""
    examples = labelled(reviews)
    if examples.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        RegexTokenizer(inputCol="review_text", outputCol="words", pattern=WORD, gaps=False),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="found", numFeatures=FEATURES, binary=True),
        IDF(inputCol="found", outputCol="weighted", minDocFreq=2),
        Normalizer(inputCol="weighted", outputCol="features"),
        LogisticRegression(regParam=REGULARIZATION, maxIter=50, standardization=False),
    ]).fit(examples)


def score(reviews: DataFrame, model: PipelineModel | None, keep: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """The columns ``keep`` and ``sentiment``, from 0 (negative) to 1 (positive); NULL without a text.

    Only the text counts, so equal texts have equal scores. Without a model every text is neutral.
    """
    rows = reviews.select(F.struct(*keep).alias("kept"), "review_text")
    if model is None:
        return rows.select("kept.*", F.when(has_text(), F.lit(0.5)).alias("sentiment"))
    found = model.transform(rows.withColumns({"given": has_text(), "review_text": F.coalesce("review_text", F.lit(""))}))
    return found.select("kept.*", F.when(F.col("given"), vector_to_array("probability")[1]).alias("sentiment"))


def ranking_quality(reviews: DataFrame, model: PipelineModel | None) -> DataFrame:
    """One row: labelled reviews, and the share of (recommending, rejecting) pairs that the model ranks right.

    Equal scores count half. The share is NULL without reviews of both kinds.
    """
    examples = labelled(reviews)
    scored = score(examples, model, ("label",)).cache()
    kinds = {row["label"]: row["count"] for row in scored.groupBy("label").count().collect()}
    right = None
    if len(kinds) == 2:
        # With numBins=0 every distinct score is a point of the curve, so ties count half.
        right = BinaryClassificationEvaluator(rawPredictionCol="sentiment", numBins=0).evaluate(scored)
    scored.unpersist()
    return reviews.sparkSession.createDataFrame([(sum(kinds.values()), right)], "reviews long, ranked_right double")
