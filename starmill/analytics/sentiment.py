"""Naive Bayes sentiment classification over hashed words from review titles and text.

Training is one aggregation and scoring is one join, both in the JVM. Counts and weights are
integers, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starmill.functions.classes import SENTIMENTS, sentiment
from starmill.operators.evaluation import ensure_parallelism
from starmill.settings import MAX_RATING, MIN_RATING
from starmill.storage.scratch import materialize

# Words are hashed into this many buckets, which bounds the broadcast model at about 10 MB.
NUM_HASH_BUCKETS = 2**18
SMOOTHING = 0.5
WEIGHT_SCALE = 1_000_000


def rating_sentiment() -> Column:
    """Return the sentiment label derived from the rating, or null if the rating is missing or invalid."""
    rating = F.col("overall_rating")
    return F.when(rating.between(MIN_RATING, MAX_RATING), sentiment(rating))


def fit_sentiment(staged: DataFrame) -> DataFrame:
    """Train on rows with a valid rating and return each hash bucket's weight per sentiment."""
    labelled = staged.withColumn("label", rating_sentiment()).filter(
        F.col("label").isNotNull()
    )
    counts = (
        _explode_words(labelled)
        .filter(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(
            *(F.count_if(F.col("label") == label).alias(label) for label in SENTIMENTS)
        )
    )
    observation = Observation()
    totals = (F.sum(F.col(label) + SMOOTHING).alias(label) for label in SENTIMENTS)
    counts = materialize(counts.observe(observation, *totals))
    return counts.withColumns(
        {
            label: (F.log((F.col(label) + SMOOTHING) / total) * WEIGHT_SCALE).cast(
                "bigint"
            )
            for label, total in observation.get.items()
        }
    )


def predict_sentiment(staged: DataFrame, model: DataFrame) -> DataFrame:
    """Return each review's ``predicted_sentiment`` and its ``rating_sentiment``, if any.

    Uses a uniform class prior so that minority classes are detected as well as the majority
    class. Text with no known words is classified as neutral.
    """
    scores = (
        _explode_words(staged.withColumn("rating_sentiment", rating_sentiment()))
        .join(F.broadcast(model), "bucket", "left")
        .groupBy("category", "review_id", "rating_sentiment")
        .agg(*(F.sum(label).alias(label) for label in SENTIMENTS))
    )
    prediction = (
        F.when(F.col("positive") > F.greatest("neutral", "negative"), "positive")
        .when(F.col("negative") > F.col("neutral"), "negative")
        .otherwise("neutral")
    )
    return scores.withColumn("predicted_sentiment", prediction).drop(*SENTIMENTS)


def _explode_words(staged: DataFrame) -> DataFrame:
    """Return one row per word with its hash ``bucket``, at least one per review. Title words hash separately."""
    return (
        ensure_parallelism(staged)
        .select(
            "*",
            F.posexplode(F.array("review_title", "review_text")).alias(
                "field", "passage"
            ),
        )
        .withColumn(
            "word", F.explode_outer(F.split(F.lower("passage"), r"[^\p{L}\p{M}]+"))
        )
        .withColumn(
            "bucket",
            F.when(
                F.col("word") != "",
                F.pmod(F.hash("field", "word"), F.lit(NUM_HASH_BUCKETS)),
            ),
        )
    )
