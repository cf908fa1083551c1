"""Business reports on categories, products, keywords and reviewer segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.classes import SENTIMENTS, reviewer_type, sentiment
from starmill.functions.statistics import safe_divide, round_statistic
from starmill.models.reviewers import build_reviewer_profiles
from starmill.models.staging import KeywordFlags, build_keyword_predicate
from starmill.operators.keyed import top_n_per_key
from starmill.settings import MIN_REVIEW_COUNT, KEYWORD_FLAGS


def build_category_scorecard(fact: DataFrame) -> DataFrame:
    """Aggregate volume, reach, rating, sentiment and helpfulness by product category and month."""
    return fact.groupBy("product_category", "review_month").agg(
        F.count("*").alias("review_count"),
        F.count_distinct("reviewer_id").alias("reviewer_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.avg("overall_rating").alias("avg_rating"),
        *(
            F.count_if(F.col("sentiment") == label).alias(f"{label}_reviews")
            for label in SENTIMENTS
        ),
        F.count_if("verified_purchase").alias("verified_reviews"),
        F.count_if("is_helpful").alias("helpful_reviews"),
    )


def get_top_rated_products(
    reviews: DataFrame,
    products: DataFrame,
    top_n: int = 10,
    review_count_threshold: int = MIN_REVIEW_COUNT,
) -> DataFrame:
    """Return the ``top_n`` highest-rated products per category, breaking ties by most reviews, then smallest id."""
    product_ratings = reviews.groupBy("product_id").agg(
        F.count("*").alias("review_count"), F.avg("overall_rating").alias("avg_rating")
    )
    eligible = product_ratings.filter(
        (F.col("review_count") > review_count_threshold)
        & F.col("avg_rating").isNotNull()
    )
    order_by = [
        round_statistic(F.col("avg_rating")).desc(),
        F.desc("review_count"),
        "product_id",
    ]
    ranked = top_n_per_key(
        eligible.join(products, "product_id"),
        ["product_category"],
        order_by,
        top_n,
        "product_rank",
    )
    return ranked.select(
        "product_category", "product_rank", "product_id", "review_count", "avg_rating"
    )


def compare_ratings_by_keyword(
    staged: DataFrame, flags: KeywordFlags = KEYWORD_FLAGS
) -> DataFrame:
    """Compare ratings of reviews with and without each flag's keyword, within the flag's category."""
    matches_by_category = {
        category: F.array(
            *(
                F.struct(
                    F.lit(flag).alias("flag"),
                    F.expr(build_keyword_predicate(keyword)).alias("mentioned"),
                )
                for flag, keyword in category_flags.items()
            )
        )
        for category, category_flags in flags.items()
    }
    keyword_matches = F.coalesce(
        *(
            F.when(F.col("category") == name, matches)
            for name, matches in matches_by_category.items()
        )
    )
    negative_count = F.count_if(sentiment(F.col("overall_rating")) == "negative")
    return (
        staged.filter(F.col("category").isin(*flags))
        .select("overall_rating", F.inline(keyword_matches))
        .groupBy("flag", "mentioned")
        .agg(
            F.count("*").alias("review_count"),
            F.avg("overall_rating").alias("avg_rating"),
            safe_divide(negative_count, F.count("*")).alias("negative_review_ratio"),
        )
    )


def count_reviewer_segments(reviews: DataFrame) -> DataFrame:
    """Aggregate reviewers by type and impact class, counting each reviewer id once."""
    profiles = build_reviewer_profiles(reviews).withColumn(
        "reviewer_type", reviewer_type(F.col("unique_products_reviewed"))
    )
    return profiles.groupBy("reviewer_type", "reviewer_impact_category").agg(
        F.count("*").alias("reviewer_count"),
        F.sum("total_reviews").alias("review_count"),
        F.sum("total_helpful_votes").alias("total_helpful_votes"),
        safe_divide(F.sum("rating_sum"), F.sum("rating_count")).alias("avg_rating"),
    )
