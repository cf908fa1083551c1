"""Reporting, approximate aggregation and machine learning jobs for reviews."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmill.analytics import catalogue, helpfulness, reports, sentiment, sketches
from starmill.analytics.adjusted_ratings import compute_adjusted_ratings
from starmill.analytics.clusters import cluster_reviewers
from starmill.models.fact import build_review_fact
from starmill.models.products import build_product_dimension
from starmill.models.staging import KeywordFlags
from starmill.operators.joins import materialize_unless_broadcastable
from starmill.plans.common import CUTOFF, loaded_before, read_reviews, read_staged
from starmill.settings import KEYWORD_FLAGS
from starmill.storage.warehouse import Warehouse


def category_month_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report volume, reach, rating, sentiment and helpfulness per product category and month."""
    staged = read_staged(spark, input_dir)
    return reports.build_category_scorecard(
        build_review_fact(
            staged, materialize_unless_broadcastable(build_product_dimension(staged))
        )
    )


def top_products_per_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the ten highest-rated products per category that meet the minimum review count."""
    reviews = read_reviews(spark, input_dir)
    return reports.get_top_rated_products(reviews, build_product_dimension(reviews))


def keyword_mention_ratings(
    spark: SparkSession, input_dir: str, flags: KeywordFlags = KEYWORD_FLAGS
) -> DataFrame:
    """Compare the ratings of reviews that mention a flag's keyword with those that do not."""
    return reports.compare_ratings_by_keyword(read_staged(spark, input_dir), flags)


def reviewer_segment_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count reviewers by type and impact class."""
    return reports.count_reviewer_segments(read_reviews(spark, input_dir))


def product_category_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List products reviewed in multiple categories, with the number of recategorized reviews."""
    return catalogue.find_category_conflicts(read_reviews(spark, input_dir))


def product_family_analysis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate review statistics across the variants of each parent product."""
    reviews = read_reviews(spark, input_dir)
    return catalogue.compute_family_statistics(
        reviews, build_product_dimension(reviews)
    )


def product_variant_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group products into connected components by their parent links."""
    return catalogue.group_product_variants(read_reviews(spark, input_dir))


def reviewer_adjusted_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Adjust each product's rating for reviewer bias, estimated from ratings of other products."""
    return compute_adjusted_ratings(read_reviews(spark, input_dir))


def approx_distinct_reviewers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct reviewers and products per period."""
    sketch_table = Warehouse(spark, output_dir).table("monthly_reach", "business")
    return sketches.estimate_reach_by_period(
        sketch_table.replace(
            sketches.build_monthly_reach_sketches(read_reviews(spark, input_dir))
        )
    )


def approx_reviewer_medians(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each reviewer's median helpful votes in bounded memory."""
    return sketches.estimate_median_votes(read_reviews(spark, input_dir))


def approx_review_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate review length and vote percentiles per category to inform data quality thresholds."""
    reviews = read_reviews(spark, input_dir)
    return sketches.estimate_quantiles(
        reviews, "category", ["review_length", "helpful_vote"], [50, 90, 99]
    )


def approx_heavy_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the products with at least 0.5% of all reviews, without counting every product."""
    return sketches.find_frequent_products(read_reviews(spark, input_dir))


def sentiment_from_text(
    spark: SparkSession, input_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train a sentiment model on rated reviews loaded before ``cutoff`` and score all other reviews."""
    staged = read_staged(spark, input_dir)
    is_training = loaded_before(cutoff) & sentiment.rating_sentiment().isNotNull()
    return sentiment.predict_sentiment(
        staged.filter(~is_training), sentiment.fit_sentiment(staged.filter(is_training))
    )


def helpful_review_model(
    spark: SparkSession, input_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train a helpfulness model on reviews loaded before ``cutoff`` and score later reviews."""
    staged = read_staged(spark, input_dir)
    weights = helpfulness.fit_helpfulness(staged.filter(loaded_before(cutoff)))
    probability = helpfulness.helpful_probability(weights).alias("helpful_probability")
    return staged.filter(~loaded_before(cutoff)).select(
        "category", "review_id", "is_helpful", probability
    )


def helpful_vote_drivers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a per-category regression of helpful votes on rating, length and verified purchase."""
    return helpfulness.fit_vote_regression(read_reviews(spark, input_dir))


def reviewer_behaviour_clusters(
    spark: SparkSession, input_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster reviewers by activity, tenure, ratings, review length and votes."""
    return cluster_reviewers(read_reviews(spark, input_dir), clusters)
