"""Jobs that fully rebuild a single model from the raw reviews."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.models.fact import select_product_reviews, build_review_fact
from starmill.models.mart_refresh import get_mart_table
from starmill.models.product_mart import (
    compute_monthly_trends,
    product_mart,
    compute_rating_changes,
)
from starmill.models.products import build_product_dimension, build_product_history
from starmill.models.reviewers import reviewer_dimension, build_reviewer_mart
from starmill.models.staging import VIEW_PREFIX, stage_category
from starmill.operators.joins import materialize_unless_broadcastable
from starmill.operators.keyed import deduplicate
from starmill.plans.common import RUN_TIME, read_reviews, read_staged
from starmill.sources.inputs import read_input
from starmill.storage.warehouse import Warehouse


def stg_subscription_boxes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the staging view for subscription box reviews."""
    return _publish_staging_view(spark, input_dir, "subscription_boxes")


def stg_gift_cards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the staging view for gift card reviews, flagging mentions of redemption."""
    return _publish_staging_view(spark, input_dir, "gift_cards")


def stg_digital_music(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the staging view for digital music reviews, flagging mentions of streaming and downloading."""
    return _publish_staging_view(spark, input_dir, "digital_music")


def dim_products(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product dimension with each product's most recently loaded parent and category."""
    table = Warehouse(spark, output_dir).table("dim_products", "core")
    return table.replace(build_product_dimension(read_staged(spark, input_dir)))


def product_dimension_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each product's parent and category."""
    table = Warehouse(spark, output_dir).table("product_dimension_history", "core")
    return table.replace(build_product_history(read_staged(spark, input_dir)))


def fact_reviews(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the review fact table, enriched with product category, sentiment and review month."""
    staged = read_staged(spark, input_dir)
    table = Warehouse(spark, output_dir).table("fact_reviews", "core")
    return table.replace(
        build_review_fact(
            staged, materialize_unless_broadcastable(build_product_dimension(staged))
        )
    )


def dim_reviewers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write the reviewer dimension: activity, tenure and type per reviewer ID and name."""
    table = Warehouse(spark, output_dir).table("dim_reviewers", "core")
    return table.replace(reviewer_dimension(read_reviews(spark, input_dir), run_time))


def product_analysis(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product mart: rating, sentiment and vote statistics with the latest monthly ratings."""
    staged = read_staged(spark, input_dir)
    table = get_mart_table(Warehouse(spark, output_dir))
    return table.replace(
        product_mart(select_product_reviews(staged), build_product_dimension(staged))
    )


def reviewer_analysis(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the reviewer mart: activity, median votes, and the correlation between votes and ratings."""
    reviews = read_reviews(spark, input_dir)
    table = Warehouse(spark, output_dir).table("reviewer_analysis", "business")
    return table.replace(
        build_reviewer_mart(reviews, reviewer_dimension(reviews, RUN_TIME))
    )


def monthly_rating_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each product's average rating per month, alongside its previous monthly average."""
    return compute_monthly_trends(read_reviews(spark, input_dir))


def product_rating_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each product's latest monthly rating minus its previous monthly rating."""
    return compute_rating_changes(read_reviews(spark, input_dir))


def deduplicate_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep each user's latest review of each product."""
    key = ["user_id", "asin"]
    latest_first = [
        F.desc_nulls_last("review_time"),
        F.desc("_loaded_at"),
        "category",
        "review_id",
    ]
    return deduplicate(
        read_input(spark, input_dir, "raw_reviews"), key, latest_first
    ).select(
        *key,
        "category",
        "review_id",
        "review_time",
        "overall_rating",
        "helpful_vote",
        "review_text",
        "_loaded_at",
    )


def _publish_staging_view(
    spark: SparkSession, input_dir: str, category: str
) -> DataFrame:
    view_name = VIEW_PREFIX + category
    stage_category(
        read_input(spark, input_dir, "raw_reviews"), category
    ).createOrReplaceTempView(view_name)
    return spark.table(view_name)
