"""Product catalogue analytics: category conflicts, product families and variant groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.statistics import safe_divide
from starmill.models.products import latest_listing
from starmill.operators.components import connected_components
from starmill.operators.joins import spread_join, materialize_unless_broadcastable
from starmill.storage.scratch import materialize


def find_category_conflicts(reviews: DataFrame) -> DataFrame:
    """Find products reviewed in multiple categories and count the reviews that the fact table reassigns."""
    per_category = reviews.groupBy("product_id", "category").agg(
        F.count("*").alias("reviews"), latest_listing().alias("listing")
    )
    products = per_category.groupBy("product_id").agg(
        F.count("*").alias("category_count"),
        F.min("listing")["product_category"].alias("product_category"),
        F.sum("reviews").alias("review_count"),
        (F.sum("reviews") - F.min_by("reviews", "listing")).alias("reassigned_reviews"),
    )
    return products.filter(F.col("category_count") > 1)


def compute_family_statistics(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate reviews by product family, keyed by the current parent or the product id if there is none."""
    product_families = materialize_unless_broadcastable(
        products.select(
            "product_id", F.coalesce("parent_asin", "product_id").alias("family_id")
        )
    )
    family_sizes = product_families.groupBy("family_id").agg(
        F.count("*").alias("product_count")
    )
    review_stats = (
        spread_join(reviews, product_families, ["product_id"], ["review_id"])
        .groupBy("family_id")
        .agg(
            F.count("*").alias("review_count"),
            F.count_distinct("reviewer_id").alias("reviewer_count"),
            F.avg("overall_rating").alias("avg_rating"),
            F.sum("helpful_vote").alias("total_helpful_votes"),
            safe_divide(
                F.count_if(F.col("sentiment") == "positive"), F.count("*")
            ).alias("positive_review_ratio"),
        )
    )
    return family_sizes.join(review_stats, "family_id")


def group_product_variants(reviews: DataFrame) -> DataFrame:
    """Find connected components over all historical parent links, each labelled by its smallest product id.

    Ids that appear only as a parent connect products but are neither returned nor counted.
    """
    components = connected_components(reviews, "product_id", "parent_asin").toDF(
        "product_id", "leader"
    )
    products = (
        reviews.select("product_id").distinct().join(components, "product_id", "left")
    )
    members = materialize(
        products.withColumn("leader", F.coalesce("leader", "product_id"))
    )
    groups = members.groupBy("leader").agg(
        F.min("product_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return spread_join(members, groups, ["leader"], ["product_id"]).drop("leader")
