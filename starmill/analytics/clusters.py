"""Behavioural segmentation of reviewers using k-means instead of fixed thresholds."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starmill.functions.classes import reviewer_type
from starmill.models.reviewers import build_reviewer_profiles, tenure_days
from starmill.storage.scratch import materialize


def cluster_reviewers(
    reviews: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each reviewer id with its ``cluster_id``, rule-based type and clustering inputs.

    Clusters are numbered from 1 in ascending order of activity. Long-tailed features are
    log-transformed, all features are standardised, and missing values are imputed with the mean.
    """
    profiles = build_reviewer_profiles(reviews).select(
        "reviewer_id",
        reviewer_type(F.col("unique_products_reviewed")).alias("reviewer_type"),
        "total_reviews",
        tenure_days().alias("reviewer_tenure_days"),
        "avg_rating",
        "avg_review_length",
        "avg_helpful_votes_per_review",
    )
    features = _clustering_features()
    observation = Observation()
    profiles = materialize(
        profiles.observe(
            observation,
            F.count("*").alias("reviewers"),
            *(
                F.avg(feature).alias(f"{name}_mean")
                for name, feature in features.items()
            ),
            *(
                F.stddev_pop(feature).alias(f"{name}_spread")
                for name, feature in features.items()
            ),
        )
    )
    stats = observation.get
    standardised = (
        F.coalesce(
            (feature - stats[f"{name}_mean"]) / (stats[f"{name}_spread"] or 1.0),
            F.lit(0.0),
        )
        for name, feature in features.items()
    )
    points = profiles.withColumn("features", array_to_vector(F.array(*standardised)))
    clustered = (
        _assign_clusters(points, num_clusters, seed)
        if stats["reviewers"]
        else points.withColumn("cluster_id", F.lit(1))
    )
    return clustered.select("reviewer_id", "cluster_id", *profiles.columns[1:])


def _assign_clusters(points: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    model = KMeans(k=num_clusters, seed=seed).fit(points)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    return model.transform(points).withColumn(
        "cluster_id", F.lit(cluster_ids)[F.col("prediction")]
    )


def _clustering_features() -> dict[str, Column]:
    return {
        "activity": F.log("total_reviews"),
        "tenure": F.log1p("reviewer_tenure_days"),
        "rating": F.col("avg_rating"),
        "length": F.log1p("avg_review_length"),
        "votes": F.asinh("avg_helpful_votes_per_review"),
    }
