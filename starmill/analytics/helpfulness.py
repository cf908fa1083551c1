"""Regression models of review helpfulness."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.statistics import safe_divide

# Maps each coefficient of the helpful-vote regression to its feature column.
VOTE_FEATURES = {
    "rating_weight": "overall_rating",
    "length_weight": "review_length",
    "verified_weight": "verified_purchase",
}

# Features are treated as collinear if the determinant of their correlation matrix is below this.
SINGULARITY_THRESHOLD = 1e-12

RIDGE_PENALTY = 1.0
NEWTON_ITERATIONS = 50


def fit_helpfulness(staged: DataFrame) -> dict[str, float]:
    """Fit a logistic regression of ``is_helpful`` and return each feature's weight.

    The features have low cardinality, so Spark aggregates any input to exact counts for at most 2,000
    combinations. Fitting on these is equivalent to fitting on the rows, takes one pass and is deterministic.
    """
    features = _helpfulness_features()
    grouped_counts = staged.groupBy(
        *(value.alias(name) for name, value in features.items())
    ).agg(F.count("*"), F.count_if("is_helpful"))
    training_data = np.array(sorted(grouped_counts.collect()), dtype=float).reshape(
        -1, len(features) + 2
    )
    design_matrix = training_data[:, :-2]
    row_counts = training_data[:, -2]
    helpful_counts = training_data[:, -1]
    weights = np.zeros(len(features))
    for _ in range(NEWTON_ITERATIONS):
        probs = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = (
            design_matrix.T @ (helpful_counts - row_counts * probs)
            - RIDGE_PENALTY * weights
        )
        hessian = (
            design_matrix.T * row_counts * probs * (1 - probs)
        ) @ design_matrix + RIDGE_PENALTY * np.eye(len(features))
        weights += np.linalg.solve(hessian, gradient)
    return dict(zip(features, weights.tolist(), strict=True))


def helpful_probability(weights: Mapping[str, float]) -> Column:
    """Return the probability that a staged row gets a helpful vote. Never null; does not use actual votes."""
    log_odds = sum(
        weights[name] * value for name, value in _helpfulness_features().items()
    )
    return 1 / (1 + F.exp(-log_odds))


def fit_vote_regression(reviews: DataFrame) -> DataFrame:
    """Fit a least-squares regression of helpful votes on rating, length and verified purchase per category.

    Means and covariances come from a single aggregation, and Cramer's rule solves the three normal equations.
    The coefficients are null if there is no unique solution.
    """
    feature_cols = list(VOTE_FEATURES.values())
    model_cols = [*feature_cols, "helpful_vote"]
    complete_rows = reviews.select(
        "category", *(F.col(name).cast("double") for name in model_cols)
    ).dropna(subset=model_cols)
    moments = complete_rows.groupBy("category").agg(
        F.count("*").alias("review_count"),
        F.least(*(F.min(name) < F.max(name) for name in feature_cols)).alias(
            "all_vary"
        ),
        *(F.avg(name).alias(f"mean_{name}") for name in model_cols),
        *(
            F.covar_pop(a, b).alias(f"{a}_with_{b}")
            for a, b in combinations_with_replacement(sorted(model_cols), 2)
        ),
    )

    def covariance(*pair: str) -> Column:
        return F.col("_with_".join(sorted(pair)))

    def determinant(replaced_col: str | None = None) -> Column:
        columns = [
            "helpful_vote" if name == replaced_col else name for name in feature_cols
        ]
        (a, b, c), (d, e, f), (g, h, i) = (
            [covariance(row, column) for column in columns] for row in feature_cols
        )
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    rating_var, length_var, verified_var = (
        covariance(name, name) for name in feature_cols
    )
    has_unique_solution = F.col("all_vary") & (
        determinant() > SINGULARITY_THRESHOLD * rating_var * length_var * verified_var
    )
    coefficients = moments.withColumn(
        "determinant", F.when(has_unique_solution, determinant())
    ).withColumns(
        {
            weight: safe_divide(determinant(name), F.col("determinant"))
            for weight, name in VOTE_FEATURES.items()
        }
    )
    mean_contribution = sum(
        F.col(weight) * F.col(f"mean_{name}") for weight, name in VOTE_FEATURES.items()
    )
    intercept = (F.col("mean_helpful_vote") - mean_contribution).alias("intercept")
    return coefficients.select("category", "review_count", intercept, *VOTE_FEATURES)


def _helpfulness_features() -> dict[str, Column]:
    has_text = F.trim("review_text") != ""
    # log2(length in code points / 128), rounded down to a multiple of 0.25.
    log_length = F.when(has_text, F.floor(F.log2("review_length") * 4) / 4 - 7)
    features = {
        "constant": F.lit(1),
        "has_text": has_text,
        "length": log_length,
        "length_if_long": F.greatest(log_length, F.lit(0)),
        "has_images": F.col("images").contains("{"),
        "verified": F.col("verified_purchase"),
        "lowest_rating": F.col("overall_rating") <= 1,
        "highest_rating": F.col("overall_rating") >= 5,
    }
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in features.items()
    }
