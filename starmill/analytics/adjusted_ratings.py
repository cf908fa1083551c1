"""Product ratings adjusted for reviewer bias.

Each rating is modelled as the global mean plus a reviewer offset and a product offset, fitted by
L2-regularised least squares. Eliminating the reviewer offsets leaves the linear system
``(weight - L'L) offsets = excess`` over products, where ``L`` is a sparse reviewer-product matrix.
It is solved with the Chronopoulos and Gear (1989) variant of conjugate gradients, which needs one
Spark job per iteration. Vectors stay in DataFrames; only three scalars per iteration reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.statistics import safe_divide
from starmill.operators.joins import (
    explode_salts,
    salt_bucket_count,
    row_salt,
    spread_join,
)
from starmill.session import get_shuffle_partitions
from starmill.settings import MAX_RATING, MIN_RATING
from starmill.storage.scratch import ScratchScope, materialize

MAX_ITERATIONS = 500

_OTHER_SIDE = {"product": "reviewer", "reviewer": "product"}


def compute_adjusted_ratings(
    reviews: DataFrame, penalty: float = 5.0, tolerance: float = 1e-9
) -> DataFrame:
    """Return the count, mean and adjusted rating (global mean plus offset) per product with valid ratings.

    Every adjusted rating is within ``tolerance`` of the exact solution.
    """
    pairs = (
        reviews.filter(F.col("overall_rating").between(MIN_RATING, MAX_RATING))
        .groupBy("reviewer_id", "product_id")
        .agg(F.count("*").alias("ratings"), F.sum("overall_rating").alias("stars"))
    )
    with ScratchScope(reviews.sparkSession) as scratch:
        pairs, metrics = scratch.keep_measured(
            pairs, mean=safe_divide(F.sum("stars"), F.sum("ratings"))
        )
        mean = metrics["mean"] or 0.0
        reviewers, products = (
            scratch.keep(_aggregate_entity_totals(pairs, side, mean, penalty))
            for side in ("reviewer", "product")
        )
        links = spread_join(pairs, reviewers, ["reviewer_id"], ["product_id"])
        links = scratch.keep(
            _build_weighted_edges(
                spread_join(
                    links, products, ["product_id"], ["reviewer"], sized_by=pairs
                )
            )
        )
        with _gram_operator(links) as apply_gram:
            solution = _solve_offsets(
                scratch.keep(_init_solver_state(products, links, penalty)),
                apply_gram,
                tolerance,
                scratch,
            )
        return materialize(
            products.join(solution, "product").select(
                "product_id",
                F.col("product_ratings").alias("rated_reviews"),
                F.col("product_mean").alias("avg_rating"),
                (F.col("offset") + mean).alias("adjusted_rating"),
            )
        )


def _aggregate_entity_totals(
    pairs: DataFrame, side: str, mean: float, penalty: float
) -> DataFrame:
    """Aggregate totals per reviewer or product and add a numeric surrogate key for cheaper joins.

    The keys are non-deterministic, so the result must be materialized before use.
    """
    rating_count = F.sum("ratings")
    rating_sum = F.sum("stars")
    aggregations = {
        "ratings": rating_count,
        "mean": rating_sum / rating_count,
        "weight": rating_count + penalty,
        "excess": rating_sum - mean * rating_count,
        "slices": salt_bucket_count(F.count("*")),
    }
    totals = pairs.groupBy(f"{side}_id").agg(
        *(expr.alias(f"{side}_{name}") for name, expr in aggregations.items())
    )
    return totals.withColumn(side, F.monotonically_increasing_id())


def _build_weighted_edges(pairs: DataFrame) -> DataFrame:
    """Compute the entries of ``L`` as ``strength`` from pairs joined to their reviewer and product totals."""
    share = F.col("ratings") / F.col("reviewer_weight")
    return pairs.select(
        "reviewer",
        "reviewer_slices",
        "product",
        "product_slices",
        F.sqrt(share * F.col("ratings")).alias("strength"),
        share.alias("share"),
        (share * F.col("reviewer_excess")).alias("explained"),
    )


def _init_solver_state(
    products: DataFrame, links: DataFrame, penalty: float
) -> DataFrame:
    """Build the initial solver state: one equation per product, with all offsets set to zero."""
    edge_totals = links.groupBy("product").agg(
        F.sum(F.col("strength") ** 2).alias("own_coupling"),
        F.sum("share").alias("share"),
        F.sum("explained").alias("explained"),
    )
    return products.join(edge_totals, "product").select(
        "product",
        "product_slices",
        F.col("product_weight").alias("weight"),
        (F.col("product_weight") - F.col("own_coupling")).alias("diagonal"),
        (penalty * (1 + F.col("share"))).alias("row_sum"),
        (F.col("product_excess") - F.col("explained")).alias("residual"),
        *(
            F.lit(0.0).alias(name)
            for name in ("offset", "direction", "direction_image")
        ),
    )


@contextmanager
def _gram_operator(links: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that multiplies a per-product ``value`` vector by the Gram matrix ``L'L``.

    The edges are partitioned once per side, with hot keys salted, so each iteration shuffles only
    vectors. Lost cache blocks are recomputed from the materialized edges.
    """
    edges_by_side = {
        side: links.select(
            side,
            row_salt(F.col(f"{side}_slices"), other).alias("slice"),
            other,
            f"{other}_slices",
            "strength",
        )
        .repartition(get_shuffle_partitions(links.sparkSession), side, "slice")
        .sortWithinPartitions(side, "slice")
        .persist()
        for side, other in _OTHER_SIDE.items()
    }

    def apply_gram(vector: DataFrame) -> DataFrame:
        for side, other in _OTHER_SIDE.items():
            salted = vector.select(
                side, explode_salts(F.col(f"{side}_slices")).alias("slice"), "value"
            )
            grouped = (
                edges_by_side[side]
                .join(salted, [side, "slice"])
                .groupBy(other, f"{other}_slices")
            )
            vector = grouped.agg(
                F.sum(F.col("strength") * F.col("value")).alias("value")
            )
        return vector.select("product", F.col("value").alias("coupled"))

    try:
        yield apply_gram
    finally:
        for cached in edges_by_side.values():
            cached.unpersist()


def _solve_offsets(
    state: DataFrame,
    apply_gram: Callable[[DataFrame], DataFrame],
    tolerance: float,
    scratch: ScratchScope,
) -> DataFrame:
    """Run conjugate gradients until ``offset`` converges. ``*_image`` columns hold matrix-vector products.

    The inverse of the system matrix is entrywise non-negative, so each offset's error is bounded
    by the maximum ratio of an absolute residual to its row sum.
    """
    value = F.col("value")
    residual = F.col("residual")
    prev_rho = step_size = None
    for _ in range(MAX_ITERATIONS):
        preconditioned = state.withColumn("value", residual / F.col("diagonal"))
        value_image = F.col("weight") * value - F.col("coupled")
        state, metrics = scratch.keep_measured(
            preconditioned.join(apply_gram(preconditioned), "product")
            .withColumn("value_image", value_image)
            .drop("coupled"),
            progress=F.sum(value * residual),
            curvature=F.sum(value * F.col("value_image")),
            error=F.max(F.abs(residual) / F.col("row_sum")),
        )
        if (metrics["error"] or 0.0) <= tolerance:
            return state
        rho = metrics["progress"]
        beta = rho / prev_rho if step_size else 0.0
        step_size = rho / (
            metrics["curvature"] - (beta * rho / step_size if step_size else 0.0)
        )
        prev_rho = rho
        direction = value + beta * F.col("direction")
        direction_image = F.col("value_image") + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_image,
                "offset": F.col("offset") + step_size * direction,
                "residual": residual - step_size * direction_image,
            }
        )
    raise ArithmeticError(f"the offsets did not settle within {MAX_ITERATIONS} steps")
