"""The product mart and its monthly trends.

Reviews are scanned once and pre-aggregated into additive *totals* per product and month. Overall statistics
and trends both derive from these totals, so window functions process at most one row per product and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.statistics import safe_divide, round_statistic

# Maps each per-review mart column to its numerator; the denominator is the product's review count.
PER_REVIEW_METRICS = {
    "positive_review_ratio": "positive_reviews",
    "negative_review_ratio": "negative_reviews",
    "avg_helpful_votes_per_review": "total_helpful_votes",
}

# Maps each total to the aggregate function that merges its partial values.
TOTAL_AGGREGATIONS = {
    "review_count": F.sum,
    "rating_sum": F.sum,
    "rating_count": F.sum,
    "positive_reviews": F.sum,
    "negative_reviews": F.sum,
    "total_helpful_votes": F.sum,
    "first_review_date": F.min,
    "last_review_date": F.max,
    "length_sum": F.sum,
    "length_count": F.sum,
}

MONTH_RATING_COLUMNS = ("latest_month_rating", "previous_month_rating")

# State stored in an incremental mart: the compacted totals, and the time of the load that set the product's category.
INCREMENTAL_STATE_COLUMNS = ("_totals", "_loaded_at")


def compute_core_metrics(reviews: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the mart's four core metrics per product and ``group_columns``, without reading review text."""
    return reviews.groupBy("product_id", *group_columns).agg(
        F.count("*").alias("review_count"),
        F.avg("overall_rating").alias("avg_rating"),
        F.sum("helpful_vote").alias("total_helpful_votes"),
        F.max("review_time").alias("last_review_date"),
    )


def aggregate_review_totals(reviews: DataFrame, period_column: str) -> DataFrame:
    """Aggregate additive totals per product and ``period_column``. ``reviews`` may be a streaming DataFrame."""
    return reviews.groupBy("product_id", period_column).agg(
        F.count("*").alias("review_count"),
        F.sum("overall_rating").alias("rating_sum"),
        F.count("overall_rating").alias("rating_count"),
        F.count_if(F.col("sentiment") == "positive").alias("positive_reviews"),
        F.count_if(F.col("sentiment") == "negative").alias("negative_reviews"),
        F.sum("helpful_vote").alias("total_helpful_votes"),
        F.min("review_time").alias("first_review_date"),
        F.max("review_time").alias("last_review_date"),
        F.sum("review_length").alias("length_sum"),
        F.count("review_length").alias("length_count"),
    )


def aggregate_monthly_totals(reviews: DataFrame) -> DataFrame:
    """Aggregate totals per product and month. Undated reviews fall into a null month, which ranks as the latest."""
    return aggregate_review_totals(reviews, "review_month")


def mean_rating() -> Column:
    """Return the mean rating expression for a row of totals."""
    return safe_divide(F.col("rating_sum"), F.col("rating_count"))


def compute_product_statistics(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Roll up totals to one row of statistics per product."""
    return totals.groupBy("product_id").agg(
        *(expr.alias(name) for name, expr in _statistics_aggregations().items()),
        *extra_aggs,
    )


def summarise_months(monthly_totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Apply ``compute_product_statistics`` to monthly totals, adding the ratings of the two latest months."""
    return compute_product_statistics(
        _with_recency_rank(monthly_totals), *_month_ratings(), *extra_aggs
    )


def select_mart_columns(summary: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the mart columns from statistics that include the month ratings and ``product_category``."""
    return summary.select(
        "product_id",
        "product_category",
        *_statistics_aggregations(),
        *(
            safe_divide(F.col(numerator), F.col("review_count")).alias(name)
            for name, numerator in PER_REVIEW_METRICS.items()
        ),
        *MONTH_RATING_COLUMNS,
        *extra_columns,
    )


def product_mart(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Build the full mart, with one row per reviewed product in the ``products`` dimension."""
    return select_mart_columns(
        summarise_months(aggregate_monthly_totals(reviews)).join(products, "product_id")
    )


def build_incremental_mart(
    reviews: DataFrame, products: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Build mart rows with ``INCREMENTAL_STATE_COLUMNS``, so that later reviews can be merged into them.

    ``existing`` holds previously built rows for the products in ``reviews``; their totals are merged in.
    """
    monthly_totals = aggregate_monthly_totals(reviews)
    if existing is not None:
        existing_totals = existing.select(
            "product_id", F.inline(F.array_compact("_totals"))
        )
        merge_aggs = (
            agg_func(name).alias(name) for name, agg_func in TOTAL_AGGREGATIONS.items()
        )
        monthly_totals = (
            existing_totals.unionByName(monthly_totals)
            .groupBy("product_id", "review_month")
            .agg(*merge_aggs)
        )
    summary = summarise_months(
        monthly_totals, _compact_monthly_totals().alias("_totals")
    )
    return select_mart_columns(
        summary.join(products, "product_id"), *INCREMENTAL_STATE_COLUMNS
    )


def filter_affected_products(mart: DataFrame, reviews: DataFrame) -> DataFrame:
    """Filter the mart to the products that appear in ``reviews``."""
    return mart.join(reviews.select("product_id").distinct(), "product_id", "left_semi")


def compute_monthly_trends(reviews: DataFrame) -> DataFrame:
    """Compute each product's monthly mean rating, along with the rating of its previous month with reviews."""
    monthly_ratings = aggregate_monthly_totals(reviews).select(
        "product_id",
        "review_month",
        "review_count",
        mean_rating().alias("monthly_avg_rating"),
    )
    month_window = Window.partitionBy("product_id").orderBy(
        F.asc_nulls_last("review_month")
    )
    return monthly_ratings.withColumn(
        "previous_month_rating", F.lag("monthly_avg_rating").over(month_window)
    )


def compute_rating_changes(reviews: DataFrame) -> DataFrame:
    """Compute each product's latest month, the ratings of its two latest months and their difference."""
    latest_month = F.max(F.when(F.col("_recency") == 1, F.col("review_month"))).alias(
        "latest_month"
    )
    ratings = (
        _with_recency_rank(aggregate_monthly_totals(reviews))
        .groupBy("product_id")
        .agg(latest_month, *_month_ratings())
    )
    change = round_statistic(
        F.col("latest_month_rating") - F.col("previous_month_rating")
    )
    return ratings.withColumn("rating_change", change)


def _statistics_aggregations() -> dict[str, Column]:
    return {
        "review_count": F.sum("review_count"),
        "avg_rating": safe_divide(F.sum("rating_sum"), F.sum("rating_count")),
        "positive_reviews": F.sum("positive_reviews"),
        "negative_reviews": F.sum("negative_reviews"),
        "total_helpful_votes": F.sum("total_helpful_votes"),
        "first_review_date": F.min("first_review_date"),
        "last_review_date": F.max("last_review_date"),
        "avg_review_length": safe_divide(F.sum("length_sum"), F.sum("length_count")),
    }


def _compact_monthly_totals() -> Column:
    """Return an aggregate that compacts a product's monthly totals into at most three buckets.

    Rating totals get one bucket for each of the two latest months and one for all older months, since new
    reviews can never move an older month back into the latest two. All other totals go in the latest bucket.
    """
    bucket_count = len(MONTH_RATING_COLUMNS) + 1

    def build_bucket(recency: int) -> Column:
        is_in_bucket = F.least("_recency", F.lit(bucket_count)) == recency
        totals = {
            name: F.when(F.lit(recency == 1), agg_func(name))
            for name, agg_func in TOTAL_AGGREGATIONS.items()
        }
        totals |= {
            name: F.sum(F.when(is_in_bucket, F.col(name)))
            for name in ("rating_sum", "rating_count")
        }
        totals["review_month"] = F.max(F.when(is_in_bucket, F.col("review_month")))
        return F.when(
            F.count("*") >= recency,
            F.struct(*(total.alias(name) for name, total in totals.items())),
        )

    return F.array(*map(build_bucket, range(1, bucket_count + 1)))


def _with_recency_rank(monthly_totals: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy("product_id").orderBy(
        F.desc_nulls_first("review_month")
    )
    return monthly_totals.withColumn("_recency", F.row_number().over(recency_window))


def _month_ratings() -> list[Column]:
    return [
        F.max(F.when(F.col("_recency") == recency, mean_rating())).alias(name)
        for recency, name in enumerate(MONTH_RATING_COLUMNS, start=1)
    ]
