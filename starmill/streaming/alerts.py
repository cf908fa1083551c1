"""Alerts for incoming reviews whose helpful votes are outliers relative to their product's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmill.functions.statistics import is_outlier, safe_divide, z_score
from starmill.functions.times import timestamp_literal
from starmill.operators.joins import spread_join
from starmill.settings import MIN_REVIEW_COUNT, OUTLIER_Z_THRESHOLD
from starmill.storage.scratch import ScratchScope
from starmill.storage.table import Table
from starmill.streaming.runner import for_each_batch, is_batch_committed

VOTE_COLUMNS = ("category", "review_id", "product_id", "helpful_vote", "_loaded_at")

# Each product's history is stored as four exact sums, so results do not depend on batch boundaries. The
# latest load's contribution is tracked separately, as more rows with that load time may still arrive.
SUM_COLUMNS = ("reviews", "votes", "total", "squares")
_SUMS_SCHEMA = (
    "reviews bigint, votes bigint, total decimal(38, 0), squares decimal(38, 0)"
)
VOTE_HISTORY_SCHEMA = f"product_id string, {_SUMS_SCHEMA}, last_load timestamp_ntz, last struct<{_SUMS_SCHEMA}>"


def alert_on_vote_outliers(
    reviews_df: DataFrame, history: Table, alerts: Table
) -> DataStreamWriter:
    """Append an alert for each review whose helpful votes are an outlier against its product's earlier loads.

    A batch may contain any number of loads, and may continue the previous batch's last load. A late
    review from an older load is compared with all loads before its product's latest. ``history`` uses
    ``VOTE_HISTORY_SCHEMA`` and is keyed by product. Alerts are committed first and both commits record
    the batch ID, so a restart neither loses nor duplicates alerts.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(history, batch_id):
            return
        with ScratchScope(history.spark) as scratch:
            running_sums_df = scratch.keep(
                _compute_running_sums(history.read(), batch_df)
            )
            if not is_batch_committed(alerts, batch_id):
                alerts.append(
                    _detect_vote_outliers(batch_df, running_sums_df), batch_id=batch_id
                )
            history.upsert(
                running_sums_df.filter(F.col("next_load").isNull()), batch_id=batch_id
            )

    return for_each_batch(reviews_df.select(*VOTE_COLUMNS), alerts, process_batch)


def _compute_running_sums(history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Compute running sums for the batch's products, before each ``next_load`` and after the latest load.

    The batch is pre-aggregated to one row per product and load before the window sorts it.
    """
    vote = F.coalesce(F.col("helpful_vote").cast("bigint"), F.lit(0))
    incoming_df = batch_df.select(
        "product_id",
        "_loaded_at",
        F.lit(1).alias("reviews"),
        F.col("helpful_vote").isNotNull().cast("int").alias("votes"),
        vote.alias("total"),
        (vote * vote).alias("squares"),
    )
    affected_history_df = history_df.join(
        batch_df.select("product_id").distinct(), "product_id", "left_semi"
    )
    prior_sums = F.struct(
        timestamp_literal(None),
        *(F.col(name) - F.col("last")[name] for name in SUM_COLUMNS),
    )
    last_load_sums = F.struct(
        "last_load", *(F.col("last")[name] for name in SUM_COLUMNS)
    )
    history_sums = F.array(
        *(
            sums.cast(f"struct<_loaded_at timestamp_ntz, {_SUMS_SCHEMA}>")
            for sums in (prior_sums, last_load_sums)
        )
    )
    combined_df = affected_history_df.select(
        "product_id", F.inline(history_sums)
    ).unionByName(incoming_df)
    load_sums_df = combined_df.groupBy("product_id", "_loaded_at").agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )
    load_window = Window.partitionBy("product_id").orderBy(
        F.asc_nulls_first("_loaded_at")
    )
    cumulative_window = load_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return load_sums_df.withColumn("last", F.struct(*SUM_COLUMNS)).select(
        "product_id",
        F.lead("_loaded_at").over(load_window).alias("next_load"),
        F.col("_loaded_at").alias("last_load"),
        "last",
        *(F.sum(name).over(cumulative_window).alias(name) for name in SUM_COLUMNS),
    )


def _detect_vote_outliers(batch_df: DataFrame, running_sums_df: DataFrame) -> DataFrame:
    score = z_score(
        F.col("helpful_vote") - F.col("centre"), F.col("mean"), F.col("deviation")
    ).alias("z_score")
    scored_df = spread_join(
        batch_df,
        _compute_baselines(running_sums_df),
        ["product_id", "_loaded_at"],
        ["review_id"],
    ).select(
        "category", "review_id", "product_id", "helpful_vote", "history_count", score
    )
    return scored_df.filter(is_outlier(F.col("z_score"), OUTLIER_Z_THRESHOLD))


def _compute_baselines(running_sums_df: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of prior votes per product and load with enough history.

    Votes are shifted by ``centre``, an integer near their mean, to avoid catastrophic cancellation.
    """
    count, total = F.col("votes"), F.col("total")
    centre = safe_divide(total, count).cast("bigint")
    shifted_sum = total - centre.cast("decimal(11, 0)") * count
    shifted_sum_squares = F.col("squares") - centre * (total + shifted_sum)
    return running_sums_df.filter(F.col("reviews") > MIN_REVIEW_COUNT).select(
        "product_id",
        F.col("next_load").alias("_loaded_at"),
        F.col("reviews").alias("history_count"),
        centre.alias("centre"),
        safe_divide(shifted_sum, count).alias("mean"),
        F.sqrt(
            safe_divide(
                shifted_sum_squares.cast("double")
                - safe_divide(shifted_sum * shifted_sum, count),
                count - 1,
            )
        ).alias("deviation"),
    )
