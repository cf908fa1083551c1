"""Tests for jobs with no SQL equivalent: compare sketches to exact results and models to brute-force solutions."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmill.analytics import sketches
from starmill.plans import analytics as jobs
from tests.support import (
    assert_same_rows,
    make_raw_review,
    to_sorted_tuples,
    write_inputs,
)

LATER_LOAD_TIME = datetime(2024, 6, 1)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def read_raw_reviews(input_dir):
    return pq.read_table(f"{input_dir}/raw_reviews.parquet").to_pylist()


def read_reviews_with_asin(input_dir):
    return [row for row in read_raw_reviews(input_dir) if row["asin"] is not None]


def has_valid_rating(row):
    return 1 <= (row["overall_rating"] or 0) <= 5


def test_approx_distinct_counts_are_within_tolerance_for_each_period(spark, input_dir):
    rows_by_period = defaultdict(list)
    for row in read_reviews_with_asin(input_dir):
        review_time = row["review_time"]
        for label in [
            "all",
            *([f"{review_time:%Y}", f"{review_time:%Y-%m}"] if review_time else []),
        ]:
            rows_by_period[row["category"], label].append(row)
    estimates = jobs.approx_distinct_reviewers(spark, input_dir).collect()
    assert {
        (row.category, row.period_label): row.review_count for row in estimates
    } == {period: len(rows) for period, rows in rows_by_period.items()}
    for category, label, _, *estimated in estimates:
        exact = [
            len({row[column] for row in rows_by_period[category, label]})
            for column in ("user_id", "asin")
        ]
        assert estimated == pytest.approx(exact, rel=0.05)


def test_approx_vote_medians_are_within_rank_tolerance(spark, input_dir):
    votes_by_user = defaultdict(list)
    for row in read_reviews_with_asin(input_dir):
        votes_by_user[row["user_id"]] += (
            [] if row["helpful_vote"] is None else [row["helpful_vote"]]
        )
    estimates = jobs.approx_reviewer_medians(spark, input_dir).collect()
    assert {row.reviewer_id: row.vote_count for row in estimates} == {
        user: len(votes) for user, votes in votes_by_user.items()
    }
    for user, count, median in estimates:
        votes = np.array(votes_by_user[user])
        assert (
            min(np.mean(votes <= median), np.mean(votes >= median)) >= 0.49
            if count
            else median is None
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, input_dir):
    values_by_group = defaultdict(list)
    for row in read_reviews_with_asin(input_dir):
        if row["review_text"] is not None:
            values_by_group[row["category"], "review_length"].append(
                len(row["review_text"])
            )
        if row["helpful_vote"] is not None:
            values_by_group[row["category"], "helpful_vote"].append(row["helpful_vote"])
    estimates = to_sorted_tuples(jobs.approx_review_quantiles(spark, input_dir))
    assert [row[:4] for row in estimates] == [
        (*group, percentile, len(values_by_group[group]))
        for group in sorted(values_by_group)
        for percentile in (50, 90, 99)
    ]
    for category, metric, percentile, _, estimate in estimates:
        values = np.array(values_by_group[category, metric])
        assert (
            100 * np.mean(values <= estimate) >= percentile - 0.1
            and 100 * np.mean(values >= estimate) >= 99.9 - percentile
        )


def test_approx_quantiles_stay_accurate_when_input_exceeds_sketch_size(spark):
    row_count = 1_000_000
    df = spark.range(0, row_count, 1, 12).withColumns(
        {"group": F.lit("all"), "empty": F.lit(None).cast("int")}
    )
    estimates = (
        sketches.estimate_quantiles(df, "group", ["id", "empty"], [50, 99])
        .select("pct", "estimate")
        .collect()
    )
    assert dict(estimates) == pytest.approx(
        {50: 0.5 * row_count, 99: 0.99 * row_count}, abs=0.002 * row_count
    )
    assert len(estimates) == 2


def test_heavy_hitters_are_exact_on_small_input(spark, input_dir):
    counts = Counter(row["asin"] for row in read_reviews_with_asin(input_dir))
    expected = [
        (product, count, counts.total())
        for product, count in counts.items()
        if count * 200 >= counts.total()
    ]
    assert_same_rows(jobs.approx_heavy_products(spark, input_dir), expected)


def test_heavy_hitters_are_found_when_cardinality_far_exceeds_sketch_size(spark):
    row_count, row_id = 600_000, F.col("id")
    product = (
        F.when(row_id % 200 == 0, "scattered")
        .when(row_id < 200_000, "dominant")
        .when(row_id >= row_count - 2_300, "too small")
        .otherwise(row_id.cast("string"))
    )
    heavy_hitters = sketches.find_frequent_products(
        spark.range(0, row_count, 1, 12).select(product.alias("product_id"))
    ).collect()
    estimates = {row.product_id: row.estimated_reviews for row in heavy_hitters}
    assert estimates == pytest.approx(
        {"scattered": 3_000, "dominant": 199_000}, abs=0.0003 * row_count
    )


def test_vote_regression_matches_least_squares(spark, input_dir):
    complete_cases = defaultdict(list)
    for row in read_reviews_with_asin(input_dir):
        rating, text, verified, votes = (
            row[name]
            for name in (
                "overall_rating",
                "review_text",
                "verified_purchase",
                "helpful_vote",
            )
        )
        if None not in (rating, text, verified, votes):
            complete_cases[row["category"]].append(
                (1, rating, len(text), verified, votes)
            )
    expected = []
    for category, rows in complete_cases.items():
        matrix = np.array(rows, dtype=float)
        expected.append(
            (category, len(rows), *np.linalg.lstsq(matrix[:, :-1], matrix[:, -1])[0])
        )
    assert_same_rows(jobs.helpful_vote_drivers(spark, input_dir), expected)


def test_vote_regression_is_null_without_unique_solution(spark, tmp_path):
    inputs = {
        "few": [(1, 5, True), (2, 9, False), (4, 2, True)],
        "constant": [(3.7, length, length % 2 == 0) for length in range(9)],
        "dependent": [
            (rating, 3 * rating + 7 * verified, verified)
            for rating in range(5)
            for verified in (True, False)
        ],
    }
    rows = [
        make_raw_review(
            str(votes),
            category=category,
            overall_rating=rating,
            review_text="x" * length,
            verified_purchase=verified,
            helpful_vote=votes,
        )
        for category in inputs
        for votes, (rating, length, verified) in enumerate(inputs[category])
    ]
    coefficients = jobs.helpful_vote_drivers(
        spark, write_inputs(tmp_path, raw_reviews=rows)
    )
    assert_same_rows(
        coefficients,
        [
            (category, len(samples), None, None, None, None)
            for category, samples in inputs.items()
        ],
    )


def assert_adjusted_ratings_are_minimal(spark, input_dir):
    rated_reviews = [
        row for row in read_reviews_with_asin(input_dir) if has_valid_rating(row)
    ]
    global_mean = np.mean([row["overall_rating"] for row in rated_reviews])
    bias_index = {}
    ratings_by_product = defaultdict(list)
    index_pairs = [
        [
            bias_index.setdefault((column, row[column]), len(bias_index))
            for column in ("user_id", "asin")
        ]
        for row in rated_reviews
    ]
    normal_matrix = 5 * np.eye(len(bias_index))
    residual_sums = np.zeros(len(bias_index))
    for pair, row in zip(index_pairs, rated_reviews, strict=True):
        normal_matrix[np.ix_(pair, pair)] += 1
        residual_sums[pair] += row["overall_rating"] - global_mean
        ratings_by_product[row["asin"]].append(row["overall_rating"])
    biases = np.linalg.solve(normal_matrix, residual_sums)
    expected = [
        (
            asin,
            len(ratings),
            np.mean(ratings),
            global_mean + biases[bias_index["asin", asin]],
        )
        for asin, ratings in ratings_by_product.items()
    ]
    assert_same_rows(jobs.reviewer_adjusted_ratings(spark, input_dir), expected)


def test_adjusted_ratings_match_direct_solution(spark, sample_dir):
    assert_adjusted_ratings_are_minimal(spark, sample_dir)


def test_adjusted_ratings_match_direct_solution_with_salted_hot_keys(
    spark, awkward_dir, as_if_large
):
    assert_adjusted_ratings_are_minimal(spark, awkward_dir)


def test_sentiment_model_meets_recall_threshold_on_holdout(spark, sample_dir):
    predictions = jobs.sentiment_from_text(spark, sample_dir).collect()
    holdout = [
        row
        for row in read_raw_reviews(sample_dir)
        if row["_loaded_at"] >= LATER_LOAD_TIME or not has_valid_rating(row)
    ]
    assert_same_rows(
        [row[:2] for row in predictions],
        [(row["category"], row["review_id"]) for row in holdout],
    )
    recalls = [
        np.mean(
            [
                row.predicted_sentiment == label
                for row in predictions
                if row.rating_sentiment == label
            ]
        )
        for label in ("positive", "neutral", "negative")
    ]
    assert np.mean(recalls) >= 0.7


def test_sentiment_model_uses_only_text_and_trains_only_on_earlier_reviews(
    spark, tmp_path
):
    training_ratings = {"superb": 5, "passable": 3, "dreadful": 1}
    rows = [
        make_raw_review(text, review_text=text, overall_rating=rating)
        for text, rating in training_ratings.items()
    ]
    expected = {
        "SUPERB!": "positive",
        "x " * 20_000 + "dreadful": "negative",
        "unheard": "neutral",
        None: "neutral",
    }
    rows += [
        make_raw_review(
            str(n), review_text=text, overall_rating=1, _loaded_at=LATER_LOAD_TIME
        )
        for n, text in enumerate(expected)
    ]
    predictions = to_sorted_tuples(
        jobs.sentiment_from_text(spark, write_inputs(tmp_path, raw_reviews=rows))
    )
    assert [row[-1] for row in predictions] == list(expected.values())


def test_helpfulness_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    predictions = jobs.helpful_review_model(spark, sample_dir).collect()
    scores = np.array([row.helpful_probability for row in predictions])
    is_helpful = np.array([row.is_helpful for row in predictions])
    assert (
        np.sign(np.subtract.outer(scores[is_helpful], scores[~is_helpful])).mean() + 1
    ) / 2 >= 0.7
    assert scores.mean() == pytest.approx(is_helpful.mean(), abs=0.04)


def test_helpfulness_scores_are_independent_of_row_order_and_holdout_votes(
    spark, awkward_dir, tmp_path
):
    modified_rows = [
        {**row, "helpful_vote": 9} if row["_loaded_at"] >= LATER_LOAD_TIME else row
        for row in read_raw_reviews(awkward_dir)
    ]
    scores, rerun_scores = (
        to_sorted_tuples(jobs.helpful_review_model(spark, folder).drop("is_helpful"))
        for folder in (
            awkward_dir,
            write_inputs(tmp_path, raw_reviews=modified_rows[::-1]),
        )
    )
    assert scores == rerun_scores and all(0 <= score <= 1 for *_, score in scores)


def test_clustering_separates_frequent_reviewers_from_one_time_critics(spark, tmp_path):
    rows = [
        make_raw_review(f"critic{n}", overall_rating=1, review_text="no" * (n % 2 + 1))
        for n in range(12)
    ]
    rows += [
        make_raw_review(
            f"regular{n}-{month}",
            user_id=f"regular{n}",
            review_text="detail " * (40 + n),
            helpful_vote=20,
            review_time=datetime(2023, month, 1),
        )
        for n in range(6)
        for month in range(1, 10)
    ]
    assignments = jobs.reviewer_behaviour_clusters(
        spark, write_inputs(tmp_path, raw_reviews=rows), clusters=2
    ).collect()
    assert Counter((row.reviewer_id[:6], row.cluster_id) for row in assignments) == {
        ("critic", 1): 12,
        ("regula", 2): 6,
    }


def test_each_reviewer_is_assigned_to_one_cluster(spark, awkward_dir):
    assignments = jobs.reviewer_behaviour_clusters(spark, awkward_dir).collect()
    assert sorted(row.reviewer_id for row in assignments) == sorted(
        {row["user_id"] for row in read_reviews_with_asin(awkward_dir)}
    )
    assert {row.cluster_id for row in assignments} == {1, 2, 3, 4, 5}
