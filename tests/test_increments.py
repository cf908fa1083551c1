"""Tests comparing incremental refreshes to full rebuilds, including repeated and interrupted refreshes."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmill.models.fact import select_product_reviews, build_review_fact
from starmill.models.increments import IncrementalFact, refresh_reviewers
from starmill.models.mart_refresh import RefreshStrategy, get_mart_table, refresh_mart
from starmill.models.product_mart import INCREMENTAL_STATE_COLUMNS, product_mart
from starmill.models.products import build_product_dimension
from starmill.models.reviewers import reviewer_dimension
from starmill.models.staging import stage_reviews
from starmill.plans.common import loaded_before, read_staged
from starmill.plans.incremental import product_analysis_replay
from starmill.schemas import RAW_REVIEWS_SCHEMA, REVIEWER_KEY
from starmill.storage.table import FILE_NAME_COLUMN
from starmill.storage.warehouse import Warehouse
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    get_executed_plan,
    create_df,
    make_raw_review,
    to_sorted_tuples,
)

RUN_TIMES = [
    datetime(2023, 1, 1),
    datetime(2024, 3, 11),
    datetime(2024, 6, 1),
    datetime(2024, 7, 1),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def staged(spark, awkward_dir):
    return read_staged(spark, awkward_dir)


def rebuild_mart(staged):
    return product_mart(select_product_reviews(staged), build_product_dimension(staged))


@pytest.mark.parametrize(
    ("rule", "counts"),
    [
        (RefreshStrategy.NEWEST_ONLY, {"timely": 1, "late": 1}),
        (RefreshStrategy.RECOMPUTE, {"timely": 3, "late": 1}),
        (RefreshStrategy.LATE_SAFE, {"timely": 3, "late": 2, "undated": 1}),
        (RefreshStrategy.FULL, {"timely": 3, "late": 2, "undated": 1}),
    ],
)
def test_review_counts_for_each_refresh_strategy(spark, warehouse, rule, counts):
    def make_batch(month, *reviews):
        return [
            make_raw_review(
                f"{month}-{i}",
                asin=product,
                review_time=review_time,
                _loaded_at=datetime(2024, month, 28),
            )
            for i, (product, review_time) in enumerate(reviews)
        ]

    old_batch = make_batch(
        5, ("timely", datetime(2024, 5, 9)), ("late", datetime(2024, 5, 1))
    )
    new_batch = make_batch(
        6,
        ("timely", datetime(2024, 6, 1)),
        ("timely", datetime(2024, 6, 2)),
        ("late", datetime(2024, 5, 8)),
        ("undated", None),
    )
    mart = get_mart_table(warehouse)
    for rows in (old_batch, old_batch + new_batch):
        snapshot = stage_reviews(create_df(spark, rows, RAW_REVIEWS_SCHEMA))
        refresh_mart(
            mart,
            select_product_reviews(snapshot),
            build_product_dimension(snapshot),
            rule,
            datetime(2024, 7, 1),
        )
    assert dict(mart.read().select("product_id", "review_count").collect()) == counts


def test_late_safe_refresh_matches_rebuild_and_is_idempotent(warehouse, staged):
    mart, versions = get_mart_table(warehouse), []
    for run_time in [*RUN_TIMES, RUN_TIMES[-1]]:
        snapshot = staged.filter(loaded_before(run_time))
        refresh_mart(
            mart,
            select_product_reviews(snapshot),
            build_product_dimension(snapshot),
            RefreshStrategy.LATE_SAFE,
            run_time,
        )
        versions.append(mart.version)
    assert_same_rows(mart.read().drop(*INCREMENTAL_STATE_COLUMNS), rebuild_mart(staged))
    assert versions[-1] == versions[-2]


def test_late_safe_refresh_does_not_require_historical_reviews(warehouse, staged):
    mart = get_mart_table(warehouse)
    is_old = loaded_before(RUN_TIMES[2])
    for batch in (staged.filter(is_old), staged.filter(~is_old)):
        refresh_mart(
            mart,
            select_product_reviews(batch),
            build_product_dimension(batch),
            RefreshStrategy.LATE_SAFE,
            RUN_TIMES[-1],
        )
        mart.compact()
    assert_same_rows(mart.read().drop(*INCREMENTAL_STATE_COLUMNS), rebuild_mart(staged))


def test_changing_refresh_strategy_rebuilds_mart(warehouse, staged):
    mart = get_mart_table(warehouse)
    reviews = select_product_reviews(staged)
    products = build_product_dimension(staged)
    for strategy in (
        RefreshStrategy.LATE_SAFE,
        RefreshStrategy.NEWEST_ONLY,
        RefreshStrategy.NEWEST_ONLY,
        RefreshStrategy.LATE_SAFE,
    ):
        refresh_mart(mart, reviews, products, strategy, RUN_TIMES[-1])
    assert_same_rows(mart.read().drop(*INCREMENTAL_STATE_COLUMNS), rebuild_mart(staged))


def test_reviewer_dimension_refresh_matches_rebuild(warehouse, staged):
    reviews = select_product_reviews(staged)
    dimension = warehouse.table("reviewers", key=REVIEWER_KEY)
    for run_time in RUN_TIMES:
        refresh_reviewers(dimension, reviews.filter(loaded_before(run_time)), run_time)
    rebuilt = reviewer_dimension(reviews, RUN_TIMES[-1])
    assert_same_rows(dimension.read().drop("_loaded_at"), rebuilt.drop("_loaded_at"))
    assert refresh_reviewers(dimension, reviews, RUN_TIMES[-1]).isEmpty()


def test_fact_refresh_matches_rebuild(warehouse, staged):
    model = IncrementalFact(warehouse)
    model.build(staged.filter(loaded_before(RUN_TIMES[0])))
    for run_time in RUN_TIMES[1:]:
        model.refresh(staged.filter(loaded_before(run_time)))
    assert_same_rows(model.products.read(), build_product_dimension(staged))
    assert_same_rows(
        model.fact.read(),
        build_review_fact(staged, build_product_dimension(staged), ["category"]),
    )
    versions = model.fact.version, model.products.version
    assert model.refresh(staged).isEmpty()
    assert (model.fact.version, model.products.version) == versions


def test_fact_includes_loads_with_equal_timestamps_and_reads_without_shuffle(
    spark, warehouse, as_if_large
):
    loads = [
        ("a", "stays", "gift_cards"),
        ("b", "moves", "gift_cards"),
        ("c", "moves", "digital_music"),
    ]
    loads += [("d", "moves", "subscription_boxes")]
    rows = [
        make_raw_review(review_id, asin=product, category=category)
        for review_id, product, category in loads
    ]
    model = IncrementalFact(warehouse)
    model.build(stage_reviews(create_df(spark, rows[:1], RAW_REVIEWS_SCHEMA)))
    initial_files = to_sorted_tuples(model.fact.read().select(FILE_NAME_COLUMN))

    changes = [
        model.refresh(stage_reviews(create_df(spark, rows[:count], RAW_REVIEWS_SCHEMA)))
        for count in (2, 3, 4)
    ]

    assert to_sorted_tuples(changes[1].select("review_id", "change_type")) == [
        ("b", "update"),
        ("c", "insert"),
    ]
    fact = model.fact.read()
    expected = {"a": "gift_cards", **dict.fromkeys("bcd", "digital_music")}
    assert_same_rows(fact.select("review_id", "product_category"), expected.items())
    assert (
        to_sorted_tuples(fact.filter("product_id = 'stays'").select(FILE_NAME_COLUMN))
        == initial_files
    )
    assert "Exchange" not in get_executed_plan(fact) + get_executed_plan(
        spark.sql(model.fact.as_sql())
    )


def test_fact_is_recategorized_when_category_reverts_after_interrupted_refresh(
    spark, warehouse, stop_after
):
    category_by_day = {1: "gift_cards", 2: "digital_music", 3: "gift_cards"}
    rows = [
        make_raw_review(
            f"r{day}", category=category_by_day[day], _loaded_at=datetime(2024, 1, day)
        )
        for day in category_by_day
    ]
    staged = stage_reviews(create_df(spark, rows, RAW_REVIEWS_SCHEMA))
    model = IncrementalFact(warehouse)
    model.build(staged.filter(F.day("_loaded_at") == 1))
    with stop_after(1):
        model.refresh(staged.filter(F.day("_loaded_at") <= 2))

    model.refresh(staged)

    assert (
        to_sorted_tuples(model.fact.read().select("product_category"))
        == [("gift_cards",)] * 3
    )


def test_interrupted_replay_resumes_after_last_completed_month(
    spark, awkward_dir, warehouse, stop_after
):
    with stop_after(3):
        product_analysis_replay(spark, awkward_dir, warehouse.root)
    mart = get_mart_table(warehouse, "product_analysis_replay")
    assert mart.notes == {"finished_month": "2024-03-01T00:00:00"}
    resumed = product_analysis_replay(spark, awkward_dir, warehouse.root)
    assert_matches_reference_sql(resumed, "product_analysis_replay", awkward_dir)
    assert mart.version == 5
