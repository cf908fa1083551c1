"""Tests that large-table load and model optimizations apply without changing results. All reviews are synthetic."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from starmill.ingestion.loading import load_files
from starmill.models.fact import FACT_COLUMNS, select_product_reviews, build_review_fact
from starmill.models.reviewers import reviewer_dimension, build_reviewer_mart
from starmill.models.staging import stage_reviews
from starmill.operators import keyed
from starmill.operators.joins import fits_broadcast
from starmill.plans.common import RUN_TIME
from starmill.schemas import RAW_REVIEWS_SCHEMA, REVIEWER_KEY
from starmill.session import temporary_settings
from starmill.sources.landing import list_folder
from starmill.sources.review_json import parse_lines
from starmill.storage.scratch import materialize
from starmill.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    make_raw_review,
    make_review_line,
    to_sorted_tuples,
    write_gzip,
)


def create_staged_df(spark, rows):
    return stage_reviews(
        materialize(create_df(spark, rows, RAW_REVIEWS_SCHEMA).coalesce(1))
    )


@pytest.fixture(scope="module")
def reviews(spark):
    data = [
        ("busy", "A", "P1", 9),
        ("busy", "A", "P1", 1),
        ("busy", "A", "P2", None),
        ("busy", None, "P2", 2),
    ]
    data += [
        ("busy", None, "P3", 1),
        ("odd", "B", "P1", 7),
        ("odd", "B", "none", -1),
        ("odd", "B", "P2", 3),
    ]
    data += [("silent", None, "none", None), (None, "C", "P1", 4)]
    columns = ("user_id", "reviewer_name", "asin", "helpful_vote")
    rows = [
        make_raw_review(f"r{n}", **dict(zip(columns, values, strict=True)))
        for n, values in enumerate(data)
    ]
    return select_product_reviews(create_staged_df(spark, rows)).withColumn(
        "product_id", F.nullif("product_id", F.lit("none"))
    )


def test_line_parsing_codegen_stays_within_jit_method_size_limit(spark, capsys):
    parse_lines(
        materialize(create_df(spark, [(make_review_line("a"),)], "line_text string"))
    ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) <= 8000


def test_load_derives_category_per_file_not_per_line(spark, tmp_path):
    write_gzip(
        tmp_path / "meta_Gift_Cards.jsonl.gz",
        [make_review_line("a"), make_review_line("b")],
    )
    warehouse = Warehouse(spark)
    with patch.object(
        warehouse.raw, "append", wraps=warehouse.raw.append
    ) as append_spy:
        result = load_files(
            warehouse, list_folder(spark, str(tmp_path)), ["download_id"], RUN_TIME
        )
    assert to_sorted_tuples(result.added.select("category", "review_id")) == [
        ("gift_cards", "a"),
        ("gift_cards", "b"),
    ]
    assert (
        "regexp_replace"
        not in append_spy.call_args.args[0]._jdf.queryExecution().analyzed().toString()
    )


def test_each_reviewer_model_shuffles_reviews_once(reviews, as_if_large):
    dimension_df = reviewer_dimension(reviews, RUN_TIME)
    assert get_executed_plan(dimension_df).count("Exchange") == 1
    mart_plan = get_executed_plan(
        build_reviewer_mart(reviews, materialize(dimension_df))
    )
    assert (mart_plan.count("FileScan"), mart_plan.count("Exchange")) == (2, 2)


@pytest.mark.parametrize("most_rows", [0, 3, 100])
def test_reviewer_metrics_are_independent_of_skew_threshold(
    reviews, as_if_large, monkeypatch, most_rows
):
    monkeypatch.setattr(keyed, "MAX_ROWS_TO_SORT", most_rows)
    dimension_df = materialize(reviewer_dimension(reviews, RUN_TIME))
    expected_dimension = [
        (None, "C", 1),
        ("busy", None, 2),
        ("busy", "A", 2),
        ("odd", "B", 2),
        ("silent", None, 0),
    ]
    assert (
        to_sorted_tuples(dimension_df.select(*REVIEWER_KEY, "products_reviewed"))
        == expected_dimension
    )
    mart_columns = (
        "reviewer_id",
        "total_reviews",
        "unique_products_reviewed",
        "median_helpful_votes",
    )
    expected_mart = [
        ("busy", 5, 3, 1.5),
        ("busy", 5, 3, 1.5),
        ("odd", 3, 2, 3.0),
        ("silent", 1, 0, None),
    ]
    assert (
        to_sorted_tuples(
            build_reviewer_mart(reviews, dimension_df).select(*mart_columns)
        )
        == expected_mart
    )


def test_hot_key_is_not_sorted_in_single_task(reviews, as_if_large, monkeypatch):
    def make_count_aggregator(strategy):
        return (
            lambda df: df.groupBy("reviewer_id")
            .count()
            .withColumn("way", F.lit(strategy))
        )

    monkeypatch.setattr(keyed, "MAX_ROWS_TO_SORT", 3)
    counts_df = keyed.aggregate_with_skew_handling(
        reviews,
        ["reviewer_id"],
        make_count_aggregator("sorted"),
        make_count_aggregator("parts"),
    )
    assert to_sorted_tuples(counts_df) == [
        (None, 1, "sorted"),
        ("busy", 5, "parts"),
        ("odd", 3, "sorted"),
        ("silent", 1, "sorted"),
    ]


def test_fact_build_avoids_shuffle_when_dimension_exceeds_broadcast_threshold(spark):
    data = [
        ("P1", "gift_cards"),
        ("P2", "gift_cards"),
        ("P2", "digital_music"),
        ("P2", "books"),
        ("P3", None),
    ]
    data += [
        ("P0", "books"),
        ("P0", None),
        ("unknown", "gift_cards"),
        ("unknown", None),
        (None, "gift_cards"),
    ]
    data += [(f"P{n}", "gift_cards") for n in range(20_000)]
    staged_df = create_staged_df(
        spark,
        [
            make_raw_review(f"r{n}", asin=asin, category=category)
            for n, (asin, category) in enumerate(data)
        ],
    )
    columns = (
        "concat('P', id) AS product_id",
        "if(id > 0, 'gift_cards', null) AS product_category",
    )
    products_df = materialize(spark.range(50_000).selectExpr(*columns))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert not fits_broadcast(products_df)
        fact_df = build_review_fact(staged_df, products_df)
        assert "hashpartitioning" not in get_executed_plan(fact_df)
    assert_same_rows(
        fact_df,
        select_product_reviews(staged_df)
        .join(products_df, "product_id")
        .select(*FACT_COLUMNS),
    )
