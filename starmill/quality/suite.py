"""Data quality check definitions and reporting for the warehouse's sources and models."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.classes import IMPACT_CLASSES, SENTIMENTS
from starmill.models.staging import VIEW_PREFIX, with_staged_columns
from starmill.quality import checks
from starmill.session import run_concurrently
from starmill.settings import CATEGORIES, MAX_RATING, MAX_REVIEW_LENGTH, MIN_RATING
from starmill.sources.literals import create_literal_df
from starmill.storage.scratch import used_up

log = logging.getLogger(__name__)

# Required staging columns, mapped to the names used in reports.
COMPLETENESS_COLUMNS = {
    "review_id": "review_id",
    "product_id": "product_id",
    "reviewer_id": "reviewer_id",
    "overall_rating": "rating",
}

# The column that identifies a failing row in each model.
ROW_ID_COLUMNS = {
    **dict.fromkeys([*CATEGORIES, "staging", "fact_reviews"], "review_id"),
    **dict.fromkeys(["dim_products", "product_analysis"], "product_id"),
    **dict.fromkeys(["dim_reviewers", "reviewer_analysis"], "reviewer_id"),
}

CHECK_REPORT_SCHEMA = "model string, check_name string, failures bigint, status string"
FAILING_ROWS_SCHEMA = "model string, check_name string, subject string, product_id string, observed double"

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """A named data quality check on a model.

    ``failing`` takes the model's DataFrame, then those named in ``others``, and returns the violations.
    Each returned row counts as one failure, unless ``weight`` names a column holding its failure count.
    ``subject`` names the column identifying what failed (the row ID by default), and ``observed``
    names the column holding the observed value.

    ``tally`` is an optional aggregate that counts failures without listing them. It runs over the rows
    or, if ``per_value`` is set, over that column's distinct non-null values and their ``row_count``.
    Sources and staging are aggregated per category. Aggregates over the same rows share one scan.
    """

    model: str
    name: str
    failing: Callable[..., DataFrame]
    others: Sequence[str] = ()
    weight: str | None = None
    subject: str | None = None
    observed: str | None = None
    tally: Callable[[], Column] | None = None
    per_value: str | None = None


def row_check(
    model: str,
    name: str,
    failure_condition: Callable[[], Column],
    observed: str | None = None,
) -> Check:
    """Build a check that counts rows matching ``failure_condition``."""
    return Check(
        model,
        name,
        lambda df: df.filter(failure_condition()),
        observed=observed,
        tally=lambda: F.count_if(failure_condition()),
    )


def not_null(model: str, column: str) -> Check:
    """Build a check that counts rows where the column is null."""
    return row_check(model, "not_null", lambda: F.col(column).isNull())


def unique(model: str, column: str) -> Check:
    """Build a check that counts values occurring more than once."""
    return Check(
        model,
        "unique",
        lambda df: checks.find_duplicate_values(df, column),
        subject=column,
        observed="row_count",
        tally=lambda: F.count_if(F.col("row_count") > 1),
        per_value=column,
    )


def between(
    model: str, column: str, low: float, high: float, name: str = "between"
) -> Check:
    """Build a check that counts rows outside the inclusive bounds."""
    return row_check(
        model, name, lambda: checks.is_out_of_range(column, low, high), column
    )


def accepted_values(model: str, column: str, accepted: Sequence[str]) -> Check:
    """Build a check that counts distinct values not in ``accepted``."""
    return Check(
        model,
        "accepted_values",
        lambda df: checks.find_unaccepted_values(df, column, accepted),
        subject=column,
        observed="row_count",
        tally=lambda: F.count_distinct(
            F.when(~F.col(column).isin(*accepted), F.col(column))
        ),
    )


def relationships(model: str, column: str, parent: str) -> Check:
    """Build a referential integrity check that counts rows with no match on ``column`` in ``parent``."""

    def find_orphans(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
        return checks.find_orphan_values(child_df, column, parent_df, column)

    return Check(model, "relationships", find_orphans, [parent], "row_count")


def find_invalid_ratings(reviews: DataFrame) -> DataFrame:
    """Return reviews whose rating is outside the valid range."""
    invalid_reviews = checks.out_of_range(
        reviews, "overall_rating", MIN_RATING, MAX_RATING
    )
    return invalid_reviews.select("review_id", "overall_rating")


def find_overlong_reviews(
    reviews: DataFrame, max_length: int = MAX_REVIEW_LENGTH
) -> DataFrame:
    """Return reviews whose text exceeds ``max_length`` code points."""
    return reviews.filter(F.col("review_length") > max_length).select(
        "review_id", "review_length"
    )


def vote_outliers(reviews: DataFrame) -> DataFrame:
    """Return reviews whose helpful vote count is an outlier for their product."""
    return checks.find_group_outliers(
        reviews, "product_id", "helpful_vote", ["review_id"]
    ).select(
        "product_id",
        "review_id",
        "helpful_vote",
        F.col("mean").alias("avg_helpful_votes"),
        F.col("deviation").alias("stddev_helpful_votes"),
        "z_score",
    )


def incomplete_staging(staged: DataFrame) -> DataFrame:
    """Return staging tables with nulls in a key column or the rating."""
    renamed = _with_table_name(staged).withColumnsRenamed(COMPLETENESS_COLUMNS)
    return checks.find_incomplete_groups(
        renamed, "table_name", list(COMPLETENESS_COLUMNS.values())
    )


def stale_staging(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Return staging tables whose latest load is older than the freshness threshold."""
    return checks.find_stale_groups(_with_table_name(staged), "table_name", as_of)


def _build_review_checks(model: str) -> list[Check]:
    rating_check = between(model, "overall_rating", MIN_RATING, MAX_RATING)
    return [not_null(model, "review_id"), unique(model, "review_id"), rating_check]


COLUMN_CHECKS = (
    *(
        check
        for model in (*CATEGORIES, "fact_reviews")
        for check in _build_review_checks(model)
    ),
    accepted_values("fact_reviews", "sentiment", SENTIMENTS),
    not_null("dim_products", "product_id"),
    unique("dim_products", "product_id"),
    relationships("dim_products", "product_id", "fact_reviews"),
    accepted_values("dim_products", "product_category", CATEGORIES),
    not_null("product_analysis", "product_id"),
    relationships("product_analysis", "product_id", "dim_products"),
    between("product_analysis", "positive_review_ratio", 0, 1),
    not_null("reviewer_analysis", "reviewer_id"),
    relationships("reviewer_analysis", "reviewer_id", "dim_reviewers"),
    accepted_values("reviewer_analysis", "reviewer_impact_category", IMPACT_CLASSES),
)


def get_all_checks(as_of: datetime) -> list[Check]:
    """Return the column checks plus the business rules for the fact table and staging layer."""

    def is_incomplete() -> Column:
        return (F.least(*map(F.count, COMPLETENESS_COLUMNS)) < F.count("*")).cast("int")

    def is_stale() -> Column:
        return (
            checks.hours_before(as_of, F.max("_loaded_at")) > checks.STALE_AFTER_HOURS
        ).cast("int")

    find_stale_tables = partial(stale_staging, as_of=as_of)
    return [
        *COLUMN_CHECKS,
        between(
            "fact_reviews", "overall_rating", MIN_RATING, MAX_RATING, "rating_range"
        ),
        row_check(
            "fact_reviews",
            "review_length",
            lambda: F.col("review_length") > MAX_REVIEW_LENGTH,
            "review_length",
        ),
        Check("fact_reviews", "vote_outliers", vote_outliers, observed="helpful_vote"),
        Check(
            "staging",
            "completeness",
            incomplete_staging,
            subject="table_name",
            tally=is_incomplete,
        ),
        Check(
            "staging",
            "table_freshness",
            find_stale_tables,
            subject="table_name",
            observed="hours_since_load",
            tally=is_stale,
        ),
    ]


def check_report(
    suite: Sequence[Check], raw: DataFrame, models: Tables, if_missing: str = "skipped"
) -> DataFrame:
    """Run the checks and return one row per check with ``failures`` and ``status``. Check errors are not raised.

    The status is ``pass``, ``fail``, the value of ``if_missing`` if a required model is not in ``models``,
    or ``error`` if the check cannot be evaluated. The last two have no failure count. Scans run concurrently.
    If a scan fails, its checks are retried individually so that a broken check does not affect the others.
    """
    tables = _add_source_tables(raw, models)
    checks_by_scan, report_rows = {}, []
    for index, check in enumerate(suite):
        if all(name in tables for name in (check.model, *check.others)):
            checks_by_scan.setdefault(
                (
                    (_get_scan_table_name(check), check.per_value)
                    if check.tally
                    else index
                ),
                [],
            ).append(check)
        else:
            report_rows.append(_build_report_row(check, None, if_missing))
    for scan_results in run_concurrently(
        raw.sparkSession,
        *(
            partial(_evaluate_checks, shared, tables)
            for shared in checks_by_scan.values()
        ),
    ):
        report_rows += scan_results
    return create_literal_df(raw.sparkSession, report_rows, CHECK_REPORT_SCHEMA)


def failing_rows(
    suite: Sequence[Check], raw: DataFrame, models: Tables, report: DataFrame
) -> DataFrame:
    """Return one row per failure counted in ``report``. Only failed checks are re-evaluated.

    Each row has the failing ``subject``, its ``product_id`` if it is a single review, and the ``observed`` value.
    """
    failed_checks = {
        (row.model, row.check_name)
        for row in report.filter(F.col("status") == "fail").collect()
    }
    tables = _add_source_tables(raw, models)
    failure_details = (
        _get_failure_details(check, tables)
        for check in suite
        if (check.model, check.name) in failed_checks
    )
    return reduce(
        DataFrame.union,
        failure_details,
        create_literal_df(raw.sparkSession, [], FAILING_ROWS_SCHEMA),
    )


def _add_source_tables(raw: DataFrame, models: Tables) -> Tables:
    staged = with_staged_columns(raw)
    sources = {
        category: staged.filter(F.col("category") == category)
        for category in CATEGORIES
    }
    return {**sources, "staging": staged, **models}


def _get_scan_table_name(check: Check) -> str:
    return "staging" if check.model in CATEGORIES else check.model


def _evaluate_checks(shared: Sequence[Check], tables: Tables) -> list[dict]:
    try:
        with used_up(tables["staging"].sparkSession):
            counts = _count_failures(shared, tables)
    except Exception:
        if len(shared) > 1:
            return [
                row for check in shared for row in _evaluate_checks([check], tables)
            ]
        log.exception("check %s cannot run on %s", shared[0].name, shared[0].model)
        return [_build_report_row(shared[0], None, "error")]
    return [
        _build_report_row(check, count, "fail" if count else "pass")
        for check, count in zip(shared, counts, strict=True)
    ]


def _count_failures(shared: Sequence[Check], tables: Tables) -> list[int]:
    """Count failures for checks that share a scan, collecting at most one row per category to the driver."""
    first_check = shared[0]
    if not first_check.tally:
        return [
            _apply_check(first_check, tables)
            .agg(F.sum(first_check.weight or F.lit(1)))
            .first()[0]
            or 0
        ]
    df = tables[_get_scan_table_name(first_check)]
    group_columns = (
        ["category"] if _get_scan_table_name(first_check) == "staging" else []
    )
    if first_check.per_value:
        non_null_rows = df.filter(F.col(first_check.per_value).isNotNull())
        df = non_null_rows.groupBy(
            *group_columns, F.col(first_check.per_value).alias("value")
        ).agg(F.count("*").alias("row_count"))
    group_counts = (
        df.groupBy(*group_columns).agg(*(check.tally() for check in shared)).collect()
    )
    return [
        sum(
            row[column_index] or 0
            for row in group_counts
            if check.model not in CATEGORIES or row[0] == check.model
        )
        for column_index, check in enumerate(shared, len(group_columns))
    ]


def _build_report_row(check: Check, failures: int | None, status: str) -> dict:
    return {
        "model": check.model,
        "check_name": check.name,
        "failures": failures,
        "status": status,
    }


def _apply_check(check: Check, tables: Tables) -> DataFrame:
    return check.failing(*(tables[name] for name in (check.model, *check.others)))


def _get_failure_details(check: Check, tables: Tables) -> DataFrame:
    failing_rows = _apply_check(check, tables)
    if check.weight:
        failing_rows = failing_rows.withColumn(
            check.weight, F.explode(F.sequence(F.lit(1), check.weight))
        )

    def get_column_or_null(name: str | None, data_type: str) -> Column:
        return (F.col(name) if name in failing_rows.columns else F.lit(None)).cast(
            data_type
        )

    row_id_column = ROW_ID_COLUMNS.get(check.model)
    is_review = not check.subject and row_id_column == "review_id"
    return failing_rows.select(
        F.lit(check.model),
        F.lit(check.name),
        get_column_or_null(check.subject or row_id_column, "string"),
        get_column_or_null("product_id" if is_review else None, "string"),
        get_column_or_null(check.observed, "double"),
    )


def _with_table_name(staged: DataFrame) -> DataFrame:
    return staged.withColumn("table_name", F.concat(F.lit(VIEW_PREFIX), "category"))
