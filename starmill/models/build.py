"""Build all warehouse models and publish each in its layer's namespace."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from threading import RLock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.functions.times import timestamp_literal
from starmill.models.fact import build_review_fact
from starmill.models.increments import (
    IncrementalFact,
    refresh_products,
    refresh_affected_keys,
)
from starmill.models.mart_refresh import RefreshStrategy, get_mart_table, refresh_mart
from starmill.models.product_mart import INCREMENTAL_STATE_COLUMNS
from starmill.models.products import build_product_dimension
from starmill.models.reviewers import reviewer_dimension, build_reviewer_mart
from starmill.models.staging import (
    VIEW_PREFIX,
    get_lineage_columns,
    stage_reviews,
    build_staging_query,
)
from starmill.schemas import LOAD_NUMBER_COLUMN, RAW_REVIEWS_SCHEMA, REVIEWER_KEY
from starmill.session import run_concurrently
from starmill.settings import CATEGORIES
from starmill.sources.literals import create_literal_df
from starmill.storage.scratch import used_up
from starmill.storage.table import Table
from starmill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Spark does not replace views atomically, so builds that share a session must serialize catalog access.
_CATALOG_LOCK = RLock()

STAGING_VIEWS = tuple(VIEW_PREFIX + category for category in CATEGORIES)

# Audit column in the stored product mart: the timestamp of the run that last wrote the row.
REFRESHED_AT_COLUMN = "_refreshed_at"


@dataclass(frozen=True)
class Model:
    """A model's layer, materialization, upstream dependencies and hidden (stored but unpublished) columns."""

    layer: str
    materialization: str
    inputs: Sequence[str] = ()
    hidden: Sequence[str] = ()


MODELS = {
    **dict.fromkeys(STAGING_VIEWS, Model("staging", "view")),
    "dim_products": Model("core", "table", STAGING_VIEWS),
    "fact_reviews": Model(
        "core", "table", ["dim_products"], ["category", LOAD_NUMBER_COLUMN]
    ),
    "dim_reviewers": Model("core", "table", ["fact_reviews"]),
    "product_analysis": Model(
        "business",
        "incremental",
        ["dim_products", "fact_reviews"],
        [*INCREMENTAL_STATE_COLUMNS, REFRESHED_AT_COLUMN],
    ),
    "reviewer_analysis": Model("business", "table", ["fact_reviews", "dim_reviewers"]),
}


@dataclass(frozen=True)
class BuildOptions:
    """The product mart's refresh strategy, and whether the other tables are built incrementally."""

    mart_refresh: RefreshStrategy = RefreshStrategy.FULL
    incremental: bool = False


class WarehouseBuild:
    """A single warehouse build, tracking each model's ``status`` and the DataFrames of those successfully ``built``."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.status: dict[str, str] = {}
        self.built: dict[str, DataFrame] = {}

    def view(self, name: str, query: str) -> None:
        """Publish the model as a view, and persist its definition in the warehouse so it outlives the session."""

        def create_view() -> DataFrame:
            df = self.warehouse.spark.table(self._publish(name, query))
            self.stored(name).annotate(view=query)
            return df

        with _CATALOG_LOCK:
            self._attempt(name, create_view)

    def table(self, name: str, rows: Callable[[], DataFrame]) -> None:
        """Overwrite the model's table and publish it."""
        self.update(name, lambda: self.stored(name).replace(rows()))

    def update(self, name: str, write_fn: Callable[[], object]) -> None:
        """Update the model's table by calling ``write_fn``, then publish it."""

        def write_and_publish() -> DataFrame:
            with used_up(self.warehouse.spark):
                write_fn()
            df = self.stored(name).read().drop(*MODELS[name].hidden)
            self._publish(name, self.stored(name).as_sql(df.columns))
            return df

        self._attempt(name, write_and_publish)

    def stored(self, name: str) -> Table:
        """Return the model's backing table, including hidden columns."""
        return self.warehouse.table(name, MODELS[name].layer)

    def node_results(self) -> DataFrame:
        """Return each model's build status for the run log."""
        results = (
            {"resource_type": "model", "node_status": status}
            for status in self.status.values()
        )
        return create_literal_df(
            self.warehouse.spark, results, "resource_type string, node_status string"
        )

    def report(self) -> DataFrame:
        """Return each model's namespace, materialization and row count (null if the model was not built)."""
        placeholder_df = create_literal_df(
            self.warehouse.spark, [{}], "row_count bigint"
        )
        summaries = []
        for name, model in MODELS.items():
            count_df = (
                self.built[name].agg(F.count("*").alias("row_count"))
                if name in self.built
                else placeholder_df
            )
            summaries.append(
                count_df.select(
                    F.lit(name).alias("model"),
                    F.lit(self.warehouse.target.namespace(model.layer)).alias(
                        "schema_name"
                    ),
                    F.lit(model.materialization).alias("materialization"),
                    "row_count",
                )
            )
        return reduce(DataFrame.unionByName, summaries)

    def raise_if_incomplete(self) -> None:
        """Raise if any model failed. See the log for the underlying errors."""
        failed = [name for name, status in self.status.items() if status == "error"]
        if failed:
            raise RuntimeError(f"models failed to build: {', '.join(failed)}")

    def _publish(self, name: str, query: str) -> str:
        with _CATALOG_LOCK:
            return self.warehouse.publish(name, MODELS[name].layer, query)

    def _attempt(self, name: str, build_fn: Callable[[], DataFrame]) -> None:
        if any(dependency not in self.built for dependency in MODELS[name].inputs):
            self.status[name] = "skipped"
            return
        try:
            self.built[name] = build_fn()
            self.status[name] = "success"
        except Exception:
            log.exception("model %s failed; its previous version stays in place", name)
            self.status[name] = "error"


def build_models(
    warehouse: Warehouse,
    run_time: datetime,
    options: BuildOptions = BuildOptions(),
    categories: Sequence[str] | None = None,
) -> WarehouseBuild:
    """Build all models in dependency order from the raw table, optionally filtered to ``categories``.

    If a model fails, the failure is recorded, its downstream models are skipped, and the rest are still built.
    The core models stage the raw table in one scan instead of reading it once per staging view.
    """
    build = WarehouseBuild(warehouse)
    raw_query = warehouse.raw.as_sql(StructType.fromDDL(RAW_REVIEWS_SCHEMA).names)
    for category in CATEGORIES:
        build.view(VIEW_PREFIX + category, build_staging_query(raw_query, category))
    _build_fact(build, stage_reviews(warehouse.raw.read(only=categories)), options)
    run_concurrently(
        warehouse.spark,
        lambda: _build_product_mart(build, run_time, options),
        lambda: _build_reviewer_models(build, run_time, options),
    )
    return build


def read_stored_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the latest stored version of each model, skipping any that were never built or cannot be read."""
    stored_models = {}
    for name, model in MODELS.items():
        table = warehouse.table(name, model.layer)
        try:
            view_sql = table.notes.get("view")
            stored_models[name] = (
                warehouse.spark.sql(view_sql)
                if view_sql
                else table.read().drop(*model.hidden)
            )
        except (AnalysisException, FileNotFoundError):
            log.exception("model %s cannot be read", name)
    return stored_models


def _build_fact(
    build: WarehouseBuild, staged: DataFrame, options: BuildOptions
) -> None:
    if options.incremental:
        incremental_fact = IncrementalFact(build.warehouse)
        build.update(
            "dim_products", lambda: refresh_products(incremental_fact.products, staged)
        )
        build.update("fact_reviews", lambda: incremental_fact.catch_up(staged))
    else:
        build.table("dim_products", lambda: build_product_dimension(staged))
        build.table(
            "fact_reviews",
            lambda: build_review_fact(
                staged, build.built["dim_products"], get_lineage_columns(staged)
            ),
        )


def _build_product_mart(
    build: WarehouseBuild, run_time: datetime, options: BuildOptions
) -> None:
    def refresh() -> None:
        fact = build.stored("fact_reviews").read()
        audit_columns = {REFRESHED_AT_COLUMN: timestamp_literal(run_time)}
        mart = get_mart_table(build.warehouse)
        refresh_mart(
            mart,
            fact,
            build.built["dim_products"],
            options.mart_refresh,
            run_time,
            **audit_columns,
        )

    build.update("product_analysis", refresh)


def _build_reviewer_models(
    build: WarehouseBuild, run_time: datetime, options: BuildOptions
) -> None:
    def build_from_fact(
        name: str, model_fn: Callable[[DataFrame], DataFrame], keys: Sequence[str]
    ) -> None:
        if options.incremental:
            table = build.warehouse.table(name, MODELS[name].layer, key=REVIEWER_KEY)
            build.update(
                name,
                lambda: refresh_affected_keys(
                    table, model_fn, build.stored("fact_reviews").read(), keys
                ),
            )
        else:
            build.table(name, lambda: model_fn(build.built["fact_reviews"]))

    build_from_fact(
        "dim_reviewers", lambda fact: reviewer_dimension(fact, run_time), REVIEWER_KEY
    )
    build_from_fact(
        "reviewer_analysis",
        lambda fact: build_reviewer_mart(fact, build.built["dim_reviewers"]),
        ["reviewer_id"],
    )
