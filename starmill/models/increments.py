"""Incremental refresh of stored models from unprocessed loads.

Each table stores its load watermark in the same commit as its rows. Refreshes are therefore idempotent:
repeating one, or rerunning it after a failure, never double-counts, regardless of the reviews' event
times. Rows loaded by a warehouse are tracked by load number, whatever their load timestamp. Rows from
other sources have only that timestamp, which must increase with each load; the fact and the product
dimension also accept a load whose timestamp equals the watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.times import epoch_micros, from_epoch_micros
from starmill.models.fact import build_review_fact
from starmill.models.product_mart import filter_affected_products
from starmill.models.products import build_product_dimension, get_listing_upserts
from starmill.models.reviewers import reviewer_dimension
from starmill.models.staging import get_lineage_columns
from starmill.operators.joins import null_safe_join, spread_join
from starmill.operators.keyed import aggregate_for_keys
from starmill.schemas import LOAD_NUMBER_COLUMN, PRODUCT_KEY, REVIEWER_KEY
from starmill.storage.scratch import materialize
from starmill.storage.table import FILE_NAME_COLUMN, Table
from starmill.storage.warehouse import Warehouse


def follows(table: Table, source: DataFrame) -> bool:
    """Return whether the table tracks a load watermark for ``source``. A later full rebuild clears it."""
    return _get_load_order_column(source) in table.notes


def filter_unprocessed_loads(
    table: Table, source: DataFrame, with_ties: bool = False
) -> DataFrame:
    """Return the rows loaded after the table's watermark, or all rows if it has none.

    If loads are tracked only by timestamp, ``with_ties`` also includes rows loaded exactly at the watermark.
    """
    watermark = table.notes.get(_get_load_order_column(source))
    if watermark is None:
        return source
    if LOAD_NUMBER_COLUMN in source.columns:
        return source.filter(F.col(LOAD_NUMBER_COLUMN) > watermark)
    return source.filter(
        F.col("_loaded_at")
        > from_epoch_micros(watermark - 1 if with_ties else watermark)
    )


def get_load_watermark(table: Table, source: DataFrame) -> dict[str, int | None]:
    """Return the watermark metadata to commit once the table has processed the loads in ``source``."""
    order_column = _get_load_order_column(source)
    latest_load = (
        F.max(order_column)
        if order_column == LOAD_NUMBER_COLUMN
        else epoch_micros(F.max(order_column))
    )
    watermark = filter_unprocessed_loads(table, source).agg(latest_load).first()[0]
    return {
        order_column: table.notes.get(order_column) if watermark is None else watermark
    }


def refresh_affected_keys(
    table: Table,
    model: Callable[[DataFrame], DataFrame],
    reviews: DataFrame,
    key: Sequence[str],
) -> DataFrame:
    """Recompute ``model`` for the ``key`` values that have newly loaded reviews, and return those rows.

    Intended for non-additive metrics such as distinct counts, so it also reads previously loaded reviews.
    """
    if not follows(table, reviews):
        return table.replace(model(reviews), **get_load_watermark(table, reviews))
    affected_keys = filter_unprocessed_loads(table, reviews).select(*key)
    return table.upsert(
        aggregate_for_keys(model, reviews, affected_keys),
        **get_load_watermark(table, reviews),
    )


def refresh_reviewers(
    dimension: Table, reviews: DataFrame, run_time: datetime
) -> DataFrame:
    """Refresh the reviewer dimension, and return the changed rows with their ``previous_type``."""
    model = partial(reviewer_dimension, run_time=run_time)
    existing = dimension.read() if dimension.version else model(reviews).limit(0)
    previous_types = existing.select(
        *REVIEWER_KEY, F.col("reviewer_type").alias("previous_type")
    )
    return null_safe_join(
        refresh_affected_keys(dimension, model, reviews, REVIEWER_KEY),
        previous_types,
        REVIEWER_KEY,
        "left",
    )


def refresh_products(dimension: Table, staged: DataFrame) -> None:
    """Refresh the product dimension by comparing new loads with stored listings, without rereading old reviews."""
    if not follows(dimension, staged):
        dimension.replace(
            build_product_dimension(staged), **get_load_watermark(dimension, staged)
        )
        return
    incoming = build_product_dimension(
        filter_unprocessed_loads(dimension, staged, with_ties=True)
    )
    dimension.upsert(
        get_listing_upserts(incoming, dimension.read()),
        **get_load_watermark(dimension, staged),
    )


class IncrementalFact:
    """Incrementally maintains the review fact together with the product dimension.

    New reviews are appended. When a product changes category, the files containing its reviews are
    rewritten in the same commit (copy-on-write), so reading the fact is always a plain scan. This fact
    also stores the lineage columns, because a review id is unique only within its source category.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.products = warehouse.table("dim_products", "core", key=PRODUCT_KEY)
        self.fact = warehouse.table("fact_reviews", "core")

    def follows(self, staged: DataFrame) -> bool:
        """Return whether the fact exists and can be refreshed incrementally from ``staged``."""
        return follows(self.fact, staged)

    def build(self, staged: DataFrame) -> None:
        """Fully rebuild both tables."""
        self.products.replace(
            build_product_dimension(staged), **get_load_watermark(self.products, staged)
        )
        self._rebuild(staged)

    def refresh(self, staged: DataFrame) -> DataFrame:
        """Refresh both tables, and return the changed fact rows from ``catch_up``."""
        refresh_products(self.products, staged)
        return self.catch_up(staged)

    def catch_up(self, staged: DataFrame) -> DataFrame:
        """Sync the fact with the product dimension, which must already be up to date with ``staged``.

        Returns the changed rows with their ``change_type`` and, for updates, ``old_category``. The fact records
        the dimension version it used, so a failure between the two commits loses no category changes.
        """
        if not self.follows(staged) or self.fact.is_empty():
            return _as_inserts(self._rebuild(staged))
        existing = self.fact.read().withColumn("_file", F.col(FILE_NAME_COLUMN))
        incoming = filter_unprocessed_loads(self.fact, staged, with_ties=True)
        if LOAD_NUMBER_COLUMN not in staged.columns:
            already_loaded = filter_unprocessed_loads(
                self.fact, existing, with_ties=True
            )
            incoming = incoming.join(
                already_loaded, ["category", "review_id"], "left_anti"
            )
        listings = materialize(filter_affected_products(self.products.read(), incoming))
        inserts = build_review_fact(incoming, listings, get_lineage_columns(staged))
        category_changes = materialize(self._moves(listings))

        product_files = existing.select("product_id", "_file")
        affected_files = aggregate_for_keys(
            lambda df: df.distinct(),
            product_files,
            category_changes.select("product_id"),
            nullable=False,
        )
        file_names = [
            name for (name,) in affected_files.select("_file").distinct().collect()
        ]
        rewritten = spread_join(
            existing.filter(F.col("_file").isin(file_names)),
            category_changes,
            PRODUCT_KEY,
            ["review_id"],
            "left",
        )
        rewritten = rewritten.withColumn(
            "product_category", F.coalesce("new_category", "product_category")
        )
        self.fact.append(
            inserts.unionByName(rewritten.select(*inserts.columns)),
            instead_of=file_names,
            **self._notes(staged),
        )

        updates = rewritten.filter(F.col("old_category").isNotNull()).select(
            *inserts.columns, "old_category"
        )
        return _as_inserts(inserts).unionByName(
            updates.withColumn("change_type", F.lit("update"))
        )

    def _rebuild(self, staged: DataFrame) -> DataFrame:
        return self.fact.replace(
            build_review_fact(
                staged, self.products.read(), get_lineage_columns(staged)
            ),
            **self._notes(staged),
        )

    def _notes(self, staged: DataFrame) -> dict:
        return {
            "filed_by": self.products.version,
            **get_load_watermark(self.fact, staged),
        }

    def _moves(self, listings: DataFrame) -> DataFrame:
        previous_products = self.products.read(version=self.fact.notes["filed_by"])
        old_categories = previous_products.select(
            "product_id", F.col("product_category").alias("old_category")
        )
        joined = listings.select(
            "product_id", F.col("product_category").alias("new_category")
        ).join(old_categories, "product_id")
        return joined.filter(F.col("new_category") != F.col("old_category"))


def _get_load_order_column(df: DataFrame) -> str:
    return LOAD_NUMBER_COLUMN if LOAD_NUMBER_COLUMN in df.columns else "_loaded_at"


def _as_inserts(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"change_type": F.lit("insert"), "old_category": F.lit(None).cast("string")}
    )
