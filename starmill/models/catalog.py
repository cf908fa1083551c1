"""Data catalog for a built warehouse: each model's schema and column statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from starmill.functions.quoting import quote_name
from starmill.models.build import MODELS, read_stored_models
from starmill.storage.warehouse import Warehouse

# Distinct counts use a HyperLogLog sketch with 2**15 registers, giving a standard error of 0.6%.
HLL_LG_CONFIG_K = 15

# Doubles are rounded to this many decimal places before counting distinct values.
DECIMALS = 6


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count, null count and approximate count of distinct non-null values.

    The input is scanned once without shuffling its rows; each task emits only one sketch per column.
    """
    column_stats = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(quote_name(field.name))).alias("null_count"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(_value_hash(field), HLL_LG_CONFIG_K)
            ).alias("distinct_estimate"),
        )
        for field in df.schema
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def publish_catalog(warehouse: Warehouse) -> DataFrame:
    """Profile the stored models, overwrite the ``catalog`` table with the result, and return it."""
    models = read_stored_models(warehouse)
    if not models:
        raise FileNotFoundError(
            f"no model has been built at {warehouse.root} for target {warehouse.target.name}"
        )
    profiles = (
        profile_columns(df).select(
            F.lit(name).alias("model"),
            "column_name",
            F.lit(warehouse.target.namespace(MODELS[name].layer)).alias("schema_name"),
            "data_type",
            "row_count",
            "null_count",
            "distinct_estimate",
        )
        for name, df in models.items()
    )
    return warehouse.table("catalog", "quality").replace(
        reduce(DataFrame.union, profiles)
    )


def _value_hash(field: StructField) -> Column:
    value = F.col(quote_name(field.name))
    # Adding zero normalizes -0.0 to 0.0.
    normalized = (
        F.round(value, DECIMALS) + 0.0
        if isinstance(field.dataType, DoubleType)
        else value
    )
    return F.when(value.isNotNull(), F.xxhash64(normalized))
