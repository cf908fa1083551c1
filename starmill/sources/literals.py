"""Build small DataFrames from Python literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a literal in the query plan. Unlike ``createDataFrame``, this starts no Python worker."""
    records = F.from_json(
        F.lit(json.dumps({"rows": list(rows)}, default=str)),
        f"rows array<struct<{schema}>>",
    )
    return spark.range(1, numPartitions=1).select(F.inline(records["rows"]))
