"""Built-in jobs. Each takes a SparkSession and an input table directory, and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs expressible in SQL have an equivalent query in ``sql/<job>.sql``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starmill.plans import (
    analytics,
    incremental,
    ingestion,
    models,
    quality,
    runs,
    streams,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: member
        for module in (
            runs,
            ingestion,
            models,
            incremental,
            quality,
            analytics,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
