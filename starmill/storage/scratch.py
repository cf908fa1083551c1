"""Materialize intermediate results in the cluster's shared folder.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. Unlike cached blocks, these files
survive executor loss. They also enable column pruning and give the optimiser accurate size statistics.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starmill.storage.locations import ScratchFolder

_active_scratch: ContextVar[ScratchScope | None] = ContextVar("consumer", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="starmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Return a uniquely named scratch folder under the shared folder."""
    return ScratchFolder(spark, get_shared_folder(spark), prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back. Outside ``used_up``, the files are retained for later reads."""
    scratch = _active_scratch.get()
    return (
        scratch.keep(df)
        if scratch
        else _write_and_read(df, new_scratch_folder(df.sparkSession, "rows").uri)
    )


@contextmanager
def used_up(spark: SparkSession) -> Iterator[None]:
    """Delete the files that ``materialize`` writes in this block on exit. Write or collect results before exiting."""
    with ScratchScope(spark) as scratch:
        token = _active_scratch.set(scratch)
        try:
            yield
        finally:
            _active_scratch.reset(token)


class ScratchScope:
    """Context manager that stores intermediate results and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = new_scratch_folder(spark, "scratch")

    def __enter__(self) -> ScratchScope:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()

    def folder(self) -> str:
        """Return a unique subfolder URI within this scope."""
        return f"{self._folder.uri}/{uuid4().hex}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in this scope by writing it to Parquet and reading it back."""
        return _write_and_read(df, self.folder())

    def keep_measured(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize ``df`` like ``keep``, and collect ``aggregates`` as observed metrics in the same pass."""
        observation = Observation()
        metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return self.keep(df.observe(observation, *metrics)), observation.get


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
