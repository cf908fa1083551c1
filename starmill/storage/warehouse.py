"""Warehouse layout: tables, folders and namespaces."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from starmill import schemas
from starmill.functions.quoting import quote_name, quote_text
from starmill.storage.locations import Location
from starmill.storage.scratch import new_scratch_folder
from starmill.storage.table import Table


@dataclass(frozen=True)
class Target:
    """A target environment, such as ``dev`` or ``prod``, and its base namespace."""

    name: str = "dev"
    base: str = "warehouse"

    def namespace(self, layer: str | None) -> str:
        """Return a layer's namespace. Only ``prod`` is unprefixed, so other targets cannot overwrite it."""
        if layer is None:
            return self.base
        prefix = "" if self.name == "prod" else f"{self.base}_"
        return prefix + layer.strip()


class Warehouse:
    """The tables and files under one root folder. ``root`` defaults to a new folder in shared scratch storage."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, target: Target = Target()
    ) -> None:
        self.spark = spark
        self.root = (
            Location(spark, root) if root else new_scratch_folder(spark, "warehouse")
        ).uri
        self.target = target
        raw_schema = f"{schemas.RAW_REVIEWS_SCHEMA}, {schemas.RAW_LINEAGE_SCHEMA}"
        self.raw = self.table(
            "raw_reviews",
            schema=raw_schema,
            partition_by="category",
            numbered_by=schemas.LOAD_NUMBER_COLUMN,
        )
        self.ledger = self.table(
            "file_ledger", schema=schemas.FILE_LEDGER_SCHEMA, key=schemas.VERSION_KEY
        )
        self.rejected_files = self.table(
            "rejected_files",
            schema=schemas.REJECTED_FILES_SCHEMA,
            key=schemas.REJECTION_KEY,
        )
        self.run_log = self.table(
            "run_log", schema=schemas.RUN_LOG_SCHEMA, key=["run_id"]
        )
        self.archive = self.table(
            "archive_index", schema=schemas.ARCHIVED_VERSIONS_SCHEMA
        )
        self.archive_folder = self.folder("archive")

    def folder(self, name: str) -> str:
        """Return the URI of a folder under the root."""
        return f"{self.root}/{name}"

    def table(self, name: str, layer: str | None = None, **options: object) -> Table:
        """Return a table in the namespace of ``layer``. Tables without a layer are shared by all targets."""
        relative_path = f"{self.target.namespace(layer)}/{name}" if layer else name
        return Table(self.spark, self.folder(relative_path), **options)

    def publish(self, name: str, layer: str, query: str) -> str:
        """Create or replace a catalog view in the layer's namespace, and return its qualified name."""
        namespace = self.target.namespace(layer)
        view = f"{quote_name(namespace)}.{quote_name(name)}"
        location = quote_text(self.folder(namespace))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_name(namespace)} LOCATION {location}"
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        return view
