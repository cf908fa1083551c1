"""Parquet tables with atomic commits.

``mode("overwrite")`` deletes a table before the new data exists, and ``mode("append")`` exposes
files as they are written. Here every write goes to a new folder, and a small numbered commit file then
lists the folders that make up the table. An interrupted write is never visible, a table can be rewritten
from its own contents, and an upsert writes only its batch. Assumes a single writer per table.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.functions.file_names import safe_file_name
from starmill.functions.quoting import quote_name, quote_text
from starmill.functions.times import epoch_micros
from starmill.operators.joins import null_safe_join
from starmill.operators.keyed import deduplicate
from starmill.storage.locations import Location, ScratchFolder

# Compact once this many upserts are pending, instead of rewriting the table on every upsert.
MAX_PENDING_UPSERTS = 64

# Spark's hidden metadata column for a row's source file name. File names differ between writes.
FILE_NAME_COLUMN = "_metadata.file_name"


@dataclass(frozen=True)
class Commit:
    """A table snapshot: ``adopted`` plus ``base`` (excluding ``superseded`` files), with ``upserts`` applied on top."""

    number: int = 0
    schema: str | None = None
    key: Sequence[str] = ()
    partition_by: str | None = None
    adopted: Sequence[str] = ()
    base: Sequence[str] = ()
    superseded: Sequence[str] = ()
    upserts: Sequence[str] = ()
    high_water_mark: int | None = None
    notes: dict = field(default_factory=dict)


@dataclass(eq=False)
class Table:
    """A versioned Parquet table stored at ``path``.

    ``schema`` declares the columns, so that the table reads as empty before its first write.
    ``key`` is the unique key for upserts, compared with null-safe equality. ``partition_by`` names a
    non-null string partition column. ``mark_by`` names a timestamp column whose maximum is stored
    with each commit as the high-water mark. ``numbered_by`` names a column that holds the number
    of the commit that appended the row, or 0 for adopted rows. Extra keyword arguments to the write
    methods are stored as commit metadata (``notes``) atomically with the rows, which enables
    exactly-once processing across restarts. Reading an existing table requires only its path.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    key: Sequence[str] = ()
    partition_by: str | None = None
    mark_by: str | None = None
    numbered_by: str | None = None
    # Commits are immutable, so cache the last one read and only check for newer ones.
    _last_seen: Commit = field(default_factory=Commit, init=False, repr=False)

    @property
    def version(self) -> int:
        """The latest commit number, or 0 before the first commit."""
        # Commit numbers are contiguous, so binary search finds the latest without a large directory listing.
        cached_version, step = self._last_seen.number, 1
        while self._commit_file(cached_version + step).exists():
            step *= 2
        candidates = range(cached_version + step // 2 + 1, cached_version + step)
        return (
            candidates.start
            + bisect_left(
                candidates, True, key=lambda n: not self._commit_file(n).exists()
            )
            - 1
        )

    @property
    def notes(self) -> dict:
        """The latest value of each commit metadata key stored since the table was last replaced."""
        return dict(self._head().notes)

    @property
    def high_water_mark(self) -> int | None:
        """The maximum ``mark_by`` value written since the table was last replaced, in epoch microseconds."""
        return self._head().high_water_mark

    def read(
        self,
        *,
        only: Sequence[str] | None = None,
        adopted: bool = True,
        version: int | None = None,
    ) -> DataFrame:
        """Return a snapshot of the latest or an earlier ``version``, unaffected by later commits.

        ``only`` restricts the read to the partitions with these ``partition_by`` values.
        """
        state = self._head(version)
        return self._rows(state if adopted else replace(state, adopted=()), only)

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        head = self._head()
        return not head.base and (not head.adopted or self._rows(head).isEmpty())

    def create_like(self, rows: DataFrame) -> None:
        """Create an empty table if none exists, using the declared schema or else the schema of ``rows``."""
        if not self.version:
            self._commit(
                replace(
                    self._blank(),
                    schema=self.schema or rows.schema.toNullable().toDDL(),
                ),
                {},
            )

    def annotate(self, **notes: object) -> None:
        """Commit metadata without changing any rows."""
        self._commit(self._head(), notes)

    def adopt(self, parquet_path: str) -> None:
        """Register existing Parquet data as the table's contents, without copying or ever modifying it."""
        source = Location(self.spark, parquet_path)
        if not source.exists():
            raise FileNotFoundError(source.uri)
        self._commit(replace(self._blank(), adopted=[source.uri]), {})

    def replace(self, rows: DataFrame, **notes: object) -> DataFrame:
        """Overwrite the table's data and metadata, and return the written rows read back from storage."""
        state, folders = self._write(self._blank(), rows)
        self._commit(replace(state, base=folders), notes)
        return self._rows(replace(state, adopted=(), base=folders, upserts=()))

    def append(
        self, rows: DataFrame, instead_of: Sequence[str] = (), **notes: object
    ) -> DataFrame:
        """Append ``rows`` and return them read back from storage. In a keyed table their keys must be new.

        Files listed in ``instead_of``, by ``FILE_NAME_COLUMN`` value, are removed from the table in the same commit.
        """
        head = self._head()
        commit_columns = (
            {self.numbered_by: F.lit(head.number + 1)} if self.numbered_by else {}
        )
        state, folders = self._write(
            self._without(head, instead_of) if instead_of else head,
            rows.withColumns(commit_columns),
        )
        self._commit(replace(state, base=[*state.base, *folders]), notes)
        return self._rows(replace(state, adopted=(), base=folders, upserts=()))

    def upsert(self, rows: DataFrame, **notes: object) -> DataFrame:
        """Update or insert one row per key, and return the written rows read back from storage."""
        head = self._head()
        if not head.key:
            raise ValueError(f"the table at {self.path} has no key to upsert by")
        if not (head.adopted or head.base):
            return self.append(rows, **notes)
        state, folders = self._write(head, rows, as_upsert=True)
        self._commit(replace(state, upserts=[*state.upserts, *folders]), notes)
        if len(head.upserts) + len(folders) >= MAX_PENDING_UPSERTS:
            self.compact()
        return self._rows(Commit(schema=state.schema, base=folders))

    def compact(self) -> None:
        """Rewrite the table into a single folder, which also merges the small files from repeated appends."""
        self.replace(self.read(), **self.notes)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from earlier commits and interrupted writes. Cleanup is left to the owner."""
        head = self._head()
        unused = set(Location(self.spark, f"{self.path}/data").names()) - {
            *head.base,
            *head.upserts,
        }
        return self._paths(sorted(unused))

    def as_sql(self, columns: Sequence[str] = ()) -> str:
        """Return the SQL equivalent of ``read`` for a catalog view, selecting only ``columns`` if given."""
        head = self._head()
        columns = columns or self._fields(head).names
        if not head.upserts:
            return self._base_sql(head, columns)
        base_query = self._base_sql(head, list(dict.fromkeys([*columns, *head.key])))
        select_list = ", ".join(map(quote_name, columns))
        key_columns = [quote_name(name) for name in head.key]
        upserts_source = f"parquet.{quote_name(self._pattern(head.upserts))}"
        return f"""
            SELECT {select_list} FROM ({base_query}) AS stored
            ANTI JOIN {upserts_source} AS later ON {" AND ".join(f"stored.{name} <=> later.{name}" for name in key_columns)}
            UNION ALL
            SELECT {select_list} FROM (
                SELECT *, row_number() OVER (PARTITION BY {", ".join(key_columns)} ORDER BY _commit DESC) AS _position
                FROM {upserts_source}
            ) WHERE _position = 1
        """

    def _head(self, version: int | None = None) -> Commit:
        number = self.version if version is None else version
        if not number:
            return Commit(0, self.schema, self.key, self.partition_by)
        state = self._last_seen
        if state.number != number:
            state = self._last_seen = Commit(
                **json.loads(self._commit_file(number).read_text())
            )
        return state

    def _blank(self) -> Commit:
        return Commit(self.version, self.schema, self.key, self.partition_by)

    def _commit_file(self, number: int) -> Location:
        return Location(self.spark, f"{self.path}/commits/{number:010d}.json")

    def _commit(self, state: Commit, notes: dict) -> None:
        state = replace(state, notes={**state.notes, **notes})
        if state.number and state == self._head():
            return
        state = replace(state, number=state.number + 1)
        self._commit_file(state.number).create_text(json.dumps(asdict(state), indent=2))

    def _write(
        self, state: Commit, rows: DataFrame, as_upsert: bool = False
    ) -> tuple[Commit, list[str]]:
        """Write ``rows`` to a new, uncommitted folder. The folder is discarded if no rows were written."""
        state = replace(state, schema=state.schema or rows.schema.toNullable().toDDL())
        observation = Observation()
        high_water_mark = F.lit(state.high_water_mark).cast("bigint")
        high_water_mark = (
            F.greatest(high_water_mark, epoch_micros(F.max(self.mark_by)))
            if self.mark_by
            else high_water_mark
        )
        rows = _select_in_schema_order(rows, self._fields(state)).observe(
            observation, F.count("*").alias("rows"), high_water_mark.alias("mark")
        )
        if as_upsert:
            writer = rows.withColumn("_commit", F.lit(state.number + 1)).write
        elif state.partition_by:
            writer = rows.withColumn(
                "part", safe_file_name(F.col(state.partition_by))
            ).write.partitionBy("part")
        else:
            writer = rows.write
        folder = ScratchFolder(
            self.spark, f"{self.path}/data", f"write={state.number + 1}"
        )
        writer.parquet(folder.uri)
        metrics = observation.get
        if not metrics["rows"]:
            folder.discard()
            return state, []
        return replace(state, high_water_mark=metrics["mark"]), [folder.name]

    def _rows(self, state: Commit, only: Sequence[str] | None = None) -> DataFrame:
        schema = self._fields(state)
        if not (state.base or state.adopted):
            return self.spark.sql(self._base_sql(state, schema.names))
        scans = [self._base_rows(state, only)] if state.base else []
        if state.adopted:
            adopted_df = self.spark.read.schema(schema).parquet(*state.adopted)
            adopted_df = (
                adopted_df
                if only is None
                else adopted_df.filter(F.col(state.partition_by).isin(*only))
            )
            scans.append(
                adopted_df.withColumns(
                    {self.numbered_by: F.lit(0)} if self.numbered_by else {}
                )
            )
        df = reduce(
            DataFrame.union, (_select_in_schema_order(scan, schema) for scan in scans)
        )
        if not state.upserts:
            return df
        upserts_df = self.spark.read.schema(f"{state.schema}, _commit int").parquet(
            *self._paths(state.upserts)
        )
        latest_df = (
            deduplicate(upserts_df, state.key, [F.desc("_commit")])
            if len(state.upserts) > 1
            else upserts_df
        )
        return null_safe_join(
            df, upserts_df.select(*state.key), state.key, "left_anti"
        ).union(latest_df.drop("_commit"))

    def _base_rows(self, state: Commit, only: Sequence[str] | None) -> DataFrame:
        reader = self.spark.read.schema(state.schema)
        if state.partition_by:
            reader = reader.schema(f"{state.schema}, part string").option(
                "basePath", f"{self.path}/data"
            )
        df = reader.parquet(*self._paths(state.base)).filter(self._is_current(state))
        return (
            df
            if only is None
            else df.filter(
                F.col("part").isin(*(safe_file_name(F.lit(v)) for v in only))
            )
        )

    def _base_sql(self, state: Commit, columns: Sequence[str]) -> str:
        sources = [f"parquet.{quote_name(source)}" for source in state.adopted]
        if state.base:
            # Spark rejects partition discovery across multiple root folders, so glob the leaf partitions directly.
            partition_glob = (
                "/part=*" if state.partition_by and len(state.base) > 1 else ""
            )
            sources.append(
                f"parquet.{quote_name(self._pattern(state.base) + partition_glob)} WHERE {self._is_current(state)}"
            )
        if not sources:
            schema = self._fields(state)
            null_columns = (
                f"CAST(NULL AS {schema[name].dataType.simpleString()}) AS {quote_name(name)}"
                for name in columns
            )
            return f"SELECT {', '.join(null_columns)} WHERE false"
        return " UNION ALL ".join(
            f"SELECT {', '.join(map(quote_name, columns))} FROM {source}"
            for source in sources
        )

    def _without(self, state: Commit, file_names: Sequence[str]) -> Commit:
        superseded_files = {*state.superseded, *file_names}
        files_by_folder = {
            folder: set(Location(self.spark, *self._paths([folder])).names())
            for folder in state.base
        }
        base = [
            folder
            for folder in state.base
            if files_by_folder[folder] - superseded_files
        ]
        return replace(
            state,
            base=base,
            superseded=sorted(
                name
                for folder in base
                for name in files_by_folder[folder] & superseded_files
            ),
        )

    def _is_current(self, state: Commit) -> str:
        return (
            f"{FILE_NAME_COLUMN} NOT IN ({', '.join(map(quote_text, state.superseded))})"
            if state.superseded
            else "true"
        )

    def _fields(self, state: Commit) -> StructType:
        if state.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return _parse_schema(state.schema)

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.path}/data/{folder}" for folder in folders]

    def _pattern(self, folders: Sequence[str]) -> str:
        folder_glob = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
        return f"{Location(self.spark, self.path).uri}/data/{folder_glob}"


@lru_cache
def _parse_schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def _select_in_schema_order(rows: DataFrame, schema: StructType) -> DataFrame:
    return rows.selectExpr(*map(quote_name, schema.names))
