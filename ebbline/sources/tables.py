"""Catalog tables and the immutable snapshots used to plan transactions on them."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if
from pyspark.sql.types import StructType

from ebbline.errors import RetentionError
from ebbline.functions.names import quoted, sql_string_literal
from ebbline.sources.partitioning import Partitioning

FILE_FORMATS = ("parquet", "orc")

# Column containing the URI of each row's source file.
FILE_COLUMN = "_file"

# Table property that marks an external table as writable (``handed over``) or ``read-only``.
ACCESS_PROPERTY = "ebbline.access"
HANDED_OVER = "handed over"
READ_ONLY = "read-only"

_ARCHIVE_OF_PROPERTY = "ebbline.archive.of"

# Override lenient session settings: rows skipped as unreadable would be lost when their file is replaced.
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}

# Above this many paths, Spark launches a separate listing task for each path.
_SMALL_FILE_COUNT = 32

# Builds a partition filter from a table's partitioning.
PartitionPredicate = Callable[[Partitioning], Column]


@dataclass(frozen=True)
class TableDefinition:
    """The metadata needed to write to a table.

    ``schema`` excludes any hidden partition column. If the library created this table as an archive,
    ``archive_of`` is the name of the corresponding live table.
    """

    schema: StructType
    partitioning: Partitioning = Partitioning()
    file_format: str = "parquet"
    archive_of: str | None = None

    def create_statement(self, table: Table) -> str:
        """Return the DDL that creates an empty managed table with this definition if it does not exist."""
        properties = self.partitioning.properties
        if self.archive_of:
            properties[_ARCHIVE_OF_PROPERTY] = self.archive_of
        properties_sql = ", ".join(
            f"'{key}' = {sql_string_literal(value)}"
            for key, value in properties.items()
        )
        return (
            f"CREATE TABLE IF NOT EXISTS {table.sql} ({self.schema.toNullable().toDDL()})"
            f" USING {self.file_format} {self.partitioning.clause()}"
            + (f" TBLPROPERTIES ({properties_sql})" if properties_sql else "")
        )


@dataclass(frozen=True)
class Criterion:
    """A filter ``condition`` and a ``prepare`` step that adds the columns it needs. Null is not a match."""

    condition: Column
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df

    def count(self, df: DataFrame) -> int:
        """Count the rows that match the condition."""
        return self.prepare(df).agg(count_if(self.condition)).collect()[0][0]

    def taken(self, df: DataFrame) -> DataFrame:
        """Return the rows that match the condition."""
        return self.prepare(df).filter(self.condition).select(*map(quoted, df.columns))

    def kept(self, df: DataFrame) -> DataFrame:
        """Return the rows for which the condition is false or null."""
        return replace(self, condition=~self.condition.eqNullSafe(True)).taken(df)


@dataclass
class Table:
    """A reference to a table or view in the Spark catalog.

    The table's location and storage metadata are cached, and reloaded before every write.
    """

    spark: SparkSession
    database: str
    name: str
    _known_entry: dict | None = field(
        default=None, init=False, repr=False, compare=False
    )

    def __str__(self) -> str:
        return f"{self.database}.{self.name}"

    @property
    def sql(self) -> str:
        """The quoted, lowercase SQL identifier. The catalog is case-insensitive, so this is also a unique key."""
        return f"{quoted(self.database)}.{quoted(self.name)}".lower()

    def _look_up(self) -> dict:
        description = self.spark.sql(f"DESCRIBE EXTENDED {self.sql} AS JSON").collect()[
            0
        ][0]
        self._known_entry = json.loads(description)
        return self._known_entry

    @property
    def _entry(self) -> dict:
        return self._known_entry or self._look_up()

    @property
    def _properties(self) -> dict[str, str]:
        return self._entry.get("table_properties", {})

    @property
    def location(self) -> str:
        """The table's root folder."""
        return self._entry["location"]

    def folder(self, partition: str) -> str:
        """Return the folder of a partition such as ``a=1/b=x``, or the table root for ``""``."""
        return f"{self.location}/{partition}" if partition else self.location

    @property
    def is_external(self) -> bool:
        """Whether this is an external table."""
        return self._entry.get("type") == "EXTERNAL"

    @property
    def is_view(self) -> bool:
        """Whether this is a view."""
        return self._entry.get("type") == "VIEW"

    @property
    def partitioning(self) -> Partitioning:
        """The table's partition layout."""
        return Partitioning.of_table(
            self._entry.get("partition_columns", []), self._properties
        )

    def opened_in(self, session: SparkSession) -> Table:
        """Return the same table bound to another Spark session."""
        return Table(session, self.database, self.name)

    def exists(self) -> bool:
        """Return whether a table or view with this name exists in the catalog."""
        return self.spark.catalog.tableExists(self.sql)

    def refresh(self) -> None:
        """Invalidate Spark's cached file listing so that changes from other writers become visible."""
        self.spark.catalog.refreshTable(self.sql)

    def read(self) -> DataFrame:
        """Read the table without its hidden partition column."""
        return self.spark.table(self.sql).drop(*self.partitioning.hidden)

    def hand_over(self) -> None:
        """Allow the library to modify this external table in place, keeping its location and layout."""
        self._look_up()
        if self._properties.get(ACCESS_PROPERTY) == READ_ONLY:
            raise RetentionError(
                "TABLE_UNSUPPORTED", f"{self} was linked for reading only"
            )
        self.spark.sql(
            f"ALTER TABLE {self.sql} SET TBLPROPERTIES ('{ACCESS_PROPERTY}' = '{HANDED_OVER}')"
        )

    def definition(self) -> TableDefinition:
        """Return the table's schema and layout, raising ``RetentionError`` if the library cannot write to it."""
        metadata = self._look_up()
        file_format = metadata.get("provider", "").lower()
        if file_format not in FILE_FORMATS or metadata.get("bucket_columns"):
            raise RetentionError(
                "TABLE_UNSUPPORTED", f"{self} is not an unbucketed Parquet or ORC table"
            )
        if self.is_external and self._properties.get(ACCESS_PROPERTY) != HANDED_OVER:
            raise RetentionError(
                "TABLE_UNSUPPORTED", f"{self} is external and has not been handed over"
            )
        archive_of = self._properties.get(_ARCHIVE_OF_PROPERTY)
        return TableDefinition(
            self.read().schema, self.partitioning, file_format, archive_of
        )

    def _stored(self, partition_filter: PartitionPredicate | None) -> DataFrame:
        self.refresh()
        df = self.spark.read.options(**_STRICT_READ_OPTIONS).table(self.sql)
        return (
            df.filter(partition_filter(self.partitioning))
            if partition_filter and self.partitioning.columns
            else df
        )

    def rows_with_file(
        self, partition_filter: PartitionPredicate | None = None
    ) -> DataFrame:
        """Read the table with each row's source file URI, optionally filtering partitions."""
        df = self._stored(partition_filter).selectExpr(
            "*", f"_metadata.file_path AS {FILE_COLUMN}"
        )
        return df.drop(*self.partitioning.hidden).alias(self.name)

    def snapshot(self, partition_filter: PartitionPredicate | None = None) -> Snapshot:
        """Take a snapshot of the table's current files, optionally filtering partitions."""
        snapshot = Snapshot.of(
            self, self.definition(), self._stored(partition_filter).inputFiles()
        )
        return replace(snapshot, has_whole_folders=True)

    def select(
        self,
        condition: Column | Criterion,
        partition_filter: PartitionPredicate | None = None,
    ) -> Selection:
        """Split the rows by ``condition``, keeping rows for which it is null.

        A single scan of the referenced columns counts the matches per file, and only files with matches
        are included. Files in which every row matches are not rescanned for rows to keep. The aggregation
        also makes Spark reject a nondeterministic condition.
        """
        definition = self.definition()
        criterion = (
            condition if isinstance(condition, Criterion) else Criterion(condition)
        )
        count_exprs = F.count("*").alias("held"), count_if(criterion.condition).alias(
            "taken"
        )
        grouped_by_file = criterion.prepare(
            self.rows_with_file(partition_filter)
        ).groupBy(FILE_COLUMN)
        file_counts = grouped_by_file.agg(*count_exprs).filter("taken > 0").collect()
        matched_files = Snapshot.of(
            self, definition, [uri for uri, _, _ in file_counts]
        )
        partially_matched_files = matched_files.only(
            [uri for uri, total, matched in file_counts if matched < total]
        )
        return Selection(
            snapshot=matched_files,
            taken=criterion.taken(matched_files.rows),
            kept=criterion.kept(partially_matched_files.rows),
            taken_rows=sum(row.taken for row in file_counts),
            kept_rows=sum(row.held - row.taken for row in file_counts),
        )


def _normalize_uri(uri: str) -> str:
    """Strip the scheme and surrounding slashes, since Spark may put one or three slashes after the scheme."""
    return uri.partition(":")[2].strip("/")


@dataclass(frozen=True)
class Snapshot:
    """A fixed set of a table's files, stored as file names per partition folder.

    Every job that reads ``rows`` sees the same data regardless of concurrent appends. This allows
    both sides of a split to be written separately without losing rows.
    """

    table: Table
    definition: TableDefinition
    files: Mapping[str, list[str]]
    has_whole_folders: bool = False

    @classmethod
    def of(
        cls, table: Table, definition: TableDefinition, uris: Iterable[str]
    ) -> Snapshot:
        """Build a snapshot from file URIs, which must be in the table's default partition locations."""
        files = defaultdict(list)
        root = f"{_normalize_uri(table.location)}/"
        for path in sorted(_normalize_uri(unquote(uri)) for uri in uris):
            folder, _, name = path.removeprefix(root).rpartition("/")
            if not path.startswith(root) or folder.count("=") != len(
                definition.partitioning.columns
            ):
                raise RetentionError(
                    "TABLE_UNSUPPORTED",
                    f"{table} has a partition outside its default folder",
                )
            files[folder].append(name)
        return cls(table, definition, dict(files))

    def only(self, uris: Iterable[str]) -> Snapshot:
        """Return a snapshot of only the given files, or ``self`` if the file set is unchanged."""
        subset = Snapshot.of(self.table, self.definition, uris)
        return self if subset.files == self.files else subset

    @property
    def n_files(self) -> int:
        """The number of files in the snapshot."""
        return sum(map(len, self.files.values()))

    @cached_property
    def rows_with_file(self) -> DataFrame:
        """The snapshot's rows, each with its source file URI."""
        schema = self.definition.schema.toNullable()
        if self.n_files:
            df = self._open_files()
            file_expr = "_metadata.file_path"
        else:
            df = self.table.spark.range(0).select().limit(0).to(schema)
            file_expr = "''"
        return df.selectExpr(
            *map(quoted, schema.names), f"{file_expr} AS {FILE_COLUMN}"
        ).alias(self.table.name)

    def _open_files(self) -> DataFrame:
        table, definition = self.table, self.definition
        reader = table.spark.read.format(definition.file_format).schema(
            definition.schema
        )
        reader = reader.options(basePath=table.location, **_STRICT_READ_OPTIONS)
        if self.has_whole_folders and self.n_files > _SMALL_FILE_COUNT:
            folders_df = reader.load(list(map(table.folder, self.files)))
            if self.only(folders_df.inputFiles()) is self:
                return folders_df
        return reader.load(
            [
                f"{table.folder(folder)}/{name}"
                for folder, names in self.files.items()
                for name in names
            ]
        )

    @property
    def rows(self) -> DataFrame:
        """The snapshot's rows, aliased to the table name so that correlated subqueries can reference them."""
        return self.rows_with_file.drop(FILE_COLUMN)

    def added_since(self, previous: Snapshot) -> DataFrame:
        """Return the rows from files added since a previous snapshot of the table."""
        new_files = {
            folder: sorted(set(names) - set(previous.files.get(folder, ())))
            for folder, names in self.files.items()
        }
        return Snapshot(self.table, self.definition, new_files).rows

    def holding(self, row_filter: Callable[[DataFrame], DataFrame]) -> Snapshot:
        """Return a snapshot of the files containing rows that pass ``row_filter``, a filter or semi-join."""
        if not self.files:
            return self
        return self.only(
            row[FILE_COLUMN]
            for row in row_filter(self.rows_with_file)
            .select(FILE_COLUMN)
            .distinct()
            .collect()
        )


@dataclass(frozen=True)
class Selection:
    """The files with rows matching a condition, split into matching (``taken``) and remaining (``kept``) rows."""

    snapshot: Snapshot
    taken: DataFrame
    kept: DataFrame
    taken_rows: int
    kept_rows: int


@dataclass(frozen=True)
class TieredTable:
    """A live table with its archive and unified view, which may not exist yet.

    ``distinct_view`` controls whether the view is created to deduplicate rows.
    """

    live: Table
    archive: Table
    view: Table
    distinct_view: bool = True

    def opened_in(self, session: SparkSession) -> TieredTable:
        """Return the same tables bound to another Spark session."""
        live, archive, view = (
            table.opened_in(session) for table in (self.live, self.archive, self.view)
        )
        return replace(self, live=live, archive=archive, view=view)
