"""Stage writes to multiple tables without modifying them.

Plain file-based tables do not support ``DELETE``, and overwriting one while reading it loses data. A
transaction therefore writes all new files to a staging directory first. Only after every write succeeds
are they passed to ``ebbline.sources.journal``, which commits them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ebbline.errors import RetentionError
from ebbline.functions.names import quoted
from ebbline.parallel import run_in_parallel
from ebbline.schemas import conform_to_schema
from ebbline.sources import scratch
from ebbline.sources.datasets import count_rows_per_df
from ebbline.sources.disposal import register_owned_files
from ebbline.sources.files import HadoopFileSystem
from ebbline.sources.journal import StagedWrite
from ebbline.sources.partitioning import Partitioning
from ebbline.sources.tables import TableDefinition, Selection, Snapshot, Table

# Table names accepted by Spark's built-in catalog.
_VALID_NAME_PATTERN = re.compile(r"\w+", re.ASCII)


@dataclass(frozen=True)
class Chunking:
    """File layout for a small write: sorted by ``order``, with at most ``rows`` records per file."""

    order: Sequence[str]
    rows: int


@dataclass(frozen=True)
class Write:
    """A pending write of rows to a table, and its staging directory."""

    table: Table
    definition: TableDefinition
    rows: DataFrame
    folder: str
    replaced: Mapping[str, list[str]]
    expected_rows: int | None
    chunking: Chunking | None

    def staged(self) -> DataFrame:
        """Read the staged rows."""
        return self.table.spark.read.schema(self.definition.schema).load(
            self.folder, self.definition.file_format
        )

    def stage(self, files: HadoopFileSystem) -> StagedWrite:
        """Write the rows to the staging directory, skipping the write if it is known to be empty."""
        partitions = [] if self.expected_rows == 0 else self._write(files)
        return StagedWrite(
            self.table.database,
            self.table.name,
            self.folder,
            partitions,
            dict(self.replaced),
        )

    def _write(self, files: HadoopFileSystem) -> list[str]:
        partition_columns = self.definition.partitioning.columns
        df = self.definition.partitioning.fill(self.rows)
        options = {}
        if self.chunking:
            df = df.coalesce(1).sortWithinPartitions(
                *map(quoted, [*partition_columns, *self.chunking.order])
            )
            options = {"maxRecordsPerFile": self.chunking.rows}
        df.write.partitionBy(*partition_columns).save(
            self.folder, self.definition.file_format, **options
        )
        partitions = [""]
        for _ in partition_columns:
            partitions = [
                f"{parent}/{name}".lstrip("/")
                for parent in partitions
                for name in files.names(f"{self.folder}/{parent}")
            ]
        if partitions:
            register_owned_files(files.names(f"{self.folder}/{partitions[0]}"))
        return partitions


def _validate_staged_row_counts(writes: Sequence[Write]) -> None:
    """Check staged row counts, read from file footers, for writes with a nonzero ``expected_rows``."""
    writes_to_check = [write for write in writes if write.expected_rows]
    for write, actual_rows in zip(
        writes_to_check,
        count_rows_per_df([write.staged() for write in writes_to_check]),
    ):
        if actual_rows != write.expected_rows:
            raise RetentionError(
                "ROW_COUNT_MISMATCH",
                f"{write.table} was to get {write.expected_rows} rows, not {actual_rows};"
                " a condition gave different answers when asked twice",
            )


class Transaction:
    """A group of writes that are either all applied, in the order they were added, or not applied at all.

    Obtain one from ``Warehouse.apply``. Writes are not visible until the transaction commits, so later
    steps cannot read earlier steps' writes. ``database_paths`` maps each database to its directory, with
    the primary database first, and ``get_staging_dir`` returns the staging directory under a given path.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: HadoopFileSystem,
        database_paths: Mapping[str, str],
        get_staging_dir: Callable[[str], str],
    ):
        self._spark = spark
        self._files = files
        self._databases = database_paths
        self._staging_in = get_staging_dir
        self._definitions: dict[str, TableDefinition] = {}
        self._created: set[str] = set()
        self._replaced: set[tuple[str, str, str]] = set()
        self._sources: list[Snapshot] = []
        self._waiting: list[Write] = []
        self.statements: list[str] = []
        self.staged: list[StagedWrite] = []

    def create_table(self, table: Table, definition: TableDefinition) -> Snapshot:
        """Queue creation of a managed table and return an empty snapshot to use until commit."""
        _require_valid_name(table)
        table_dir = f"{self._databases[table.database]}/{table.name.lower()}"
        if self._files.names(table_dir):
            raise RetentionError(
                "FOLDER_TAKEN", f"{table_dir} holds files, but {table} is no table"
            )
        self._definitions[table.sql] = definition
        self._created.add(table.sql)
        self.statements.append(definition.create_statement(table))
        return Snapshot(table, definition, files={})

    def create_view(self, view: Table, query: str) -> None:
        """Queue creation of a view if it does not already exist."""
        _require_valid_name(view)
        self.statements.append(f"CREATE VIEW IF NOT EXISTS {view.sql} AS {query}")

    def definition(self, table: Table) -> TableDefinition:
        """Return the definition of an existing table or one created in this transaction."""
        if table.sql not in self._definitions:
            self._definitions[table.sql] = table.definition()
        return self._definitions[table.sql]

    def append(
        self,
        table: Table,
        df: DataFrame,
        partitioning: Partitioning = Partitioning(),
        expected_rows: int | None = None,
    ) -> Write:
        """Append ``df`` by column name. A missing table is created with its schema and ``partitioning``."""
        if table.sql not in self._definitions and not table.exists():
            self.create_table(table, TableDefinition(df.schema, partitioning))
        return self._queue(table, df, {}, expected_rows)

    def replace(
        self,
        snapshot: Snapshot,
        df: DataFrame,
        expected_rows: int | None = None,
        chunking: Chunking | None = None,
    ) -> Write:
        """Replace the snapshot's rows with ``df``, whose rows may belong to any partition."""
        if self.replaces(snapshot):
            raise ValueError(
                f"one change cannot replace a file of {snapshot.table} twice"
            )
        self._replaced |= _get_snapshot_files(snapshot)
        self._sources.append(snapshot)
        self._definitions[snapshot.table.sql] = snapshot.definition
        return self._queue(snapshot.table, df, snapshot.files, expected_rows, chunking)

    def delete(self, selection: Selection) -> None:
        """Delete the selected rows, rewriting only the affected files that also contain retained rows."""
        if selection.taken_rows:
            self.replace(selection.snapshot, selection.kept, selection.kept_rows)

    def replaces(self, snapshot: Snapshot) -> bool:
        """Return whether this transaction already replaces any of the snapshot's files."""
        return not self._replaced.isdisjoint(_get_snapshot_files(snapshot))

    def pin(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` once for reuse by multiple writes; the copy lasts until the transaction ends."""
        return scratch.pin(df, self._new_folder(next(iter(self._databases.values()))))

    def stage(self) -> None:
        """Stage pending writes in parallel; raise if any file being replaced was removed concurrently."""
        writes, self._waiting = self._waiting, []
        self.staged += run_in_parallel(
            self._spark, [partial(write.stage, self._files) for write in writes]
        )
        _validate_staged_row_counts(writes)
        for snapshot in self._sources:
            for partition, file_names in snapshot.files.items():
                if not set(file_names) <= set(
                    self._files.names(snapshot.table.folder(partition))
                ):
                    raise RetentionError(
                        "CONCURRENT_CHANGE",
                        f"{snapshot.table} was rewritten by another job",
                    )

    def branch(self) -> Transaction:
        """Return an empty child transaction that can fail independently; it has no effect until ``adopt``."""
        return Transaction(self._spark, self._files, self._databases, self._staging_in)

    def adopt(self, branch: Transaction) -> None:
        """Stage ``branch`` and merge it into this transaction, which is left unchanged on failure."""
        branch.stage()
        if not self._replaced.isdisjoint(branch._replaced):
            raise ValueError("two branches of one change replace the same file")
        self._definitions |= branch._definitions
        self._replaced |= branch._replaced
        self._created |= branch._created
        self.statements += branch.statements
        self.staged += branch.staged

    def _new_folder(self, base_dir: str) -> str:
        return f"{self._staging_in(base_dir)}/{uuid4().hex}"

    def _queue(
        self,
        table: Table,
        df: DataFrame,
        replaced_files: Mapping[str, list[str]],
        expected_rows: int | None,
        chunking: Chunking | None = None,
    ) -> Write:
        definition = self.definition(table)
        conformed_df = conform_to_schema(df, definition.schema, str(table))
        # Files are committed by rename, so they must be staged on the same file system as the table.
        is_external = table.sql not in self._created and table.is_external
        staging_dir = self._new_folder(
            table.location if is_external else self._databases[table.database]
        )
        write = Write(
            table,
            definition,
            conformed_df,
            staging_dir,
            replaced_files,
            expected_rows,
            chunking,
        )
        self._waiting.append(write)
        return write


def _get_snapshot_files(snapshot: Snapshot) -> set[tuple[str, str, str]]:
    return {
        (snapshot.table.sql, partition, name)
        for partition, file_names in snapshot.files.items()
        for name in file_names
    }


def _require_valid_name(table: Table) -> None:
    if not _VALID_NAME_PATTERN.fullmatch(table.name):
        raise RetentionError(
            "NAME_INVALID", f"the catalog cannot hold a table named {table.name}"
        )
