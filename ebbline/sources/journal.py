"""Publish staged files through a write-ahead log, so a job interrupted at any point can recover.

A transaction commits by writing one small journal entry that lists its steps. A failure before the
commit leaves every table unchanged. After the commit, every step is idempotent, so recovery replays
the entry without recomputing anything.

New files are added to a table first, and then only the files they supersede are removed. Retained
rows therefore stay readable at all times, and files added by concurrent writers are never touched.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from ebbline.sources.disposal import (
    SUPERSEDED_FOLDER,
    FileDisposer,
    register_owned_folder,
)
from ebbline.sources.files import HadoopFileSystem
from ebbline.sources.partitioning import partition_clause
from ebbline.sources.tables import Table


@dataclass(frozen=True)
class StagedWrite:
    """Files staged in ``folder`` for the given ``partitions``, and the files they replace per partition.

    An unpartitioned table is represented by the single partition ``""``.
    """

    database: str
    table: str
    folder: str
    partitions: list[str]
    replaced: dict[str, list[str]]


@dataclass(frozen=True)
class Journal:
    """Write-ahead log, stored in ``folder``, that tracks committed and fully published transactions."""

    spark: SparkSession
    files: HadoopFileSystem
    folder: str
    open_table: Callable[[str, str], Table]
    disposal: FileDisposer
    before_write: Callable[[StagedWrite], None] | None = None

    def _entry(self, state: str, key: str) -> str:
        return f"{self.folder}/{state}/{key}"

    def is_done(self, key: str) -> bool:
        """Return whether the transaction has been fully published."""
        return self.files.exists(self._entry("done", key))

    def pending(self) -> list[str]:
        """Return the keys of transactions that are committed but not yet fully published."""
        return self.files.names(f"{self.folder}/pending")

    def decide(
        self,
        key: str,
        name: str,
        statements: Sequence[str],
        writes: Sequence[StagedWrite],
    ) -> None:
        """Commit the transaction by writing its journal entry. It cannot be rolled back afterwards."""
        entry = {
            "name": name,
            "statements": statements,
            "writes": list(map(asdict, writes)),
        }
        self.files.write_text(self._entry("pending", key), json.dumps(entry))

    def publish(self, key: str) -> None:
        """Publish a committed transaction, resuming it if it was interrupted."""
        entry = json.loads(self.files.read_text(self._entry("pending", key)))
        writes = [StagedWrite(**fields) for fields in entry["writes"]]
        for write in writes:
            if write.partitions and not self.files.exists(write.folder):
                raise OSError(
                    f"the change {entry['name']!r} cannot be finished without {write.folder}"
                )
        for statement in entry["statements"]:
            self.spark.sql(statement)
        for write in writes:
            if self.before_write:
                self.before_write(write)
            self._publish_write(key, write)
        self.files.move(self._entry("pending", key), self._entry("done", key))

    def _publish_write(self, key: str, write: StagedWrite) -> None:
        table = self.open_table(write.database, write.table)
        for partition in write.partitions:
            self._load(table, write, partition)
        if any(write.partitions):
            clauses = " ".join(map(partition_clause, write.partitions))
            self.spark.sql(f"ALTER TABLE {table.sql} ADD IF NOT EXISTS {clauses}")
        for partition, file_names in write.replaced.items():
            superseded_folder = (
                f"{table.location}/{SUPERSEDED_FOLDER}/{key}/{partition}"
            )
            self.disposal.retire(table.folder(partition), file_names, superseded_folder)
        table.refresh()

    def _load(self, table: Table, write: StagedWrite, partition: str) -> None:
        """Move a partition's remaining staged files into the table."""
        source = f"{write.folder}/{partition}"
        destination = table.folder(partition)
        if partition and not self.files.exists(destination):
            register_owned_folder(destination)
        self.files.move_into(source, self.files.names(source), destination)
