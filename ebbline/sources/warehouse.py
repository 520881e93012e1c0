"""Transactional access to the databases used by a retention job."""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable, Mapping
from functools import lru_cache, partial
from typing import Concatenate, ParamSpec, TypeVar
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ebbline.errors import RetentionError
from ebbline.functions.names import quoted, sql_string_literal
from ebbline.model import ARCHIVE_SUFFIX, VIEW_PREFIX, Site
from ebbline.sources.changes import Transaction
from ebbline.sources.disposal import SUPERSEDED_FOLDER, FileDisposer
from ebbline.sources.files import STAGING_PREFIX, HadoopFileSystem, StagingFolder
from ebbline.sources.journal import Journal, StagedWrite
from ebbline.sources.partitioning import Partitioning
from ebbline.sources.scratch import scratch_path
from ebbline.sources.tables import ACCESS_PROPERTY, READ_ONLY, Table, TieredTable

P = ParamSpec("P")
T = TypeVar("T")

# A policy's catalog and schema.
Namespace = tuple[str | None, str | None]

_TABLE_CACHE_SIZE = 256


class Warehouse:
    """Spark catalog tables that are modified through named, all-or-nothing transactions.

    ``database`` holds the journal and the control tables. ``namespaces`` maps a policy's catalog and
    schema to a database, e.g. ``{("PLANT", "dbo"): "plant", ("COLD_STORE", "DBO"): "cold"}``. By
    default, both of the site's namespaces map to ``database``. Any other namespace is unknown, unless
    ``any_namespace`` is set, in which case it falls back to ``database``.

    ``dispose`` is called with each superseded file that this process did not write, so that its owner
    can delete it; see ``ebbline.sources.disposal``. ``before_write`` is called with each staged write
    just before it is published.

    Only one process at a time may apply transactions to a warehouse. Others may read and append concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        namespaces: Mapping[tuple[str, str], str] | None = None,
        before_write: Callable[[StagedWrite], None] | None = None,
        *,
        any_namespace: bool = False,
        dispose: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.database = database
        self._fallback = database if any_namespace else None
        self._namespaces = {
            _normalize_namespace(namespace): target_database
            for namespace, target_database in (
                namespaces or dict.fromkeys(Site().namespaces, database)
            ).items()
        }
        self._locations = {
            name: _database_location(spark, name)
            for name in (database, *self._namespaces.values())
        }
        self._files = HadoopFileSystem(spark)
        self._open_table = lru_cache(_TABLE_CACHE_SIZE)(partial(Table, spark))
        self._journal = Journal(
            spark,
            self._files,
            f"{self.location}/_journal",
            self._open_table,
            FileDisposer(self._files, dispose),
            before_write,
        )
        self._publishing = threading.RLock()

    @classmethod
    def create(
        cls, spark: SparkSession, database: str, location: str, **options
    ) -> Warehouse:
        """Open ``database``, creating it at ``location`` if it does not exist."""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)}"
            f" LOCATION {sql_string_literal(HadoopFileSystem(spark).qualified(location))}"
        )
        return cls(spark, database, **options)

    @classmethod
    def scratch(cls, spark: SparkSession, **options) -> Warehouse:
        """A new, empty warehouse in the cluster's shared folder, for work on copies."""
        return cls.create(
            spark, f"ebbline_{uuid4().hex}", scratch_path(spark, "warehouse"), **options
        )

    @property
    def location(self) -> str:
        """The root folder of the main database."""
        return self._locations[self.database]

    def knows(self, namespace: Namespace) -> bool:
        """Return whether a catalog and schema map to a database, ignoring case."""
        return (
            self._namespaces.get(_normalize_namespace(namespace), self._fallback)
            is not None
        )

    def _database_of(
        self, namespace: Namespace | None, error_code: str = "SOURCE_MISSING"
    ) -> str:
        if namespace is None:
            return self.database
        if not self.knows(namespace):
            raise RetentionError(
                error_code, f"no database is known as {namespace[0]}.{namespace[1]}"
            )
        return self._namespaces.get(_normalize_namespace(namespace), self._fallback)

    def table(self, name: str, namespace: Namespace | None = None) -> Table:
        """Return a table by case-insensitive name from a known namespace, or from the main database by default."""
        return self._open_table(self._database_of(namespace), name)

    def tiered(
        self,
        name: str,
        namespace: Namespace | None = None,
        archive_namespace: Namespace | None = None,
        distinct_view: bool = True,
    ) -> TieredTable:
        """Return a live table with its archive and view, whose names are derived from ``name``."""
        return TieredTable(
            live=self.table(name, namespace),
            archive=self._open_table(
                self._database_of(archive_namespace, "ARCHIVE_UNKNOWN"),
                name + ARCHIVE_SUFFIX,
            ),
            view=self.table(VIEW_PREFIX + name, namespace),
            distinct_view=distinct_view,
        )

    def tables(self, namespace: Namespace | None = None) -> list[Table]:
        """List the tables and views in a namespace's database."""
        return self._tables_in(self._database_of(namespace))

    def _tables_in(self, database: str) -> list[Table]:
        table_rows = self.spark.sql(f"SHOW TABLES IN {quoted(database)}").collect()
        return [
            self._open_table(database, row.tableName)
            for row in table_rows
            if not row.isTemporary
        ]

    def link(self, name: str, path: str) -> None:
        """Register existing Parquet data as a read-only external table without copying it."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table(name).sql} USING parquet"
            f" LOCATION {sql_string_literal(self._files.qualified(path))}"
            f" TBLPROPERTIES ('{ACCESS_PROPERTY}' = '{READ_ONLY}')"
        )

    def load(
        self,
        tables: Mapping[str, DataFrame],
        partitioning: Mapping[str, Partitioning] | None = None,
    ) -> None:
        """Save each DataFrame in ``tables`` under its name, skipping tables that already exist."""

        def copy_tables(transaction: Transaction) -> None:
            for name, df in tables.items():
                if not self.table(name).exists():
                    table_partitioning = (partitioning or {}).get(name, Partitioning())
                    transaction.append(
                        self.table(name),
                        table_partitioning.cluster(df),
                        table_partitioning,
                    )

        self.apply(f"load {uuid4().hex}", copy_tables)

    def apply(
        self,
        name: str,
        plan: Callable[Concatenate[Transaction, P], T],
        /,
        *args: P.args,
        **kwargs: P.kwargs,
    ) -> T | None:
        """Call ``plan(transaction, ...)`` to collect writes, then apply them exactly once.

        If the plan or one of its writes raises, no table is modified. If the job is interrupted, retry
        with the same ``name``. Returns the plan's result, or None if a transaction with this name was
        already committed.
        """
        key = _key(name)
        self.recover()
        if self._journal.is_done(key):
            return None
        staging_folders: dict[str, StagingFolder] = {}

        def get_staging_path(folder: str) -> str:
            return staging_folders.setdefault(
                folder, StagingFolder(self._files, folder)
            ).path

        transaction = Transaction(
            self.spark, self._files, self._locations, get_staging_path
        )
        try:
            result = plan(transaction, *args, **kwargs)
            transaction.stage()
            with self._publishing:
                self._journal.decide(
                    key, name, transaction.statements, transaction.staged
                )
                self._journal.publish(key)
            return result
        finally:
            if key not in self._journal.pending():
                for folder in staging_folders.values():
                    folder.discard()

    def is_applied(self, name: str) -> bool:
        """Return whether the named transaction has been fully published."""
        return self._journal.is_done(_key(name))

    def recover(self) -> None:
        """Finish publishing any transaction that was interrupted after it was committed."""
        with self._publishing:
            for key in self._journal.pending():
                self._journal.publish(key)

    def leftovers(self) -> list[str]:
        """List the folders that the owner should clean up while no transaction is running.

        These are the staging folders of interrupted jobs and the folders holding superseded files.
        Purged rows remain in storage until these folders are deleted.
        """
        self.recover()
        tables = [
            table for database in self._locations for table in self._tables_in(database)
        ]
        folders = [
            *self._locations.values(),
            *(table.location for table in tables if not table.is_view),
        ]
        return [
            f"{folder}/{name}"
            for folder in folders
            for name in self._files.entries(folder)
            if name.startswith((STAGING_PREFIX, SUPERSEDED_FOLDER))
        ]


def _normalize_namespace(namespace: Namespace) -> Namespace:
    return tuple(part and part.lower() for part in namespace)


def _key(transaction_name: str) -> str:
    """Hash a transaction name into a key that is safe to use as a file name."""
    return hashlib.sha256(transaction_name.encode()).hexdigest()[:32]


def _database_location(spark: SparkSession, database: str) -> str:
    """Return the URL-decoded database location; the catalog encodes database locations but not table ones."""
    return unquote(
        dict(spark.sql(f"DESCRIBE DATABASE {quoted(database)}").collect())["Location"]
    )
