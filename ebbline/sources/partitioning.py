"""Partition layouts for stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, substring

from ebbline.functions.clock import timestamp_ntz_lit
from ebbline.functions.names import quoted, sql_string_literal

UNDATED = "undated"

# Length of the ``yyyy-MM-dd`` prefix that identifies a period of each unit.
_LABEL_LENGTHS = {"year": 4, "month": 7, "day": 10}

_BUCKETS_PER_PERIOD = 8

# Table properties that store the source column and unit of a calendar partition column.
_DATE_PROPERTY = "ebbline.calendar.date"
_UNIT_PROPERTY = "ebbline.calendar.unit"

# Spark's folder name for a null partition value.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def period_label(timestamp: Column, unit: str) -> Column:
    """Format ``timestamp`` as a sortable year, month or day string, or ``undated`` if it is null."""
    date_str = timestamp.cast("date").cast("string")
    return coalesce(substring(date_str, 1, _LABEL_LENGTHS[unit]), lit(UNDATED))


@dataclass(frozen=True)
class Partitioning:
    """A table's partition columns.

    Spark does not know when a partition column is derived from a timestamp, so filtering on the timestamp
    prunes nothing. Calendar partitioning stores that relationship in the table properties. The derived
    column is populated on every write and hidden on every read, and cutoffs on ``date`` prune partitions.
    """

    columns: tuple[str, ...] = ()
    date: str | None = None
    unit: str | None = None

    @classmethod
    def by(cls, *columns: str) -> Partitioning:
        """Partition by the values of existing columns."""
        return cls(columns)

    @classmethod
    def calendar(cls, date_column: str, unit: str = "month") -> Partitioning:
        """Partition by the year, month or day of ``date_column``, with a separate partition for nulls."""
        if unit not in _LABEL_LENGTHS:
            raise ValueError(
                f"unit must be one of {', '.join(_LABEL_LENGTHS)}, got {unit!r}"
            )
        return cls((f"{date_column}_{unit}",), date_column, unit)

    @classmethod
    def of_table(
        cls, columns: Sequence[str], properties: Mapping[str, str]
    ) -> Partitioning:
        """Build the partitioning from a table's catalog metadata."""
        return cls(
            tuple(columns),
            properties.get(_DATE_PROPERTY),
            properties.get(_UNIT_PROPERTY),
        )

    @property
    def hidden(self) -> tuple[str, ...]:
        """The partition columns that are derived rather than part of the data."""
        return self.columns if self.date else ()

    @property
    def properties(self) -> dict[str, str]:
        """The table properties that ``of_table`` needs to reconstruct this partitioning."""
        return (
            {_DATE_PROPERTY: self.date, _UNIT_PROPERTY: self.unit} if self.date else {}
        )

    def clause(self) -> str:
        """Return the ``PARTITIONED BY`` clause for ``CREATE TABLE``, or an empty string if unpartitioned."""
        if self.date:
            return f"PARTITIONED BY ({quoted(self.columns[0])} STRING)"
        return (
            f"PARTITIONED BY ({', '.join(map(quoted, self.columns))})"
            if self.columns
            else ""
        )

    def fill(self, df: DataFrame) -> DataFrame:
        """Add the derived partition column, if there is one."""
        if not self.date:
            return df
        return df.withColumn(
            self.columns[0], period_label(col(quoted(self.date)), self.unit)
        )

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance unordered rows by month or day so that each task writes few files.

        Each period is salted by source partition ID to spread even identical rows across a few tasks,
        and Spark splits large buckets further. Yearly partitions are too few to justify a shuffle.
        """
        if self.unit not in ("month", "day"):
            return df
        salted_df = self.fill(df).withColumn(
            "_share", spark_partition_id() % _BUCKETS_PER_PERIOD
        )
        return salted_df.hint("rebalance", *self.columns, "_share").drop(
            *self.hidden, "_share"
        )

    def between(
        self,
        date_column: str | None,
        first: datetime = datetime.min,
        last: datetime = datetime.max,
    ) -> Column:
        """Return a filter for the partitions that may contain ``date_column`` values from ``first`` to ``last``.

        The filter matches every partition unless the table is calendar-partitioned on that column.
        """
        if not (
            date_column
            and self.date
            and date_column.strip().lower() == self.date.lower()
        ):
            return lit(True)
        return col(quoted(self.columns[0])).between(
            period_label(timestamp_ntz_lit(first), self.unit),
            period_label(timestamp_ntz_lit(last), self.unit),
        )


def partition_clause(folder: str) -> str:
    """Convert a Hive-style partition path, such as ``a=1/b=x``, to a SQL ``PARTITION (...)`` clause."""
    pairs = (map(unquote, segment.split("=", 1)) for segment in folder.split("/"))
    assignments = (
        f"{quoted(name)} = {sql_string_literal(None if value == _NULL_FOLDER else value)}"
        for name, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"
