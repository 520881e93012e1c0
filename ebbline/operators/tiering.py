"""Archive, purge and union live and archived DataFrames.

Selecting, moving and purging use only filters and unions: they need no key, preserve duplicate rows
and never shuffle. ``ebbline.plans.retention`` applies the same operations to stored tables.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from ebbline.errors import RetentionError
from ebbline.functions.clock import timestamp_ntz_lit, null_timestamp_ntz
from ebbline.functions.names import quoted
from ebbline.model import ARCHIVED_AT_COLUMN
from ebbline.operators.rules import Policy, Rule
from ebbline.schemas import conform_to_schema, is_comparable


class Tiers(NamedTuple):
    """The live and archived rows of a table."""

    live: DataFrame
    archive: DataFrame

    def stacked(self) -> DataFrame:
        """Union both tiers by name, adding a ``tier`` label and filling missing columns with null."""
        live_df = self.live.select(lit("live").alias("tier"), "*")
        archive_df = self.archive.select(lit("archive").alias("tier"), "*")
        return live_df.unionByName(archive_df, allowMissingColumns=True)


def select(df: DataFrame, rule: Rule, as_of: datetime) -> DataFrame:
    """Return the rows that are due under ``rule``."""
    return df.filter(rule.condition(as_of))


def count_due(df: DataFrame, rule: Rule, as_of: datetime) -> int:
    """Count the rows that are due. Spark rejects the aggregation if the rule is non-deterministic."""
    return df.agg(count_if(rule.condition(as_of))).collect()[0][0]


def purge(df: DataFrame, rule: Rule, as_of: datetime) -> DataFrame:
    """Return the rows that are not due, including those for which the rule evaluates to null."""
    return df.filter(~rule.condition(as_of).eqNullSafe(True))


def archive_schema(live_schema: StructType) -> StructType:
    """Return the schema for a new archive: the live columns followed by the archive timestamp."""
    if ARCHIVED_AT_COLUMN in map(str.lower, live_schema.names):
        raise RetentionError(
            "SCHEMA_MISMATCH",
            f"a table with a column {ARCHIVED_AT_COLUMN} cannot be archived",
        )
    return StructType(
        [*live_schema.fields, StructField(ARCHIVED_AT_COLUMN, TimestampNTZType())]
    )


def create_empty_archive(live_df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the archive schema for ``live_df``."""
    return live_df.limit(0).to(archive_schema(live_df.schema))


def add_archive_timestamp(df: DataFrame, as_of: datetime) -> DataFrame:
    """Set the archive timestamp column to ``as_of``, truncated to the second."""
    return df.withColumn(
        ARCHIVED_AT_COLUMN, timestamp_ntz_lit(as_of.replace(microsecond=0))
    )


def append_to_archive(
    archive_df: DataFrame, df: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the archive timestamp to ``df`` and union it with the archive by column name."""
    incoming_df = add_archive_timestamp(df, as_of).to(archive_schema(df.schema))
    return archive_df.unionByName(
        conform_to_schema(incoming_df, archive_df.schema, "the archive")
    )


def move(tiers: Tiers, rule: Rule, as_of: datetime) -> Tiers:
    """Move the due rows from the live tier to the archive."""
    archive_df = append_to_archive(
        tiers.archive, select(tiers.live, rule, as_of), as_of
    )
    return Tiers(purge(tiers.live, rule, as_of), archive_df)


def apply_policy(tiers: Tiers, policy: Policy, as_of: datetime) -> Tiers:
    """Archive and then purge using the same ``as_of``. The purge also applies to newly archived rows."""
    if policy.hook:
        raise ValueError("a policy with a hook can be applied only to stored tables")
    if policy.archive:
        tiers = move(tiers, policy.archive, as_of)
    if policy.purge and policy.archive:
        return Tiers(tiers.live, purge(tiers.archive, policy.purge, as_of))
    if policy.purge:
        return Tiers(purge(tiers.live, policy.purge, as_of), tiers.archive)
    return tiers


def union_tiers(tiers: Tiers, distinct: bool = True) -> DataFrame:
    """Union both tiers on the live columns plus the archive timestamp, which is null for live rows.

    Deduplication shuffles every column of every row that passes the caller's filters;
    ``distinct=False`` avoids the shuffle.
    """
    live_df = tiers.live.withColumn(ARCHIVED_AT_COLUMN, null_timestamp_ntz())
    union_df = live_df.union(tiers.archive.select(*map(quoted, live_df.columns)))
    return union_df.distinct() if distinct else union_df


def union_tiers_sql(
    live_schema: StructType, live_table: str, archive_table: str, distinct: bool = True
) -> str:
    """Return view SQL equivalent to ``union_tiers``. Raise if ``distinct`` is set but rows are not comparable."""
    if distinct and not is_comparable(live_schema):
        raise RetentionError(
            "VIEW_UNSUPPORTED",
            f"{live_table} has maps or variants, so its view must be asked to keep duplicates",
        )
    columns = ", ".join(map(quoted, live_schema.names))
    return (
        f"SELECT {columns}, CAST(NULL AS TIMESTAMP_NTZ) AS {ARCHIVED_AT_COLUMN} FROM {live_table}"
        f" UNION {'DISTINCT' if distinct else 'ALL'}"
        f" SELECT {columns}, {ARCHIVED_AT_COLUMN} FROM {archive_table}"
    )


def live_as_of(tiers: Tiers, created_col: str, as_of: datetime) -> DataFrame:
    """Return the distinct rows that were created but not yet archived at ``as_of``, excluding purged rows."""
    archived_later_df = tiers.archive.filter(
        col(ARCHIVED_AT_COLUMN) > timestamp_ntz_lit(as_of)
    )
    union_df = union_tiers(Tiers(tiers.live, archived_later_df), distinct=False).drop(
        ARCHIVED_AT_COLUMN
    )
    return union_df.filter(col(created_col) <= timestamp_ntz_lit(as_of)).distinct()
