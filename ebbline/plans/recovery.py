"""Recover from over-archiving, interrupted moves and schema drift."""

from pyspark.sql import Column
from pyspark.sql.functions import least
from pyspark.sql.types import StructType

from ebbline.operators import copies, tiering
from ebbline.operators.tiering import Tiers
from ebbline.schemas import missing_columns
from ebbline.sources.changes import Transaction
from ebbline.sources.tables import Table, TieredTable


def restore(txn: Transaction, tables: TieredTable, condition: Column) -> int:
    """Move the archived rows matching ``condition`` back to the live table and return the count.

    The archive timestamp and any other archive-only columns are dropped.
    """
    selection = tables.archive.select(condition)
    if selection.taken_rows:
        restored_df = selection.taken.to(
            txn.definition(tables.live).schema.toNullable()
        )
        txn.append(tables.live, restored_df, expected_rows=selection.taken_rows)
        txn.delete(selection)
    return selection.taken_rows


def finish_half_moves(txn: Transaction, tables: TieredTable, report: Table) -> None:
    """Complete interrupted moves by removing one live copy of a row for each copy in the archive.

    Each affected row is appended to ``report`` with its ``live_copies``, ``archive_copies`` and
    ``removed`` counts. Without a key, a leftover copy is indistinguishable from a legitimate
    duplicate, so repair each incident only once, under a single transaction name.
    """
    live_snapshot = tables.live.snapshot()
    tiers = Tiers(live_snapshot.rows, tables.archive.snapshot().rows)
    schema = tiers.live.schema
    shared_fingerprints_df = txn.pin(copies.find_shared_fingerprints(tiers))
    copy_counts_df = txn.pin(copies.count_copies_by_tier(tiers, shared_fingerprints_df))
    removed_count = least("live_copies", "archive_copies")
    txn.append(
        report,
        copy_counts_df.withColumn("removed", removed_count).filter("removed > 0"),
    )

    affected_snapshot = live_snapshot.holding(
        lambda df: copies.filter_by_fingerprint(df, schema, shared_fingerprints_df)
    )
    if affected_snapshot.files:
        unmatched_df = copies.filter_by_fingerprint(
            affected_snapshot.rows, schema, shared_fingerprints_df, wanted=False
        )
        txn.replace(
            affected_snapshot,
            unmatched_df.unionByName(copies.get_unarchived_copies(copy_counts_df)),
        )


def evolve_archive_schema(tables: TieredTable) -> list[str]:
    """Add the live table's new columns to the archive and the view, and return their names.

    This is an idempotent, metadata-only change: previously archived rows read as null in the new
    columns.
    """
    spark = tables.live.spark
    live_schema = tables.live.definition().schema
    new_fields = missing_columns(
        tiering.archive_schema(live_schema), tables.archive.definition().schema
    )
    if new_fields:
        columns_ddl = StructType(new_fields).toNullable().toDDL()
        spark.sql(f"ALTER TABLE {tables.archive.sql} ADD COLUMNS ({columns_ddl})")
    if tables.view.exists() and missing_columns(live_schema, tables.view.read().schema):
        query = tiering.union_tiers_sql(
            live_schema, tables.live.sql, tables.archive.sql, tables.distinct_view
        )
        spark.sql(f"ALTER VIEW {tables.view.sql} AS {query}")
    return [field.name for field in new_fields]
