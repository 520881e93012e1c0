"""Archive and purge a single table.

There is no shuffle unless a rule references a large table. A first pass scans only the columns that
the rules use. Only the files containing due rows are then rewritten, and all other writes to the
archive are appends.
"""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StructType, TimestampNTZType

from ebbline.errors import RetentionError
from ebbline.operators import tiering
from ebbline.operators.rules import Policy, Rule
from ebbline.operators.tiering import Tiers
from ebbline.parallel import run_in_parallel
from ebbline.plans.binding import bind_table, bind_tables, register_post_move_views
from ebbline.plans.subqueries import build_criterion
from ebbline.schemas import conform_to_schema
from ebbline.sources.changes import Transaction, Write
from ebbline.sources.partitioning import Partitioning
from ebbline.sources.tables import FILE_COLUMN, Selection, Table, TieredTable


@dataclass(frozen=True)
class RetentionResult:
    """The result of applying a policy. A row moved and purged in the same run is included in both counts."""

    moved_rows: int | None = 0
    purged_rows: int | None = 0
    archive_created: bool = False
    view_created: bool = False


def read_tiers(tables: TieredTable) -> Tiers:
    """Read the current live and archive tables, treating a missing archive as empty."""
    live_df = tables.live.read()
    return Tiers(
        live_df,
        (
            tables.archive.read()
            if tables.archive.exists()
            else tiering.create_empty_archive(live_df)
        ),
    )


def require_source(tables: TieredTable) -> None:
    """Raise if the live table does not exist."""
    if not tables.live.exists():
        raise RetentionError("SOURCE_MISSING", f"there is no table {tables.live}")


def create_view(txn: Transaction, tables: TieredTable) -> bool:
    """Create the unified view if it is missing, and return whether it was created."""
    if tables.view.exists():
        return False
    query = tiering.union_tiers_sql(
        tables.live.read().schema,
        tables.live.sql,
        tables.archive.sql,
        tables.distinct_view,
    )
    if tables.archive.exists():
        # Analyze the query now so that incompatible union types fail before the transaction commits.
        tables.live.spark.sql(query)
    txn.create_view(tables.view, query)
    return True


def _infer_purge_partitioning(schema: StructType, rule: Rule | None) -> Partitioning:
    """Partition by month on the purge rule's date column if it is a plain DATE or TIMESTAMP_NTZ column."""
    for field in schema.fields:
        partitioning = Partitioning.calendar(field.name)
        if (
            rule
            and rule.days
            and rule.date.strip().lower() == field.name.lower()
            and isinstance(field.dataType, (DateType, TimestampNTZType))
            and partitioning.columns[0].lower() not in map(str.lower, schema.names)
        ):
            return partitioning
    return Partitioning()


def provision(
    txn: Transaction, tables: TieredTable, purge: Rule | None = None
) -> RetentionResult:
    """Create the archive and view if missing; raise if the archive is incompatible with the live table.

    A new archive inherits the live table's format and partitioning. If the live table is unpartitioned,
    the archive is partitioned for the ``purge`` rule, so purges can prune the months after their cutoff.
    """
    live_definition = txn.definition(tables.live)
    target_schema = tiering.archive_schema(live_definition.schema)
    archive_created = not tables.archive.exists()
    if archive_created:
        partitioning = (
            live_definition.partitioning
            if live_definition.partitioning.columns
            else _infer_purge_partitioning(target_schema, purge)
        )
        archive_definition = replace(
            live_definition,
            schema=target_schema,
            partitioning=partitioning,
            archive_of=tables.live.sql,
        )
        txn.create_table(tables.archive, archive_definition)
    else:
        archive_definition = txn.definition(tables.archive)
        if archive_definition.archive_of not in (None, tables.live.sql):
            raise RetentionError(
                "ARCHIVE_SHARED",
                f"{tables.archive} serves {archive_definition.archive_of}",
            )
        conform_to_schema(
            tiering.create_empty_archive(tables.live.read()),
            archive_definition.schema,
            str(tables.archive),
        )
    return RetentionResult(
        archive_created=archive_created, view_created=create_view(txn, tables)
    )


def append_to_archive(
    txn: Transaction, tables: TieredTable, df: DataFrame, as_of: datetime
) -> Write:
    """Append rows to a provisioned archive, timestamped with ``as_of``. Existing files are not rewritten."""
    return txn.append(tables.archive, tiering.add_archive_timestamp(df, as_of))


def _select_due(
    txn: Transaction, bound_table: Table, rule: Rule, as_of: datetime
) -> Selection:
    cutoff = rule.cutoff(as_of)
    partition_filter = (
        (lambda partitioning: partitioning.between(rule.date, last=cutoff))
        if cutoff
        else None
    )
    if not rule.consults_tables:
        return bound_table.select(rule.condition(as_of), partition_filter)
    candidates_df = bound_table.rows_with_file(partition_filter).drop(FILE_COLUMN)
    return bound_table.select(
        build_criterion(txn, candidates_df, bound_table.name, rule, as_of),
        partition_filter,
    )


def select_due(
    txn: Transaction, table: Table, rule: Rule, as_of: datetime
) -> Selection:
    """Select the table's due rows. Date partitions after the cutoff are pruned before file listing."""
    return _select_due(txn, bind_table(table, rule), rule, as_of)


def purge(
    txn: Transaction, table: Table, rule: Rule, as_of: datetime
) -> RetentionResult:
    """Delete the due rows from a live or archive table."""
    due_selection = select_due(txn, table, rule, as_of)
    txn.delete(due_selection)
    return RetentionResult(purged_rows=due_selection.taken_rows)


def apply_policy(
    txn: Transaction, tables: TieredTable, policy: Policy, as_of: datetime
) -> RetentionResult:
    """Archive and then purge a table according to its policy. For hooks, see ``ebbline.plans.hooks``.

    The archive is published before rows are deleted from the live table, so a crash in between can
    leave a row in both tiers until the restart, but never missing from both.
    """
    require_source(tables)
    if policy.hook:
        raise RetentionError("HOOK_UNKNOWN", f"no hook is registered as {policy.hook}")
    if not policy.archive:
        return (
            purge(txn, tables.live, policy.purge, as_of)
            if policy.purge
            else RetentionResult()
        )

    result = provision(txn, tables, policy.purge)
    tables = bind_tables(tables, policy)
    scans = [lambda: _select_due(txn, tables.live, policy.archive, as_of)]
    if policy.purge and not result.archive_created:
        scans.append(lambda: _select_due(txn, tables.archive, policy.purge, as_of))
    if policy.purge and policy.purge.consults_tables:
        move_selection = scans[0]()
        register_post_move_views(
            read_tiers(tables), tables.live.name, policy.archive, as_of
        )
        purge_selections = [scan() for scan in scans[1:]]
    else:
        move_selection, *purge_selections = run_in_parallel(tables.live.spark, scans)

    incoming_df = tiering.add_archive_timestamp(move_selection.taken, as_of)
    direct_purge_count = 0
    if policy.purge:
        # Rows that are due under both rules are purged directly, without being written to the archive.
        schema = txn.definition(tables.archive).schema
        incoming_df = conform_to_schema(incoming_df, schema, str(tables.archive)).alias(
            tables.archive.name
        )
        purge_criterion = build_criterion(
            txn, incoming_df, tables.archive.name, policy.purge, as_of
        )
        direct_purge_count = purge_criterion.count(incoming_df)
        incoming_df = purge_criterion.kept(incoming_df)

    for selection in purge_selections:
        txn.delete(selection)
    if move_selection.taken_rows > direct_purge_count:
        txn.append(
            tables.archive,
            incoming_df,
            expected_rows=move_selection.taken_rows - direct_purge_count,
        )
    txn.delete(move_selection)
    purged_count = direct_purge_count + sum(
        selection.taken_rows for selection in purge_selections
    )
    return replace(
        result, moved_rows=move_selection.taken_rows, purged_rows=purged_count
    )
