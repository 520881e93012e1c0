"""Resolve unqualified table names in rules and SQL hooks, for both real runs and dry runs.

The SQL is evaluated in an isolated session whose current database is that of the policy's source. The
caller's session is not modified, and its temporary views cannot shadow a table. Its temporary
functions are not visible in the isolated session either.
"""

from datetime import datetime

from pyspark.sql import SparkSession

from ebbline.functions.names import quoted
from ebbline.model import ARCHIVE_SUFFIX
from ebbline.operators import tiering
from ebbline.operators.rules import Policy, Rule
from ebbline.operators.tiering import Tiers
from ebbline.sources.tables import Table, TieredTable


def create_isolated_session(
    spark: SparkSession, database: str | None = None
) -> SparkSession:
    """Create a session with the caller's configuration that resolves unqualified names in ``database``."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if defaults.get(key) != value:
            session.conf.set(key, value)
    if database:
        session.sql(f"USE {quoted(database)}")
    return session


def bind_table(table: Table, rule: Rule) -> Table:
    """Return ``table`` bound to a session that resolves table names in ``rule`` against its database."""
    return (
        table.opened_in(create_isolated_session(table.spark, table.database))
        if rule.consults_tables
        else table
    )


def bind_tables(tables: TieredTable, policy: Policy) -> TieredTable:
    """Return ``tables`` bound to a session that resolves names in both rules against the live table's database."""
    if not policy.consults_tables:
        return tables
    return tables.opened_in(
        create_isolated_session(tables.live.spark, tables.live.database)
    )


def register_post_move_views(
    tiers: Tiers, table_name: str, rule: Rule, as_of: datetime
) -> None:
    """Shadow ``table_name`` and its archive with temporary views of their state after a move.

    The views are registered in the tiers' session and nothing is written. This lets a purge rule that
    references these tables see the result of its own policy's archive step.
    """
    live_df = tiers.live.alias(table_name)
    incoming_df = tiering.add_archive_timestamp(
        tiering.select(live_df, rule, as_of), as_of
    )
    archive_df = tiers.archive.unionByName(incoming_df, allowMissingColumns=True)
    tiering.purge(live_df, rule, as_of).createOrReplaceTempView(quoted(table_name))
    archive_df.createOrReplaceTempView(quoted(table_name + ARCHIVE_SUFFIX))
