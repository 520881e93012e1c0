"""Apply each micro-batch of a stream to a warehouse as a single transaction."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ebbline.sources.changes import Transaction
from ebbline.sources.partitioning import Partitioning
from ebbline.sources.tables import TableDefinition, Snapshot, Table
from ebbline.sources.warehouse import Warehouse

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    batch_handler: Callable[[Transaction, DataFrame], None],
    checkpoint_location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply ``batch_handler(txn, batch_df)`` to each micro-batch exactly once, even if Spark replays it.

    The query polls every ``trigger_interval``, such as ``"1 minute"``; if omitted, it processes the
    available data and stops. Restarting with the same ``checkpoint_location`` resumes the query.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so batches from a new checkpoint are not mistaken for replays.
        query_id = warehouse.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        warehouse.apply(
            f"stream {checkpoint_location} {query_id} batch {batch_id}",
            batch_handler,
            batch_df,
        )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint_location
    ).trigger(**trigger)
    return writer.foreachBatch(apply_batch).start()


def get_affected_partitions(
    txn: Transaction,
    table: Table,
    df: DataFrame,
    partitioning: Partitioning,
    partition_filter: Column | None = None,
) -> Snapshot:
    """Return a snapshot of the state table partitions that the rows of ``df`` fall into.

    A missing table is created with the schema of ``df``. If earlier rows with the same keys may be in
    other partitions, pass a ``partition_filter`` that matches every partition that could contain them.
    """
    if not table.exists():
        return txn.create_table(table, TableDefinition(df.schema, partitioning))
    if partition_filter is None:
        (partition_col,) = partitioning.columns
        partition_values = [
            row[0]
            for row in partitioning.fill(df).select(partition_col).distinct().collect()
        ]
        partition_filter = col(partition_col).isin(partition_values)
    return table.snapshot(lambda _: partition_filter)


def rebalance_by_partition(df: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Rebalance by partition columns so tasks don't each write to every partition. Spark splits large ones."""
    return (
        partitioning.fill(df)
        .hint("rebalance", *partitioning.columns)
        .drop(*partitioning.hidden)
    )
