"""Compact a table's small files in place without changing its data."""

from collections import defaultdict
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from ebbline.sources.changes import Transaction
from ebbline.sources.datasets import create_local_df
from ebbline.sources.scratch import pin
from ebbline.sources.tables import FILE_COLUMN, Snapshot, Table
from ebbline.sources.warehouse import Warehouse

# Maximum number of files compacted per transaction. Any remainder goes into later transactions.
FILES_PER_CHANGE = 10_000


def _place(path_expr: str, table: Table) -> list[str]:
    """Return SQL expressions that extract the partition ``folder`` and file ``name`` from ``path_expr``."""
    depth = len(table.partitioning.columns)
    return [
        f"array_join(slice(split({path_expr}, '/'), {-depth - 1}, {depth}), '/') AS folder",
        f"substring_index({path_expr}, '/', -1) AS name",
    ]


def _with_file_location(df: DataFrame, table: Table) -> DataFrame:
    """Wrap each row from ``rows_with_file`` in a ``row`` struct and add its file's ``folder`` and ``name``."""
    return df.selectExpr(
        "struct(*) AS row",
        *_place(f"url_decode(replace({FILE_COLUMN}, '+', '%2B'))", table),
    )


def _list_data_files(table: Table) -> DataFrame:
    """List the location and ``length`` of all data files, including empty ones, in registered partitions."""
    files_df = (
        table.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table.location)
    )
    file_info_df = files_df.selectExpr("length", *_place("path", table))
    if table.partitioning.columns:
        return file_info_df.join(
            table.spark.sql(f"SHOW PARTITIONS {table.sql}").toDF("folder"),
            "folder",
            "semi",
        )
    return file_info_df


def _collect_partition_stats(table: Table, suffix: str) -> DataFrame:
    rows_per_file_df = table.rows_with_file().groupBy(FILE_COLUMN).count()
    row_counts_df = _with_file_location(rows_per_file_df, table).selectExpr(
        "folder", "row.count AS n_rows", "0 AS n_files"
    )
    file_counts_df = _list_data_files(table).selectExpr("folder", "0", "1")
    totals = [
        F.sum("n_rows").alias(f"rows_{suffix}"),
        F.sum("n_files").alias(f"files_{suffix}"),
    ]
    return pin(row_counts_df.union(file_counts_df).groupBy("folder").agg(*totals))


def _plan_compaction_groups(table: Table, target_bytes: int) -> list[list[Row]]:
    """Bin-pack the small files of each partition into groups of about ``target_bytes``."""
    small_files_df = _list_data_files(table).filter(2 * col("length") < target_bytes)
    candidates_df = small_files_df.withColumn(
        "peers", count("*").over(Window.partitionBy("folder"))
    ).filter("peers > 1")
    groups = defaultdict(list)
    bytes_by_folder = defaultdict(int)
    for file in candidates_df.orderBy("folder", "name").take(FILES_PER_CHANGE):
        groups[file.folder, bytes_by_folder[file.folder] // target_bytes].append(file)
        bytes_by_folder[file.folder] += file.length
    return [group for group in groups.values() if len(group) > 1]


def _merge(txn: Transaction, table: Table, groups: Sequence[Sequence[Row]]) -> None:
    """Rewrite each group as a single file by repartitioning its rows to one task."""
    assignments = [
        file.asDict() | {"task": task_id}
        for task_id, group in enumerate(groups)
        for file in group
    ]
    files_by_folder = defaultdict(list)
    for assignment in assignments:
        files_by_folder[assignment["folder"]].append(assignment["name"])
    snapshot = Snapshot(table, table.definition(), dict(files_by_folder))
    tasks_df = broadcast(
        create_local_df(
            table.spark, assignments, "folder string, name string, task int"
        )
    )
    assigned_df = (
        _with_file_location(snapshot.rows_with_file, table)
        .join(tasks_df, ["folder", "name"])
        .select("task", "row")
    )
    compacted_df = (
        assigned_df.repartitionById(len(groups), "task")
        .select("row.*")
        .drop(FILE_COLUMN)
    )
    txn.replace(snapshot, compacted_df, expected_rows=snapshot.rows.count())


def compact(
    warehouse: Warehouse, table: Table, target_bytes: int = 128 << 20
) -> DataFrame:
    """Merge files smaller than half of ``target_bytes`` until each partition has at most one such file.

    Larger files are not rewritten. Returns the row and file counts for each ``folder`` before and
    after compaction. Call again to resume an interrupted compaction; if there is nothing to merge,
    nothing is written to the table.
    """
    warehouse.recover()
    table.definition()
    before_stats_df = _collect_partition_stats(table, "before")
    while groups := _plan_compaction_groups(table, target_bytes):
        warehouse.apply(f"compact {table} {uuid4().hex}", _merge, table, groups)
    return before_stats_df.join(
        _collect_partition_stats(table, "after"), "folder", "full"
    ).fillna(0)
