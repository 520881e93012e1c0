from concurrent.futures import ThreadPoolExecutor
from itertools import count
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name

from ebbline import Partitioning, Policy, RetentionError, Rule, Warehouse
from ebbline.plans import retention
from ebbline.plans.compaction import compact
from ebbline.sources import scratch
from ebbline.sources.files import HadoopFileSystem
from tests.support import (
    ALL_STEP_IDS,
    NOW,
    STEP_SCHEMA,
    Stop,
    at,
    to_multiset,
    data_files,
    to_local_path,
    frame,
    ids,
    steps,
)

POLICY = Policy(Rule(90, "changed_at"), Rule(365, "changed_at"))
PARTITION_LAYOUTS = {
    "unpartitioned": Partitioning(),
    "by year": Partitioning.calendar("changed_at", "year"),
}


def load_steps_table(warehouse, layout=Partitioning()):
    warehouse.load({"steps": steps(warehouse.spark).coalesce(1)}, {"steps": layout})
    return warehouse.tiered("steps")


def retain(warehouse):
    return warehouse.apply(
        "retain", retention.apply_policy, warehouse.tiered("steps"), POLICY, NOW
    )


def read_ids_from_all_files(warehouse):
    files = to_local_path(warehouse.location).rglob("part-*")
    return sorted(
        value
        for path in files
        for value in pq.ParquetFile(path).read()["id"].to_pylist()
    )


def stop_before_live_table(write):
    if write.table == "steps":
        raise Stop


def unlink(uri):
    to_local_path(uri).unlink()


def fail_after_file_operations(patch, max_operations):
    """Allow `max_operations` file renames and deletions, then raise Stop before the next one."""
    move = HadoopFileSystem.move
    for_each = HadoopFileSystem._for_each
    remaining = count(max_operations, -1)

    def run_or_crash(operation, *args):
        if next(remaining) <= 0:
            raise Stop
        operation(*args)

    patch.setattr(HadoopFileSystem, "move", lambda *args: run_or_crash(move, *args))
    patch.setattr(
        HadoopFileSystem,
        "_for_each",
        lambda fs, names, operation: for_each(
            fs, names, lambda name: run_or_crash(operation, name)
        ),
    )


@pytest.mark.parametrize("layout", PARTITION_LAYOUTS.values(), ids=PARTITION_LAYOUTS)
def test_crash_at_any_step_keeps_retained_rows_readable_and_restart_adds_no_duplicates(
    spark, monkeypatch, layout
):
    for crash_step in count():
        warehouse = Warehouse.scratch(spark)
        load_steps_table(warehouse, layout)
        with monkeypatch.context() as patch:
            fail_after_file_operations(patch, crash_step)
            try:
                retain(warehouse)
                break
            except Stop:
                pass
        restarted_warehouse = Warehouse(spark.newSession(), warehouse.database)
        tables = restarted_warehouse.tiered("steps")
        assert set(ids(tables.live)) >= {1, 2, 7, 10}
        assert set(ids(retention.read_tiers(tables).stacked())) >= {3, 4, 8, 9}
        retain(restarted_warehouse)
        assert (ids(tables.live), ids(tables.archive)) == ([1, 2, 7, 10], [3, 4, 8, 9])
        assert read_ids_from_all_files(restarted_warehouse) == [1, 2, 3, 4, 7, 8, 9, 10]
    assert crash_step >= 6


def test_purge_replaces_only_files_with_matching_rows(spark, warehouse):
    warehouse.load({"many": spark.range(0, 80, 1, 8)})
    table = warehouse.table("many")
    files_before = data_files(table)
    warehouse.apply("one row", retention.purge, table, Rule(filter="id = 15"), NOW)
    assert (len(data_files(table) & files_before), len(data_files(table))) == (7, 8)
    files_before = data_files(table)
    warehouse.apply("one file", retention.purge, table, Rule(filter="id >= 70"), NOW)
    assert data_files(table) < files_before and ids(table) == sorted(
        set(range(70)) - {15}
    )


@pytest.mark.parametrize("layout", PARTITION_LAYOUTS.values(), ids=PARTITION_LAYOUTS)
def test_concurrent_inserts_into_partition_being_archived_are_not_lost(
    spark, warehouse, layout
):
    tables = load_steps_table(warehouse, layout)
    writer_session = spark.newSession()

    def insert_rows():
        for row_id in range(11, 36):
            row_df = frame(
                writer_session,
                STEP_SCHEMA,
                [(row_id, at(f"2024-{6 + row_id % 2 * 6:02}-01"), 2, "New")],
            )
            layout.fill(row_df).write.insertInto(tables.live.sql)

    with ThreadPoolExecutor(1) as pool:
        insert_future = pool.submit(insert_rows)
        run_counter = count()
        while not insert_future.done():
            warehouse.apply(
                f"pass {next(run_counter)}",
                retention.apply_policy,
                tables,
                Policy(POLICY.archive),
                NOW,
            )
        insert_future.result()
    tables.live.refresh()
    assert ids(retention.read_tiers(tables).stacked()) == list(range(1, 36))


def test_apply_is_idempotent_per_change_name(spark, warehouse):
    table = warehouse.table("steps")
    for name in ("first", "first", "second"):
        warehouse.apply(name, lambda change: change.append(table, steps(spark)))
    assert ids(table) == sorted(ALL_STEP_IDS * 2)


def test_failed_write_rolls_back_entire_change(spark, warehouse):
    live_table = load_steps_table(warehouse).live

    def plan(change):
        change.append(warehouse.table("fine"), steps(spark))
        snapshot = live_table.snapshot()
        change.replace(snapshot, snapshot.rows.filter("int(status) > 0"))

    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        warehouse.apply("doomed", plan)
    assert not warehouse.table("fine").exists()
    assert not warehouse.leftovers()
    assert ids(live_table) == read_ids_from_all_files(warehouse) == ALL_STEP_IDS


def test_apply_recovers_interrupted_change_first(spark, warehouse):
    tables = load_steps_table(warehouse)
    with pytest.raises(Stop):
        retain(
            Warehouse(spark, warehouse.database, before_write=stop_before_live_table)
        )
    assert (ids(tables.live), ids(tables.archive)) == (ALL_STEP_IDS, [3, 4, 8, 9])
    warehouse.apply("another run", retention.apply_policy, tables, POLICY, NOW)
    assert (ids(tables.live), ids(tables.archive)) == ([1, 2, 7, 10], [3, 4, 8, 9])
    assert len(warehouse.leftovers()) == 1


@pytest.mark.parametrize("layout", PARTITION_LAYOUTS.values(), ids=PARTITION_LAYOUTS)
def test_preserves_rows_appended_during_planning_or_before_recovery(
    spark, warehouse, layout
):
    tables = load_steps_table(warehouse, layout)

    def append_row(row_id):
        row_df = frame(spark, STEP_SCHEMA, [(row_id, at("2023-06-01"), 2, "Late")])
        layout.fill(row_df).write.insertInto(tables.live.sql)

    def plan(change):
        retention.apply_policy(change, tables, POLICY, NOW)
        append_row(11)

    with pytest.raises(Stop):
        Warehouse(spark, warehouse.database, before_write=stop_before_live_table).apply(
            "retain", plan
        )
    append_row(12)
    warehouse.recover()
    assert (ids(tables.live), ids(tables.archive)) == (
        [1, 2, 7, 10, 11, 12],
        [3, 4, 8, 9],
    )


def test_recovery_removes_no_files_when_staged_data_is_unavailable(
    spark, warehouse, monkeypatch
):
    tables = load_steps_table(warehouse)
    with pytest.raises(Stop):
        retain(
            Warehouse(spark, warehouse.database, before_write=stop_before_live_table)
        )
    original_exists = HadoopFileSystem.exists
    monkeypatch.setattr(
        HadoopFileSystem,
        "exists",
        lambda fs, path: "_staging" not in path and original_exists(fs, path),
    )
    with pytest.raises(OSError, match="cannot be finished"):
        warehouse.recover()
    assert ids(tables.live) == ALL_STEP_IDS


def test_rejects_change_planned_from_stale_snapshot(warehouse):
    live_table = load_steps_table(warehouse).live

    def plan(change):
        retention.purge(change, live_table, Rule(filter="id = 1"), NOW)
        change.stage()
        warehouse.apply(
            "rival", retention.purge, live_table, Rule(filter="id > 2"), NOW
        )

    with pytest.raises(RetentionError, match="CONCURRENT_CHANGE"):
        warehouse.apply("stale", plan)
    assert ids(live_table) == [1, 2]


def test_preserves_temporary_files_of_in_progress_insert(warehouse):
    tables = load_steps_table(warehouse)
    attempt_dir = to_local_path(tables.live.location) / "_temporary" / "attempt"
    attempt_dir.mkdir(parents=True)
    assert retain(warehouse).moved_rows == 6
    assert attempt_dir.exists()


def test_rejects_bucketed_table(spark, warehouse):
    steps(spark).write.bucketBy(2, "id").saveAsTable(warehouse.table("steps").sql)
    with pytest.raises(RetentionError, match="TABLE_UNSUPPORTED"):
        retain(warehouse)


def test_supports_nulls_and_special_characters_in_partition_values(spark, warehouse):
    labels = [None, "a b", "x/y=z", "50%", "it's", "back\\slash", "{a,b}*", "12:30+1"]
    rows = [
        (10 * index + day, label, day)
        for index, label in enumerate(labels)
        for day in (1, 1, 2)
    ]
    table = warehouse.table("odd")
    source_df = frame(
        spark,
        "id int, label string, day int",
        [(row[0] + 100, *row[1:]) for row in rows] + rows,
    )
    warehouse.load(
        {"odd": source_df.coalesce(1)}, {"odd": Partitioning.by("label", "day")}
    )
    warehouse.apply(
        "purge", retention.purge, table, Rule(filter="id >= 100 OR day = 2"), NOW
    )
    assert sorted(map(tuple, table.read().collect())) == [
        row for row in rows if row[2] == 1
    ]
    assert len(data_files(table)) == len(labels)


def test_linked_table_is_read_only(spark, warehouse, tmp_path):
    steps(spark).write.parquet(str(tmp_path / "theirs"))
    warehouse.link("steps", str(tmp_path / "theirs"))
    with pytest.raises(RetentionError, match="TABLE_UNSUPPORTED"):
        retain(warehouse)
    with pytest.raises(RetentionError, match="TABLE_UNSUPPORTED"):
        warehouse.table("steps").hand_over()
    assert ids(warehouse.table("steps")) == ALL_STEP_IDS


def test_external_table_is_modified_in_place_after_ownership_transfer(spark, tmp_path):
    warehouse = Warehouse.scratch(spark, dispose=unlink)
    live_table = warehouse.table("steps")
    steps(spark).write.saveAsTable(
        live_table.sql, partitionBy="status", path=str(tmp_path / "their steps")
    )
    with pytest.raises(RetentionError, match="TABLE_UNSUPPORTED"):
        retain(warehouse)
    unaffected_files = {
        name for name in data_files(live_table) if name.startswith("status=Failed/")
    }
    live_table.hand_over()
    retain(warehouse)
    assert live_table.is_external and unaffected_files < data_files(live_table)
    assert (
        ids(live_table)
        == ids(spark.read.parquet(str(tmp_path / "their steps")))
        == read_ids_from_all_files(live_table)
        == [1, 2, 7, 10]
    )
    assert not warehouse.leftovers()


def test_externally_written_files_are_backed_up_instead_of_deleted(spark, warehouse):
    live_table = warehouse.table("steps")
    steps(spark).coalesce(1).write.saveAsTable(live_table.sql)
    retain(warehouse)
    assert ids(live_table) == [1, 2, 7, 10]
    (backup_dir,) = warehouse.leftovers()
    assert read_ids_from_all_files(SimpleNamespace(location=backup_dir)) == ALL_STEP_IDS


def test_rejects_partition_outside_table_location(spark, warehouse, tmp_path):
    live_table = load_steps_table(warehouse, Partitioning.by("stage")).live
    steps(spark).drop("stage").write.parquet(str(tmp_path / "stage=9"))
    spark.sql(
        f"ALTER TABLE {live_table.sql} ADD PARTITION (stage = 9) LOCATION '{tmp_path}/stage=9'"
    )
    with pytest.raises(RetentionError, match="TABLE_UNSUPPORTED"):
        retain(warehouse)
    assert ids(live_table) == sorted(ALL_STEP_IDS * 2)


@pytest.mark.parametrize(
    "layout",
    [Partitioning(), Partitioning.by("label")],
    ids=["unpartitioned", "by label"],
)
def test_compaction_merges_only_small_files_and_preserves_rows(
    spark, warehouse, layout
):
    label_expr = "element_at(array('a b+c/é%', NULL), int(id % 2) + 1) AS label"
    small_files_df = spark.range(0, 1200, 1, 20).selectExpr(
        "id % 500 AS id", "md5(string(id % 500)) AS body", label_expr
    )
    large_file_df = spark.range(0, 4000, 2, 1).selectExpr(
        "id", "md5(string(id)) AS body", label_expr
    )
    warehouse.load({"archive": large_file_df}, {"archive": layout})
    table = warehouse.table("archive")
    target_bytes = 20_000
    large_files = data_files(table)
    warehouse.apply("nights", lambda change: change.append(table, small_files_df))

    report = compact(warehouse, table, target_bytes).collect()
    assert to_multiset(table.read()) == to_multiset(small_files_df.union(large_file_df))
    assert all(
        row.rows_before == row.rows_after and row.files_before > row.files_after
        for row in report
    )
    assert sum(row.rows_after for row in report) == 3200
    files_after = data_files(table)
    assert large_files < files_after and sum(row.files_after for row in report) == len(
        files_after
    )
    paths = [to_local_path(table.location) / name for name in files_after]
    small_file_dirs = [
        path.parent for path in paths if 2 * path.stat().st_size < target_bytes
    ]
    assert len(small_file_dirs) == len(set(small_file_dirs))
    compact(warehouse, table, target_bytes)
    assert data_files(table) == files_after


def test_rejects_existing_directory_not_registered_in_catalog(spark, warehouse):
    tables = load_steps_table(warehouse)
    steps(spark).write.parquet(f"{warehouse.location}/steps_archv")
    with pytest.raises(RetentionError, match="FOLDER_TAKEN"):
        retain(warehouse)
    warehouse.recover()
    assert ids(tables.live) == ALL_STEP_IDS


def test_snapshot_isolation_and_commit_with_hundreds_of_files(spark, warehouse):
    warehouse.load({"many": spark.range(0, 420, 1, 210)})
    table = warehouse.table("many")
    snapshot = table.snapshot()
    spark.range(420, 421).write.insertInto(table.sql)
    assert ids(snapshot.rows) == list(range(420))
    warehouse.apply("purge", retention.purge, table, Rule(filter="id < 7"), NOW)
    assert ids(table) == list(range(7, 421))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "pinned"
        )


def test_pin_materializes_rows_in_checkpoint_dir_and_ignores_later_changes(
    spark, warehouse
):
    materialized_df = scratch.pin(load_steps_table(warehouse).live.read())
    retain(warehouse)
    assert ids(materialized_df) == ALL_STEP_IDS
    assert materialized_df.filter(
        ~input_file_name().contains("/shared%20folder/")
    ).isEmpty()
