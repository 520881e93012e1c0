from contextlib import nullcontext
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from ebbline import Partitioning, Policy, RetentionError, Rule, Warehouse
from ebbline.plans import backlog, recovery, related, retention
from ebbline.plans.retention import RetentionResult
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

OLD = Rule(90, "changed_at")
EXPIRED = Rule(365, "changed_at")
MONTHLY_PARTITIONING = Partitioning.calendar("changed_at")


@pytest.fixture
def tables(spark, warehouse):
    warehouse.load({"steps": steps(spark)})
    return warehouse.tiered("steps")


def test_first_run_provisions_archive_and_rerun_is_noop(warehouse, tables):
    result = warehouse.apply(
        "first", retention.apply_policy, tables, Policy(OLD, EXPIRED), NOW
    )
    assert result == RetentionResult(
        moved_rows=6, purged_rows=2, archive_created=True, view_created=True
    )
    assert tables.archive.read().dtypes == [
        *tables.live.read().dtypes,
        ("archived_at", "timestamp_ntz"),
    ]
    assert ids(tables.view.read().filter("archived_at IS NOT NULL")) == [3, 4, 8, 9]

    files_before = data_files(tables.live), data_files(tables.archive)
    assert (
        warehouse.apply(
            "second", retention.apply_policy, tables, Policy(OLD, EXPIRED), NOW
        )
        == RetentionResult()
    )
    assert (data_files(tables.live), data_files(tables.archive)) == files_before


def test_move_appends_by_column_name_and_preserves_existing_files(
    spark, warehouse, tables
):
    schema = "archived_at timestamp_ntz, worker string, STATUS string, stage bigint, id bigint"
    existing_df = frame(
        spark,
        f"{schema}, changed_at timestamp_ntz",
        [(None, "w", "Processed", 2, 3, NOW)],
    )
    warehouse.load({"steps_archv": existing_df})
    files_before = data_files(tables.archive)
    warehouse.apply(
        "move", retention.apply_policy, tables, Policy(Rule(filter="id = 3")), NOW
    )
    assert files_before < data_files(tables.archive)
    assert to_multiset(tables.archive.read().drop("changed_at")) == to_multiset(
        [(None, "w", "Processed", 2, 3), (NOW, None, "Processed", 2, 3)]
    )


def test_purge_rule_can_use_archive_timestamp(warehouse, tables):
    policy = Policy(OLD, Rule(30, "archived_at"))
    backlog.run_schedule(warehouse, "monthly", tables, policy, [NOW])
    backlog.run_schedule(
        warehouse, "monthly", tables, policy, [NOW, NOW + timedelta(31)]
    )
    assert (ids(tables.live), ids(tables.archive)) == ([1, 7, 10], [2])


@pytest.mark.parametrize(
    "condition", ["no_such_column = 1", "rand(1) < 0.5", "stage +"]
)
def test_invalid_purge_rule_also_aborts_move(warehouse, tables, condition):
    with pytest.raises(AnalysisException):
        warehouse.apply(
            "retain",
            retention.apply_policy,
            tables,
            Policy(OLD, Rule(filter=condition)),
            NOW,
        )
    assert ids(tables.live) == ALL_STEP_IDS
    assert not tables.archive.exists()


def test_subquery_filter_loses_no_rows_when_referenced_table_changes(
    spark, warehouse, tables
):
    holds = warehouse.table("holds")
    warehouse.load({"holds": frame(spark, "id bigint", [(5,)])})
    rule = Rule(
        90, "changed_at", "NOT EXISTS (SELECT 1 FROM Holds h WHERE h.id = steps.id)"
    )

    def plan_with_concurrent_insert(change):
        retention.apply_policy(change, tables, Policy(rule), NOW)
        spark.sql(f"INSERT INTO {holds.sql} VALUES (6)")

    try:
        warehouse.apply("move", plan_with_concurrent_insert)
    except RetentionError as error:
        assert error.code == "ROW_COUNT_MISMATCH"
        warehouse.apply("move", retention.apply_policy, tables, Policy(rule), NOW)
    assert sorted(ids(tables.live) + ids(tables.archive)) == ALL_STEP_IDS
    assert {3, 4, 8, 9} <= set(ids(tables.archive)) <= {3, 4, 6, 8, 9}


def test_purge_prunes_partitions_after_cutoff(spark, warehouse):
    warehouse.load({"steps": steps(spark)}, {"steps": MONTHLY_PARTITIONING})
    table = warehouse.table("steps")
    recent_files = {
        name for name in data_files(table) if name > "changed_at_month=2024-02"
    }
    recent_file = to_local_path(table.location) / min(recent_files)
    original_bytes = recent_file.read_bytes()
    # Deliberately corrupt the file so the purge fails if it opens it.
    recent_file.write_bytes(b"x" * len(original_bytes))
    warehouse.apply("purge", retention.purge, table, EXPIRED, NOW)
    recent_file.write_bytes(original_bytes)

    assert ids(table) == [1, 2, 3, 4, 7, 8, 9, 10]
    assert recent_files < data_files(table)
    assert not list(to_local_path(table.location).glob("*=2023-*"))


def test_purge_fails_on_corrupt_file_despite_ignore_corrupt_files(
    spark, warehouse, tables
):
    lenient_warehouse = Warehouse(spark.newSession(), warehouse.database)
    lenient_warehouse.spark.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    # Simulate a corrupt data file.
    (to_local_path(tables.live.location) / "part-damaged.parquet").write_bytes(
        b"x" * 100
    )
    files_before = data_files(tables.live)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        lenient_warehouse.apply(
            "purge", retention.purge, lenient_warehouse.table("steps"), EXPIRED, NOW
        )
    assert data_files(tables.live) == files_before


def test_new_archive_inherits_source_layout_and_supports_map_columns(spark, warehouse):
    tables = warehouse.tiered("calls", distinct_view=False)
    calls = steps(spark).selectExpr(
        "id", "map('a.b', array(id)) AS `odd name`", "stage"
    )
    calls.write.format("orc").partitionBy("stage").saveAsTable(tables.live.sql)
    with pytest.raises(RetentionError, match="VIEW_UNSUPPORTED"):
        warehouse.apply("move", retention.provision, warehouse.tiered("calls"))
    warehouse.apply(
        "move", retention.apply_policy, tables, Policy(Rule(filter="id < 7")), NOW
    )
    archive = tables.archive.definition()
    assert (archive.file_format, archive.partitioning) == (
        "orc",
        Partitioning.by("stage"),
    )
    assert to_multiset(tables.view.read().drop("archived_at")) == to_multiset(calls)


@pytest.mark.parametrize(
    ("live", "archived", "fits"),
    [
        ("decimal(10,4)", "decimal(10,2)", False),
        ("decimal(10,4)", "decimal(12,6)", True),
        ("bigint", "double", False),
        ("int", "decimal(10,0)", True),
        ("double", "float", False),
        ("array<struct<at: timestamp_ntz>>", "array<struct<at: date>>", False),
    ],
)
def test_archive_schema_requires_lossless_casts(spark, warehouse, live, archived, fits):
    schemas = {"t": f"v {live}", "t_archv": f"v {archived}, archived_at timestamp_ntz"}
    warehouse.load({name: frame(spark, schema, []) for name, schema in schemas.items()})
    with (
        nullcontext()
        if fits
        else pytest.raises(RetentionError, match="SCHEMA_MISMATCH")
    ):
        warehouse.apply("provision", retention.provision, warehouse.tiered("t"))


def test_new_archive_of_unpartitioned_table_is_partitioned_by_purge_column(
    warehouse, tables
):
    warehouse.apply("first", retention.apply_policy, tables, Policy(OLD, EXPIRED), NOW)
    assert tables.archive.partitioning == MONTHLY_PARTITIONING


def test_two_sources_cannot_share_an_archive(spark, tables):
    other = Warehouse.scratch(spark)
    cold = Warehouse.scratch(spark)
    other.load({"steps": steps(spark)})
    namespaces = {("MAIN", "OTHER"): other.database, ("COLD", "DBO"): cold.database}
    site = Warehouse(spark, tables.live.database, namespaces, any_namespace=True)
    first, second = (
        site.tiered("steps", ("main", schema), ("cold", "dbo"))
        for schema in ("dbo", "other")
    )
    site.apply("first", retention.apply_policy, first, Policy(EXPIRED), NOW)
    with pytest.raises(RetentionError, match="ARCHIVE_SHARED"):
        site.apply("second", retention.apply_policy, second, Policy(EXPIRED), NOW)
    assert ids(cold.table("steps_archv")) == [5, 6]


def test_restore_moves_archived_rows_back_to_live_table(spark, warehouse, tables):
    warehouse.apply("move", retention.apply_policy, tables, Policy(OLD), NOW)
    assert (
        warehouse.apply(
            "restore", recovery.restore, tables, col("archived_at").isNotNull()
        )
        == 6
    )
    assert to_multiset(tables.live.read()) == to_multiset(steps(spark))
    assert ids(tables.archive) == []


def test_schema_evolution_adds_new_column_to_archive_and_view(spark, warehouse, tables):
    warehouse.apply("first", retention.apply_policy, tables, Policy(EXPIRED), NOW)
    spark.sql(f"ALTER TABLE {tables.live.sql} ADD COLUMN note string")
    spark.sql(
        f"INSERT INTO {tables.live.sql} VALUES (11, TIMESTAMP_NTZ '2020-01-01', 1, '', 'new')"
    )
    with pytest.raises(RetentionError, match="SCHEMA_MISMATCH"):
        warehouse.apply("second", retention.apply_policy, tables, Policy(EXPIRED), NOW)
    assert (
        recovery.evolve_archive_schema(tables),
        recovery.evolve_archive_schema(tables),
    ) == (["note"], [])
    warehouse.apply("second", retention.apply_policy, tables, Policy(EXPIRED), NOW)
    archived = tables.view.read().filter("archived_at IS NOT NULL").select("id", "note")
    assert to_multiset(archived) == to_multiset([(5, None), (6, None), (11, "new")])


def test_partial_move_repair_removes_one_live_row_per_archived_copy(
    spark, fine_slices, warehouse
):
    skewed_row = (1, NOW, 2, "a")
    null_row = (2, None, None, None)
    single_row = (3, NOW, 2, "a")
    case_variant = (3, NOW, 2, "A")
    live = frame(
        spark,
        STEP_SCHEMA,
        [skewed_row] * 30
        + [null_row, null_row, single_row, case_variant, (4, NOW, 1, "b")],
    )
    archive = frame(
        spark, STEP_SCHEMA, [skewed_row] * 9 + [null_row, single_row, single_row]
    )
    warehouse.load(
        {
            "steps": live,
            "steps_archv": archive.withColumn("archived_at", col("changed_at")),
        }
    )
    tables = warehouse.tiered("steps")
    report = warehouse.table("report")
    warehouse.apply("repair", recovery.finish_half_moves, tables, report)
    assert to_multiset(tables.live.read()) == to_multiset(live.exceptAll(archive))
    assert to_multiset(report.read().select("id", "removed")) == to_multiset(
        [(1, 9), (2, 1), (3, 1)]
    )


def test_archiving_skips_held_rows_and_ignores_null_hold_keys(spark, warehouse, tables):
    holds = frame(spark, "status string", [("Pending",), ("Pending",), (None,)])
    warehouse.apply("archive", related.archive_unless_held, tables, OLD, holds, NOW)
    assert (ids(tables.live), ids(tables.archive)) == (
        [1, 2, 6, 7, 10],
        [3, 4, 5, 8, 9],
    )


def test_archives_complete_groups_with_child_rows(spark, warehouse, tables):
    child_rows = [(1, "Pending"), (2, "Processed"), (3, None), (4, "processed")]
    warehouse.load({"notes": frame(spark, "id int, status string", child_rows)})
    notes = warehouse.tiered("notes")
    warehouse.apply(
        "archive", related.archive_whole_groups, tables, [notes], ["status"], OLD, NOW
    )
    assert (ids(tables.archive), ids(notes.archive), ids(notes.live)) == (
        [6, 9],
        [1, 4],
        [2, 3],
    )
    assert ids(tables.live) == [1, 2, 3, 4, 5, 7, 8, 10]


def test_summarized_rows_are_counted_once(warehouse, tables):
    totals = warehouse.table("totals")

    def count_by_stage(df):
        return df.groupBy("stage").count()

    for name in ("first", "second"):
        warehouse.apply(
            name,
            related.summarize_then_delete,
            tables.live,
            totals,
            OLD,
            count_by_stage,
            NOW,
        )
    assert to_multiset(totals.read()) == to_multiset([(1, 1, NOW), (2, 5, NOW)])
    assert ids(tables.live) == [1, 2, 7, 10]


def test_interrupted_backlog_purge_resumes_with_original_row_budget(spark, warehouse):
    rows_per_month = {1: 2, 2: 1, 3: 5, 4: 1, 5: 2, 6: 1}
    expired_rows = [
        (month, at(f"2023-0{month}-15 08:00"), 2, "")
        for month, count in rows_per_month.items()
        for _ in range(count)
    ]
    df = frame(spark, STEP_SCHEMA, [*expired_rows, (7, None, 2, ""), (8, NOW, 2, "")])
    warehouse.load({"steps": df}, {"steps": MONTHLY_PARTITIONING})
    table = warehouse.table("steps")
    ledger = warehouse.table("ledger")
    backlog_purge = backlog.BacklogPurge(
        warehouse, "spring", table, ledger, EXPIRED, NOW
    )

    assert not backlog_purge.run(should_stop=iter([False, True]).__next__)
    assert set(ids(table)) == {3, 4, 5, 6, 7, 8}

    def crash_before_ledger_write(write):
        if write.table == ledger.name:
            raise Stop

    with pytest.raises(Stop):
        replace(
            backlog_purge,
            warehouse=Warehouse(
                spark, warehouse.database, before_write=crash_before_ledger_write
            ),
        ).run()
    assert backlog_purge.run()
    assert ids(table) == [7, 8]
    assert to_multiset(
        ledger.read().select("round_no", "first_day", "purged_rows", "backlog_left")
    ) == to_multiset(
        [
            (1, date(2023, 1, 15), 3, 9),
            (2, date(2023, 3, 15), 5, 4),
            (3, date(2023, 4, 15), 3, 1),
            (4, date(2023, 6, 15), 1, 0),
        ]
    )
