from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, regexp_extract

from ebbline import (
    Hooks,
    Marking,
    Policy,
    PolicyStore,
    RetentionError,
    RetentionRun,
    Split,
    Warehouse,
)
from ebbline.functions.clock import OPEN_END_TIMESTAMP
from ebbline.operators import history_audit
from ebbline.plans import runner
from ebbline.plans.dry_run import dry_run, make_warehouse_opener
from ebbline.plans.hooks import keep_latest
from tests.support import (
    AGE_RULES,
    ALL_STEP_IDS,
    NOW,
    Stop,
    at,
    to_multiset,
    data_files,
    to_local_path,
    frame,
    ids,
    policy_frame,
    policy_row,
    steps,
)


def hooked(hook):
    return AGE_RULES | {"ARCHV_DTL": {"ARCHVL_PROC": hook}}


def make_purge_rules(condition):
    return {"PURGE_DTL": {"COLUMN_FILTER": condition}}


def make_site_store(spark, tables, *policies):
    store = PolicyStore(Warehouse.scratch(spark))
    store.warehouse.load(dict.fromkeys(tables, steps(spark)))
    store.install(policy_frame(spark, *policies))
    return store


def get_statuses(store):
    """Each policy's status up to its error's details, and whether it is active."""
    short = regexp_extract("status", r"^[A-Z_ \[-]*[A-Z]", 0)
    return {
        row[0]: row[1:]
        for row in store.policies.read().select("policy_id", short, "active").collect()
    }


def broken_hook(tiers, as_of):
    raise KeyError("made up for the test")


def dropping_hook(tiers, as_of):
    return Split(kept=tiers.live.filter("id > 5"), moved=tiers.live.filter("id = 1"))


@pytest.fixture(scope="module")
def finished_run(spark):
    store = make_site_store(
        spark,
        [
            "fresh",
            "bad_purge",
            "purged",
            "paused",
            "idle",
            "hooked",
            "raises",
            "unknown",
            "typed",
            "lossy",
        ],
        policy_row(1, "Fresh"),
        policy_row(2, "absent"),
        policy_row(3, "bad_purge", AGE_RULES | {"PURGE_DTL": {"PURGE_IN_DAYS": 0}}),
        policy_row(4, "purged", archive_enabled=False),
        policy_row(5, "paused", active=False),
        policy_row(6, "idle", None),
        policy_row(7, "hooked", hooked("latest")),
        policy_row(8, "fresh_archv", make_purge_rules("id = 3")),
        policy_row(9, "raises", hooked("broken")),
        policy_row(10, "unknown", hooked("DROP TABLE idle")),
        policy_row(11, "typed", make_purge_rules("int(status) = 1")),
        policy_row(12, "lossy", hooked("dropping")),
    )
    hooks = Hooks()
    hooks.register("latest", keep_latest(["stage"], "changed_at"))
    hooks.register("broken", broken_hook)
    hooks.register("dropping", dropping_hook)
    run = RetentionRun(store, "night of 12/31", hooks)
    assert run.run(NOW)
    return run


def test_failures_are_switched_off_and_the_others_still_run(finished_run):
    assert get_statuses(finished_run.store) == {
        **dict.fromkeys([1, 4, 6, 7, 8, 12], ("COMPLETED", True)),
        2: ("FAILED - SOURCE_MISSING", False),
        3: ("FAILED - DAYS_INVALID", False),
        5: ("NOT RUN", False),
        9: ("FAILED - HOOK_FAILED", False),
        10: ("FAILED - HOOK_UNKNOWN", False),
        11: ("FAILED - [CAST_INVALID_INPUT", False),
    }


def test_only_completed_policies_change_tables(finished_run):
    table = finished_run.store.warehouse.table
    assert (ids(table("fresh")), ids(table("fresh_archv"))) == (
        [1, 2, 7, 10],
        [4, 8, 9],
    )
    assert ids(table("purged")) == [1, 2, 3, 4, 7, 8, 9, 10]
    assert (ids(table("hooked")), ids(table("hooked_archv"))) == (
        [1, 7, 10],
        [2, 3, 4, 5, 6, 8, 9],
    )
    for name in ("bad_purge", "paused", "idle", "raises", "unknown", "typed"):
        assert ids(table(name)) == ALL_STEP_IDS
        assert not table(f"{name}_archv").exists()


def test_reports_count_the_rows(finished_run):
    completed = finished_run.reports().filter("state = 'COMPLETED'")
    assert to_multiset(
        completed.select("policy_id", "moved_rows", "purged_rows")
    ) == to_multiset(
        [(1, 6, 2), (4, 0, 2), (6, 0, 0), (7, 7, 0), (8, 0, 1), (12, 1, 4)]
    )


def test_new_archives_and_failures_are_announced(finished_run):
    notices = finished_run.store.notices.read()
    assert ids(notices.filter("kind = 'failed'"), "policy_id") == [2, 3, 9, 10, 11]
    assert to_multiset(
        notices.filter("kind = 'created'").select("table_name", "view_name")
    ) == to_multiset([("COLD_STORE.DBO.Fresh_ARCHV", "MAIN.DBO.VW_Fresh")])


def test_every_status_is_versioned(finished_run):
    store = finished_run.store
    versions = store.history.table.read()
    assert to_multiset(
        versions.filter("policy_id = 1").select("status", "valid_from", "valid_to")
    ) == to_multiset(
        [
            ("NOT RUN", at("2024-01-01"), NOW),
            ("RUNNING", NOW, NOW),
            ("COMPLETED", NOW, OPEN_END_TIMESTAMP),
        ]
    )
    assert history_audit.reconcile(
        store.policies.read(), versions, ["policy_id"]
    ).isEmpty()


def test_a_finished_run_does_nothing_more(finished_run):
    before = to_multiset(finished_run.reports())
    assert finished_run.run(NOW + timedelta(1000))
    assert to_multiset(finished_run.reports()) == before


def test_a_run_stopped_before_every_write_ends_like_any_other(spark, monkeypatch):
    monkeypatch.setattr(runner, "PAGE_ROWS", 2)
    policies = (
        policy_row(1, "a"),
        policy_row(2, "absent"),
        policy_row(3, "a_archv", make_purge_rules("id = 3")),
    )
    store = make_site_store(spark, ["a"], *policies)
    stopped_at = set()

    def stop_once_at_each(write):
        if write.folder not in stopped_at:
            stopped_at.add(write.folder)
            raise Stop

    for attempt in count():
        warehouse = Warehouse(
            spark, store.warehouse.database, before_write=stop_once_at_each
        )
        try:
            RetentionRun(PolicyStore(warehouse), "night").run(
                NOW + timedelta(100 * attempt)
            )
            break
        except Stop:
            pass

    assert attempt > 12
    assert (ids(warehouse.table("a")), ids(warehouse.table("a_archv"))) == (
        [1, 2, 7, 10],
        [4, 8, 9],
    )
    assert ids(store.policies.read().filter("active"), "policy_id") == [1, 3]
    assert ids(store.history.table, "policy_id") == [1, 1, 1, 2, 2, 2, 3, 3, 3]
    assert ids(store.notices, "policy_id") == [1, 2]


def test_a_hook_may_not_drop_a_column_from_the_rows_it_keeps(spark, warehouse):
    warehouse.load({"a": steps(spark)})
    hooks = Hooks()
    hooks.register(
        "narrow",
        lambda tiers, as_of: Split(tiers.live.drop("status"), tiers.live.limit(0)),
    )
    with pytest.raises(RetentionError, match="SCHEMA_MISMATCH"):
        warehouse.apply(
            "hook",
            hooks.apply_policy,
            warehouse.tiered("a"),
            Policy(hook="narrow"),
            NOW,
        )


def test_a_cancelled_job_stops_the_run_and_fails_no_policy(spark):
    store = make_site_store(spark, ["a"], policy_row(1, "a", hooked("latest")))
    latest = keep_latest(["stage"], "changed_at")
    context = spark.sparkContext

    def cancelled_hook(tiers, as_of):
        context.setJobGroup("doomed", "cancelled by the test")
        context._jsc.sc().cancelJobGroupAndFutureJobs("doomed")
        try:
            return latest(tiers, as_of)
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)

    run = RetentionRun(store, "night")
    run.hooks.register("latest", cancelled_hook)
    with pytest.raises(Exception, match="SPARK_JOB_CANCELLED"):
        run.run(NOW)
    assert get_statuses(store) == {1: ("RUNNING", True)}
    run.hooks.register("latest", latest)
    assert run.resume()
    assert get_statuses(store) == {1: ("COMPLETED", True)}
    assert ids(run.reports(), "state") == ["COMPLETED", "RUNNING"]


def test_a_resumed_run_keeps_its_worklist_and_times_each_status(spark):
    store = make_site_store(
        spark, ["a"], policy_row(1, "a", make_purge_rules("id > 1"))
    )
    times = (NOW + timedelta(minutes=minute) for minute in count(1))
    run = RetentionRun(store, "night", report_clock=lambda: next(times))
    with pytest.raises(RetentionError, match="RUN_UNKNOWN"):
        run.resume()
    assert not run.run(NOW, should_stop=lambda: True)
    store.warehouse.apply(
        "edit", store.update, lit(True), {"rules_json": lit("{}")}, NOW
    )
    assert run.resume()
    assert ids(store.warehouse.table("a")) == [1]
    assert to_multiset(
        store.policies.read().select("rules_json", "last_run_at")
    ) == to_multiset([("{}", NOW + timedelta(minutes=2))])


def test_sql_hooks_run_alone_in_order_and_can_fail(spark):
    script = """
        CREATE TABLE IDENTIFIER(:archive) USING parquet AS
        SELECT *, :as_of AS archived_at FROM IDENTIFIER(:live) WHERE status <> 'a;b';
        TRUNCATE TABLE IDENTIFIER(:live); -- all done
    """
    store = make_site_store(
        spark,
        ["a", "b"],
        policy_row(1, "a", hooked(script)),
        policy_row(2, "a_archv", make_purge_rules("id > 2")),
        policy_row(3, "b", hooked("SELECT raise_error('made up for the test')")),
    )
    RetentionRun(store, "night", Hooks(allow_sql=True)).run(NOW)
    assert (ids(store.warehouse.table("a")), ids(store.warehouse.table("a_archv"))) == (
        [],
        [1, 2],
    )
    assert ids(store.policies.read().filter("active"), "policy_id") == [1, 2]


def test_a_run_may_purge_old_history_but_not_current_policies(spark):
    store = make_site_store(
        spark,
        [],
        policy_row(
            1, "retention_policy_history", make_purge_rules("status = 'NOT RUN'")
        ),
        policy_row(2, "retention_policies", make_purge_rules("true")),
    )
    RetentionRun(store, "night").run(NOW)
    assert get_statuses(store) == {
        1: ("COMPLETED", True),
        2: ("FAILED - CONTROL_TABLE", False),
    }
    assert ids(store.history.table, "policy_id") == [1, 1, 2, 2]


def test_a_dry_run_counts_and_creates_nothing(spark):
    store = make_site_store(
        spark,
        ["a"],
        policy_row(1, "a", active=False),
        policy_row(2, "a", archive_enabled=False),
        policy_row(3, "a", hooked("latest")),
        policy_row(4, "a", make_purge_rules("int(status) = 1")),
        policy_row(5, "absent"),
    )
    before = store.warehouse.tables()
    counts = dry_run(store.policies.read(), make_warehouse_opener(store.warehouse), NOW)
    assert to_multiset(counts) == to_multiset(
        [
            (1, 10, 6, 2),
            (2, 10, 0, 2),
            (3, 10, None, None),
            (4, 10, None, None),
            (5, None, None, None),
        ]
    )
    assert store.warehouse.tables() == before


def test_a_nameless_or_overtaken_policy_fails_alone(spark):
    store = make_site_store(
        spark,
        ["a", "b", "c"],
        policy_row(1, "a", make_purge_rules("id > 1")),
        policy_row(2, None, make_purge_rules("true")),
        policy_row(3, "b", hooked("overtaken")),
        policy_row(4, "c", make_purge_rules("id > 2")),
    )
    table = store.warehouse.table

    def overtaken(tiers, as_of):
        spark.sql(
            f"INSERT OVERWRITE {table('b').sql} VALUES (11, NULL, 1, 'made up for the test')"
        )
        return Split(kept=steps(spark), moved=steps(spark).limit(0))

    run = RetentionRun(store, "night")
    run.hooks.register("overtaken", overtaken)
    assert run.run(NOW)
    assert (ids(table("a")), ids(table("b")), ids(table("c"))) == ([1], [11], [1, 2])
    assert (
        ids(store.policies.read().filter("NOT active"), "policy_id")
        == ids(store.notices, "policy_id")
        == [2, 3]
    )


def test_an_unknown_namespace_never_falls_back_unless_asked_to(spark):
    elsewhere = {"source_catalog": "OTHER", "source_schema": "X"}
    store = make_site_store(
        spark,
        ["a"],
        policy_row(1, "a", make_purge_rules("true"), **elsewhere),
        policy_row(
            2, "a", make_purge_rules("true"), source_catalog=None, source_schema=None
        ),
        policy_row(3, "a", archive_schema="nowhere"),
    )
    lenient = Warehouse(spark, store.warehouse.database, any_namespace=True)
    first = store.policies.read().filter("policy_id = 1")
    assert to_multiset(
        dry_run(first, make_warehouse_opener(store.warehouse), NOW)
    ) == to_multiset([(1, None, None, None)])
    assert to_multiset(
        dry_run(first, make_warehouse_opener(lenient), NOW)
    ) == to_multiset([(1, 10, 0, 10)])
    RetentionRun(store, "night").run(NOW)
    missing = ("FAILED - SOURCE_MISSING", False)
    assert get_statuses(store) == {
        1: missing,
        2: missing,
        3: ("FAILED - ARCHIVE_UNKNOWN", False),
    }
    assert ids(store.warehouse.table("a")) == ALL_STEP_IDS


def test_a_dry_run_and_a_run_read_names_alike(spark):
    def rules(archive, purge):
        return {
            "ARCHV_DTL": {"COLUMN_FILTER": archive},
            "PURGE_DTL": {"COLUMN_FILTER": purge},
        }

    after_the_move = "NOT EXISTS (SELECT 1 FROM B WHERE b.id = b_ARCHV.id + 1) AND id > (SELECT min(id) FROM b_archv)"
    store = make_site_store(
        spark,
        ["a", "b"],
        policy_row(1, "a", rules("a.id < 7", "A_ARCHV.id < 3")),
        policy_row(
            2, "b", rules("id < 7 AND id NOT IN (SELECT id FROM holds)", after_the_move)
        ),
    )
    store.warehouse.load({"holds": frame(spark, "id bigint", [(4,), (4,)])})
    expected = to_multiset([(1, 6, 2), (2, 5, 2)])
    assert (
        to_multiset(
            dry_run(
                store.policies.read(), make_warehouse_opener(store.warehouse), NOW
            ).drop("source_rows")
        )
        == expected
    )
    run = RetentionRun(store, "night")
    run.run(NOW)
    assert (
        to_multiset(run.outcomes().select("policy_id", "moved_rows", "purged_rows"))
        == expected
    )
    assert ids(store.warehouse.table("b_archv")) == [1, 3, 6]
    assert (
        spark.catalog.currentDatabase() == "default"
        and not spark.catalog.tableExists("b")
    )


def test_a_sql_hook_that_was_stopped_is_not_repeated(spark):
    class StopAfterScript(Hooks):
        def apply_policy(self, *arguments):
            super().apply_policy(*arguments)
            raise Stop

    store = make_site_store(
        spark,
        ["a", "copies"],
        policy_row(1, "a", hooked("INSERT INTO copies SELECT * FROM a")),
    )
    with pytest.raises(Stop):
        RetentionRun(store, "night", StopAfterScript(allow_sql=True)).run(NOW)
    assert RetentionRun(store, "night", Hooks(allow_sql=True)).resume()
    assert ids(store.warehouse.table("copies")) == sorted(ALL_STEP_IDS * 2)
    assert get_statuses(store) == {1: ("FAILED - HOOK_INTERRUPTED", False)}
    assert ids(store.notices, "policy_id") == [1]


def test_a_failure_is_stored_whole_and_logged(spark, caplog):
    def wordy_hook(tiers, as_of):
        raise ValueError("made up\nfor the test")

    run = RetentionRun(
        make_site_store(spark, ["a"], policy_row(1, "a", hooked("wordy"))), "night"
    )
    run.hooks.register("wordy", wordy_hook)
    run.run(NOW)
    assert ids(run.store.policies, "status") == [
        "FAILED - HOOK_FAILED: made up\nfor the test"
    ]
    (logged,) = [
        record.exc_info[1]
        for record in caplog.records
        if record.name == runner.__name__
    ]
    assert isinstance(logged.__cause__, ValueError)


@pytest.mark.parametrize(
    "hook",
    [
        lambda tiers, as_of: Split(
            kept=tiers.live.filter("id <= 2"), moved=tiers.live.filter("id = 2")
        ),
        lambda tiers, as_of: Marking(col("id") == 2, lambda rows: rows.union(rows)),
    ],
    ids=["split", "marking"],
)
def test_a_hook_may_not_double_a_row(spark, warehouse, hook):
    warehouse.load({"a": steps(spark)})
    hooks = Hooks()
    hooks.register("doubling", hook)
    with pytest.raises(RetentionError, match="HOOK_FAILED"):
        warehouse.apply(
            "hook",
            hooks.apply_policy,
            warehouse.tiered("a"),
            Policy(hook="doubling"),
            NOW,
        )
    assert ids(warehouse.table("a")) == ALL_STEP_IDS


def test_a_marking_hook_replaces_only_the_files_that_it_takes_rows_from(
    spark, warehouse
):
    warehouse.load(
        {"a": spark.range(0, 80, 1, 8).selectExpr("id", "greatest(id, 1) AS key")}
    )
    tables, hooks = warehouse.tiered("a"), Hooks()
    before = data_files(tables.live)
    hooks.register("latest", keep_latest(["key"], "id"))
    warehouse.apply("hook", hooks.apply_policy, tables, Policy(hook="latest"), NOW)
    assert (ids(tables.archive), len(before & data_files(tables.live))) == ([0], 7)


def test_the_control_rows_written_grow_in_proportion_to_the_policies(spark):
    def rows_written(policies):
        store = make_site_store(
            spark,
            [],
            *[
                policy_row(number, f"absent_{number}", None)
                for number in range(policies)
            ],
        )
        counts = []

        def count_rows(write):
            counts.extend(
                pq.read_metadata(path).num_rows
                for path in to_local_path(write.folder).rglob("part-*")
            )

        warehouse = Warehouse(spark, store.warehouse.database, before_write=count_rows)
        RetentionRun(PolicyStore(warehouse), "night", policies_per_file=8).run(NOW)
        return sum(counts)

    assert rows_written(96) < 3.2 * rows_written(32)
