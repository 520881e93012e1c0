"""Test the built-in jobs on small synthetic datasets with hand-computed expected results."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ebbline.functions.clock import OPEN_END_TIMESTAMP
from ebbline.queries import all_jobs
from tests.support import NOW, at, to_multiset, policy_row

STILL_OPEN = "9999-12-31 00:00:00.000000"


@pytest.fixture
def run(spark, data_dir, tmp_path):
    """Return a function that runs a job on the given rows, using the sample table schemas; omitted values are null."""

    def run_job(job_name, *columns, **tables):
        for table_name, rows in tables.items():
            schema = pq.read_schema(data_dir / "sf0.001" / f"{table_name}.parquet")
            nullable_schema = pa.schema(field.with_nullable(True) for field in schema)
            pq.write_table(
                pa.Table.from_pylist(rows, nullable_schema),
                tmp_path / f"{table_name}.parquet",
            )
        return to_multiset(
            all_jobs()[job_name](spark, str(tmp_path)).select(*columns or "*")
        )

    return run_job


def day(offset_days):
    return at("2024-01-01") + timedelta(offset_days)


def make_archive_policy_row(policy_id, source_table, archive_table, **overrides):
    archive_fields = {
        "archive_catalog": "main",
        "archive_schema": "dbo",
        "archive_table": archive_table,
    }
    return policy_row(policy_id, source_table, **archive_fields | overrides)


def make_policy_version_row(policy_id, start, end, **overrides):
    return policy_row(
        policy_id,
        "t",
        None,
        valid_from=day(start),
        valid_to=day(end) if end else OPEN_END_TIMESTAMP,
        **overrides,
    )


def table(name, table_type="BASE TABLE", **column_types):
    table_fields = {
        "table_catalog": "Main",
        "table_schema": "dbo",
        "table_name": name,
        "table_type": table_type,
    }
    return [
        table_fields
        | {"column_name": column, "ordinal_position": position, "data_type": data_type}
        for position, (column, data_type) in enumerate(
            (column_types or {"id": "int"}).items(), 1
        )
    ]


def test_resolve_tables(run):
    policies = [
        make_archive_policy_row(1, "A", "a_archv", view_name="main.DBO.vw_a"),
        make_archive_policy_row(2, "a ", None, view_name="main.dbo.a"),
        make_archive_policy_row(3, "vw_a", "missing"),
    ]
    catalog = (
        table("a", x="int", y="int") * 2 + table("A_ARCHV") + table("VW_a", "VIEW")
    )
    assert run(
        "resolve_tables", fleet_policies=policies, catalog_columns=catalog
    ) == to_multiset(
        [(1, True, True, True), (2, False, False, False), (3, True, False, False)]
    )


def test_archive_provision_plan(run):
    policies = [
        make_archive_policy_row(1, "a", "new"),
        make_archive_policy_row(2, "a", "stamped"),
        make_archive_policy_row(3, "stamped", "new"),
        make_archive_policy_row(4, "a", "new", active=False),
        make_archive_policy_row(5, "missing", "new"),
    ]
    catalog = table("a", Id="INT", note="string") * 2 + table(
        "stamped", Archived_At="date"
    )
    assert run(
        "archive_provision_plan", fleet_policies=policies, catalog_columns=catalog
    ) == to_multiset(
        [
            (1, 1, "Id", "INT"),
            (1, 2, "note", "string"),
            (1, 3, "archived_at", "timestamp_ntz"),
        ]
    )


def test_archive_schema_drift(run):
    policies = [
        make_archive_policy_row(policy_id, *table_names, active=policy_id > 1)
        for policy_id, table_names in enumerate(["ab", "bb", "aa", "ac"], 1)
    ]
    catalog = table("a", same="int", new="date", n="int")
    catalog += table("b", SAME="INT", old="date", n="bigint", archived_at="date")
    assert run(
        "archive_schema_drift", fleet_policies=policies, catalog_columns=catalog
    ) == to_multiset(
        [
            (1, "new", "MISSING_IN_ARCHIVE", "date", None),
            (1, "old", "ARCHIVE_ONLY", None, "date"),
            (1, "n", "TYPE_DIFFERS", "int", "bigint"),
            (2, "archived_at", "STAMP_IN_SOURCE", "date", "date"),
            (3, "archived_at", "STAMP_MISSING", None, None),
        ]
    )


def test_retention_coverage(run):
    expected = {
        "a": "managed",
        "b": "purged_archive",
        "c": "lapsed",
        "d": "kept_archive",
        "e_archv": "orphan_archive",
        "f": "unmanaged",
    }
    catalog = [column for name in expected for column in table(name.upper())] + table(
        "g", "VIEW"
    )
    policies = [
        make_archive_policy_row(1, "a", "b"),
        make_archive_policy_row(2, "c", "d", active=False),
        make_archive_policy_row(3, "b", "a", active=False),
    ]
    actual = run(
        "retention_coverage",
        "table_name",
        "coverage",
        fleet_policies=policies,
        catalog_columns=catalog,
    )
    assert actual == to_multiset(expected.items())


def test_shared_target_conflicts(run):
    policies = [
        make_archive_policy_row(1, "a", "x", view_name="V"),
        make_archive_policy_row(2, "b", "X", sort_order=1),
        make_archive_policy_row(3, "c", "x", active=False),
        make_archive_policy_row(4, "d", None, view_name="v"),
        make_archive_policy_row(5, "e", None, view_name="main.dbo.x"),
    ]
    assert run("shared_target_conflicts", fleet_policies=policies) == to_multiset(
        [(policy_id, "archive", "main.dbo.x", 2, 2) for policy_id in (1, 2)]
        + [(policy_id, "view", "v", 2, 1) for policy_id in (1, 4)]
    )


def test_history_column_changes(run):
    versions = [
        make_policy_version_row(1, 0, 1),
        make_policy_version_row(1, 1, 1, sort_order=1),
        make_policy_version_row(1, 2, 3, sort_order=2),
        make_policy_version_row(1, 2, 3, sort_order=3),
        *[make_policy_version_row(1, 5, 6, active=False, rules_json="{}", changed_by=7)]
        * 2,
        make_policy_version_row(
            1, 6, None, active=False, rules_json="{}", status="RUNNING"
        ),
    ]
    assert run("history_column_changes", policy_history=versions) == to_multiset(
        [
            (1, day(5), "active", "true", "false", 7),
            (1, day(5), "rules_json", None, "{}", 7),
        ]
    )


def test_history_setting_periods(run):
    versions = [
        make_policy_version_row(1, *interval)
        for interval in [(0, 4), (0, 4), (1, 2), (4, 5), (6, None), (5, 5)]
    ]
    versions.append(make_policy_version_row(1, 5, 6, active=False))
    actual = run(
        "history_setting_periods",
        "active",
        "valid_from",
        "valid_to",
        "intervals",
        policy_history=versions,
    )
    assert actual == to_multiset(
        [
            (True, day(0), "2024-01-06 00:00:00.000000", 3),
            (False, day(5), "2024-01-07 00:00:00.000000", 1),
            (True, day(6), STILL_OPEN, 1),
        ]
    )


def test_run_durations(run):
    completed_runs = [(0, 1), (0, 1), (10, 11), (20, 22), (30, 38)]
    versions = [
        make_policy_version_row(1, *interval, status="RUNNING")
        for interval in [*completed_runs, (50, 90), (22, 22)]
    ]
    versions += [
        make_policy_version_row(1, end, end + 1, status="COMPLETED")
        for _, end in completed_runs
    ]
    versions.append(make_policy_version_row(1, 90, None, status="FAILED"))
    assert run("run_durations", policy_history=versions) == to_multiset(
        [(1, 4, 1.5 * 86_400, 8.0 * 86_400, 1)]
    )


def test_policy_outages(run):
    failed_state = {"active": False, "status": "FAILED - made up"}
    versions = [
        make_policy_version_row(1, 0, 1, **failed_state),
        make_policy_version_row(1, 1, 3, **failed_state),
        make_policy_version_row(1, 2, 2),
        make_policy_version_row(1, 3, 364),
    ]
    versions += [
        make_policy_version_row(1, 364, None, **failed_state),
        make_policy_version_row(2, 0, None, active=False, status="failed"),
    ]
    assert run("policy_outages", policy_history=versions) == to_multiset(
        [(1, day(0), day(3), 72.0), (1, day(364), None, 36.0)]
    )


def test_stalled_policies(run):
    policies = [
        policy_row(1, "never run"),
        policy_row(2, "overdue", last_run_at=day(300)),
        policy_row(3, "just in time", last_run_at=NOW - timedelta(3)),
        policy_row(4, "stuck"),
        policy_row(5, "ran lately"),
        policy_row(6, "off", active=False),
    ]
    outcomes = [
        {"outcome_id": 1, "policy_id": 4, "state": "RUNNING", "reported_at": day(360)},
        {
            "outcome_id": 2,
            "policy_id": 5,
            "state": "COMPLETED",
            "reported_at": day(364),
        },
    ]
    assert run(
        "stalled_policies", fleet_policies=policies, run_outcomes=outcomes
    ) == to_multiset(
        [(1, "NEVER_RUN", day(0)), (2, "OVERDUE", day(300)), (4, "STUCK", day(360))]
    )


def test_policy_rollback(run):
    policies = [
        policy_row(policy_id, "t", None, rules_json="[2]") for policy_id in (1, 2, 3, 4)
    ]
    mid_year_rules = [(1, "[1]"), (2, "[2]"), (3, "[1]"), (3, "[3]")]
    versions = [
        make_policy_version_row(policy_id, 0, 200, rules_json=rules)
        for policy_id, rules in mid_year_rules
    ]
    versions.append(make_policy_version_row(4, 200, None, rules_json="[1]"))
    columns = "policy_id", "rules_json", "changed_at"
    actual = run(
        "policy_rollback", *columns, fleet_policies=policies, policy_history=versions
    )
    assert actual == to_multiset(
        [(1, "[1]", NOW), *[(policy_id, "[2]", day(0)) for policy_id in (2, 3, 4)]]
    )


def test_history_resync(run):
    policies = [
        policy_row(1, "t", None),
        policy_row(2, "t", None, active=False),
        policy_row(3, "t", None),
    ]
    versions = [make_policy_version_row(policy_id, 0, None) for policy_id in (1, 2, 4)]
    columns = ("policy_id", "active", "valid_from", "valid_to")
    now = "2024-12-31 12:00:00.000000"
    assert run(
        "history_resync", *columns, fleet_policies=policies, policy_history=versions
    ) == to_multiset(
        [
            (1, True, day(0), STILL_OPEN),
            (2, True, day(0), now),
            (2, False, NOW, STILL_OPEN),
            (3, True, NOW, STILL_OPEN),
            (4, True, day(0), now),
        ]
    )


def test_archived_twice_audit(run):
    archive_times = [
        (1, day(1)),
        (1, day(1)),
        (1, day(5)),
        (1, None),
        (2, day(1)),
        (2, day(1)),
        (3, day(1)),
        (3, None),
    ]
    archive_rows = [
        {"log_id": log_id, "archived_at": archived_at}
        for log_id, archived_at in archive_times
    ]
    archive_rows.append({"log_id": 2, "status": "another row", "archived_at": day(2)})
    assert run("archived_twice_audit", batch_log_archv=archive_rows) == to_multiset(
        [(1, None, None, 2, 3, day(1), day(5))]
    )


def test_archive_run_ledger(run):
    rows = [
        (day(10), 7, day(1)),
        (day(10), 7, day(2)),
        (day(10), 8, None),
        (day(11.5), None, None),
        (None, 9, day(0)),
    ]
    archive_rows = [
        dict(zip(("archived_at", "batch_id", "changed_at"), row)) for row in rows
    ]
    assert run("archive_run_ledger", batch_log_archv=archive_rows) == to_multiset(
        [
            (day(10), 3, 2, day(1), day(2), None, 3),
            (day(11.5), 1, 0, None, None, 36.0, 4),
        ]
    )


def test_view_error_lookup(run):
    actual = run(
        "view_error_lookup",
        error_log=[{"error_id": 10, "log_id": log_id} for log_id in (1, 2, 2, None)],
        error_log_archv=[{"error_id": 20, "log_id": log_id} for log_id in (3, 4)],
        batch_log=[{"log_id": log_id} for log_id in (1, 1, 2)],
        batch_log_archv=[
            {"log_id": log_id, "archived_at": archived_at}
            for log_id, archived_at in [(2, day(1)), (2, day(2)), (3, None)]
        ],
    )
    assert actual == to_multiset(
        [
            ("live", 10, 1, "live", None),
            *[("live", 10, 2, "both", day(2))] * 2,
            ("archive", 20, 3, "archive", None),
            ("archive", 20, 4, "gone", None),
        ]
    )


def test_retention_what_if(run):
    live_rows = [
        {"changed_at": NOW - timedelta(90)},
        {"changed_at": NOW - timedelta(100), "message": "é"},
        {},
    ]
    archive_rows = [
        {"changed_at": NOW - timedelta(1)},
        {"changed_at": NOW - timedelta(400), "message": "abc"},
    ]
    actual = run("retention_what_if", batch_log=live_rows, batch_log_archv=archive_rows)
    expected = [
        (30, 90, 1, 2, 2, 5),
        (90, 90, 2, 1, 2, 5),
        (180, 90, 3, 1, 1, 3),
        (90, 730, 2, 3, 0, 0),
    ]
    assert actual.total() == 20 and to_multiset(expected) < actual


def test_live_table_as_of(run):
    as_of = at("2024-07-01")
    after_as_of = at("2024-07-01 00:00:01")
    creation_times = [(1, as_of), (1, as_of), (2, after_as_of), (3, None)]
    live_rows = [
        {"log_id": log_id, "created_at": created_at}
        for log_id, created_at in creation_times
    ]
    archive_times = [(1, after_as_of), (4, after_as_of), (5, as_of), (6, None)]
    archive_rows = [
        {"log_id": log_id, "created_at": as_of, "archived_at": archived_at}
        for log_id, archived_at in archive_times
    ]
    assert run(
        "live_table_as_of", "log_id", batch_log=live_rows, batch_log_archv=archive_rows
    ) == to_multiset([(1,), (4,)])
