from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from ebbline import PolicyStore, RetentionError, Site
from ebbline.functions.clock import OPEN_END_TIMESTAMP
from ebbline.model import (
    CHANGE_SCHEMA,
    OUTCOME_SCHEMA,
    POLICY_COLUMNS,
    POLICY_SCHEMA,
    REQUEST_SCHEMA,
)
from ebbline.operators import history_audit
from ebbline.sources.datasets import create_local_df
from tests.support import NOW, to_multiset, frame, ids, policy_frame, policy_row

HOUR = timedelta(hours=1)


@pytest.fixture
def store(spark, warehouse):
    store = PolicyStore(warehouse)
    store.install(policy_frame(spark, policy_row(1, "a"), policy_row(2, "b")))
    return store


def request(request_id, table, **columns):
    return policy_row(request_id, table, **columns) | {
        "request_id": request_id,
        "received_at": NOW,
    }


def assert_history_is_valid(store):
    versions = store.history.table.read()
    assert versions.columns == [*POLICY_COLUMNS, "valid_from", "valid_to"]
    assert history_audit.reconcile(
        store.policies.read(), versions, ["policy_id"]
    ).isEmpty()
    assert history_audit.find_interval_violations(versions, ["policy_id"]).isEmpty()


def test_register_records_first_matching_verdict_and_is_idempotent(spark, store):
    requests = [
        request(11, "A"),
        request(12, "c", created_by=None, rules_json="{"),
        request(13, "c" * 501),
        request(14, "c", archive_schema="x"),
        request(15, "c", rules_json="7"),
        request(16, "c"),
        request(17, "d", sort_order=160),
        request(18, "D"),
        request(19, "d "),
    ]
    for name in ("first", "again"):
        store.warehouse.apply(
            name, store.register, create_local_df(spark, requests, REQUEST_SCHEMA), NOW
        )
    assert [row[1:] for row in sorted(store.verdicts().collect())] == [
        ("DUPLICATE", None),
        ("NULL_VALUE", None),
        ("TOO_LONG", None),
        ("PARTIAL_ARCHIVE", None),
        ("BAD_JSON", None),
        ("ACCEPTED", 3),
        ("DUPLICATE", None),
        ("DUPLICATE", None),
        ("ACCEPTED", 4),
    ]
    assert ids(store.policies, "policy_id") == [1, 2, 3, 4]
    assert_history_is_valid(store)


def test_register_deduplicates_redelivered_requests(spark, store):
    requests = create_local_df(
        spark, [request(11, "c"), request(12, "a")] * 2, REQUEST_SCHEMA
    )
    store.warehouse.apply("register", store.register, requests, NOW)
    assert to_multiset(store.verdicts()) == to_multiset(
        [(11, "ACCEPTED", 3), (12, "DUPLICATE", None)]
    )
    assert ids(store.policies, "policy_id") == [1, 2, 3]
    assert_history_is_valid(store)


def test_register_uses_site_naming_and_does_not_reuse_policy_ids(spark, warehouse):
    store = PolicyStore(
        warehouse, Site(archive_catalog="VAULT", view_namespace="LAB.PUBLIC")
    )
    warehouse.apply(
        "first",
        store.register,
        create_local_df(spark, [request(1, "a")], REQUEST_SCHEMA),
        NOW,
    )
    assert (
        warehouse.apply("delete", store.delete, col("policy_id") == 1, NOW + HOUR) == 1
    )
    warehouse.apply(
        "second",
        store.register,
        create_local_df(spark, [request(2, "a")], REQUEST_SCHEMA),
        NOW,
    )
    target_names = store.policies.read().select(
        "policy_id", "archive_catalog", "archive_table", "view_name"
    )
    assert to_multiset(target_names) == to_multiset(
        [(2, "VAULT", "a_ARCHV", "LAB.PUBLIC.VW_a")]
    )
    assert_history_is_valid(store)


def test_update_enforces_constraints_only_on_updated_columns(spark, warehouse):
    store = PolicyStore(warehouse)
    store.install(
        policy_frame(
            spark, policy_row(1, "a"), policy_row(2, "b", None, rules_json="{")
        )
    )

    def update_column(column, value):
        values = {column: lit(value).cast(POLICY_SCHEMA[column].dataType)}
        return warehouse.apply("edit", store.update, col("policy_id") == 2, values, NOW)

    for error_code, column, value in [
        ("NULL_VALUE", "active", None),
        ("TOO_LONG", "source_schema", "x" * 129),
        ("PARTIAL_ARCHIVE", "archive_schema", "x"),
        ("BAD_JSON", "rules_json", "7"),
        ("DUPLICATE", "sort_order", 10),
        ("DUPLICATE", "source_table", "A"),
    ]:
        with pytest.raises(RetentionError, match=error_code):
            update_column(column, value)
    assert update_column("sort_order", 5) == 1
    assert ids(store.history.table, "sort_order") == [5, 10, 20]
    assert_history_is_valid(store)


def test_overlapping_feeds_apply_each_change_once_and_reject_late_changes(spark, store):
    def make_change(sequence, hours, operation, policy_id, table):
        committed_at = NOW + hours * HOUR
        return policy_row(policy_id, table) | {
            "change_seq": sequence,
            "committed_at": committed_at,
            "op": operation,
        }

    first_batch = [
        make_change(1, -1, "UPDATE", 1, "early"),
        make_change(2, 2, "UPDATE", 1, "x"),
        make_change(3, 1, "DELETE", 2, None),
    ]
    second_batch = [
        *first_batch,
        make_change(4, 1, "UPDATE", 1, "overtaken"),
        make_change(5, 3, "INSERT", 3, "c"),
    ]
    for name, feed in {
        "first": first_batch + first_batch,
        "second": second_batch,
    }.items():
        store.warehouse.apply(
            name, store.apply_feed, create_local_df(spark, feed, CHANGE_SCHEMA), NOW
        )

    assert ids(store.policies, "archive_table") == ["c_ARCHV", "x_ARCHV"]
    assert ids(store.feed_log.rejected, "change_seq") == [1, 4]
    assert to_multiset(
        store.history.table.read().select("source_table", "valid_to")
    ) == to_multiset(
        [
            ("a", NOW + 2 * HOUR),
            ("b", NOW + HOUR),
            ("x", OPEN_END_TIMESTAMP),
            ("c", OPEN_END_TIMESTAMP),
        ]
    )
    assert_history_is_valid(store)


def test_recording_outcomes_and_notifications_is_idempotent(spark, store):
    outcomes = frame(
        spark,
        OUTCOME_SCHEMA,
        [
            (1, 1, 1, "FAILED", NOW, "", "disk full", True, False),
            (2, 2, 1, "RUNNING", NOW + HOUR, None, None, None, None),
            (3, 1, 2, "RUNNING", NOW, None, None, None, None),
            (4, 1, 2, "FAILED", NOW, "", "disk full", None, None),
            (5, 1, 2, "failed", NOW + HOUR, None, None, None, None),
            (6, 1, 9, "FAILED", NOW, None, None, None, None),
        ],
    )
    for name in ("first", "again"):
        store.warehouse.apply(
            f"record {name}", store.record_outcomes, outcomes, versioned=False
        )
        store.warehouse.apply(
            f"announce {name}", store.announce, outcomes, store.policies.read()
        )
    assert to_multiset(
        store.policies.read().select("status", "active", "last_run_at", "changed_at")
    ) == to_multiset(
        [("RUNNING", False, NOW, NOW + HOUR), ("FAILED - disk full", False, NOW, NOW)]
    )
    assert to_multiset(
        store.notices.read().select("outcome_id", "kind")
    ) == to_multiset([(1, "created"), (1, "failed"), (4, "failed")])
