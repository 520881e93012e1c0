import pytest

from ebbline import Policy, Rule
from ebbline.plans import retention
from tests.support import NOW, at, to_multiset, frame, ids, physical_plan

SCHEMA = "id bigint, batch_id bigint, weight double, changed_at timestamp_ntz"
OLD = at("2020-01-01")

# batch_id 0 is a hot key with about half of the rows, and every tenth row is too recent for any age-based rule.
LOG_ROWS = [
    (
        n,
        None if n % 7 == 3 else n % 2 * (n % 12),
        -0.0 if n % 3 else 0.0,
        OLD if n % 10 else NOW,
    )
    for n in range(120)
]
ERROR_ROWS = [(0, 60), (0, 60), (5, 20), (None, 1)]
NO_ERRORS_FILTER = "NOT EXISTS (SELECT * FROM errors e WHERE e.batch_id = log.batch_id)"


@pytest.fixture
def tables(spark, warehouse, fine_slices, no_broadcasts):
    """Return a tiered log table whose rules query a lookup table treated as too large to broadcast."""
    warehouse.load(
        {
            "log": frame(spark, SCHEMA, LOG_ROWS * 2),
            "errors": frame(spark, "batch_id int, last int", ERROR_ROWS),
        }
    )
    return warehouse.tiered("log")


@pytest.mark.parametrize(
    ("text", "is_met"),
    [
        (NO_ERRORS_FILTER, lambda n, batch_id: batch_id not in (0, 5)),
        (
            '"BATCH_ID" IN (SELECT batch_id FROM errors) OR batch_id IS NULL',
            lambda n, batch_id: batch_id in (0, 5, None),
        ),
        (
            "id <= (SELECT max(last) FROM errors e WHERE e.batch_id = log.batch_id)",
            lambda n, batch_id: n <= {0: 60, 5: 20}.get(batch_id, -1),
        ),
        (
            f"string(weight) = '0.0' AND {NO_ERRORS_FILTER}",
            lambda n, batch_id: n % 3 == 0 and batch_id not in (0, 5),
        ),
    ],
)
def test_purge_deletes_exactly_the_rows_matching_filter(
    warehouse, tables, text, is_met
):
    result = warehouse.apply(
        "purge", retention.purge, tables.live, Rule(90, "log.changed_at", text), NOW
    )
    retained_rows = [
        row for row in LOG_ROWS * 2 if not (row[3] == OLD and is_met(*row[:2]))
    ]
    assert to_multiset(tables.live.read()) == to_multiset(retained_rows)
    assert result.purged_rows == 2 * len(LOG_ROWS) - len(retained_rows) > 0


def test_subquery_is_evaluated_once_and_hot_key_is_not_shuffled(
    spark, warehouse, tables
):
    def purge_with_concurrent_insert(change):
        selection = retention.select_due(
            change, tables.live, Rule(filter=NO_ERRORS_FILTER), NOW
        )
        assert "BroadcastHashJoin" in physical_plan(
            selection.kept
        ) and "ExistenceJoin" not in physical_plan(selection.kept)
        spark.sql(f"INSERT INTO {warehouse.table('errors').sql} VALUES (1, 1)")
        change.delete(selection)

    warehouse.apply("purge", purge_with_concurrent_insert)
    assert ids(tables.live) == sorted(
        row[0] for row in LOG_ROWS * 2 if row[1] in (0, 5)
    )


def test_purge_subquery_reads_post_archive_state(warehouse, tables):
    archive_rule = Rule(filter=f"id < 110 AND {NO_ERRORS_FILTER}")
    purge_rule = Rule(
        filter="NOT EXISTS (SELECT 1 FROM log l WHERE l.batch_id = log_archv.batch_id)"
    )
    warehouse.apply(
        "retain", retention.apply_policy, tables, Policy(archive_rule, purge_rule), NOW
    )
    live_rows = [row for row in LOG_ROWS * 2 if row[0] >= 110 or row[1] in (0, 5)]
    live_batch_ids = {row[1] for row in live_rows} - {None}
    assert to_multiset(tables.live.read()) == to_multiset(live_rows)
    assert ids(tables.archive) == sorted(
        row[0]
        for row in LOG_ROWS * 2
        if row not in live_rows and row[1] in live_batch_ids
    )
