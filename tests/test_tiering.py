from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline import Policy, RetentionError, Rule, Tiers
from ebbline.operators import tiering
from tests.support import (
    FINISHED_FILTER,
    NOW,
    STEP_SCHEMA,
    STEPS,
    to_multiset,
    frame,
    ids,
    shuffles,
    steps,
)

OLD = Rule(90, "changed_at")
EXPIRED = Rule(365, "changed_at")
FINISHED_POLICY = Policy(
    Rule(90, "changed_at", FINISHED_FILTER), Rule(365, "changed_at", FINISHED_FILTER)
)


def fresh(live_df):
    return Tiers(live_df, tiering.create_empty_archive(live_df))


@pytest.mark.parametrize(
    ("policy", "live", "archived"),
    [
        (Policy(OLD, EXPIRED), [1, 2, 7, 10], [3, 4, 8, 9]),
        (Policy(archive=OLD), [1, 2, 7, 10], [3, 4, 5, 6, 8, 9]),
        (Policy(purge=EXPIRED), [1, 2, 3, 4, 7, 8, 9, 10], []),
        (Policy(archive=EXPIRED, purge=OLD), [1, 2, 3, 4, 7, 8, 9, 10], []),
        (FINISHED_POLICY, [1, 2, 6, 7, 8, 9, 10], [3, 4]),
        (Policy(Rule(filter=FINISHED_FILTER)), [6, 8, 9, 10], [1, 2, 3, 4, 5, 7]),
        (
            Policy(Rule(90, "changed_at", "status = 'Processed' OR status = 'Failed'")),
            [1, 2, 6, 7, 8, 9, 10],
            [3, 4, 5],
        ),
    ],
)
def test_policy_assigns_rows_to_expected_tiers(spark, policy, live, archived):
    tiers = tiering.apply_policy(fresh(steps(spark)), policy, NOW)
    assert (ids(tiers.live), ids(tiers.archive)) == (live, archived)
    assert shuffles(tiers.stacked()) == 0


def test_double_quotes_denote_identifiers_outside_string_literals(spark):
    assert ids(
        tiering.select(steps(spark), Rule(filter="\"status\" <> 'Processed'"), NOW)
    ) == [6, 9, 10]
    assert ids(
        tiering.select(steps(spark), Rule(filter="length('\"a\"') = id"), NOW)
    ) == [3]


def test_filter_supports_as_of_and_cutoff_parameters(spark):
    near_cutoff_filter = "changed_at >= :cutoff - INTERVAL 1 DAY AND year(:as_of) = 2024 AND length(':as_of') = 6"
    assert ids(
        tiering.select(steps(spark), Rule(90, "changed_at", near_cutoff_filter), NOW)
    ) == [3]
    variant_path_filter = """parse_json('{"cutoff": 4}'):cutoff::int = id"""
    assert ids(
        tiering.select(steps(spark), Rule(90, "changed_at", variant_path_filter), NOW)
    ) == [4]


def test_fractional_seconds_affect_cutoff_but_not_archived_at(spark):
    archive_df = tiering.move(
        fresh(steps(spark)), OLD, NOW.replace(microsecond=750_000)
    ).archive
    assert to_multiset(
        archive_df.filter("id = 2").select("archived_at")
    ) == to_multiset([(NOW,)])


def test_tiers_preserve_duplicates_and_union_view_deduplicates(spark):
    live_df = frame(spark, STEP_SCHEMA, [*STEPS, STEPS[0], STEPS[2]])
    tiers = tiering.apply_policy(fresh(live_df), Policy(OLD, EXPIRED), NOW)
    counts = [
        df.count()
        for df in (
            *tiers,
            tiering.union_tiers(tiers),
            tiering.union_tiers(tiers, False),
        )
    ]
    assert counts == [5, 5, 8, 10]


@pytest.mark.parametrize(
    ("live", "archive"),
    [
        ("id int, extra int", "id int, archived_at timestamp_ntz"),
        ("id int", "id int"),
        ("id int, ARCHIVED_AT int", "id int, archived_at timestamp_ntz"),
        (
            "id array<struct<a: int, b: int>>",
            "id array<struct<a: int>>, archived_at timestamp_ntz",
        ),
    ],
)
def test_lossy_archive_schema_is_rejected(spark, live, archive):
    with pytest.raises(RetentionError, match="SCHEMA_MISMATCH"):
        tiering.append_to_archive(
            frame(spark, archive, []), frame(spark, live, []), NOW
        )


edge_case_steps = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.none()
        | st.sampled_from([0, 90, 91, 365, 366]).map(
            lambda days: NOW - timedelta(days)
        ),
        st.sampled_from([None, 1, 2, 2]),
        st.sampled_from([None, "", "Processed", "Processed", "Processed "]),
    ),
    max_size=40,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(edge_case_steps)
def test_policy_purges_only_expired_rows_and_is_idempotent(spark, rows):
    def is_expired(row):
        return row[2:] == (2, "Processed") and row[1] == NOW - timedelta(366)

    first_result = tiering.apply_policy(
        fresh(frame(spark, STEP_SCHEMA, rows)), FINISHED_POLICY, NOW
    )
    second_result = tiering.apply_policy(first_result, FINISHED_POLICY, NOW)
    retained_rows = [row for row in rows if not is_expired(row)]
    assert to_multiset(
        first_result.stacked().drop("tier", "archived_at")
    ) == to_multiset(retained_rows)
    assert to_multiset(second_result.stacked()) == to_multiset(first_result.stacked())
