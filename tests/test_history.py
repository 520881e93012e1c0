import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from ebbline.functions.clock import OPEN_END_TIMESTAMP, timestamp_ntz_lit
from ebbline.operators import history, time_travel
from ebbline.operators.history import ChangeFeed
from ebbline.plans.history_store import HISTORY_LAYOUT, ProcessedChangeLog, HistoryStore
from tests.support import at, to_multiset, data_files, frame, ids

FEED = ChangeFeed(keys=("key",), time="ts", sequence="seq")
CHANGE_SCHEMA = "key int, ts timestamp_ntz, seq bigint, op string, value string"
VERSION_SCHEMA = (
    "key int, value string, valid_from timestamp_ntz, valid_to timestamp_ntz"
)

T1, T2, T3, T4, T5 = (at(f"{year}-03-10 02:30") for year in range(2020, 2025))
CHANGES = [
    (1, T1, 1, "INSERT", "a"),
    (1, T2, 2, "UPDATE", "b"),
    (1, T3, 3, "UPDATE", "b"),
    (1, T4, 4, "DELETE", None),
    (1, T5, 5, "INSERT", "c"),
]
VERSIONS = [
    (1, "a", T1, T2),
    (1, "b", T2, T3),
    (1, "b", T3, T4),
    (1, "c", T5, OPEN_END_TIMESTAMP),
]


def make_history_store(warehouse, versions):
    versions_df = frame(warehouse.spark, VERSION_SCHEMA, versions)
    warehouse.load({"versions": versions_df}, {"versions": HISTORY_LAYOUT})
    return HistoryStore(warehouse.table("versions"), FEED.keys)


def test_builds_versions_from_unordered_and_duplicate_changes(spark):
    changes = frame(spark, CHANGE_SCHEMA, CHANGES[::-1] + CHANGES[:2])
    assert to_multiset(
        history.build_versions_from_changes(changes, FEED).drop("seq")
    ) == to_multiset(VERSIONS)


def test_incremental_statements_build_same_history(spark, warehouse):
    store = HistoryStore(warehouse.table("versions"), FEED.keys)
    plans = {"INSERT": store.insert, "UPDATE": store.update, "DELETE": store.delete}
    for key, time, sequence, operation, value in CHANGES:
        df = frame(spark, "key int, value string", [(key, value)])
        warehouse.apply(
            f"statement {sequence}", plans[operation], df, timestamp_ntz_lit(time)
        )
    assert to_multiset(store.table.read()) == to_multiset(VERSIONS)


def test_merge_rejects_late_changes_and_skips_processed_changes(spark, warehouse):
    store = make_history_store(warehouse, [])
    log = ProcessedChangeLog(
        FEED, warehouse.table("applied"), warehouse.table("rejected")
    )
    late_change = (1, T1, 9, "UPDATE", "late")
    for batch_id, batch in enumerate(
        [CHANGES[:2], [*CHANGES[1:], late_change], [*CHANGES, late_change]]
    ):
        warehouse.apply(
            f"batch {batch_id}", store.merge, frame(spark, CHANGE_SCHEMA, batch), log
        )
    assert to_multiset(store.table.read()) == to_multiset(VERSIONS)
    assert to_multiset(log.rejected.read()) == to_multiset([late_change])
    assert ids(log.applied, "seq") == [1, 2, 3, 4, 5]


def test_update_closes_all_open_versions_without_rewriting_closed_versions(
    spark, warehouse
):
    store = make_history_store(warehouse, [*VERSIONS, VERSIONS[-1]])
    closed_files = {name for name in data_files(store.table) if "=9999" not in name}
    updated_at = at("2025-01-01")
    updates_df = frame(spark, "key int, value string", [(1, "d")])
    warehouse.apply("update", store.update, updates_df, timestamp_ntz_lit(updated_at))
    expected = [
        *VERSIONS[:3],
        *[(1, "c", T5, updated_at)] * 2,
        (1, "d", updated_at, OPEN_END_TIMESTAMP),
    ]
    assert to_multiset(store.table.read()) == to_multiset(expected)
    assert closed_files < data_files(store.table)


def test_late_changes_split_existing_versions(spark, warehouse):
    store = make_history_store(warehouse, VERSIONS)
    in_version = at("2020-07-01")
    in_gap = at("2023-07-01")
    late_changes = [
        (1, in_version, 6, "UPDATE", "x"),
        (1, T3, 7, "DELETE", None),
        (1, in_gap, 8, "INSERT", "y"),
    ]
    warehouse.apply(
        "weave",
        store.weave,
        frame(spark, CHANGE_SCHEMA, late_changes + late_changes),
        FEED,
    )
    assert to_multiset(store.table.read()) == to_multiset(
        [
            (1, "a", T1, in_version),
            (1, "x", in_version, T2),
            (1, "b", T2, T3),
            (1, "b", T3, T3),
            (1, "y", in_gap, T5),
            (1, "c", T5, OPEN_END_TIMESTAMP),
        ]
    )


def generate_overlapping_versions(rng, unit):
    """Generate nested, overlapping, tied, duplicate, inverted and zero-length versions, skewed to one key."""
    versions = []
    for _ in range(250):
        start = T5 + rng.randrange(400) * unit
        end = start + rng.choice([-3, 0, 1, 1, 2, 5, 17, 90]) * unit
        key = rng.choice([1, 1, 1, 2, 3])
        value = rng.choice([None, "a", "b"])
        versions.append(
            (key, value, start, OPEN_END_TIMESTAMP if rng.random() < 0.01 else end)
        )
    return versions + versions[:1] * 80


@pytest.mark.parametrize("unit", [timedelta(microseconds=1), timedelta(hours=7)])
def test_point_in_time_join_matches_version_valid_at_event_time(
    spark, fine_slices, unit
):
    rng = random.Random(3)
    versions = generate_overlapping_versions(rng, unit)
    events = [
        (rng.choice([1, 1, 2, 4, None]), T5 + offset * unit)
        for offset in range(-5, 500)
    ]
    events += [(1, None), *events[100:101] * 80]

    def get_version_as_of(key, time):
        matches = [
            row
            for row in versions
            if row[0] == key and time and row[2] <= time < row[3]
        ]
        latest = max(matches, key=lambda row: (row[2], row[1] or ""), default=None)
        return (latest[2], latest[1]) if latest else (None, None)

    joined_df = time_travel.point_in_time_join(
        frame(spark, "key int, ts timestamp_ntz", events),
        frame(spark, VERSION_SCHEMA, versions),
        ["key"],
        "ts",
        ["value"],
    )
    assert to_multiset(joined_df) == to_multiset(
        [(*event, *get_version_as_of(*event)) for event in events]
    )


def test_daily_counts_deduplicate_keys(spark):
    versions = generate_overlapping_versions(
        random.Random(4), timedelta(hours=10, minutes=45)
    )
    midnights = [at("2024-03-05") + timedelta(days) for days in range(190)]

    def count_keys_at(midnight, values):
        return len(
            {
                row[0]
                for row in versions
                if row[2] <= midnight < row[3] and row[1] in values
            }
        )

    counts = time_travel.count_daily_keys(
        frame(spark, VERSION_SCHEMA, versions),
        ["key"],
        {"known": lit(True), "with_a": col("value") == "a"},
        midnights[0].date(),
        midnights[-1].date(),
    )
    expected = [
        (day.date(), count_keys_at(day, (None, "a", "b")), count_keys_at(day, ("a",)))
        for day in midnights
    ]
    assert to_multiset(counts) == to_multiset(expected)
