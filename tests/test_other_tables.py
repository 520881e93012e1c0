"""Check the operators against known row counts on tables unrelated to load logs or policies."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ebbline import Policy, Rule, Tiers
from ebbline.operators import history, integrity, tiering
from ebbline.plans import retention
from ebbline.sources.datasets import read_dataset
from tests.support import at

EVENTS_AS_OF = at("2024-01-31")
FULFILLED_FILTER = "o_orderstatus = 'F'"


@pytest.fixture
def read(spark, data_dir):
    return lambda name: read_dataset(spark, str(data_dir / "sf0.01"), name)


@pytest.mark.parametrize(
    ("name", "policy", "as_of", "live_archived_purged"),
    [
        (
            "events",
            Policy(Rule(10, "ts"), Rule(20, "ts")),
            EVENTS_AS_OF,
            (3318, 3375, 3307),
        ),
        (
            "orders",
            Policy(
                Rule(90, "o_orderdate", FULFILLED_FILTER),
                Rule(365, "o_orderdate", FULFILLED_FILTER),
            ),
            at("2001-08-02"),
            (10258, 582, 4160),
        ),
        (
            "lineitem",
            Policy(purge=Rule(365, "l_shipdate")),
            at("2001-11-05"),
            (8632, 0, 51368),
        ),
    ],
)
def test_applies_policy_to_stored_table(
    warehouse, read, name, policy, as_of, live_archived_purged
):
    warehouse.load({name: read(name)})
    result = warehouse.apply(
        "retain", retention.apply_policy, warehouse.tiered(name), policy, as_of
    )
    live, archive = retention.read_tiers(warehouse.tiered(name))
    assert (live.count(), archive.count(), result.purged_rows) == live_archived_purged


@pytest.mark.parametrize(
    ("rule", "due"),
    [
        (Rule(10, "ts"), 6682),
        (Rule(filter="event_type = 'error'"), 2014),
        (Rule(10, "ts", "event_type = 'error'"), 1354),
        (Rule(10, "ts", "event_type = 'error' OR event_type = 'click'"), 2704),
    ],
)
def test_selects_events_matching_rule(read, rule, due):
    assert tiering.select(read("events"), rule, EVENTS_AS_OF).count() == due


def test_union_tiers_deduplicates_rows(read):
    events = read("events")
    tiers = tiering.move(
        Tiers(events, tiering.create_empty_archive(events)),
        Rule(10, "ts"),
        EVENTS_AS_OF,
    )
    assert (
        tiering.union_tiers(
            Tiers(tiers.live.select("user_id", "event_type"), tiers.archive)
        ).count()
        == 1488
    )


def test_builds_versions_from_events(read, fine_slices):
    changes = read("events").withColumn(
        "op", expr("if(event_type = 'error', 'DELETE', 'UPDATE')")
    )
    versions = history.build_versions_from_changes(
        changes, history.ChangeFeed(("user_id",), "ts", "event_id")
    )
    assert (
        versions.count(),
        versions.filter(history.is_current_version()).count(),
    ) == (7986, 120)


def test_finds_duplicate_composite_keys(read):
    duplicates = integrity.find_duplicate_keys(
        read("lineitem"), ["l_orderkey", "l_linenumber"]
    )
    assert tuple(duplicates.agg(count("*"), F.sum("copies")).first()) == (11785, 25953)
