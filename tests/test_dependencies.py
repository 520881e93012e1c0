import random

import pytest

from ebbline.operators import dependencies
from tests.support import to_multiset, policy_frame, policy_row


@pytest.fixture(scope="module")
def moves():
    """Map policy IDs to (source, archive) edges: a long chain, cycles, a hub, a shortcut and an isolated table."""
    chain = [(f"c{i}", f"c{i + 1}") for i in range(21)]
    cycles = [("l1", "l2"), ("l2", "l3"), ("l3", "l1"), ("l0", "l1"), ("self", "self")]
    hub = [(f"h{i}", "hub") for i in range(30)] + [("hub", "l2")]
    shortcut = [("s0", "s1"), ("s1", "s2"), ("s2", "s3"), ("s1", "s3")]
    pairs = chain + cycles + hub + shortcut + [("alone", None)]
    random.Random(2).shuffle(pairs)
    return dict(enumerate(pairs))


def make_move_policies(spark, moves):
    rows = [
        policy_row(
            policy_id,
            source.upper(),
            sort_order=policy_id % 5,
            archive_catalog="main",
            archive_schema="dbo",
            archive_table=archive,
        )
        for policy_id, (source, archive) in moves.items()
    ]
    return policy_frame(spark, *rows)


def test_lineage_matches_breadth_first_search(spark, fine_slices, moves):
    edges = [pair for pair in moves.values() if pair[1]]
    expected = []
    for policy_id, (source, archive) in moves.items():
        visited, frontier, hops = set(), {archive} - {None}, 1
        while frontier:
            for table in frontier:
                is_final = all(src != table for src, _ in edges)
                expected.append(
                    (policy_id, "main", "dbo", table, hops, is_final, table == source)
                )
            visited |= frontier
            frontier, hops = {
                dst for src, dst in edges if src in frontier
            } - visited, hops + 1
    assert to_multiset(
        dependencies.compute_archive_lineage(make_move_policies(spark, moves))
    ) == to_multiset(expected)


def test_run_groups_match_reference_connected_components(spark, fine_slices, moves):
    groups = []
    for policy_id, pair in moves.items():
        tables, members = set(pair) - {None}, [policy_id]
        for group in [group for group in groups if group[0] & tables]:
            groups.remove(group)
            tables, members = tables | group[0], members + group[1]
        groups.append((tables, members))
    expected = [
        (policy_id, min(members), len(members), position)
        for _, members in groups
        for position, policy_id in enumerate(
            sorted(members, key=lambda member: (member % 5, member)), 1
        )
    ]
    assert to_multiset(
        dependencies.assign_run_groups(make_move_policies(spark, moves))
    ) == to_multiset(expected)


def test_empty_policy_table_returns_no_rows(spark):
    assert dependencies.compute_archive_lineage(policy_frame(spark)).isEmpty()
    assert dependencies.assign_run_groups(policy_frame(spark)).isEmpty()
