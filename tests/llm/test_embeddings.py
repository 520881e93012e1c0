import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ebbline.llm.embeddings import HyperplaneLSH, find_near_duplicates
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import to_multiset, frame

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_duplicates(rows):
    def is_near_duplicate(left, right):
        (_, a, left_label), (_, b, right_label) = left, right
        return (
            left_label == right_label
            and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98
        )

    edges = [
        (left[0], right[0])
        for left, right in combinations(rows, 2)
        if is_near_duplicate(left, right)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = find_connected_components([row[0] for row in rows], edges)
    return [
        (vec_id, degrees[vec_id], min_id, vec_id == min_id)
        for vec_id, min_id in components.items()
    ]


def test_neighbour_counts_and_components_match_brute_force(session):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(120, 32))
    borderline = base_vectors + rng.normal(scale=0.2, size=base_vectors.shape)
    loose_cluster = base_vectors[0] + rng.normal(scale=0.13, size=(150, 32))
    tight_cluster = base_vectors[1] + rng.normal(scale=0.001, size=(60, 32))
    arc = [
        math.cos(step * 0.19) * np.eye(32)[0] + math.sin(step * 0.19) * np.eye(32)[1]
        for step in range(30)
    ]
    vectors = rng.permutation(
        [
            *base_vectors,
            *borderline,
            *loose_cluster,
            *tight_cluster,
            *arc,
            *[loose_cluster[0]] * 100,
        ]
    )
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 9 == 0))
        for vec_id, vector in enumerate(vectors)
    ]
    actual_df = find_near_duplicates(
        frame(session, SCHEMA, rows), "label", HyperplaneLSH(chunk_rows=16)
    )
    assert to_multiset(actual_df) == to_multiset(brute_force_duplicates(rows))


def test_counts_each_pair_once_with_mixed_dimensions(spark):
    rng = np.random.default_rng(2)
    centres = [rng.normal(size=dim) for dim in [8, 24, 70] * 20]
    vectors = [
        centre + rng.normal(scale=0.1, size=len(centre))
        for centre in centres
        for _ in range(3)
    ]
    rows = [
        (vec_id, vector.tolist(), len(vector)) for vec_id, vector in enumerate(vectors)
    ]
    assert to_multiset(find_near_duplicates(frame(spark, SCHEMA, rows))) == to_multiset(
        brute_force_duplicates(rows)
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singleton_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    singleton_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (23, [-1.0, -2.0], 1),
    ]
    duplicate_rows = [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e300, 2e300], 1),
        (None, [1e-310, 2e-310], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in singleton_rows] + [
        (row[0], 3, 30, row[0] == 30) for row in duplicate_rows
    ]
    vectors_df = with_conflicting_columns(
        frame(spark, SCHEMA, singleton_rows + duplicate_rows)
    )
    assert to_multiset(find_near_duplicates(vectors_df, "label")) == to_multiset(
        expected
    )


def test_compares_all_vectors_without_label_column(spark):
    vectors_df = frame(spark, SCHEMA, [(1, [1.0, 2.0], None), (2, [1.0, 2.1], 7)])
    assert to_multiset(find_near_duplicates(vectors_df)) == to_multiset(
        [(1, 1, 1, True), (2, 1, 1, False)]
    )


@pytest.mark.parametrize("vectors", [1, 10**5, 10**11])
def test_false_negative_rate_is_bounded_at_any_scale(vectors):
    num_tables, num_planes = HyperplaneLSH().shape(vectors)
    assert (1 - (1 - math.acos(0.98) / math.pi) ** num_planes) ** num_tables <= 1e-6
