import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ebbline.llm import simhash
from ebbline.llm.simhash import SimHash
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    find_connected_components,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame


def signed(bits):
    return bits - (bits >> 63 << 64)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, distance=4):
    edges = [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]
    return find_connected_components(range(len(fingerprints)), edges)


def test_fingerprints_and_clusters_match_brute_force(spark):
    rng = random.Random(1)
    originals = [generate_text(rng, num_words) for num_words in (3, 4, 5, 800, 900)]
    texts = (
        edge_case_texts()
        + originals
        + [text.upper().replace(" ", "\x0b\r") + " more" for text in originals]
    )
    fingerprints = list(map(plain_fingerprint, texts))
    expected = [
        (doc_id, signed(fingerprints[doc_id]), root)
        for doc_id, root in reference_components(fingerprints).items()
    ]
    assert (len(texts) - 1, signed(fingerprints[-1]), len(texts) - 6) in expected
    assert to_multiset(
        simhash.find_near_duplicates(with_conflicting_columns(documents(spark, texts)))
    ) == to_multiset(expected)


def test_clustering_handles_long_chains_and_skewed_buckets(session):
    rng = random.Random(2)

    def flip_bits(bits, count, width=64):
        return bits ^ sum(1 << bit for bit in rng.sample(range(width), count))

    fingerprints = [rng.getrandbits(64) for _ in range(150)]
    fingerprints += [flip_bits(bits, rng.choice([4, 5])) for bits in fingerprints]
    for _ in range(60):
        fingerprints.append(flip_bits(fingerprints[-1], 4))
    fingerprints += [flip_bits(fingerprints[0], 5, width=30) for _ in range(300)] + [
        fingerprints[1]
    ] * 300
    rng.shuffle(fingerprints)
    members_df = frame(
        session,
        "member bigint, fingerprint bigint",
        list(enumerate(map(signed, fingerprints))),
    )
    clusters_df = simhash.cluster_fingerprints(members_df, SimHash(chunk_rows=16))
    assert dict(
        clusters_df.select("member", "leader").collect()
    ) == reference_components(fingerprints)


@pytest.mark.parametrize("fingerprints", [0, 10**7, 10**11])
def test_similar_fingerprints_share_a_bucket_at_every_corpus_size(fingerprints):
    masks = simhash.build_bucket_masks(fingerprints, 4)
    rng = random.Random(3)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & differing_bits for mask in masks)


def test_pivot_filter_prunes_exactly_the_pairs_exceeding_max_distance_on_any_pivot():
    distances = np.random.default_rng(4).integers(28, 36, (60, 5), np.int8)
    tiles = np.arange(60) % 2
    sides = np.zeros(60, np.int8)
    actual = [
        tuple(sorted(pair))
        for pairs in simhash.filter_pairs_by_pivots(distances, tiles, sides, 4)
        for pair in zip(*pairs)
    ]
    pairs = combinations(range(60), 2)
    assert sorted(actual) == [
        (a, b)
        for a, b in pairs
        if tiles[a] == tiles[b] and abs(distances[a] - distances[b]).max() <= 4
    ]


def test_drop_near_duplicates_keeps_one_row_per_cluster(session):
    text_a, text_b, text_c = (
        generate_text(random.Random(seed), 50) for seed in range(3)
    )
    expected_rows = [
        (1, text_a, "aa", "a"),
        (1, text_b, None, None),
        (None, text_c, None, None),
        (4, None, None, None),
    ]
    duplicate_rows = [
        expected_rows[0],
        (1, text_a, "aa", "b"),
        (2, text_a, None, None),
        (None, text_b, None, None),
        expected_rows[2],
        (5, ""),
    ]
    docs_df = with_conflicting_columns(
        frame(session, DOCUMENT_SCHEMA, duplicate_rows + expected_rows)
    )
    assert to_multiset(simhash.drop_near_duplicates(docs_df)) == to_multiset(
        with_conflicting_columns(frame(session, DOCUMENT_SCHEMA, expected_rows))
    )
