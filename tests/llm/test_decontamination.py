import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline.llm import decontamination
from ebbline.llm.decontamination import (
    ContaminationRule,
    decontaminate,
    find_longest_matches,
    compute_overlap,
)
from ebbline.llm.suffix_array import build_suffix_array
from tests.llm.support import (
    documents,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame

ITEM_SCHEMA = "item_id bigint, text string"


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def common_prefix_length(item, item_start, words, start):
    length = 0
    while item_start + length < len(item) and words[
        start + length : start + length + 1
    ] == [item[item_start + length]]:
        length += 1
    return length


def reference_overlaps(texts, items, window=13):
    ngram_index = {}
    for item_id, item in ((item_id, words_of(text)) for item_id, text in items):
        for start in range(max(len(item) - window + 1, bool(item))):
            ngram_index.setdefault(tuple(item[start : start + window]), []).append(
                (item_id, item, start)
            )
    ngram_sizes = set(map(len, ngram_index))
    for words in map(words_of, texts):
        matched_positions = set()
        matched_item_ids = set()
        longest_match = (0, None)
        for start in range(len(words)):
            for size in (size for size in ngram_sizes if start + size <= len(words)):
                for item_id, item, item_start in ngram_index.get(
                    tuple(words[start : start + size]), ()
                ):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids.add(item_id)
                    if (
                        length := common_prefix_length(item, item_start, words, start)
                    ) > longest_match[0]:
                        longest_match = length, start
        yield len(words), len(matched_positions), sorted(
            matched_item_ids
        ), *longest_match, 0 < len(words) <= 20 * len(matched_positions)


def collect_overlaps(spark, texts, items, rule=ContaminationRule()):
    rows = (
        documents(spark, texts)
        .select(
            "doc_id", compute_overlap("text", frame(spark, ITEM_SCHEMA, items), rule)
        )
        .collect()
    )
    return [tuple(overlap) for _, overlap in sorted(rows)]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffixes_are_sorted_within_text_boundaries(token_ids):
    tokens = [*token_ids, 0]
    suffix_array = build_suffix_array(np.array(tokens)).tolist()
    assert suffix_array == sorted(
        range(len(tokens)), key=lambda start: tokens[start : tokens.index(0, start)]
    )


@pytest.fixture
def repetitive():
    """Texts and benchmark items from a three-word vocabulary, to produce many overlapping and repeated matches."""
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "A,", "b", "é"], k=rng.randint(0, 40)))
        for _ in range(150)
    ]
    return texts[:120], [
        (item_id, text) for item_id, text in enumerate(texts[120:]) if len(text) > 8
    ]


@pytest.mark.parametrize("shard_bytes", [300, decontamination.SHARD_BYTES])
def test_overlaps_match_brute_force_for_any_shard_size(
    spark, monkeypatch, repetitive, shard_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    expected = list(reference_overlaps(*repetitive, window=6))
    assert collect_overlaps(spark, *repetitive, ContaminationRule(window=6)) == expected


def test_longest_matches_equal_brute_force(spark, monkeypatch, repetitive):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 500)
    texts, items = repetitive
    expected = []
    for item_id, item in ((item_id, words_of(text)) for item_id, text in items):
        neg_length, *location = min(
            (
                -common_prefix_length(item, item_start, words, start),
                item_start,
                doc_id,
                start,
            )
            for doc_id, words in enumerate(map(words_of, texts))
            for start in range(len(words))
            for item_start in range(len(item))
        )
        expected.append((item_id, -neg_length, *location))
    matches_df = find_longest_matches(
        documents(spark, texts),
        frame(spark, ITEM_SCHEMA, [*items, (99, "unheard of"), (98, None)]),
    )
    assert to_multiset(matches_df) == to_multiset(expected)


def test_handles_edge_case_texts_and_items(spark):
    passage = generate_text(random.Random(2), 30).split()
    long_item = " ".join(edge_case_texts()[-1].split()[-3000:])
    items = [
        *enumerate([None, " ,", "again " * 15, " ".join(passage), long_item, "İß"]),
        (10, "A"),
        (10, "A"),
    ]
    texts = [
        *edge_case_texts(),
        " ".join(passage[:12]),
        " ".join(passage[12:24]),
        "-".join(passage[-13:]).upper(),
    ]
    assert collect_overlaps(spark, texts, items) == list(
        reference_overlaps(texts, items)
    )
    assert not any(overlap[1] for overlap in collect_overlaps(spark, texts, []))


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["secret " + "w " * 19, "secret " + "w " * 20, None])
    )
    items_df = frame(spark, "item_id string, text string", [(None, "Secret")])
    clean_df = docs_df.filter("doc_id > 0")
    assert to_multiset(decontaminate(docs_df.union(docs_df), items_df)) == to_multiset(
        clean_df.union(clean_df)
    )
