import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from ebbline.llm import mixing
from tests.llm.support import documents, edge_case_texts, with_conflicting_columns
from tests.support import to_multiset, frame, ids, physical_plan

SCHEMA = "doc_id bigint, source string, size bigint"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["hot"] * 20_000 + [None, "Z", "a", "é", "😀", "～"] * 900 + ["tiny"]
    base_rows = [
        (doc_id, source, rng.choice([0, 1, 7, 40, 300]))
        for doc_id, source in enumerate(sources)
    ]
    return base_rows + [
        (-1, "wordless", 0),
        (None, "a", 9),
        (None, "a", 5),
        *base_rows[:50],
    ]


def reference_targets(sizes, ratio):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while weights:
        budget_per_weight = (ratio * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2.0 * sizes[source]
            for source in weights
            if budget_per_weight * weights[source] > 2 * sizes[source]
        }
        targets |= capped or {
            source: budget_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def test_histogram_sampling_matches_sorting_by_sampling_hash(session, rows):
    docs_df = frame(session, SCHEMA, rows)
    plan_df = mixing.plan_mix(docs_df, (5, 2, 1), 0.9, 2)
    sizes = Counter()
    sizes_by_hash = defaultdict(Counter)
    for source, size, sampling_hash in docs_df.select(
        "source", "size", mixing._sampling_hash(0)
    ).collect():
        sizes[source] += size
        sizes_by_hash[source][sampling_hash] += size
    targets = reference_targets(sizes, 0.9)
    assert dict(plan_df.select("source", "target").collect()) == pytest.approx(targets)

    expected = Counter()
    for source, target in targets.items():
        expected[source] = sizes[source] and target // sizes[source] * sizes[source]
        for _, size in sorted(sizes_by_hash[source].items()):
            if expected[source] + size / 2 > target:
                break
            expected[source] += size
    assert (
        Counter(
            dict(
                mixing.apply_mix_plan(docs_df, plan_df)
                .groupBy("source")
                .sum("size")
                .collect()
            )
        )
        == expected
    )


def test_larger_budget_selects_superset_up_to_repeat_limit(spark, rows):
    docs_df = frame(spark, SCHEMA, rows).filter("size > 0")
    plans = [mixing.plan_mix(docs_df, (5, 2, 1), ratio, 2) for ratio in (0.2, 1.5, 9)]
    small, large, capped = (
        to_multiset(mixing.apply_mix_plan(docs_df, plan_df)) for plan_df in plans
    )
    assert small < large < capped == to_multiset(docs_df.union(docs_df))


def test_apply_mix_plan_preserves_columns_without_shuffle(spark):
    docs_df = with_conflicting_columns(
        frame(spark, SCHEMA, [(1, "a", 3), (2, None, 4)])
    )
    mixed_df = mixing.apply_mix_plan(docs_df, mixing.plan_mix(docs_df, (1,), 2, 2))
    assert to_multiset(mixed_df) == to_multiset(docs_df.union(docs_df))
    assert not re.search(r"Sort|\bExchange|Python|Arrow", physical_plan(mixed_df))


def test_supports_weights_by_source_name(spark):
    docs_df = frame(
        spark, SCHEMA, [(doc_id, "abc"[doc_id % 3], 1) for doc_id in range(300)]
    )
    weighted_df = mixing.compute_source_sizes(docs_df).withColumn(
        "weight", expr("map('a', 3D, 'b', 1D)[source]")
    )
    plan_df = mixing.find_sampling_thresholds(
        docs_df, mixing.allocate_budget(weighted_df, 0.4, 1)
    )
    assert Counter(ids(mixing.apply_mix_plan(docs_df, plan_df), "source")) == {
        "a": 90,
        "b": 30,
    }


def test_word_count_splits_full_text_on_ascii_whitespace(spark):
    texts = [*edge_case_texts(), "a\x0bb\x1cc\x85d"]
    counts_df = documents(spark, texts).select("doc_id", mixing.word_count("text"))
    assert dict(counts_df.collect()) == {
        doc_id: len((text or "").encode().split()) for doc_id, text in enumerate(texts)
    }
