"""The junk and the insults in this file are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from ebbline.llm.descent import sigmoid
from ebbline.llm.frames import hash_sample
from ebbline.llm.quality import fit_quality_model, minimise_pu_risk
from ebbline.llm.toxicity import TrainingConfig, drop_toxic, fit_toxicity_model
from tests.llm.support import (
    documents,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame, ids

INSULTS = ["blorkface", "grumwit", "zapwhiff"]


def score_texts(spark, model, texts):
    return np.array(
        [
            row[1]
            for row in sorted(
                documents(spark, texts).select("doc_id", model.score("text")).collect()
            )
        ]
    )


def generate_good_text(rng):
    return generate_text(rng, rng.randint(40, 200), rng.choice(["aa", "bb", "dd"]))


def generate_junk_text(rng):
    words = generate_good_text(rng).split()
    return rng.choice(
        [" | ".join(words), "$$$ ".join(words).upper(), " ".join(words[:4] * 30)]
    )


def toxic(rng, insults=INSULTS):
    words = generate_good_text(rng).split()
    for _ in range(2 + len(words) // 40):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


@pytest.mark.parametrize("good_share", [0.5, 0.85])
def test_quality_model_learns_without_negative_labels(spark, good_share):
    rng = random.Random(1)
    n_good = int(1500 * good_share)
    docs_df = documents(
        spark,
        [
            generate_good_text(rng) if i < n_good else generate_junk_text(rng)
            for i in range(1500)
        ]
        + [None],
    )
    trusted_df = frame(
        spark, "doc_id bigint", [(None,), (-5,), (0,), *[(i,) for i in range(600)]]
    )
    model = fit_quality_model(
        with_conflicting_columns(docs_df), trusted_df, max_examples=1000
    )
    assert good_share - 0.1 < model.prior < good_share + 0.02
    assert (
        score_texts(spark, model, [generate_good_text(rng) for _ in range(200)]) >= 0.3
    ).mean() >= 0.98
    assert (
        score_texts(spark, model, [generate_junk_text(rng) for _ in range(200)]) < 0.3
    ).mean() >= 0.95
    edge_scores = score_texts(
        spark, model, [*edge_case_texts(), generate_good_text(rng) + " |" * 50_000]
    )
    assert (
        list(edge_scores[:3]) == [0, 0, 0]
        and ((0 <= edge_scores) & (edge_scores <= 1)).all()
        and edge_scores[-1] < 0.3
    )


def test_negative_class_risk_is_not_driven_below_zero():
    positives, unlabelled = np.random.default_rng(2).normal(
        scale=0.1, size=(2, 40, 200)
    )
    weights, bias = minimise_pu_risk(positives, unlabelled, prior=0.7)
    positive_mean, unlabelled_mean = (
        sigmoid(features @ weights + bias).mean()
        for features in (positives, unlabelled)
    )
    assert positive_mean > 0.95 and unlabelled_mean - 0.7 * positive_mean > -0.1


@pytest.fixture(scope="module")
def toxicity_model(cramped):
    rng = random.Random(3)
    labels = [int(i % 8 == 0) for i in range(800)]
    docs_df = documents(
        cramped,
        [toxic(rng) if label else generate_good_text(rng) for label in labels]
        + [None, ""],
    )
    labels_df = frame(
        cramped,
        "doc_id bigint, toxic int",
        [*enumerate([*labels, 1, 1]), (0, 1), (5, None), (None, 1)],
    )
    return fit_toxicity_model(
        with_conflicting_columns(docs_df.union(docs_df)),
        labels_df,
        TrainingConfig(max_examples=400),
    )


def test_detects_toxicity_in_unseen_and_misspelt_texts(spark, toxicity_model):
    rng = random.Random(4)
    misspelt = ["blorkfaice", "gruumwit", "zapwh1ff", "BLORKFACES"]
    assert (
        score_texts(
            spark, toxicity_model, [generate_good_text(rng) for _ in range(200)]
        ).max()
        < 0.3
    )
    assert (
        score_texts(spark, toxicity_model, [toxic(rng) for _ in range(100)]).min() > 0.7
    )
    assert (
        score_texts(spark, toxicity_model, [toxic(rng, misspelt) for _ in range(100)])
        > 0.7
    ).mean() >= 0.9


def test_drop_toxic_scores_full_text_and_keeps_edge_cases(spark, toxicity_model):
    text_with_toxic_suffix = edge_case_texts()[-1] + " grumwit blorkface" * 3000
    docs_df = with_conflicting_columns(
        documents(spark, [text_with_toxic_suffix, *edge_case_texts()])
    )
    assert to_multiset(drop_toxic(docs_df, toxicity_model, 0.7)) == to_multiset(
        docs_df.filter("doc_id > 0")
    )


def test_scores_default_to_half_with_insufficient_training_data(spark):
    docs_df = documents(spark, ["some words"])
    labels_df = frame(spark, "doc_id bigint, toxic int", [(0, 1)])
    for model in (
        fit_toxicity_model(docs_df, labels_df),
        fit_quality_model(docs_df, labels_df.limit(0)),
    ):
        assert list(score_texts(spark, model, ["any text", None])) == [0.5, 0]


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000)
    sampled_ids = ids(hash_sample(df, "id", 100))
    assert len(sampled_ids) == 100 and sampled_ids == ids(
        hash_sample(df.repartition(3, -col("id")), "id", 100)
    )
