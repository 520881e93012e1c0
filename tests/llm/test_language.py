import random
from collections import Counter

import numpy as np
import pytest
import regex

from ebbline.llm import characters
from ebbline.llm.language import fit_language_identifier, compute_ngram_probabilities
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame

TRAINED_LANGUAGES = ["aa", "bb", "cc"]


def reference_ngrams(text, order):
    padded = (
        "\0" * order
        + " "
        + "".join(f"{word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower()))
    )
    return [padded[end - order : end] for end in range(order + 2, len(padded) + 1)]


def reference_probability(counts, ngram):
    if not ngram:
        return 2.0**-17
    lower_order_prob = reference_probability(
        Counter(key[1:] for key in counts), ngram[1:]
    )
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    successor_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, rng.randint(2, 60), lang), lang)
        for doc_id, lang in enumerate(TRAINED_LANGUAGES * 300)
    ]
    return [
        *rows,
        rows[0],
        (None, None, "aa"),
        (1, "123", "no letters"),
        (2, generate_text(rng, 50, "dd"), None),
    ]


@pytest.fixture(scope="module")
def identifier(cramped, training):
    return fit_language_identifier(
        with_conflicting_columns(frame(cramped, DOCUMENT_SCHEMA, training))
    )


def identify_languages(spark, identifier, texts):
    return [
        row[1]
        for row in sorted(
            documents(spark, texts)
            .select("doc_id", identifier.identify("text"))
            .collect()
        )
    ]


def test_cross_entropies_match_reference_kneser_ney_model(
    identifier, training, monkeypatch
):
    monkeypatch.setattr(characters, "_WINDOW_CHARACTERS", 7)
    texts = ["Thean, ,  schung QUE-ment", "zzz é"]
    actual, _ = identifier.cross_entropies(texts)
    assert list(identifier.models) == TRAINED_LANGUAGES
    for lang_index, lang in enumerate(TRAINED_LANGUAGES):
        counts = Counter(
            ngram
            for _, text, doc_lang in training
            if doc_lang == lang
            for ngram in reference_ngrams(text or "", 4)
        )
        probs = [
            [
                reference_probability(counts, ngram)
                for ngram in reference_ngrams(text, 4)
            ]
            for text in texts
        ]
        expected = [-np.log(text_probs).mean() for text_probs in probs]
        assert actual[:, lang_index] == pytest.approx(expected, rel=1e-5)


def test_pruned_models_respect_max_ngrams_and_stay_normalized(spark, training):
    models = fit_language_identifier(
        frame(spark, DOCUMENT_SCHEMA, training), order=3, max_ngrams=180
    ).models.values()
    assert 60 < sum(len(model.shares.hashes) for model in models) <= 180
    ngrams = np.array(
        [[ord("o"), ord("n"), code_point] for code_point in range(2**17)], np.uint32
    )
    assert [
        probs.sum() for probs in compute_ngram_probabilities(models, ngrams)
    ] == pytest.approx([1, 1, 1], abs=1e-5)


def test_identifies_unseen_texts_and_rejects_unknown_language(spark, identifier):
    rng = random.Random(2)
    langs = [*TRAINED_LANGUAGES, "dd"] * 50
    results = identify_languages(
        spark,
        identifier,
        [generate_text(rng, rng.randint(4, 60), lang) for lang in langs],
    )
    known_lang_results = [
        (lang, result) for lang, result in zip(langs, results) if lang != "dd"
    ]
    assert all(
        result.lang == lang and 0.5 < result.score <= 1
        for lang, result in known_lang_results
    )
    assert sum(result.rejected for _, result in known_lang_results) <= 12
    assert all(
        result.rejected and result.lang in TRAINED_LANGUAGES for result in results[3::4]
    )


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    results = identify_languages(spark, identifier, edge_case_texts())
    assert [result.lang == "und" for result in results] == [
        not any(map(str.isalpha, text or "")) for text in edge_case_texts()
    ]
    assert (
        all(0 <= result.score <= 1 for result in results) and results[-1].lang == "aa"
    )
