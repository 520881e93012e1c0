"""Text quality classifier trained by positive-unlabelled (PU) learning, with no negative examples.

The corpus is a mixture of good (positive) and bad (negative) text, and the class prior is the fraction
that is good. The negative risk is therefore the risk on the corpus minus the prior times the risk on
the trusted positive examples. Training minimises the resulting risk estimate while keeping that
difference non-negative, since a negative value can only come from overfitting (Kiryo et al., 2017).
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from xxhash import xxh64_intdigest

from ebbline.llm.batches import apply_text_udf
from ebbline.llm.descent import optimize_with_adam, sigmoid
from ebbline.llm.frames import sample_texts

# Byte classes for the bigram features. All remaining ASCII bytes form one additional class.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".",
    b"!?",
    b",;:",
    b"\"'()-",
]
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_CLASS_TABLE = bytes(
    next(
        (i for i, byte_class in enumerate(_BYTE_CLASSES) if byte in byte_class),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_MAX_WORD_LENGTH = 16
_N_FEATURES = _N_BYTE_CLASSES**2 + _MAX_WORD_LENGTH + 4

_RANK_BINS = 50
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.5
_WEIGHT_DECAY = 1e-5
# A negative-class risk more than this far below zero indicates overfitting, which the next step corrects.
_SAMPLING_TOLERANCE = 0.02


def extract_features(text: bytes) -> np.ndarray:
    """Return the feature vector for a whole text in any language with whitespace-delimited words.

    Each feature is the square root of a proportion: byte-class bigram frequencies, word length
    frequencies, the rates of duplicate words, trigrams and lines, and the inverse word count.
    """
    byte_classes = np.frombuffer(text.translate(_BYTE_CLASS_TABLE), np.uint8)
    bigram_counts = np.bincount(
        byte_classes[:-1] * _N_BYTE_CLASSES + byte_classes[1:],
        minlength=_N_BYTE_CLASSES**2,
    )
    words = text.lower().split()
    lines = [line for line in text.splitlines() if line]
    length_bins = (
        np.minimum(np.fromiter(map(len, words), np.int64, len(words)), _MAX_WORD_LENGTH)
        - 1
    )
    duplicate_counts = [
        len(words) - len(set(words)),
        max(len(words) - 2, 0) - len(set(zip(words, words[1:], words[2:]))),
    ]
    word_features = np.concatenate(
        [np.bincount(length_bins, minlength=_MAX_WORD_LENGTH), duplicate_counts, [1]]
    )
    duplicate_line_rate = (len(lines) - len(set(lines))) / max(len(lines), 1)
    return np.sqrt(
        np.concatenate(
            [
                bigram_counts / max(len(text) - 1, 1),
                word_features / max(len(words), 1),
                [duplicate_line_rate],
            ]
        )
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([extract_features(text) for text in texts.to_pylist()])


def _assign_folds(texts: pa.Array) -> np.ndarray:
    """Assign each text to one of two folds by hash, so that duplicates share a fold."""
    return np.array([xxh64_intdigest(text) & 1 for text in texts.to_pylist()])


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over ``extract_features``, with the class prior it was trained with."""

    weights: np.ndarray
    bias: float
    prior: float

    def _score(self, texts: pa.Array) -> pa.Array:
        has_words = np.array([bool(text.strip()) for text in texts.to_pylist()])
        return pa.array(
            has_words
            * sigmoid(
                (_build_feature_matrix(texts) * self.weights).sum(axis=1) + self.bias
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return a quality score from 0 to 1 for the whole text. Null or blank text scores 0."""
        return apply_text_udf(text, self._score, "double")


def _collect_examples(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect a bounded sample to the driver as a feature matrix, positive-label mask and fold indices."""

    def featurize(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [list(_build_feature_matrix(texts)), _assign_folds(texts)],
            ["features", "half"],
        )

    features_col = apply_text_udf(
        "text", featurize, "features array<double>, half long"
    ).alias("measured")
    table = (
        sample.select("doc_id", "label", features_col)
        .select("doc_id", "label", "measured.*")
        .toArrow()
    )
    table = table.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, _N_FEATURES)
    )
    return features, table["label"].to_numpy() == 1, table["half"].to_numpy()


def _fit_ridge_direction(features: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit ridge regression coefficients that separate positive examples from the corpus."""
    centred = features - features.mean(axis=0)
    return np.linalg.solve(
        centred.T @ centred + np.sqrt(len(features)) * np.eye(_N_FEATURES),
        centred.T @ is_positive,
    )


def estimate_prior(
    docs: DataFrame, features: np.ndarray, is_positive: np.ndarray, folds: np.ndarray
) -> float:
    """Estimate the fraction of good text in ``docs`` using best bin estimation (Garg et al., 2021).

    Above a score that no bad text reaches, the fraction of the corpus equals the prior times the fraction
    of positive examples. Each fold is scored by a model fitted on the other. The estimate is lowered by
    one standard error, because an overestimated prior lets bad text be classified as good with no penalty.
    """
    if not all((is_positive & (folds == fold)).any() for fold in (0, 1)):
        return 0.5
    directions = [
        _fit_ridge_direction(features[folds != fold], is_positive[folds != fold])
        for fold in (0, 1)
    ]
    positive_scores = [
        features[is_positive & (folds == fold)] @ directions[fold] for fold in (0, 1)
    ]
    bin_edges = [
        np.quantile(scores, np.arange(1, _RANK_BINS) / _RANK_BINS)
        for scores in positive_scores
    ]

    def assign_bins(rows: np.ndarray, row_folds: np.ndarray) -> np.ndarray:
        return np.choose(
            row_folds,
            [
                np.searchsorted(bin_edges[fold], rows @ directions[fold] + 1e-9)
                for fold in (0, 1)
            ],
        )

    bin_col = apply_text_udf(
        "text",
        lambda texts: pa.array(
            assign_bins(_build_feature_matrix(texts), _assign_folds(texts))
        ),
        "long",
    )
    bin_counts = dict(
        docs.filter("text IS NOT NULL")
        .select(bin_col.alias("bin"))
        .groupBy("bin")
        .count()
        .collect()
    )
    corpus_tail_fractions = np.cumsum(
        [bin_counts.get(bin_index, 0) for bin_index in reversed(range(_RANK_BINS))]
    ) / sum(bin_counts.values())
    positive_tail_counts = np.bincount(
        assign_bins(features[is_positive], folds[is_positive]), minlength=_RANK_BINS
    )[::-1].cumsum()
    ratios = (
        corpus_tail_fractions
        * positive_tail_counts[-1]
        / np.maximum(positive_tail_counts, 1)
    )
    best_bin = np.argmin(
        np.where(
            positive_tail_counts > 0,
            ratios
            + np.sqrt(positive_tail_counts[-1]) / np.maximum(positive_tail_counts, 1),
            np.inf,
        )
    )
    prior = min(ratios[best_bin], 1.0)
    return float(
        np.clip(prior - 0.5 / np.sqrt(positive_tail_counts[best_bin]), 0.01, 0.99)
    )


def minimise_pu_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative PU risk under the sigmoid loss."""
    feature_means = unlabelled.mean(axis=0)
    positives, unlabelled = (
        np.column_stack([rows - feature_means, np.ones(len(rows))])
        for rows in (positives, unlabelled)
    )
    weights = np.zeros(positives.shape[1])
    weight_decay = np.append(np.full(len(feature_means), _WEIGHT_DECAY), 0)

    def compute_gradients() -> list[np.ndarray]:
        positive_scores = sigmoid(positives @ weights)
        unlabelled_scores = sigmoid(unlabelled @ weights)
        positive_grad = (
            prior
            * (positive_scores * (1 - positive_scores))
            @ positives
            / len(positives)
        )
        unlabelled_grad = (
            (unlabelled_scores * (1 - unlabelled_scores)) @ unlabelled / len(unlabelled)
        )
        negative_risk = unlabelled_scores.mean() - prior * positive_scores.mean()
        if negative_risk < -_SAMPLING_TOLERANCE:
            return [positive_grad - unlabelled_grad]
        return [
            (negative_risk > 0) * (unlabelled_grad - positive_grad)
            - positive_grad
            + weight_decay * weights
        ]

    optimize_with_adam([weights], compute_gradients, _TRAINING_STEPS, _LEARNING_RATE)
    return weights[:-1], float(weights[-1] - feature_means @ weights[:-1])


def fit_quality_model(
    docs: DataFrame,
    positive_ids: DataFrame,
    max_examples: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Fit a quality model on a corpus (``doc_id``, ``text``) and the ``doc_id`` values of known good texts.

    Training uses at most ``max_examples`` positive examples and as many from the corpus. If ``prior`` is
    omitted, it is estimated from the full corpus, falling back to 0.5 when there are too few positives
    for two folds. Rows with a null id or text are skipped, duplicate ids count once, and other columns
    are ignored. With no positive examples, every non-blank text scores 0.5.
    """
    features, is_positive, folds = _collect_examples(
        sample_texts(docs, [docs, positive_ids], max_examples)
    )
    if is_positive.all() or not is_positive.any():
        return QualityModel(np.zeros(_N_FEATURES), 0.0, 0.5)
    if prior is None:
        prior = estimate_prior(docs, features, is_positive, folds)
    return QualityModel(
        *minimise_pu_risk(features[is_positive], features[~is_positive], prior), prior
    )
