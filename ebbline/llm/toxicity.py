"""Score toxicity with a fastText-style linear softmax over a bag of subword embeddings (Joulin et al., 2017).

Each word is padded with boundary markers and split into character n-grams of length 3 to 6. A text is
represented by the mean of their embeddings, so an unseen misspelling still shares most of its
embeddings with the intended word. The embeddings and the softmax layer are trained jointly.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, sqrt, when, xxhash64

from ebbline.llm.batches import (
    sizes_to_offsets,
    apply_text_udf,
    concat_ranges,
    slice_texts_by_bytes,
    to_utf8_bytes,
)
from ebbline.llm.characters import SPACE, iter_char_ngrams, decode_texts, hash_ngrams
from ebbline.llm.descent import optimize_with_adam, sigmoid
from ebbline.llm.frames import sample_texts
from ebbline.sources.scratch import pin

SUBWORD_WIDTHS = range(3, 7)

# Words consist of letters, marks and digits.
_UNICODE_CATEGORIES = "LMN"
# Pad every bag with this many zero vectors, so that one spurious n-gram cannot dominate a very short text.
_BAG_SIZE_SMOOTHING = 400
_BATCH_ROWS = 128


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_examples`` caps the texts per class, and ``max_subwords`` the vocabulary size.

    ``label_noise`` is the approximate fraction of labels assumed to be wrong, and must be positive.
    """

    max_examples: int = 4_000
    max_subwords: int = 2_048
    label_noise: float = 0.02
    weight_decay: float = 1e-5
    dimensions: int = 16
    steps: int = 800
    learning_rate: float = 0.05
    seed: int = 0


def _hash_subwords(ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each width, yield the indices of the ``ngrams`` ending in a subword of that width, and the subword hashes."""
    for width in SUBWORD_WIDTHS:
        ngram_indices = np.flatnonzero((ngrams[:, 1 - width : -1] > SPACE).all(axis=1))
        yield ngram_indices, hash_ngrams(ngrams[ngram_indices, -width:])


def _build_subword_bags(texts: Sequence[str]) -> pa.Table:
    """Return the smoothed relative frequency (``share``) of each ``subword`` in each text (``row``)."""
    tables = [pa.table(dict.fromkeys(["row", "subword", "n"], np.empty(0, np.int64)))]
    for ngrams in iter_char_ngrams(texts, max(SUBWORD_WIDTHS), _UNICODE_CATEGORIES):
        n_distinct = len(ngrams.distinct)
        pair_keys, counts = np.unique(
            ngrams.rows.astype(np.int64) * n_distinct + ngrams.index, return_counts=True
        )
        rows, pair_ngrams = np.divmod(pair_keys, n_distinct)
        for ngram_indices, hashes in _hash_subwords(ngrams.distinct):
            hash_indices = np.full(n_distinct, -1)
            hash_indices[ngram_indices] = np.arange(len(ngram_indices))
            has_subword = hash_indices[pair_ngrams] >= 0
            tables.append(
                pa.table(
                    {
                        "row": rows[has_subword],
                        "subword": hashes[hash_indices[pair_ngrams[has_subword]]],
                        "n": counts[has_subword],
                    }
                )
            )
    bags = (
        pa.concat_tables(tables)
        .group_by(["row", "subword"], use_threads=False)
        .aggregate([("n", "sum")])
    )
    rows = bags["row"].to_numpy()
    counts = bags["n_sum"].to_numpy()
    bag_sizes = np.bincount(rows, counts, len(texts)) + _BAG_SIZE_SMOOTHING
    return pa.table(
        {"row": rows, "subword": bags["subword"], "share": counts / bag_sizes[rows]}
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Subword embeddings and a softmax layer. Out-of-vocabulary subwords map to the zero vector."""

    subwords: np.ndarray
    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def _score(self, texts: pa.Array) -> pa.Array:
        # The layer is linear, so it can be applied to each embedding before averaging.
        subword_margins = np.append(
            self.vectors @ (self.layer[:, 1] - self.layer[:, 0]), 0
        )
        vocabulary = pa.array(self.subwords)
        margin_sums = np.zeros(len(texts))
        bag_sizes = np.full(len(texts), float(_BAG_SIZE_SMOOTHING))
        for ngrams in iter_char_ngrams(
            decode_texts(texts), max(SUBWORD_WIDTHS), _UNICODE_CATEGORIES
        ):
            ngram_margins, subword_counts = np.zeros((2, len(ngrams.distinct)))
            for ngram_indices, hashes in _hash_subwords(ngrams.distinct):
                ngram_margins[ngram_indices] += subword_margins[
                    pc.index_in(hashes, value_set=vocabulary).fill_null(-1).to_numpy()
                ]
                subword_counts[ngram_indices] += 1
            margin_sums += np.bincount(
                ngrams.rows, ngram_margins.take(ngrams.index), len(texts)
            )
            bag_sizes += np.bincount(
                ngrams.rows, subword_counts.take(ngrams.index), len(texts)
            )
        return pa.array(
            (bag_sizes > _BAG_SIZE_SMOOTHING)
            * sigmoid(margin_sums / bag_sizes + self.bias[1] - self.bias[0])
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic, given equal class priors; 0 if null or without words."""
        return apply_text_udf(text, self._score, "double")


def _iter_bag_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Table]]:
    for batch in batches:
        for span in slice_texts_by_bytes(batch["text"]):
            yield batch[span], _build_subword_bags(decode_texts(batch["text"][span]))


def _aggregate_subword_stats(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of the relative frequencies and of their square roots, per subword and label."""
    for examples, bags in _iter_bag_slices(batches):
        bags = bags.append_column("label", examples["label"].take(bags["row"]))
        bags = bags.append_column("root", pc.sqrt(bags["share"]))
        partial_sums = bags.group_by(["subword", "label"], use_threads=False).aggregate(
            [("share", "sum"), ("root", "sum")]
        )
        yield from partial_sums.rename_columns(
            {"share_sum": "share", "root_sum": "root"}
        ).to_batches()


def _select_top_subwords(
    examples_df: DataFrame, n_clean: int, n_toxic: int, limit: int
) -> pa.Table:
    """Select the subwords whose square-root frequencies have the highest absolute correlation with the label.

    ``strength`` is that correlation times the relative difference between the classes' mean frequencies.
    """
    partial_sums_df = examples_df.mapInArrow(
        _aggregate_subword_stats, "subword long, label int, share double, root double"
    )

    def class_mean(column: str, label: int) -> Column:
        return (
            F.sum(when(col("label") == label, col(column)).otherwise(0))
            / (n_clean, n_toxic)[label]
        )

    dispersion = sqrt(F.sum("share") - F.sum("root") ** 2 / (n_clean + n_toxic) + 1e-9)
    correlation = F.round(
        F.abs(class_mean("root", 1) - class_mean("root", 0)) / dispersion, 9
    )
    relative_diff = F.abs(class_mean("share", 1) - class_mean("share", 0)) / (
        class_mean("share", 1) + class_mean("share", 0)
    )
    scores_df = partial_sums_df.groupBy("subword").agg(
        correlation.alias("correlation"),
        F.round(correlation * relative_diff, 9).alias("strength"),
    )
    return (
        scores_df.filter("strength > 0")
        .orderBy(desc("correlation"), "subword")
        .limit(limit)
        .toArrow()
    )


def _compute_subword_frequencies(
    subwords: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a sparse vector per text: indices into ``subwords`` (``places``) and relative frequencies (``shares``)."""
    for examples, bags in _iter_bag_slices(batches):
        rows = bags["row"].to_numpy()
        vocab_indices = (
            pc.index_in(bags["subword"], value_set=subwords).fill_null(-1).to_numpy()
        )
        in_vocab = np.flatnonzero(vocab_indices >= 0)
        in_vocab = in_vocab[np.lexsort((vocab_indices[in_vocab], rows[in_vocab]))]
        offsets = sizes_to_offsets(
            np.bincount(rows[in_vocab], minlength=len(examples))
        ).astype(np.int32)
        frequencies = bags["share"].to_numpy()[in_vocab].astype(np.float32)
        list_columns = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (vocab_indices[in_vocab], frequencies)
        ]
        yield pa.record_batch(
            [examples["doc_id"], examples["label"], *list_columns],
            ["doc_id", "label", "places", "shares"],
        )


def _train(
    bags: pa.Table, top_subwords: pa.Table, config: TrainingConfig
) -> ToxicityModel:
    """Train the model by minimising cross-entropy over class-balanced mini-batches.

    A few words can make a long text toxic, so each embedding's effective learning rate grows with its ``strength``.
    """
    labels = bags["label"].to_numpy()
    offsets = sizes_to_offsets(pc.list_value_length(bags["places"]).to_numpy())
    vocab_indices, frequencies = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("places", "shares")
    )
    strengths = top_subwords["strength"].to_numpy()
    feature_scales = strengths * len(labels) / (frequencies @ strengths[vocab_indices])

    rng = np.random.default_rng(config.seed)
    rows_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    embeddings = np.zeros((len(top_subwords), config.dimensions))
    weights = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2))
    bias = np.zeros(2)

    def compute_gradients() -> list[np.ndarray]:
        batch = np.concatenate(
            [rng.choice(class_rows, _BATCH_ROWS // 2) for class_rows in rows_by_class]
        )
        sizes = offsets[batch + 1] - offsets[batch]
        entries = concat_ranges(offsets[batch], sizes)
        features = np.zeros((len(batch), len(embeddings)))
        features[np.repeat(np.arange(len(batch)), sizes), vocab_indices[entries]] = (
            frequencies[entries] * feature_scales[vocab_indices[entries]]
        )
        text_embeddings = features @ embeddings
        logits = text_embeddings @ weights + bias
        probs = np.exp(logits - np.logaddexp(*logits.T)[:, None])
        targets = np.eye(2)[labels[batch]]
        target_probs = (probs * targets).sum(axis=1, keepdims=True)
        logit_grads = (
            (probs - targets)
            * target_probs
            / (target_probs + config.label_noise)
            / len(batch)
        )
        return [
            features.T @ logit_grads @ weights.T + config.weight_decay * embeddings,
            text_embeddings.T @ logit_grads + config.weight_decay * weights,
            logit_grads.sum(axis=0),
        ]

    optimize_with_adam(
        [embeddings, weights, bias],
        compute_gradients,
        config.steps,
        config.learning_rate,
    )
    return ToxicityModel(
        top_subwords["subword"].to_numpy(),
        embeddings * feature_scales[:, None],
        weights,
        bias,
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Sampling (capped by ``config``), subword counting and bag construction run in Spark; only the bags
    are collected to the driver. Rows with a null id, text or label are skipped, ids and texts are
    deduplicated per label, and other columns are ignored. If either class has no examples, every text
    that contains a word scores 0.5.
    """
    class_dfs = [labels.filter(col("toxic").cast("int") == label) for label in (0, 1)]
    sample_df = sample_texts(docs, class_dfs, config.max_examples)
    examples_df = pin(
        sample_df.groupBy("label", to_utf8_bytes("text").alias("text")).agg(
            xxhash64(F.min("doc_id")).alias("doc_id")
        )
    )
    class_counts = dict(examples_df.groupBy("label").count().collect())
    if len(class_counts) < 2 or not (
        top_subwords := _select_top_subwords(
            examples_df, class_counts[0], class_counts[1], config.max_subwords
        )
    ):
        return ToxicityModel(
            np.empty(0, np.int64), np.empty((0, 1)), np.zeros((1, 2)), np.zeros(2)
        )
    compute_frequencies = partial(
        _compute_subword_frequencies, top_subwords["subword"].combine_chunks()
    )
    bags = examples_df.mapInArrow(
        compute_frequencies,
        "doc_id long, label int, places array<int>, shares array<float>",
    ).toArrow()
    return _train(
        bags.sort_by([("label", "ascending"), ("doc_id", "ascending")]),
        top_subwords,
        config,
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, with all columns. Rows are scored independently."""
    return docs.filter(model.score("text") < threshold)
