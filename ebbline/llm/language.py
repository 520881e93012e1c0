"""Identify languages with interpolated Kneser-Ney models of character n-grams.

Spark counts the n-grams of all training texts and derives the continuation counts, the discounts and
each n-gram's discounted probability given its context. Each language's probabilities and backoff
weights are then stored in arrays sorted by hash. A text is assigned the language with the lowest
per-character cross-entropy.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    log2,
    median,
    percentile,
    pmod,
    sqrt,
    xxhash64,
)

from ebbline.llm.batches import (
    split_bytes,
    flatten_bytes,
    apply_text_udf,
    mark_group_starts,
    slice_texts_by_bytes,
    to_utf8_bytes,
)
from ebbline.llm.characters import iter_char_ngrams, decode_texts, hash_ngrams
from ebbline.sources.datasets import create_local_df
from ebbline.sources.scratch import pin

UNDETERMINED_LANGUAGE = "und"

# More labels than real languages indicates bad input. This also bounds the per-language tables.
MAX_LANGUAGES = 10_000

# Words consist of Unicode letters (L) and marks (M).
_UNICODE_CATEGORIES = "LM"
_BYTES_PER_CHAR = 4
_UNSEEN_CHAR_PROBABILITY = 2.0**-17
_COUNTED_BYTES_PER_STEP = 2 << 20
_CALIBRATION_FOLDS = 10
_SHARPNESS_GRID = [2.0**-power for power in range(7)]
# Beyond this many characters, variation in cross-entropy comes from topic rather than sampling noise.
_STABLE_TEXT_LENGTH = 200


class _HashArray(NamedTuple):
    """Lookup table from n-gram hash to value, stored as arrays sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, parts: Sequence[tuple[np.ndarray, np.ndarray]]) -> "_HashArray":
        hashes, values = map(np.concatenate, zip(*parts))
        sort_indices = np.argsort(hashes)
        return cls(hashes[sort_indices], values[sort_indices].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(
            self.hashes[indices] == hashes,
            self.values[indices].astype(np.float64),
            default,
        )


class KneserNeyModel(NamedTuple):
    """Discounted probabilities (``shares``) and backoff weights for one language.

    p(c | context) = shares[context + c] + backoffs[context] * p(c | context without its first character).
    """

    shares: _HashArray
    backoffs: _HashArray


def compute_ngram_probabilities(
    models: Iterable[KneserNeyModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each model, the probability of each n-gram's last character given its context."""
    lookups_by_order = []
    while ngrams.shape[1]:
        hashes, unique_indices, ngram_index = np.unique(
            hash_ngrams(ngrams), return_index=True, return_inverse=True
        )
        contexts, context_index = np.unique(
            hash_ngrams(ngrams[unique_indices, :-1]), return_inverse=True
        )
        lookups_by_order.append((hashes, contexts, context_index, ngram_index))
        ngrams = ngrams[unique_indices, 1:]
    for discounted_probs, backoffs in models:
        probs = _UNSEEN_CHAR_PROBABILITY
        for hashes, contexts, context_index, ngram_index in reversed(lookups_by_order):
            probs = (
                discounted_probs.get(hashes, 0)
                + backoffs.get(contexts, 1)[context_index] * probs
            )[ngram_index]
        yield probs


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and their calibration parameters. See ``fit_language_identifier``."""

    order: int
    models: dict[str, KneserNeyModel]
    sharpness: float = 1.0
    usual_entropy: dict[str, float] = field(default_factory=dict)
    max_misfit: float = np.inf

    def cross_entropies(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the cross-entropy in nats per character for each text and language, and each text's length.

        Texts with no letters have length 0.
        """
        total_nll = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts), np.int64)
        for ngrams in iter_char_ngrams(
            [text if _has_letter(text) else "" for text in texts],
            self.order,
            _UNICODE_CATEGORIES,
        ):
            starts = np.flatnonzero(mark_group_starts(ngrams.rows))
            rows = ngrams.rows[starts]
            lengths[rows] += np.diff(starts, append=len(ngrams.rows))
            for lang_index, probs in enumerate(
                compute_ngram_probabilities(self.models.values(), ngrams.distinct)
            ):
                total_nll[rows, lang_index] -= np.add.reduceat(
                    np.log(probs).take(ngrams.index), starts
                )
        return total_nll / np.maximum(lengths, 1)[:, None], lengths

    def _identify(self, texts: pa.Array) -> pa.Array:
        entropies, lengths = self.cross_entropies(decode_texts(texts))
        langs = np.array([*self.models, UNDETERMINED_LANGUAGE])
        valid_rows = np.flatnonzero(lengths) if self.models else []
        best_index = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        min_entropy = np.full(len(texts), np.nan)
        if len(valid_rows):
            best_index[valid_rows], min_entropy[valid_rows] = entropies[
                valid_rows
            ].argmin(axis=1), entropies[valid_rows].min(axis=1)
            scores[valid_rows] = _compute_posteriors(
                entropies[valid_rows], lengths[valid_rows], self.sharpness
            ).max(axis=1)
        median_entropy = np.array(
            [self.usual_entropy.get(lang, np.inf) for lang in langs]
        )
        outlier_score = (min_entropy - median_entropy[best_index]) * np.sqrt(
            np.minimum(lengths, _STABLE_TEXT_LENGTH)
        )
        columns = [
            langs[best_index],
            scores,
            pa.array(min_entropy, mask=best_index < 0),
            (best_index < 0) | (outlier_score > self.max_misfit),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang", "score", "cross_entropy", "rejected"]
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct column with the predicted ``lang``, ``score``, ``cross_entropy`` and ``rejected``.

        The score is the predicted language's posterior probability among the trained languages. Ties
        are broken by language name. A text is rejected if its cross-entropy is unusually high for the
        predicted language, as expected for a language not seen in training. Null texts, texts with no
        letters, and all texts when there are no models are labeled ``und``, scored 0 and rejected.
        """
        return apply_text_udf(
            text,
            self._identify,
            "lang string, score double, cross_entropy double, rejected boolean",
        )


def _compute_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    odds = np.exp(
        sharpness
        * lengths[:, None]
        * (entropies.min(axis=1, keepdims=True) - entropies)
    )
    return odds / odds.sum(axis=1, keepdims=True)


def _count_ngrams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of UTF-32 encoded n-grams, by language and held-out flag."""
    for batch in batches:
        rows_by_group = defaultdict(list)
        for row, group_key in enumerate(
            zip(batch["lang"].to_pylist(), batch["calibrates"].to_pylist())
        ):
            rows_by_group[group_key].append(row)
        for (lang, is_held_out), rows in rows_by_group.items():
            texts = batch["text"].take(rows)
            for span in slice_texts_by_bytes(texts, _COUNTED_BYTES_PER_STEP):
                for ngrams in iter_char_ngrams(
                    list(filter(_has_letter, decode_texts(texts[span]))),
                    order,
                    _UNICODE_CATEGORIES,
                ):
                    data = ngrams.distinct.astype("<u4").ravel().view(np.uint8)
                    num_ngrams = len(ngrams.distinct)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, num_ngrams),
                            "calibrates": pa.repeat(is_held_out, num_ngrams),
                            "gram": split_bytes(
                                data,
                                np.arange(num_ngrams + 1) * order * _BYTES_PER_CHAR,
                            ).cast(pa.binary()),
                            "n": np.bincount(ngrams.index),
                        }
                    )


def _with_continuation_counts(counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (the number of distinct preceding characters)."""
    suffixes = array(
        [
            expr(f"substring(gram, {1 + offset * _BYTES_PER_CHAR})")
            for offset in range(order - 1)
        ]
    )
    distinct_suffixes = counts.select(
        "lang", explode(suffixes).alias("gram")
    ).distinct()
    lower_order_groups = distinct_suffixes.groupBy(
        "lang", expr(f"substring(gram, {1 + _BYTES_PER_CHAR}) AS gram")
    )
    return counts.union(lower_order_groups.agg(count("*"))).withColumns(
        {
            "width": expr(f"length(gram) DIV {_BYTES_PER_CHAR}"),
            "band": F.round(8 * log2("n")).cast("int"),
        }
    )


def _compute_smoothing_params(counts: DataFrame, max_ngrams: int) -> DataFrame:
    """Compute the ``discount`` and pruning threshold (``least_band``) per language and n-gram width.

    The threshold is the lowest log-count band that keeps the model within its share of ``max_ngrams``.
    """
    histograms = defaultdict(dict)
    for lang, width, band, num_ngrams in (
        counts.groupBy("lang", "width", "band").count().collect()
    ):
        histograms[lang, width][band] = num_ngrams
    rows = []
    for (lang, width), histogram in histograms.items():
        num_singletons = histogram.get(0, 0)
        num_doubletons = histogram.get(8, 0)
        bands = sorted(histogram, reverse=True)
        exceeds_limit = np.cumsum(
            [histogram[band] for band in bands]
        ) > max_ngrams // len(histograms)
        min_band = bands[exceeds_limit.argmax()] + 1 if exceeds_limit.any() else 0
        discount = (num_singletons + 1) / (num_singletons + 2 * num_doubletons + 2)
        rows.append(
            {"lang": lang, "width": width, "discount": discount, "least_band": min_band}
        )
    return create_local_df(
        counts.sparkSession,
        rows,
        "lang string, width long, discount double, least_band int",
    )


def _estimate_models(
    counts: DataFrame, order: int, max_ngrams: int
) -> dict[str, KneserNeyModel]:
    """Estimate one model per language from counts with columns ``lang``, ``gram`` and ``n``.

    Each context's leftover probability mass becomes its backoff weight.
    """
    counts = pin(_with_continuation_counts(counts, order))
    # Each window partition has at most one row per character of the alphabet.
    context_window = Window.partitionBy(
        "lang", expr(f"substring(gram, 1, length(gram) - {_BYTES_PER_CHAR})")
    )
    retained_ngrams = (
        counts.join(
            broadcast(_compute_smoothing_params(counts, max_ngrams)), ["lang", "width"]
        )
        .withColumn(
            "share", (col("n") - col("discount")) / F.sum("n").over(context_window)
        )
        .filter("band >= least_band")
        .select("lang", "width", "gram", "share")
        .toArrow()
    )
    models = {}
    for lang in sorted(pc.unique(retained_ngrams["lang"]).to_pylist()):
        lang_ngrams = retained_ngrams.filter(
            pc.equal(retained_ngrams["lang"], lang)
        ).sort_by("gram")
        discounted_probs = []
        backoffs = []
        for width in pc.unique(lang_ngrams["width"]).to_pylist():
            rows = lang_ngrams.filter(pc.equal(lang_ngrams["width"], width))
            ngrams = (
                flatten_bytes(rows["gram"].combine_chunks())[0]
                .view("<u4")
                .reshape(-1, width)
            )
            contexts, context_index = np.unique(
                hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            discounted_probs.append((hash_ngrams(ngrams), rows["share"].to_numpy()))
            backoffs.append(
                (contexts, 1 - np.bincount(context_index, rows["share"].to_numpy()))
            )
        models[lang] = KneserNeyModel(
            _HashArray.of(discounted_probs), _HashArray.of(backoffs)
        )
    return models


def _evaluate_held_out_texts(
    identifier: LanguageIdentifier, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's cross-entropy under its true language and its squared error per candidate sharpness."""
    for docs in (
        batch[span] for batch in batches for span in slice_texts_by_bytes(batch["text"])
    ):
        entropies, lengths = identifier.cross_entropies(decode_texts(docs["text"]))
        label_index = (
            np.arange(len(docs)),
            pc.index_in(docs["lang"], pa.array(identifier.models.keys())).to_numpy(),
        )
        errors = [
            (1 - _compute_posteriors(entropies, lengths, sharpness)[label_index]) ** 2
            for sharpness in _SHARPNESS_GRID
        ]
        errors_by_text = list(np.transpose(errors))
        columns = {
            "lang": docs["lang"],
            "length": lengths,
            "entropy": entropies[label_index],
            "errors": errors_by_text,
        }
        yield pa.record_batch(columns).filter(lengths > 0)


def _calibrate_identifier(
    identifier: LanguageIdentifier, held_out: DataFrame, reject_rate: float
) -> LanguageIdentifier:
    held_out = held_out.filter(col("lang").isin(list(identifier.models)))
    schema = "lang string, length long, entropy double, errors array<double>"
    metrics = pin(
        held_out.mapInArrow(partial(_evaluate_held_out_texts, identifier), schema)
    )
    # Rounding bounds the number of distinct values that an exact percentile must keep in memory.
    median_entropy = metrics.groupBy("lang").agg(
        median(F.round("entropy", 3)).alias("usual")
    )
    outlier_score = (col("entropy") - col("usual")) * sqrt(
        least("length", lit(_STABLE_TEXT_LENGTH))
    )
    errors = [F.round(F.sum(col("errors")[i]), 6) for i in range(len(_SHARPNESS_GRID))]
    outlier_percentile = percentile(ceil(outlier_score * 100) / 100, 1 - reject_rate)
    reject_threshold, *errors = (
        metrics.join(broadcast(median_entropy), "lang")
        .agg(outlier_percentile, *errors)
        .first()
    )
    if reject_threshold is None:
        return identifier
    sharpness = _SHARPNESS_GRID[np.argmin(errors)]
    return replace(
        identifier,
        sharpness=sharpness,
        usual_entropy=dict(median_entropy.collect()),
        max_misfit=reject_threshold,
    )


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    max_ngrams: int = 2_000_000,
    reject_rate: float = 0.01,
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row that has a ``lang``. Duplicate rows count each time.

    The models hold at most ``max_ngrams`` n-grams in total, which bounds the data collected and
    broadcast. All n-grams are counted; the rarest are then pruned and their probability mass backs off
    to the next lower order.

    A tenth of the texts is first held out and scored by models trained on the rest. This calibrates
    the score's ``sharpness`` (inverse temperature) and the rejection threshold ``max_misfit``, chosen
    to reject a fraction ``reject_rate`` of in-language texts. The final models are then trained on all
    texts. Rows with no language or no letters are skipped, other columns are ignored, and empty input
    produces an identifier with no models.
    """
    if order < 2:
        raise ValueError("Kneser-Ney smoothing needs an order of at least 2")
    is_held_out = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    texts = docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"),
        is_held_out.alias("calibrates"),
        to_utf8_bytes("text").alias("text"),
    )
    counts = pin(
        texts.mapInArrow(
            partial(_count_ngrams, order),
            "lang string, calibrates boolean, gram binary, n long",
        )
        .groupBy("lang", "gram")
        .agg(
            F.sum("n").alias("n"),
            expr("sum(n) FILTER (WHERE NOT calibrates) AS n_elsewhere"),
        )
    )
    if counts.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} different values")
    train_counts = counts.selectExpr("lang", "gram", "n_elsewhere AS n").filter("n > 0")
    uncalibrated = LanguageIdentifier(
        order, _estimate_models(train_counts, order, max_ngrams)
    )
    calibrated = _calibrate_identifier(
        uncalibrated, texts.filter("calibrates"), reject_rate
    )
    return replace(
        calibrated,
        models=_estimate_models(counts.drop("n_elsewhere"), order, max_ngrams),
    )
