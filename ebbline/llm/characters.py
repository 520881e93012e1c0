"""Character n-gram extraction over full texts, for the language and toxicity models."""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from ebbline.llm.batches import sizes_to_offsets

PADDING = 0
SPACE = ord(" ")

_WINDOW_CHARACTERS = 5 << 17
# Odd 64-bit constants for multiplicative hashing.
_HASH_SEED = np.uint64(0xCBF29CE484222325)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NgramBatch(NamedTuple):
    """A batch of dictionary-encoded n-grams: n-gram ``i`` is ``distinct[index[i]]``, from text ``rows[i]``."""

    distinct: np.ndarray
    index: np.ndarray
    rows: np.ndarray


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode UTF-8 bytes to strings, substituting the replacement character for invalid sequences."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a signed 64-bit hash for each row of code points."""
    hashes = np.full(len(ngrams), _HASH_SEED)
    for column in ngrams.T:
        hashes ^= column
        hashes *= _HASH_MULTIPLIER
    return hashes.view(np.int64)


def _normalize_code_points(code_points: np.ndarray, categories: str) -> np.ndarray:
    """Lowercase characters in the given Unicode categories and replace the rest, except padding, with spaces."""
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.full(unique_code_points[-1] + 1, SPACE, np.uint32)
    for code_point in unique_code_points.tolist():
        if unicodedata.category(chr(code_point))[0] in categories:
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    lookup_table[PADDING] = PADDING
    return lookup_table[code_points]


def iter_char_ngrams(
    texts: Sequence[str], width: int, categories: str
) -> Iterator[NgramBatch]:
    """Yield the ``width``-character n-gram ending at each position of the texts, in batches of bounded size.

    Each text is normalized to lowercase words made of the given major Unicode ``categories``, each
    followed by one space. It is prefixed with padding and a space; no n-gram ends inside that prefix.
    """
    context_size = max(width - 1, 1)
    padding = chr(PADDING) * context_size
    padded_texts = [f"{padding} {text.replace(chr(PADDING), ' ')} " for text in texts]
    offsets = sizes_to_offsets(
        np.fromiter(map(len, padded_texts), np.int64, len(padded_texts))
    )
    joined_text = "".join(padded_texts)
    prev_context = np.full(context_size, PADDING, np.uint32)
    for start in range(0, len(joined_text), _WINDOW_CHARACTERS):
        window = joined_text[start : start + _WINDOW_CHARACTERS]
        code_points = _normalize_code_points(
            np.frombuffer(window.encode("utf-32-le"), "<u4"), categories
        )
        sizes = np.diff(np.clip(offsets, start, start + len(window)))
        row_indices = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
        prev_code_points = np.concatenate([prev_context[-1:], code_points[:-1]])
        keep_mask = (code_points != SPACE) | (prev_code_points != SPACE)
        positions = np.flatnonzero(
            ((code_points != PADDING) & (prev_code_points != PADDING))[keep_mask]
        )
        stream = np.concatenate([prev_context, code_points[keep_mask]])
        prev_context = stream[-context_size:]
        if len(positions):
            ngrams = sliding_window_view(stream, context_size + 1)[:, -width:]
            encoded = pa.array(hash_ngrams(ngrams)[positions]).dictionary_encode()
            ngram_indices = encoded.indices.to_numpy()
            distinct_positions = np.empty(len(encoded.dictionary), np.int64)
            distinct_positions[ngram_indices] = positions
            yield NgramBatch(
                ngrams[distinct_positions],
                ngram_indices,
                row_indices[keep_mask][positions],
            )
