"""Suffix array construction and search for one shard of training text. Word ids start at 1."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ebbline.llm.batches import mark_group_starts

END_OF_TEXT = 0


class SuffixMatches(NamedTuple):
    """Query suffixes at ``starts`` that share a ``depth``-word prefix with suffix array ranges ``[low, high)``."""

    depth: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_suffix_array(words: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``words`` by prefix doubling.

    Every text, including the last, must end with ``END_OF_TEXT``. Each terminator is treated as distinct,
    so comparisons never cross a text boundary. Each pass sorts only the suffixes that are still tied.
    """
    n_words = len(words)
    suffix_array = np.empty(n_words, np.int64)
    ranks = np.empty(n_words, np.int64)
    slots = tied = np.arange(n_words)
    keys = np.where(words == END_OF_TEXT, tied - n_words, words)
    prefix_length = 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[slots] = tied = tied[sort_order]
        is_group_start = mark_group_starts(keys[sort_order])
        ranks[tied] = np.maximum.accumulate(np.where(is_group_start, slots, 0))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        slots, tied = slots[is_tied], tied[is_tied]
        keys = ranks[tied] * n_words + ranks[tied + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array


def _lower_bound(
    words: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Run a vectorised binary search over each range for the first suffix starting with a word >= its target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        is_below = words[suffix_array[middle]] < targets[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
        active = active[low[active] < high[active]]
    return low


def search(
    words: np.ndarray,
    suffix_array: np.ndarray,
    query: np.ndarray,
    exhaustive_depth: int,
) -> Iterator[SuffixMatches]:
    """Match every suffix of ``query`` against the suffix array, extending by one word per iteration.

    ``query`` uses negative values for text terminators and for words missing from the shard. All matches
    of up to ``exhaustive_depth`` words are yielded. Beyond that, a suffix is pruned if all its matches are
    contained in matches of the preceding suffix, since it then cannot produce a longest match.
    """
    starts = np.flatnonzero(query > 0)
    low = np.zeros_like(starts)
    high = np.full_like(starts, len(suffix_array))
    match_counts = np.zeros(len(query), np.int64)
    depth = 0
    while len(starts):
        targets = query[starts + depth]
        low = _lower_bound(words[depth:], suffix_array, low, high, targets)
        high = _lower_bound(words[depth:], suffix_array, low, high, targets + 1)
        depth += 1
        has_match = low < high
        yield SuffixMatches(depth, starts[has_match], low[has_match], high[has_match])
        previous_counts = match_counts[starts]
        match_counts[starts] = high - low
        if depth >= max(exhaustive_depth, 2):
            has_match[1:] &= (np.diff(starts) != 1) | (
                (high - low)[:-1] != previous_counts[1:]
            )
        starts = starts[has_match]
        low = low[has_match]
        high = high[has_match]
