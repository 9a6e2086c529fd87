"""Find long substrings shared by multiple texts using a suffix array."""

import numpy as np

from paytally.llm.arrays import run_start_mask, sorted_distinct


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling.

    Returns the suffix array and a mask of the entries whose common prefix with the previous entry
    is shorter than ``depth``. Tokens must be non-negative integers.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks << 32
        keys[: max(len(keys) - step, 0)] |= ranks[step:]
        order = np.argsort(keys)
        is_new_prefix = run_start_mask(keys[order])
        prefix_length = prefix_length + step
        if prefix_length == depth:
            return order, is_new_prefix
        ranks[order] = np.cumsum(is_new_prefix)


def compute_repeat_support(
    tokens: np.ndarray, owner_ids: np.ndarray, min_length: int
) -> np.ndarray:
    """Return, for each token, the maximum number of owners sharing a substring that covers it.

    Only substrings of at least ``min_length`` tokens count. Each text must end with a unique
    sentinel token so that matches cannot cross text boundaries.
    """
    return max_covering_count(
        count_distinct_owners(assign_window_ids(tokens, min_length), owner_ids),
        min_length,
    )


def assign_window_ids(tokens: np.ndarray, window_size: int) -> np.ndarray:
    """Assign an id to the window starting at each token. Identical windows share an id."""
    order, is_new_prefix = build_suffix_array(tokens, window_size)
    window_ids = np.empty(len(tokens), np.int64)
    window_ids[order] = np.cumsum(is_new_prefix) - 1
    return window_ids


def count_distinct_owners(window_ids: np.ndarray, owner_ids: np.ndarray) -> np.ndarray:
    """Return, for each entry of ``window_ids``, the number of distinct owners of that window."""
    return np.bincount(sorted_distinct(window_ids << 32 | owner_ids) >> 32)[window_ids]


def max_covering_count(window_counts: np.ndarray, window_size: int) -> np.ndarray:
    """Return, for each token, the maximum count among the windows that cover it."""
    support = window_counts.copy()
    for lag in range(1, window_size):
        np.maximum(support[lag:], window_counts[:-lag], out=support[lag:])
    return support
