"""A tiered set of suffix arrays that indexes a text in batches and finds repeated substrings.

Arrays are immutable. Each batch becomes a small array, and arrays of similar size are merged, so there are O(log n)
arrays and each suffix is moved O(log n) times (Bentley and Saxe, "Decomposable searching problems", 1980).
"""

from typing import NamedTuple

import numpy as np

from coldtrail.llm.arrays import run_start_mask

BATCH_SUFFIXES = 8192


class SuffixArray(NamedTuple):
    """Suffix start offsets, sorted by their fixed-length prefixes (``heads``)."""

    starts: np.ndarray
    heads: np.ndarray


class IndexFamily:
    """Suffix arrays over ``text``, sorted by their first ``depth`` bytes to find matches of that length."""

    def __init__(self, text: np.ndarray, depth: int):
        self._heads = leading_bytes(text, depth)
        self.levels: list[SuffixArray] = []

    def add(self, starts: np.ndarray) -> np.ndarray:
        """Index a batch of suffixes. For each, return the offset of the first indexed suffix with the same prefix."""
        prefixes = self._heads[starts]
        order = np.argsort(prefixes, kind="stable")
        prefixes = prefixes[order]
        is_run_start = run_start_mask(prefixes)
        batch = SuffixArray(starts[order][is_run_start], prefixes[is_run_start])

        first_starts = batch.starts.copy()
        for level in self.levels:
            matched, match_starts = merge_scan(batch, level)
            first_starts[matched] = match_starts
        unseen = first_starts == batch.starts
        self._push(SuffixArray(batch.starts[unseen], batch.heads[unseen]))

        result = np.empty_like(starts)
        result[order] = first_starts[np.cumsum(is_run_start) - 1]
        return result

    def _push(self, level: SuffixArray) -> None:
        """Append a level, first merging in any trailing levels of the same or a smaller power-of-two size tier."""
        while (
            self.levels
            and len(self.levels[-1].starts).bit_length()
            <= len(level.starts).bit_length()
        ):
            level = _merge(self.levels.pop(), level)
        if len(level.starts):
            self.levels.append(level)


def leading_bytes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return a zero-copy sliding window view of the ``depth`` bytes at each offset in ``text``."""
    return np.ndarray((max(len(text) - depth + 1, 0),), f"S{depth}", text, strides=(1,))


def first_occurrences(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Map each offset in ``starts`` to the first offset in ``starts`` with the same ``depth``-byte prefix."""
    index = IndexFamily(text, depth)
    batches = np.split(starts, range(BATCH_SUFFIXES, len(starts), BATCH_SUFFIXES))
    return np.concatenate([index.add(batch) for batch in batches])


def merge_scan(batch: SuffixArray, level: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``batch`` suffixes whose prefix is in ``level``, and the start offsets of their matches."""
    indices = np.minimum(
        np.searchsorted(level.heads, batch.heads), len(level.heads) - 1
    )
    matched = level.heads[indices] == batch.heads
    return matched, level.starts[indices[matched]]


def _merge(older: SuffixArray, newer: SuffixArray) -> SuffixArray:
    prefixes = np.concatenate([older.heads, newer.heads])
    # The stable sort recognises the two sorted runs and merges them in one pass.
    order = np.argsort(prefixes, kind="stable")
    return SuffixArray(
        np.concatenate([older.starts, newer.starts])[order], prefixes[order]
    )
