"""Suffix array construction by induced sorting (SA-IS) and longest common prefix (LCP) computation.

The algorithms follow Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting", and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (both 2009).
A suffix is S-type if it is smaller than the next suffix in the text and L-type if it is larger. A leftmost
S-type (LMS) suffix is an S-type suffix whose predecessor is L-type.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from candor.llm.tasks import run_start_mask

_EMPTY = -1
_BYTE_SYMBOLS = 257
# Inducing one batch of suffixes with NumPy costs about as much as inducing this many sequentially.
_VECTORIZED_STEP_COST = 100
_COMPARE_BATCH_BYTES = 1 << 22


def _induce_sequential(
    order: np.ndarray, bucket_before: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Scan `order`, inserting each suffix's predecessor into the next free slot of its bucket."""
    suffixes, buckets, heads = map(
        memoryview, (order.copy(), bucket_before, bounds.copy())
    )
    for suffix in suffixes:
        bucket = buckets[suffix]
        if bucket >= 0:
            slot = heads[bucket]
            suffixes[slot], heads[bucket] = suffix - 1, slot + 1
    return np.asarray(suffixes)


def _induce_vectorized(
    order: np.ndarray, bucket_before: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Run the induction scan with each bucket's pending suffixes as one batch. Suited to a few large buckets."""
    order, heads, bucket_before = (
        order.copy(),
        bounds[:-1].copy(),
        bucket_before.astype(np.int16),
    )

    def induce_batch(batch: np.ndarray) -> None:
        buckets = bucket_before[batch]
        has_bucket = buckets >= 0
        buckets = buckets[has_bucket]
        if len(buckets):
            by_bucket = np.argsort(buckets, kind="stable")
            sizes = np.bincount(buckets, minlength=len(heads))
            heads[:] += sizes
            order[
                np.repeat(heads - np.cumsum(sizes), sizes) + np.arange(len(buckets))
            ] = (batch[has_bucket][by_bucket] - 1)

    for bucket in np.flatnonzero(np.diff(bounds)):
        start = bounds[bucket]
        while start < (stop := heads[bucket]):
            induce_batch(order[start:stop])
            start = stop
        induce_batch(order[start : bounds[bucket + 1]])
    return order


class _InducedSorter:
    """Induces the order of all suffixes of a text from an ordering of its LMS suffixes."""

    def __init__(self, text: np.ndarray):
        run_starts = np.flatnonzero(run_start_mask(text))
        run_lengths = np.diff(run_starts, append=len(text))
        symbols = text[run_starts]
        is_s_type = np.repeat(np.append(symbols[:-1] < symbols[1:], True), run_lengths)
        self.is_leftmost = np.append(False, is_s_type[1:] & ~is_s_type[:-1])

        self._text = text
        self._bounds = np.append(0, np.cumsum(np.bincount(text)))
        self._larger_before = np.append(_EMPTY, np.where(is_s_type, _EMPTY, text)[:-1])
        self._smaller_before = np.append(
            _EMPTY, np.where(is_s_type, text.max() - text, _EMPTY)[:-1]
        )

        # Each bucket needs one vectorized step per symbol in its longest run.
        longest_runs = np.zeros(len(self._bounds) - 1, np.int64)
        np.maximum.at(longest_runs, symbols, run_lengths)
        use_vectorized = len(
            longest_runs
        ) <= _BYTE_SYMBOLS and _VECTORIZED_STEP_COST * longest_runs.sum() < len(text)
        self._scan = _induce_vectorized if use_vectorized else _induce_sequential

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Induce a suffix order from `lms_suffixes`, which must be sorted by at least their first symbol."""
        buckets = self._text[lms_suffixes]
        cumulative_counts = np.cumsum(
            np.bincount(buckets, minlength=len(self._bounds) - 1)
        )
        # Suffix 0 has no predecessor, so it also serves as the marker for empty slots.
        order = np.zeros(len(self._text), np.int32)
        order[
            (self._bounds[1:] - cumulative_counts)[buckets]
            + np.arange(len(lms_suffixes))
        ] = lms_suffixes
        order = self._scan(order, self._larger_before, self._bounds)
        # S-type suffixes fill their buckets from the right, so run the same scan on the reversed array.
        return self._scan(
            order[::-1], self._smaller_before, len(order) - self._bounds[::-1]
        )[::-1]


def _rank_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return zero-based dense ranks for substrings given in sorted order."""
    is_new = run_start_mask(lengths)
    same_length_idx = np.flatnonzero(~is_new)
    if len(same_length_idx):
        sizes = lengths[same_length_idx]
        offsets = np.cumsum(sizes) - sizes
        positions = np.repeat(starts[same_length_idx] - offsets, sizes) + np.arange(
            sizes.sum()
        )
        prev_positions = positions + np.repeat(
            starts[same_length_idx - 1] - starts[same_length_idx], sizes
        )
        is_new[same_length_idx] = np.logical_or.reduceat(
            text[positions] != text[prev_positions], offsets
        )
    return np.cumsum(is_new) - 1


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of `text`, which must have at least two symbols and end with a unique 0 sentinel."""
    sorter = _InducedSorter(text)
    lms_suffixes = np.flatnonzero(sorter.is_leftmost)
    initial_order = sorter.induce(
        lms_suffixes[np.argsort(text[lms_suffixes], kind="stable")]
    )

    # The first pass sorted the LMS substrings, which extend from each LMS position to the next.
    lms_order = (np.cumsum(sorter.is_leftmost) - 1)[
        initial_order[sorter.is_leftmost[initial_order]]
    ]
    lengths = np.diff(lms_suffixes, append=len(text) - 1) + 1
    ranks = _rank_substrings(text, lms_suffixes[lms_order], lengths[lms_order])
    if ranks[-1] + 1 < len(ranks):
        reduced = np.empty(len(ranks), np.int32)
        reduced[lms_order] = ranks
        lms_order = _sort_suffixes(reduced)
    return sorter.induce(lms_suffixes[lms_order])


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order of the suffixes."""
    if not len(data):
        return np.zeros(0, np.int32)
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCP lengths of the suffixes at `left` and `right`, comparing progressively larger chunks."""
    max_lengths = len(data) - np.maximum(left, right)
    padded = np.append(data, np.zeros(len(data) + 8, np.uint8))
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    width = 8
    while len(active):
        windows = sliding_window_view(padded, width)
        mismatches = (
            windows[left[active] + lengths[active]]
            != windows[right[active] + lengths[active]]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
        lengths[active] += np.where(has_mismatch, first_mismatch, width)
        active = active[~has_mismatch & (lengths[active] < max_lengths[active])]
        width = max(
            8, min(2 * width, len(data), _COMPARE_BATCH_BYTES // max(len(active), 1))
        )
    return np.minimum(lengths, max_lengths)


def compute_permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in the suffix array, indexed by text position.

    Bytes are compared only for irreducible values, where the two suffixes are preceded by different bytes.
    Every other value is the previous value minus one, so the match ends at the same position.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    previous = np.empty(len(data), np.int64)
    previous[suffixes] = np.append(len(data), suffixes[:-1])
    is_reducible = (previous[1:] == previous[:-1] + 1) & (
        data[:-1] == data[previous[1:] - 1]
    )
    irreducible_idx = np.flatnonzero(np.append(True, ~is_reducible))
    match_ends = np.zeros(len(data), np.int64)
    match_ends[irreducible_idx] = irreducible_idx + _match_lengths(
        data, irreducible_idx, previous[irreducible_idx]
    )
    return np.maximum.accumulate(match_ends) - np.arange(len(data))
