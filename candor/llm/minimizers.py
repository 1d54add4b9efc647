"""Minimizer anchors for sliding text windows (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).

A window's anchor is the minimum hash of its fixed-width substrings. Identical windows have the same
anchor regardless of position, and narrower substrings make more adjacent windows share an anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from candor.llm.tasks import run_start_mask

MIN_WIDTH = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_SHIFT = np.uint64(32)
# Small enough for a batch's hashes to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor. A run's windows start at bytes `first` to `stop - 1`, in text index `text`."""

    first: np.ndarray
    stop: np.ndarray
    text: np.ndarray
    anchor: np.ndarray


def mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> _HASH_SHIFT
    return mixed


def windows_per_anchor(window_size: int, width: int) -> float:
    """Return the expected number of adjacent windows that share an anchor."""
    return (window_size - width + 2) / 2


def _compute_anchors(data: np.ndarray, window_size: int, width: int) -> np.ndarray:
    """Compute the anchor of every sliding window over the byte array."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    hashes = mix_hash(words[width - 8 :])
    for offset in range(0, width - 8, 8):
        hashes = mix_hash(hashes + words[offset : offset + len(hashes)])

    covered = 1
    hashes_per_window = window_size - width + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, width: int
) -> AnchorRuns:
    """Group `window_size`-byte windows into runs by anchor, excluding those that cross a text boundary in `offsets`."""
    n_windows = max(len(data) - window_size + 1, 0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[
        np.maximum(offsets[:-1], offsets[1:] - window_size + 1)
    ] = True

    start_batches = [np.zeros(0, np.int64)]
    anchor_batches = [np.zeros(0, np.uint64)]
    for offset in range(0, n_windows, _WINDOW_BATCH_SIZE):
        anchors = _compute_anchors(
            data[offset : offset + _WINDOW_BATCH_SIZE + window_size - 1],
            window_size,
            width,
        )
        local_starts = np.flatnonzero(
            run_start_mask(anchors) | is_boundary[offset : offset + len(anchors)]
        )
        start_batches.append(offset + local_starts)
        anchor_batches.append(anchors[local_starts])

    starts = np.concatenate(start_batches)
    stops = np.append(starts, n_windows)[1:]
    text_idx = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    valid = starts + window_size <= offsets[text_idx + 1]
    # Minimum hashes are skewed toward low values, so rehash them before they are used as partition keys.
    return AnchorRuns(
        starts[valid],
        stops[valid],
        text_idx[valid],
        mix_hash(np.concatenate(anchor_batches)[valid]),
    )
