"""Minimizer hashing (Roberts et al., 2004) for matching identical windows of text.

A window's anchor (minimizer) is the minimum hash of its k-grams. Identical windows have the same
anchor. About ten consecutive windows also share an anchor, so they can be shuffled as one run.
"""

from typing import NamedTuple

import numpy as np

from scorelake.llm.arrays import extend_hashes

_HASH_MULTIPLIERS = extend_hashes(0, np.arange(64)) | 1
# Sized so that the arrays for one batch fit in the CPU cache.
_WINDOWS_PER_BATCH = 2**15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows within a single text that share the same anchor."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> AnchorRuns:
    """Group the ``window_size``-byte windows of the texts delimited by ``offsets`` into runs."""
    change_points = [np.zeros(1, np.int64)]
    anchors = [np.zeros(1, np.uint64)]
    prev_anchor = anchors[0]
    for start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        batch_anchors = _compute_anchor_hashes(
            data[start : start + _WINDOWS_PER_BATCH + window_size - 1], window_size
        )
        changed = np.flatnonzero(
            batch_anchors != np.concatenate([prev_anchor, batch_anchors[:-1]])
        )
        change_points.append(start + changed)
        anchors.append(batch_anchors[changed])
        prev_anchor = batch_anchors[-1:]
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    boundaries = np.column_stack(
        [offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - window_size + 1)]
    ).ravel()
    insert_indices = np.searchsorted(change_points, boundaries, side="right")
    starts = np.insert(change_points, insert_indices, boundaries)
    anchors = np.insert(anchors, insert_indices, anchors[insert_indices - 1])
    in_text = np.logical_xor.accumulate(
        np.insert(np.zeros(len(change_points), bool), insert_indices, True)
    )
    run_lengths = np.diff(starts, append=starts[-1])
    valid_runs = np.flatnonzero(in_text & (run_lengths > 0))
    # Minimum hashes are skewed toward zero, so rehash them for a uniform distribution.
    return AnchorRuns(
        starts[valid_runs],
        run_lengths[valid_runs],
        extend_hashes(0, anchors[valid_runs]),
    )


def _compute_anchor_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    hashes = data * _HASH_MULTIPLIERS[0]
    kgram_size = 1
    while 3 * kgram_size <= window_size:
        combined_hashes = (
            hashes[:-kgram_size] * _HASH_MULTIPLIERS[kgram_size.bit_length()]
        )
        combined_hashes += hashes[kgram_size:]
        hashes = combined_hashes
        kgram_size = 2 * kgram_size
    num_covered = 1
    num_kgrams = window_size - kgram_size + 1
    while step := min(num_covered, num_kgrams - num_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_covered = num_covered + step
    return hashes
