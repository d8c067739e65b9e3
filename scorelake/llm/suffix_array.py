"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Only S-type suffixes (those smaller than their successors) are sorted by comparing bytes. A single
scan over the buckets then induces the order of the remaining L-type suffixes.
"""

import numpy as np

from scorelake.llm.arrays import sizes_to_offsets, concat_ranges


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic suffix order."""
    if not len(text):
        return np.zeros(0, np.int64)
    is_s_type = _is_s_type(text)
    return _induced_sort(
        text, is_s_type, _sort_directly(text, np.flatnonzero(is_s_type))
    )


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """Return each sorted suffix's common prefix length with the previous one, up to ``limit``."""
    words = _sliding_uint64_view(text, "<")
    lengths = np.zeros(len(suffixes), np.int64)
    pending = np.arange(1, len(suffixes))
    left = suffixes[:-1]
    right = suffixes[1:]
    max_lengths = np.minimum(len(text) - np.maximum(left, right), limit)
    for _ in range(0, limit, 8):
        diff_bits = words.take(left, mode="clip") ^ words.take(right, mode="clip")
        lengths[pending] += np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
        matched = np.flatnonzero(diff_bits == 0)
        pending = pending[matched]
        left = left[matched] + 8
        right = right[matched] + 8
    lengths[1:] = np.minimum(lengths[1:], max_lengths)
    return lengths


def _sliding_uint64_view(text: np.ndarray, byte_order: str) -> np.ndarray:
    """Read a uint64 at every offset from 0 through ``len(text)``, zero-padding past the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text) + 1, f"{byte_order}u8", padded, strides=(1,)).astype(
        np.uint64
    )


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes: positions where the next differing byte is greater."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_run = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(is_s_run, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _sort_directly(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Sort suffixes by their first eight bytes, then break ties on the bytes that follow."""
    words = _sliding_uint64_view(text, ">")
    tied = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    depth = 0
    while len(tied):
        width = (64 - int(group_ids[-1]).bit_length()) // 8
        tied_suffixes = suffixes[tied]
        keys = (
            group_ids << 8 * width
            | words.take(tied_suffixes + depth, mode="clip") >> 64 - 8 * width
        )
        order = np.argsort(keys)
        suffixes[tied], keys = tied_suffixes[order], keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        group_ids = np.cumsum(is_boundary[still_tied], dtype=np.uint64)
        depth = depth + width
    return suffixes


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, s_suffixes: np.ndarray
) -> np.ndarray:
    """Induce the full suffix array from the sorted ``s_suffixes``.

    S-type suffixes fill the tail of their first byte's bucket. An L-type suffix is greater than
    its successor, so a left-to-right scan reaches the successor first and inserts the suffix at
    the next free slot at the head of its bucket.
    """
    bucket_bounds = sizes_to_offsets(np.bincount(text, minlength=256))
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    suffixes = np.empty(len(text), np.int64)
    bucket_heads = bucket_bounds[:-1].copy()
    suffixes[concat_ranges(bucket_bounds[1:] - s_counts, s_counts)] = s_suffixes
    follows_l_type = np.concatenate([[False], ~is_s_type])

    def place_predecessors(successors: np.ndarray) -> None:
        l_suffixes = successors.compress(follows_l_type[successors]) - 1
        first_bytes = text[l_suffixes]
        l_counts = np.bincount(first_bytes, minlength=256)
        suffixes[concat_ranges(bucket_heads, l_counts)] = l_suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads[:] += l_counts

    place_predecessors(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bucket_bounds)):
        scan_start = bucket_bounds[byte]
        while scan_start < (scan_end := bucket_heads[byte]):
            place_predecessors(suffixes[scan_start:scan_end])
            scan_start = scan_end
        place_predecessors(suffixes[scan_start : bucket_bounds[byte + 1]])
    return suffixes
