"""NumPy and Arrow helpers for ragged arrays: many short sequences stored in one flat array."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def ascending(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort integers in ascending order, returning the sorted values and their original indices.

    NumPy's sort is several times faster than argsort, so each index is packed into the low bits of
    its value. Values too wide to fit lose their low bits, and a second pass breaks those ties.
    """
    if not len(values):
        return values, np.zeros(0, np.int64)
    index_bits = len(values).bit_length()
    min_value = int(values.min())
    dropped_bits = max(
        0, (int(values.max()) - min_value).bit_length() + index_bits - 64
    )
    packed = values.astype(np.uint64)
    packed -= min_value % 2**64
    packed >>= dropped_bits
    packed <<= index_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= 2**index_bits - 1
    indices = packed.view(np.int64)
    values = values.take(indices)
    if dropped_bits and (values[1:] < values[:-1]).any():
        tiebreak_order = np.argsort(values, kind="stable")
        return values.take(tiebreak_order), indices.take(tiebreak_order)
    return values, indices


def group_indices_by_value(values: np.ndarray) -> Iterable[tuple[int, np.ndarray]]:
    """Pair each distinct value with its indices. Values must be small non-negative integers."""
    order = np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(values[order])
    return zip(values[order[starts]].tolist(), np.split(order, starts[1:]))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def extend_hashes(hashes: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Mix one more value into each 64-bit hash, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64)
    mixed += hashes
    mixed += 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given integer columns."""
    hashes = 0
    for column in columns:
        hashes = extend_hashes(hashes, column)
    return hashes


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of ``values`` and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
