"""A read-only map from 64-bit hashes to rows of counts, as sorted arrays in memory-mapped files.

The top bits of a hash select the shard file and the next bits select a bucket of about a dozen
sorted entries, so an entry stores only the bits that follow. Most entries share their row of counts
with many others, so rows are dictionary-encoded. Each entry takes six or seven bytes in total.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from scorelake.llm.arrays import (
    ascending,
    sizes_to_offsets,
    extend_hashes,
    find_run_starts,
)
from scorelake.llm.files import memory_map_arrays, write_arrays

_ENTRIES_PER_BUCKET = 16


@dataclass(frozen=True)
class HashArrays:
    """The location and layout of a map sharded across ``2 ** shard_bits`` files.

    Attributes:
        stored_bits: Hash bits stored per entry, 32 or 64. With 32, the false positive rate is
            about three in a billion, regardless of the size of the map.
    """

    folder: str
    name: str
    shard_bits: int
    stored_bits: int = 32

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard ID of each hash."""
        return (hashes >> 64 - self.shard_bits).astype(np.int32)

    def write(self, shard: int, hashes: np.ndarray, rows: np.ndarray) -> None:
        """Write a full shard, one row per hash. ``hashes`` must be distinct and sorted ascending."""
        hash_multipliers = extend_hashes(0, np.arange(rows.shape[1])) | 1
        codes, distinct_row_hashes = pd.factorize(
            rows @ hash_multipliers.view(np.int64)
        )
        codes += 1
        values = np.zeros((len(distinct_row_hashes) + 1, rows.shape[1]), np.int64)
        values[codes] = rows
        bucket_bits = (len(hashes) // _ENTRIES_PER_BUCKET).bit_length()
        buckets, entries = self.split(hashes, bucket_bits)
        # Append a sentinel entry so that searching an empty bucket never reads out of bounds.
        arrays = {
            "directory": _downcast_integers(
                sizes_to_offsets(np.bincount(buckets, minlength=2**bucket_bits))
            ),
            "entries": np.append(entries, entries.dtype.type(0)),
            "codes": _downcast_integers(np.append(codes, 0)),
            "values": _downcast_integers(values.ravel()),
            "uses": _downcast_integers(np.bincount(codes, minlength=len(values))),
        }
        write_arrays(self.folder, f"{self.name}-{shard}.arrow", arrays)

    def split(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each hash into its bucket index within the shard and the bits its entry stores."""
        remaining_bits = hashes << self.shard_bits
        entries = remaining_bits << bucket_bits >> 64 - self.stored_bits
        return (remaining_bits >> 64 - bucket_bits).view(np.int64), entries.astype(
            f"uint{self.stored_bits}"
        )


class MappedArrays:
    """A per-task reader for :class:`HashArrays`. Workers on a machine share the mapped pages."""

    def __init__(self, layout: HashArrays):
        self._layout = layout
        self._shards: dict[int, dict[str, np.ndarray]] = {}

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row for each hash, or zeros if it is absent. ``hashes`` must not be empty."""
        # Deduplicate the hashes and look them up in file order, because page access is slow.
        hashes, sort_indices = ascending(hashes)
        is_run_start = np.append(True, hashes[1:] != hashes[:-1])
        distinct_hashes = hashes[is_run_start]
        shard_ids = self._layout.shard_of(distinct_hashes)
        shard_starts = find_run_starts(shard_ids)
        shard_results = map(
            self._search,
            shard_ids[shard_starts].tolist(),
            np.split(distinct_hashes, shard_starts[1:]),
        )
        rows = np.concatenate(list(shard_results))
        inverse_indices = np.empty(len(hashes), np.int64)
        inverse_indices[sort_indices] = np.cumsum(is_run_start) - 1
        return rows.take(inverse_indices, axis=0)

    def histogram(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct rows of a shard and the number of entries that reference each."""
        arrays = self._mapped(shard)
        return arrays["values"].astype(np.int64), arrays["uses"].astype(np.int64)

    def _search(self, shard: int, hashes: np.ndarray) -> np.ndarray:
        arrays = self._mapped(shard)
        directory = arrays["directory"]
        entries = arrays["entries"]
        buckets, search_keys = self._layout.split(
            hashes, (len(directory) - 1).bit_length() - 1
        )
        positions = first = directory.take(buckets).astype(np.int64)
        last = directory.take(buckets + 1).astype(np.int64) - 1
        for bit in reversed(range(int((last - first).max()).bit_length())):
            probe = np.minimum(positions + 2**bit, last)
            positions = positions + (probe - positions) * (
                entries.take(probe) <= search_keys
            )
        found = (first <= last) & (entries.take(positions) == search_keys)
        return arrays["values"].take(arrays["codes"].take(positions) * found, axis=0)

    def _mapped(self, shard: int) -> dict[str, np.ndarray]:
        if shard not in self._shards:
            arrow_arrays = memory_map_arrays(
                self._layout.folder, f"{self._layout.name}-{shard}.arrow"
            )
            arrays = {name: values.to_numpy() for name, values in arrow_arrays.items()}
            arrays["values"] = arrays["values"].reshape(len(arrays["uses"]), -1)
            self._shards[shard] = arrays
        return self._shards[shard]


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    max_value = values.max(initial=0)
    return values.astype(
        np.min_scalar_type(max_value) if max_value < 2**32 else np.int64
    )
