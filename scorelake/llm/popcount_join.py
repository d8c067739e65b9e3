"""Link 64-bit fingerprints within a Hamming distance, using a grid join on their popcounts.

Each fingerprint is embedded as a point with one coordinate per segment: that segment's popcount.
Flipping a bit moves the point by one unit, so the Manhattan distance is a lower bound on the
Hamming distance.

The space is covered by ``g`` grids with cells ``g`` units wide, each offset by one unit from the
previous grid. A unit step crosses a cell boundary in exactly one grid. Two points within distance
``d`` therefore share a cell in at least ``g - d`` grids, and an equi-join on every combination of
that many grids finds all such pairs without probing neighbouring cells.

A point is stored as one integer, with each coordinate unary-encoded within its segment. Each bit
then indicates which side of one cell boundary the point is on: the cell key is the masked point,
and the Manhattan distance is the number of bits in which two points differ.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations, count, pairwise
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm.batches import map_batches
from scorelake.operators.scratch import ScratchDir

_RANDOM_COLLISIONS_PER_CELL = 16


def link_fingerprints(
    fingerprints: DataFrame,
    scratch: ScratchDir,
    *,
    max_distance: int = 3,
    segment_bits: int = 2,
    block_size: int = 512,
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect fingerprints within ``max_distance``.

    ``fingerprints`` must have a ``fingerprint`` column of distinct values. Each task emits a
    spanning forest instead of all matching pairs, which gives the same connected components. A cell
    with more than ``block_size`` points is split into blocks, and each pair of blocks is compared
    in a separate task.
    """
    if segment_bits not in (2, 4, 8, 16, 32) or not 0 <= max_distance < 64:
        raise ValueError(
            "Segments must divide 64 bits, and the distance must be below 64."
        )
    masks = F.lit(_choose_cell_masks(fingerprints.count(), max_distance, segment_bits))
    points_df = (
        fingerprints.select(
            "fingerprint", embed_fingerprint("fingerprint", segment_bits).alias("point")
        )
        .select("*", F.posexplode(masks).alias("grids", "mask"))
        .select("fingerprint", "point", F.expr("xxhash64(grids, point & mask) AS cell"))
    )
    candidate_cells_df = points_df.groupBy("cell").count().filter("count > 1")
    num_blocks = F.ceil(F.col("count") / block_size).alias("blocks")
    block_id = F.pmod(F.xxhash64("fingerprint"), "blocks")
    block_pairs_df = (
        points_df.join(
            scratch.keep(candidate_cells_df.select("cell", num_blocks)), "cell"
        )
        .select(
            "*",
            block_id.alias("block"),
            F.expr("explode(sequence(0, blocks - 1)) AS partner"),
        )
        .filter("block != partner OR blocks = 1")
        .groupBy("cell", F.least("block", "partner"), F.greatest("block", "partner"))
        .agg(F.collect_list(F.struct("fingerprint", "point")).alias("members"))
    )
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    return map_batches(
        block_pairs_df.select("members"), find_edges, "one long, other long"
    ).distinct()


def embed_fingerprint(fingerprint_col: str, segment_bits: int) -> Column:
    """Embed a fingerprint as a point by replacing each segment with its unary-encoded popcount."""
    popcount = (
        f"bit_count(shiftrightunsigned({fingerprint_col}, at) & {2**segment_bits - 1})"
    )
    unary = f"shiftleft(shiftleft(1L, {popcount}) - 1, at)"
    return F.expr(
        f"aggregate(sequence(0, 63, {segment_bits}), 0L, (point, at) -> point | {unary})"
    )


def _choose_cell_masks(
    num_points: int, max_distance: int, segment_bits: int
) -> list[int]:
    """Return a mask per grid combination, using the fewest grids that limit random collisions."""
    for num_grids in range(max_distance + 1, max_distance + 8):
        grid_masks = [
            sum(1 << bit for bit in range(grid, 64, num_grids))
            for grid in range(num_grids)
        ]
        masks = [
            sum(subset) for subset in combinations(grid_masks, num_grids - max_distance)
        ]
        collision_prob = sum(
            _collision_probability(mask, segment_bits) for mask in masks
        ) / len(masks)
        if num_points * collision_prob <= _RANDOM_COLLISIONS_PER_CELL:
            break
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _collision_probability(mask: int, segment_bits: int) -> float:
    """Return the probability that two random points fall in the same cell under ``mask``."""
    cdf = list(
        accumulate(comb(segment_bits, n) / 2**segment_bits for n in range(segment_bits))
    )

    def segment_collision_probability(offset: int) -> float:
        boundary_probs = [
            prob for bit, prob in enumerate(cdf) if mask >> offset + bit & 1
        ]
        return sum((high - low) ** 2 for low, high in pairwise([0, *boundary_probs, 1]))

    return prod(map(segment_collision_probability, range(0, 64, segment_bits)))


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[tuple]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        fingerprints, points = (
            field.to_numpy() for field in batch["members"].flatten().flatten()
        )
        distinct_fingerprints, node_ids = np.unique_inverse(fingerprints)
        roots = np.arange(len(distinct_fingerprints))
        left = np.arange(len(fingerprints))
        group_ends = np.repeat(np.cumsum(sizes), sizes)
        for offset in count(1):
            left = left[left + offset < group_ends[left]]
            if not len(left):
                break
            candidates = left[
                _hamming_distance(points[left], points[left + offset]) <= max_distance
            ]
            matches = candidates[
                _hamming_distance(
                    fingerprints[candidates], fingerprints[candidates + offset]
                )
                <= max_distance
            ]
            roots = _union_components(
                roots, node_ids[matches], node_ids[matches + offset]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield distinct_fingerprints[roots[non_roots]], distinct_fingerprints[non_roots]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along edges (``src``, ``dst``), mapping each node to its component's min."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
