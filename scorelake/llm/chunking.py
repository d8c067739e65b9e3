"""Document fingerprinting with content-defined chunking (FastCDC; Xia et al., 2016).

A rolling gear hash over the last 16 bytes determines chunk boundaries, so an edit only affects
nearby boundaries. All other chunks keep their digests even if their offsets change.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from scorelake.llm.arrays import sizes_to_offsets
from scorelake.llm.batches import map_texts

_GEAR_WINDOW_BYTES = 16
_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)
_LENGTH_MASK = 2**12 - 1
_DIGEST_MASK = 2**63 - 1 - _LENGTH_MASK


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size settings, in bytes.

    Attributes:
        normalisation: FastCDC normalisation level. A boundary requires this many more zero hash
            bits before ``normal_bytes`` and this many fewer after, which concentrates chunk sizes
            around ``normal_bytes``.
    """

    min_bytes: int = 16
    normal_bytes: int = 48
    max_bytes: int = 192
    normalisation: int = 1

    def __post_init__(self) -> None:
        if (
            not _GEAR_WINDOW_BYTES
            <= self.min_bytes
            <= self.normal_bytes
            <= self.max_bytes
            <= _LENGTH_MASK
        ):
            raise ValueError(
                f"Chunk sizes must ascend from {_GEAR_WINDOW_BYTES} to at most {_LENGTH_MASK}."
            )
        if not 0 <= self.normalisation <= 3:
            raise ValueError("The normalisation must be between 0 and 3.")


def fingerprint(
    text: Column | str, chunking: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Return a text's distinct chunks as a sorted array of 64-bit integers.

    Each value packs a 51-bit digest followed by a 12-bit length. Null or empty text has no chunks.
    Identical texts have identical fingerprints.
    """
    return map_texts(
        partial(_compute_fingerprints, chunking=chunking), "array<bigint>", text
    )


def containment(query: Column, reference: Column) -> Column:
    """Return the byte-weighted fraction of ``query`` chunks found in ``reference``, from 0 to 1.

    An empty ``query`` fingerprint scores 1 if ``reference`` is also empty, and 0 otherwise.
    """
    overlap_ratio = F.try_divide(
        _sum_chunk_bytes(F.array_intersect(query, reference)), _sum_chunk_bytes(query)
    )
    return F.coalesce(overlap_ratio, (F.size(reference) == 0).cast("double"))


def fingerprint_to_hex(chunks: Column) -> Column:
    """Encode a fingerprint as a hex string with 16 digits per chunk."""
    return F.lower(
        F.array_join(
            F.transform(chunks, lambda chunk: F.lpad(F.hex(chunk), 16, "0")), ""
        )
    )


def fingerprint_documents(
    docs_df: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``doc_id`` and :func:`fingerprint` for each row, without deduplicating or shuffling."""
    return docs_df.select("doc_id", fingerprint("text", chunking).alias("fingerprint"))


def _sum_chunk_bytes(chunks: Column) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        chunks, zero, lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK)
    )


def _compute_fingerprints(
    texts: list[bytes], chunking: ChunkingConfig
) -> list[list[int]]:
    buffer = b"".join(texts)
    hashes = _compute_gear_hashes(buffer)
    threshold_bits = _GEAR_WINDOW_BYTES - (chunking.normal_bytes.bit_length() - 1)
    strict_boundaries = (
        hashes < 2 ** (threshold_bits - chunking.normalisation)
    ).tobytes()
    loose_boundaries = (
        hashes < 2 ** (threshold_bits + chunking.normalisation)
    ).tobytes()
    min_offset = chunking.min_bytes - 1
    normal_offset = chunking.normal_bytes
    max_offset = chunking.max_bytes

    def iter_chunk_digests(start: int, end: int) -> Iterator[int]:
        # Cut points are at least one hash window past the chunk start, so the previous text in the
        # buffer cannot affect them.
        while start < end:
            cut_point = (
                strict_boundaries.find(1, start + min_offset, start + normal_offset) + 1
                or loose_boundaries.find(1, start + normal_offset, start + max_offset)
                + 1
                or start + max_offset
            )
            chunk = buffer[start : min(cut_point, end)]
            yield xxh3_64_intdigest(chunk) & _DIGEST_MASK | len(chunk)
            start = cut_point

    offsets = sizes_to_offsets([len(text) for text in texts]).tolist()
    return [
        sorted(set(iter_chunk_digests(start, end))) for start, end in pairwise(offsets)
    ]


def _compute_gear_hashes(content: bytes) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at each byte, vectorised by window doubling."""
    hashes = _GEAR_TABLE.take(np.frombuffer(content, np.uint8))
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes
