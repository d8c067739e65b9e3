"""Tests for content-defined chunking and chunk set containment."""

import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from scorelake.llm.chunking import (
    ChunkingConfig,
    fingerprint_to_hex,
    containment,
    fingerprint,
    fingerprint_documents,
)
from tests.llm.corpus import documents, to_sorted_tuples, edge_case_rows, generate_prose
from tests.support import create_df, physical_plan


def reference_chunks(text: str | None) -> list[int]:
    """Chunk ``text`` byte by byte with the default settings, resetting the rolling hash per chunk."""
    content = (text or "").encode()
    chunks = set()
    start = 0
    rolling_hash = 0
    for end, byte in enumerate(content, 1):
        rolling_hash = (
            2 * rolling_hash + (xxh3_64_intdigest(bytes([byte])) >> 48)
        ) % 2**16
        size = end - start
        at_boundary = size >= 16 and rolling_hash >> (10 if size <= 48 else 12) == 0
        if at_boundary or size == 192 or end == len(content):
            chunks.add(xxh3_64_intdigest(content[start:end]) % 2**63 >> 12 << 12 | size)
            start, rolling_hash = end, 0
    return sorted(chunks)


def test_chunks_match_reference_rolling_hash(spark):
    result_df = fingerprint_documents(documents(spark, edge_case_rows()))
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        [(i, reference_chunks(text)) for i, text in edge_case_rows()]
    )


def test_containment_is_shift_resistant_and_length_weighted(spark):
    text = generate_prose(1, 2000)
    other_text = generate_prose(2, 2000)
    cases = [
        (text, text, 1, 1),
        (text, "Shifted by some bytes. " + text, 0.98, 1),
        (text, other_text + text + other_text, 0.97, 1),
        (other_text + text, text, 0.47, 0.53),
        (text, other_text, 0, 0),
        (None, "", 1, 1),
        ("", text, 0, 0),
        (text, None, 0, 0),
    ]
    pairs_df = create_df(
        spark, "part string, whole string, low double, high double", *cases
    )
    containment_col = containment(fingerprint("part"), fingerprint("whole"))
    for low, actual, high in pairs_df.select("low", containment_col, "high").collect():
        assert low <= actual <= high


def test_formats_fingerprint_as_hex(spark):
    chunks_df = create_df(spark, "chunks array<long>", ([0x1F, 0xAB << 48],), ([],))
    actual = to_sorted_tuples(chunks_df.select(fingerprint_to_hex(F.col("chunks"))))
    assert actual == [("",), ("000000000000001f00ab000000000000",)]


def test_fingerprinting_handles_empty_input_and_avoids_shuffle(spark):
    assert fingerprint_documents(documents(spark, [])).count() == 0
    docs_df = create_df(spark, "doc_id long, text string", (1, "a"))
    assert "Exchange" not in physical_plan(fingerprint_documents(docs_df))


def test_rejects_min_chunk_size_below_hash_window():
    with pytest.raises(ValueError):
        ChunkingConfig(min_bytes=8)
