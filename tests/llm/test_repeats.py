"""Tests for suffix arrays and exact substring deduplication."""

from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorelake.llm.anchors import find_anchor_runs
from scorelake.llm.arrays import sizes_to_offsets, concat_ranges
from scorelake.llm.queries import repeated_passages
from scorelake.llm.repeats import deduplicate_substrings
from scorelake.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    edge_case_rows,
    generate_prose,
    sample_rows,
)
from tests.support import sample_dir

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20, b"\0" * 9])
).map(b"".join)
PASSAGE = generate_prose(50, 40)
DOCS = [
    *(
        (i, f"{generate_prose(i, 20)} {PASSAGE} {generate_prose(-i - 100, 20)}")
        for i in range(10, 40)
    ),
    (1, "<" + "0123456789" * 5 + ">"),
    (2, "[" + ("0123456789" * 5)[:49] + "]"),
    (3, "(" + "0123456789" * 5 + ")"),
    (4, generate_prose(4, 30) * 3),
    (5, "a" * 20_000),
    (6, "é" + PASSAGE[:30]),
    (7, PASSAGE[30:70] + "è"),
    (8, generate_prose(911)),
    *edge_case_rows(),
]


def collect_as_tuples(df):
    return [
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in df.collect()
    ]


@settings(deadline=None, max_examples=300)
@given(st.binary() | REPETITIVE_BYTES)
def test_suffix_and_lcp_arrays_match_brute_force(content):
    text = np.frombuffer(content, np.uint8)
    suffix_array = build_suffix_array(text)
    suffixes = [content[start:] for start in suffix_array]
    assert suffixes == sorted(content[start:] for start in range(len(content)))
    expected_lcp = [
        min(50, len(commonprefix(pair))) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(text, suffix_array, 50).tolist() == expected_lcp


@settings(deadline=None)
@given(st.lists(REPETITIVE_BYTES, min_size=1, max_size=5), st.integers(1, 50))
def test_each_window_has_one_content_defined_anchor(texts, length):
    content = b"".join(texts)
    offsets = sizes_to_offsets(list(map(len, texts)))
    starts, run_lengths, anchors = find_anchor_runs(
        np.frombuffer(content, np.uint8), offsets, length
    )
    window_starts = concat_ranges(starts, run_lengths)
    anchor_by_window = {}
    assert (
        window_starts.tolist()
        == concat_ranges(offsets[:-1], (np.diff(offsets) - length + 1).clip(0)).tolist()
    )
    for start, anchor in zip(window_starts, np.repeat(anchors, run_lengths)):
        assert (
            anchor_by_window.setdefault(content[start : start + length], anchor)
            == anchor
        )


@pytest.mark.parametrize("options", [{}, {"crowd": 3, "shard_bytes": 25_000}])
def test_deduplication_matches_brute_force(spark, options):
    result_df = deduplicate_substrings(documents(spark, DOCS), **options)
    assert to_sorted_tuples(collect_as_tuples(result_df)) == to_sorted_tuples(
        remove_repeated_spans(DOCS, 50)
    )


def test_deduplicates_short_strings_with_dense_overlaps(spark):
    rng = Random(1)
    docs = [
        (i % 150, "".join(rng.choices("ab", k=rng.randrange(90)))) for i in range(200)
    ]
    result_df = deduplicate_substrings(documents(spark, docs), length=13, crowd=40)
    assert to_sorted_tuples(collect_as_tuples(result_df)) == to_sorted_tuples(
        remove_repeated_spans(docs, 13)
    )


def test_handles_empty_input(spark):
    assert deduplicate_substrings(documents(spark, [])).count() == 0


def test_sample_corpus_report_matches_brute_force(spark):
    reference_rows = remove_repeated_spans(
        sample_rows("documents", "doc_id", "text"), 50
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_rows
    ]
    assert to_sorted_tuples(
        repeated_passages(spark, sample_dir("sf0.001"))
    ) == to_sorted_tuples(expected)
