"""Tests for the array-based automaton, using brute-force search as the reference."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from scorelake.llm.arrays import sizes_to_offsets
from scorelake.llm.automaton import Automaton, sliding_windows


def build(patterns: list[list[int]]) -> tuple[Automaton, np.ndarray]:
    offsets = sizes_to_offsets([len(pattern) for pattern in patterns])
    return Automaton.build(
        np.array(sum(patterns, []), np.int32), offsets[:-1], np.diff(offsets)
    )


def find_matches(automaton: Automaton, text: list[int]) -> list[tuple]:
    return sorted(
        zip(*(column.tolist() for column in automaton.search(np.array(text, np.int32))))
    )


@settings(deadline=None)
@given(
    patterns=st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=6), max_size=8),
    passage=st.lists(st.integers(0, 3), max_size=40),
    times=st.sampled_from([1, 30]),
)
def test_finds_each_occurrence_exactly_once(patterns, passage, times):
    automaton, states = build(patterns)
    alphabet = {symbol for pattern in patterns for symbol in pattern}
    text = [symbol * (symbol in alphabet) for symbol in passage] * times
    expected = {
        (start, start + len(pattern), state)
        for pattern, state in zip(patterns, states.tolist())
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }
    assert find_matches(automaton, text) == sorted(expected)


def test_matches_pattern_longer_than_search_lane():
    pattern = [1, 2] * 300 + [3]
    automaton, (state,) = build([pattern])
    assert find_matches(automaton, [1, 2] * 50 + pattern + [1]) == [(100, 701, state)]


def test_sliding_windows_keeps_short_sequences_and_skips_empty_ones():
    windows = zip(
        *(column.tolist() for column in sliding_windows(sizes_to_offsets([4, 0, 2]), 3))
    )
    assert list(windows) == [(0, 0, 3), (0, 1, 3), (2, 4, 2)]
