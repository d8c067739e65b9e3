"""An Aho-Corasick automaton (1975) in flat arrays that processes can memory-map from one file.

Symbols are numbered from 1, and 0 represents any symbol that occurs in no pattern. State 0 is the
root, from which symbol ``s`` transitions to state ``s``. Deeper states are numbered breadth-first,
ordered by parent and symbol, so a single sorted array of edges encodes the whole trie.
"""

from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from scorelake.llm.arrays import concat_ranges

_SYMBOL_BITS = 32
_LANE_SIZE = 256


class Automaton(NamedTuple):
    """A multi-pattern matcher that uses 16 bytes per state.

    Attributes:
        edges: Each state's parent and incoming symbol, packed into one integer, in ascending order.
        fallbacks: Failure links, pointing to each state's longest proper suffix in the trie.
        outputs: Output links, pointing to each state's longest suffix that is a pattern (possibly
            the state itself), or 0 if there is none.
        levels: The first state at each depth, starting from depth 1.
    """

    edges: np.ndarray
    fallbacks: np.ndarray
    outputs: np.ndarray
    levels: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[Self, np.ndarray]:
        """Return the automaton for non-empty slices of ``symbols`` and each slice's final state."""
        num_states = int(symbols.max(initial=0)) + 1
        capacity = num_states + int((sizes - 1).sum())
        edges, fallbacks, outputs = (
            np.zeros(capacity, dtype) for dtype in ("i8", "u4", "u4")
        )
        edges[:num_states] = np.arange(num_states)
        pattern_states = symbols[starts].astype(np.int64)
        levels = [1]
        for depth in range(1, int(sizes.max(initial=0))):
            active = np.flatnonzero(sizes > depth)
            edge_keys = (
                pattern_states[active] << _SYMBOL_BITS | symbols[starts[active] + depth]
            )
            new_edges, inverse_indices = np.unique_inverse(edge_keys)
            parents, last_symbols = np.divmod(new_edges, 2**_SYMBOL_BITS)
            partial_automaton = cls(
                edges[:num_states], fallbacks, outputs, np.array(levels)
            )
            level = slice(num_states, num_states + len(new_edges))
            edges[level], fallbacks[level] = new_edges, partial_automaton.step(
                fallbacks[parents], last_symbols
            )
            pattern_states[active] = num_states + inverse_indices
            levels.append(num_states)
            num_states += len(new_edges)

        outputs[pattern_states] = pattern_states
        for start, end in zip(levels, [*levels[1:], num_states]):
            non_final_states = start + np.flatnonzero(outputs[start:end] == 0)
            outputs[non_final_states] = outputs[fallbacks[non_final_states]]
        return (
            cls(
                edges[:num_states],
                fallbacks[:num_states],
                outputs[:num_states],
                np.array(levels),
            ),
            pattern_states,
        )

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by its symbol, following failure links until an edge matches."""
        next_states = symbols.astype(np.int64)
        pending = np.flatnonzero((states > 0) & (symbols > 0))
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) << _SYMBOL_BITS | symbols[pending]
            children = np.searchsorted(self.edges, edge_keys)
            has_edge = self.edges.take(children, mode="clip") == edge_keys
            next_states[pending[has_edge]] = children[has_edge]
            states = self.fallbacks[states]
            unresolved = ~has_edge & (states > 0)
            pending = pending[unresolved]
            states = states[unresolved]
        return next_states

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and pattern state of every match, sorted by end offset."""
        pattern_states = self.outputs[self._walk(symbols)]
        ends = np.flatnonzero(pattern_states)
        matches = [(ends + 1, pattern_states[ends])]
        while len(matches[-1][0]):
            ends, pattern_states = matches[-1]
            suffix_states = self.outputs[self.fallbacks[pattern_states]]
            matches.append((ends[suffix_states > 0], suffix_states[suffix_states > 0]))
        ends, pattern_states = map(np.concatenate, zip(*matches))
        order = np.argsort(ends, kind="stable")
        ends = ends[order]
        pattern_states = pattern_states[order]
        return (
            ends - np.searchsorted(self.levels, pattern_states, side="right"),
            ends,
            pattern_states,
        )

    def _walk(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol.

        The trie depth bounds how many symbols a state depends on. The scan is therefore vectorized
        across lanes, each starting from the root with enough overlap to recover the correct state.
        """
        overlap = len(self.levels) - 1
        padded = np.pad(symbols, (overlap, _LANE_SIZE - len(symbols) % _LANE_SIZE))
        lanes = sliding_window_view(padded, overlap + _LANE_SIZE)[::_LANE_SIZE]
        states = np.zeros((overlap + _LANE_SIZE + 1, len(lanes)), np.uint32)
        for i, column in enumerate(np.ascontiguousarray(lanes.T)):
            states[i + 1] = self.step(states[i], column)
        return states[-_LANE_SIZE:].T.ravel()[: len(symbols)]


def sliding_windows(
    offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sequence index, start and length of each sliding window of ``size`` symbols.

    Sequences are delimited by ``offsets``. A sequence shorter than ``size`` yields a single window,
    and an empty sequence yields none.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - size + 1, lengths > 0)
    seq_indices = np.repeat(np.arange(len(lengths)), counts)
    return (
        seq_indices,
        concat_ranges(offsets[:-1], counts),
        np.minimum(lengths, size)[seq_indices],
    )
