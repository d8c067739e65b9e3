"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Benchmark items and documents use the same normalisation: A-Z is lowercased, and text is split into
words on non-alphanumeric ASCII characters. The automaton's alphabet is the benchmark vocabulary,
and its patterns are the word n-grams of every item. It is built once, written to the shared folder
and memory-mapped, so workers on the same machine share one copy. Each document is scanned in a
single pass, and documents are never shuffled.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.folders import generate_unique_name
from scorelake.llm.arrays import (
    sizes_to_offsets,
    merge_spans,
    pack_binary,
    group_indices_by_value,
    concat_ranges,
)
from scorelake.llm.automaton import Automaton, sliding_windows
from scorelake.llm.batches import map_batches, map_texts, utf8
from scorelake.llm.files import distribute_to_executors, memory_map_arrays, write_arrays
from scorelake.operators.scratch import ScratchDir

_SPACE = ord(" ")
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else _SPACE for byte in range(256)
).lower()
_MAX_BATCH_BYTES = 2**22
_HITS_SCHEMA = """struct<n_words: bigint, n_hit: bigint, item_ids: array<string>,
    spans: array<struct<start: bigint, end: bigint>>>"""


def find_benchmark_hits(
    text: Column | str,
    benchmark_df: DataFrame,
    *,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    max_automaton_bytes: int = 2**24,
) -> Column:
    """Return a struct column describing a text's n-gram overlap with the benchmark.

    The struct contains ``n_words``; ``n_hit``, the number of words covered by a matching n-gram;
    the sorted ``item_ids`` as strings; and the ``spans`` of the matched words as zero-based,
    end-exclusive code point offsets into the original text.

    Null text has no words. Items with no words never match, items with a null ID match but are
    omitted from ``item_ids``, and duplicate items count once.

    Args:
        benchmark_df: Benchmark items with ``item_id`` and the ``fields`` columns, such as a
            question and its answer. N-grams never cross field boundaries.
        window: N-gram size in words. A shorter field is treated as a single n-gram.
        max_automaton_bytes: Bytes of item text compiled per task, which needs about 60 times as
            much memory. A larger benchmark is partitioned into multiple automata, each of which
            scans the normalised words.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    passages_df = benchmark_df.select(
        F.col("item_id").cast("string"),
        F.explode(F.array(*map(utf8, fields))).alias("passage"),
    )
    (total_bytes,) = passages_df.agg(F.sum(F.length("passage"))).first()
    partitioned_df = passages_df.repartition(
        (total_bytes or 0) // max_automaton_bytes + 1
    )
    folder = ScratchDir(benchmark_df.sparkSession).folder
    file_rows = map_batches(
        partitioned_df, partial(_compile_automaton, folder, window), "file string"
    ).collect()
    distribute_to_executors(benchmark_df.sparkSession, folder)
    scan = partial(_scan_texts, folder, [row.file for row in file_rows])
    return map_texts(scan, _HITS_SCHEMA, text, max_bytes=_MAX_BATCH_BYTES)


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, **options: object
) -> DataFrame:
    """Return ``doc_id`` and the :func:`find_benchmark_hits` fields for each row, keeping duplicates."""
    hits = find_benchmark_hits("text", benchmark_df, **options)
    return docs_df.select("doc_id", hits.alias("hits")).select("doc_id", "hits.*")


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options: object
) -> DataFrame:
    """Drop rows that contain any benchmark n-gram, preserving all columns."""
    return docs_df.filter(
        find_benchmark_hits("text", benchmark_df, **options)["n_hit"] == 0
    )


class _TokenizedTexts:
    """The concatenated, normalised words of a batch of texts, with their original offsets."""

    def __init__(self, texts: list[bytes]):
        self._joined = b" ".join(texts)
        normalized = np.frombuffer(
            self._joined.translate(_NORMALIZATION_TABLE), np.uint8
        )
        in_word = normalized != _SPACE
        word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        self._starts = word_boundaries[::2]
        self._ends = word_boundaries[1::2]
        self._text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        self.values = pack_binary(
            normalized[in_word], sizes_to_offsets(self._ends - self._starts)
        )
        self.bounds = np.searchsorted(self._starts, self._text_starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def spans(
        self, text_idx: int, starts: np.ndarray, ends: np.ndarray
    ) -> list[tuple[int, int]]:
        """Convert word index ranges to code point spans within one text."""
        offsets = np.array([self._starts[starts], self._ends[ends - 1]])
        spans = self._code_points(offsets) - self._code_points(
            self._text_starts[text_idx]
        )
        return list(zip(*spans.tolist()))

    def _code_points(self, offsets: np.ndarray) -> np.ndarray:
        return offsets - np.searchsorted(self._continuation_bytes, offsets)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self._joined, np.uint8) & 0xC0 == 0x80)


@dataclass(frozen=True)
class _BenchmarkMatches:
    """Word index ranges of the n-grams matched in one text, and their benchmark item IDs."""

    firsts: np.ndarray
    ends: np.ndarray
    item_ids: list[str]


def _compile_automaton(
    folder: str, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Build and write one partition's automaton, vocabulary and pattern-to-passage mapping."""
    if not (batches := list(batches)):
        return
    passages = pa.Table.from_batches(batches)
    words = _TokenizedTexts(passages["passage"].to_pylist())
    encoded = words.values.dictionary_encode()
    passage_indices, starts, sizes = sliding_windows(words.bounds, window)
    automaton, patterns = Automaton.build(encoded.indices.to_numpy() + 1, starts, sizes)
    order = np.argsort(patterns)
    filename = f"{generate_unique_name()}.arrow"
    arrays = automaton._asdict() | {
        "vocabulary": encoded.dictionary,
        "patterns": patterns[order].astype(np.uint32),
        "owners": passage_indices[order].astype(np.uint32),
        "item_ids": passages["item_id"].combine_chunks(),
    }
    write_arrays(folder, filename, arrays)
    yield [[filename]]


def _find_matches(
    arrays: dict[str, pa.Array], words: _TokenizedTexts
) -> Iterator[tuple[int, _BenchmarkMatches]]:
    automaton = Automaton(*(arrays[name].to_numpy() for name in Automaton._fields))
    patterns = arrays["patterns"].to_numpy()
    passage_indices = arrays["owners"].to_numpy()
    symbols = pc.index_in(words.values, value_set=arrays["vocabulary"]).fill_null(-1)
    starts, ends, matched_patterns = automaton.search(symbols.to_numpy() + 1)
    text_indices = words.text_of(starts)
    same_text_matches = np.flatnonzero(text_indices == words.text_of(ends - 1))
    for text_idx, indices in group_indices_by_value(text_indices[same_text_matches]):
        matches = same_text_matches[indices]
        unique_patterns = np.unique(matched_patterns[matches])
        low, high = (
            np.searchsorted(patterns, unique_patterns, side)
            for side in ("left", "right")
        )
        item_ids = arrays["item_ids"].take(
            np.unique(passage_indices[concat_ranges(low, high - low)])
        )
        yield text_idx, _BenchmarkMatches(
            starts[matches], ends[matches], item_ids.drop_null().to_pylist()
        )


def _scan_texts(folder: str, files: list[str], texts: list[bytes]) -> list[tuple]:
    words = _TokenizedTexts(texts)
    matches_by_text = {}
    for filename in files:
        for text_idx, matches in _find_matches(
            memory_map_arrays(folder, filename), words
        ):
            matches_by_text.setdefault(text_idx, []).append(matches)

    hits = [(0, [], [])] * len(texts)
    for text_idx, results in matches_by_text.items():
        starts, ends = merge_spans(
            *np.hstack([(result.firsts, result.ends) for result in results])
        )
        item_ids = sorted(
            {item_id for result in results for item_id in result.item_ids}
        )
        hits[text_idx] = (
            int((ends - starts).sum()),
            item_ids,
            words.spans(text_idx, starts, ends),
        )
    return [
        (word_count, *hit)
        for word_count, hit in zip(np.diff(words.bounds).tolist(), hits)
    ]
