"""Deduplicate exact substrings across documents using suffix arrays.

A suffix array of the whole corpus is too large for one task. However, only suffixes with a common
prefix need to be compared, and these have the same anchor. The job therefore runs in four stages:

1. Count the anchors. A text segment whose anchor occurs only once cannot be a duplicate.
2. Split the remaining segments into short chunks and shuffle them by anchor.
3. Sort the suffixes in each shard. Adjacent suffixes with a long common prefix share a substring,
   and every occurrence outside the first document is a duplicate.
4. Shuffle the duplicate spans by source file and remove them from the text.

The texts are written once to the shared scratch directory, which gives each byte a stable offset
that survives executor loss. Full documents are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from scorelake.llm.anchors import find_anchor_runs
from scorelake.llm.arrays import (
    merge_spans,
    group_indices_by_value,
    concat_ranges,
    unpack_binary,
)
from scorelake.llm.batches import map_batches, slice_by_bytes, utf8
from scorelake.llm.exchange import BLOCKS_SCHEMA, Blocks, Exchange, Shard
from scorelake.llm.files import open_file, publishing
from scorelake.llm.suffix_array import build_lcp_array, build_suffix_array
from scorelake.operators.frames import create_report_df
from scorelake.operators.scratch import ScratchDir

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
_INT64_MAX = np.iinfo(np.int64).max
_DOCS_PER_FILE = 10_000
_MAX_BATCH_BYTES = 6 * 2**20
_WINDOWS_PER_PIECE = 64
_PIECES_PER_BATCH = 2**18
_SUFFIXES_PER_BATCH = 2**18


def deduplicate_substrings(
    docs: DataFrame, *, length: int = 50, shard_bytes: int = 2**24, crowd: int = 10_000
) -> DataFrame:
    """Remove every ``length``-byte window that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes`` of the UTF-8 text, the maximal removed
    ``spans`` as zero-based, end-exclusive byte offsets, and the ``kept`` bytes. Removing a span may
    split a multi-byte character, which ``make_valid_utf8`` can repair. Duplicates are detected on
    the original input and never cross document boundaries.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and null ids sort last.

    Args:
        shard_bytes: Input bytes per sorting task. Each task receives about six times the size of
            the duplicated portion of that input.
        crowd: Hot key threshold. Windows of anchors that occur more often are partitioned
            individually, so a phrase that appears in many different contexts does not cause skew.
    """
    if length < 1:
        raise ValueError("A repeat must be at least one byte long.")
    spark = docs.sparkSession
    observation = Observation()
    texts = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    texts = texts.observe(observation, F.sum(F.length("text")).alias("bytes"))
    files = ScratchDir(spark).keep_files(texts, maxRecordsPerFile=_DOCS_PER_FILE)
    num_shards = max(
        spark.sparkContext.defaultParallelism,
        (observation.get["bytes"] or 0) // shard_bytes,
    )
    by_anchor = Exchange(num_shards)
    by_file = Exchange(len(files))
    stages = _DeduplicationStages(length, crowd, by_anchor, by_file)

    manifest = create_report_df(spark, enumerate(files), "number int, file string")
    anchors = map_batches(
        manifest.repartitionById(len(files), "number"),
        stages.list_anchors,
        BLOCKS_SCHEMA,
    )
    shared_anchors = by_anchor.receive(anchors, stages.count_anchors, BLOCKS_SCHEMA)
    chunks = by_file.receive(shared_anchors, stages.cut_pieces, BLOCKS_SCHEMA, files)
    spans = by_anchor.receive(chunks, stages.sort_suffixes, BLOCKS_SCHEMA)
    return by_file.receive(spans, _remove_duplicate_spans, _RESULT_SCHEMA, files)


class _DocumentBatch(NamedTuple):
    """A batch of documents starting at byte ``offset`` of their file's concatenated text."""

    doc_ids: pa.Array
    content: np.ndarray
    bounds: np.ndarray
    offset: int


@dataclass(frozen=True)
class _DeduplicationStages:
    length: int
    crowd: int
    by_anchor: Exchange
    by_file: Exchange

    def list_anchors(self, manifest: Iterator[pa.RecordBatch]) -> Iterator[Blocks]:
        for entry in pa.Table.from_batches(manifest).to_pylist():
            for batch in _runs(entry["file"]):
                anchors = find_anchor_runs(
                    batch.content, batch.bounds, self.length
                ).anchors
                keys, counts = np.unique_counts(self._keys(anchors))
                file_ids = np.full(len(keys), entry["number"], np.int32)
                records = pa.table(
                    {"key": keys, "count": counts.astype(np.int32), "file": file_ids}
                )
                yield self.by_anchor.send(keys >> 32, records)

    def count_anchors(self, shard: Shard) -> Iterator[Blocks]:
        """Send anchors that occur more than once back to their source files, flagging hot keys."""
        keys, counts, file_ids = _read_shard_columns(shard, "key", "count", "file")
        codes, _ = pd.factorize(keys)
        totals = np.bincount(codes, counts)[codes]
        shared_idx = np.flatnonzero(totals > 1)
        records = pa.table(
            {"key": keys[shared_idx], "crowded": totals[shared_idx] > self.crowd}
        )
        yield self.by_file.send(file_ids[shared_idx], records)

    def cut_pieces(self, file: Shard) -> Iterator[Blocks]:
        """Emit each distinct chunk once per batch, under the smallest document id containing it.

        Occurrences in other documents are known duplicates, so their spans are written to a
        sidecar file for the final stage.
        """
        duplicate_spans = [np.zeros((2, 0), np.int64)]
        for batch, starts, ends, keys in self._pieces(file):
            content, code_by_chunk = batch.content.tobytes(), {}
            occurrences = map(
                content.__getitem__, map(slice, starts.tolist(), ends.tolist())
            )
            codes = np.array(
                [
                    code_by_chunk.setdefault(chunk, len(code_by_chunk))
                    for chunk in occurrences
                ]
            )
            chunks = list(code_by_chunk)
            doc_ids = batch.doc_ids.fill_null(_INT64_MAX).to_numpy()
            owner_ids = doc_ids[np.searchsorted(batch.bounds, starts, side="right") - 1]
            min_owner_ids = _min_by_group(owner_ids, codes)
            is_duplicate = owner_ids > min_owner_ids[codes]
            duplicate_spans.append(
                np.add(
                    merge_spans(starts[is_duplicate], ends[is_duplicate]), batch.offset
                )
            )

            keys = _min_by_group(keys, codes)
            hot_idx = np.flatnonzero(keys < 0)
            hashes = np.array(
                [xxh3_64_intdigest(chunks[i]) for i in hot_idx], np.uint64
            )
            keys[hot_idx] = self._keys(hashes)
            codes = codes[~is_duplicate]
            starts = starts[~is_duplicate] + batch.offset
            order = np.argsort(codes)
            list_offsets = np.searchsorted(codes[order], np.arange(len(chunks) + 1))
            records = {
                "lane": (keys % 2**12).astype(np.int32),
                "piece": pa.array(chunks, pa.binary()),
                "owner": min_owner_ids,
                "file": np.full(len(chunks), file.number, np.int32),
                "starts": pa.ListArray.from_arrays(list_offsets, starts[order]),
            }
            yield self.by_anchor.send(keys >> 32, pa.table(records))
        with publishing(f"{file.name}.spans") as sink:
            sink.write(np.concatenate(duplicate_spans, axis=1).tobytes())

    def sort_suffixes(self, shard: Shard) -> Iterator[Blocks]:
        """Find a shard's duplicate spans, building one small suffix array per bucket of anchors."""
        if tables := list(shard.tables()):
            records = pa.concat_tables(tables).combine_chunks()
            buckets = records["lane"].to_numpy() % (
                records["piece"].nbytes // _SUFFIXES_PER_BATCH + 1
            )
            spans = pa.concat_tables(
                self._repeated_spans(records.take(indices))
                for _, indices in group_indices_by_value(buckets)
            )
            yield self.by_file.send(
                spans["file"].to_numpy(), spans.drop_columns("file")
            )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Pack a shard id and 32 hash bits into each key. Collisions only cause extra work."""
        return (
            (hashes >> 32) * self.by_anchor.shards >> 32 << 32 | hashes % 2**32
        ).view(np.int64)

    def _pieces(
        self, file: Shard
    ) -> Iterator[tuple[_DocumentBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the batch, starts, ends and keys of chunks with shared anchors. Hot keys are -1."""
        keys, is_hot = _read_shard_columns(file, "key", "crowded")
        codes, shared_keys = pd.Index(keys).factorize()
        hot_key_mask = _min_by_group(is_hot.astype(np.int64), codes) > 0
        for batch in _runs(file.name):
            starts, num_windows, anchors = find_anchor_runs(
                batch.content, batch.bounds, self.length
            )
            keys = self._keys(anchors)
            key_idx = shared_keys.get_indexer(keys)
            matched = np.flatnonzero(key_idx >= 0)
            starts = starts[matched]
            num_windows = num_windows[matched]
            is_hot = hot_key_mask[key_idx[matched]]
            keys = np.where(is_hot, -1, keys[matched])
            strides = np.where(is_hot, 1, _WINDOWS_PER_PIECE)
            num_chunks = -(-num_windows // strides)
            for _, selected_runs in group_indices_by_value(
                np.cumsum(num_chunks) // _PIECES_PER_BATCH
            ):
                run_idx = np.repeat(selected_runs, num_chunks[selected_runs])
                offsets = concat_ranges(0, num_chunks[selected_runs]) * strides[run_idx]
                ends = (
                    np.minimum(offsets + strides[run_idx], num_windows[run_idx])
                    + self.length
                    - 1
                )
                yield batch, starts[run_idx] + offsets, starts[run_idx] + ends, keys[
                    run_idx
                ]

    def _repeated_spans(self, records: pa.Table) -> pa.Table:
        """Return the start, size and file of each run of windows also found under a smaller id."""
        chunks = records["piece"].combine_chunks().dictionary_encode()
        codes = chunks.indices.to_numpy()
        owner_ids = records["owner"].to_numpy()
        text, bounds = unpack_binary(chunks.dictionary)
        min_owner_ids = _min_owner_per_window(
            text, bounds, _min_by_group(owner_ids, codes), self.length
        )

        num_windows = np.diff(bounds)[codes] - self.length + 1
        row_idx = np.repeat(np.arange(len(codes)), num_windows)
        offsets = concat_ranges(0, num_windows)
        duplicates = np.flatnonzero(
            min_owner_ids[concat_ranges(bounds[codes], num_windows)]
            < owner_ids[row_idx]
        )
        is_run_start = (np.diff(duplicates, prepend=-2) > 1) | (
            offsets[duplicates] == 0
        )
        first_idx = duplicates[is_run_start]
        last_idx = duplicates[np.roll(is_run_start, -1)]

        chunk_starts = records["starts"].combine_chunks().take(row_idx[first_idx])
        span_idx = chunk_starts.value_parent_indices().to_numpy()
        return pa.table(
            {
                "start": chunk_starts.flatten().to_numpy()
                + offsets[first_idx][span_idx],
                "size": (last_idx - first_idx + self.length)[span_idx],
                "file": records["file"].take(row_idx[first_idx][span_idx]),
            }
        )


def _min_owner_per_window(
    text: np.ndarray, bounds: np.ndarray, owner_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return, for the window at each position, the smallest owner id of any chunk containing it."""
    num_windows = np.diff(bounds) - length + 1
    window_owners = np.full(len(text), _INT64_MAX)
    window_owners[concat_ranges(bounds[:-1], num_windows)] = np.repeat(
        owner_ids, num_windows
    )
    suffixes = build_suffix_array(text)
    group_ids = np.cumsum(build_lcp_array(text, suffixes, length) < length) - 1
    window_owners[suffixes] = _min_by_group(window_owners[suffixes], group_ids)[
        group_ids
    ]
    return window_owners


def _remove_duplicate_spans(file: Shard) -> Iterator[tuple]:
    with open_file(f"{file.name}.spans") as source:
        starts, ends = np.frombuffer(source.read(), np.int64).reshape(2, -1)
    shuffled_starts, sizes = _read_shard_columns(file, "start", "size")
    starts, ends = merge_spans(
        np.append(starts, shuffled_starts), np.append(ends, shuffled_starts + sizes)
    )
    for batch in _runs(file.name):
        bounds = (batch.bounds + batch.offset).tolist()
        lo_indices = np.searchsorted(ends, bounds[:-1], side="right").tolist()
        hi_indices = np.searchsorted(starts, bounds[1:]).tolist()
        removed_spans, deduplicated_texts = [], []
        for doc_start, doc_end, lo, hi in zip(
            bounds, bounds[1:], lo_indices, hi_indices
        ):
            text = batch.content[
                doc_start - batch.offset : doc_end - batch.offset
            ].tobytes()
            overlaps = zip(starts[lo:hi].tolist(), ends[lo:hi].tolist()) if text else ()
            spans = [
                (max(start, doc_start) - doc_start, min(end, doc_end) - doc_start)
                for start, end in overlaps
            ]
            offsets = [0, *(offset for span in spans for offset in span), len(text)]
            removed_spans.append(spans)
            deduplicated_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
                )
            )
        yield batch.doc_ids, np.diff(batch.bounds), removed_spans, deduplicated_texts


def _runs(file: str) -> Iterator[_DocumentBatch]:
    offset = 0
    with open_file(file) as source:
        reader = pq.ParquetFile(source, buffer_size=2**20, pre_buffer=False)
        for batch in reader.iter_batches(_DOCS_PER_FILE // 2, use_threads=False):
            for row_slice in slice_by_bytes(batch["text"], _MAX_BATCH_BYTES):
                content, bounds = unpack_binary(batch["text"][row_slice])
                yield _DocumentBatch(
                    batch["doc_id"][row_slice], content, bounds, offset
                )
                offset += len(content)


def _read_shard_columns(shard: Shard, *names: str) -> list[np.ndarray]:
    if tables := list(shard.tables()):
        return [
            column.to_numpy()
            for column in pa.concat_tables(tables).select(names).columns
        ]
    return [np.zeros(0, np.int64) for _ in names]


def _min_by_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the minimum value of each group. Group ids are zero-based."""
    min_values = np.full(group_ids.max(initial=-1) + 1, _INT64_MAX)
    np.minimum.at(min_values, group_ids, values)
    return min_values
