"""Pack documents into fixed-length training sequences by concatenating and splitting token ids.

The first pass materializes each document's token ids and its offset within its partition. Prefix
sums of the partition totals convert these to global offsets, which the second pass uses to split
at sequence boundaries. Neither text nor token ids are shuffled, and only the last sequence can be
incomplete.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.folders import to_absolute_path
from scorelake.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from scorelake.llm.batches import map_batches, slice_by_bytes, utf8
from scorelake.llm.tokens import word_encoder
from scorelake.operators.frames import broadcast_if_small, create_report_df
from scorelake.operators.scratch import materialize

_ENCODED_SCHEMA = "part int, doc_id long, before long, doc_tokens long, ids binary"
_PIECES_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    ids binary"""
_MAX_BATCH_BYTES = 3 * 2**20


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    separator_id: int,
    sequence_length: int = 2048
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, producing one row per piece.

    Returns ``doc_id``; ``start``, the piece's token offset in the document; ``length``;
    ``doc_tokens``; ``sequence_id``; ``offset`` in that sequence; and ``ids`` as little-endian
    32-bit integers.

    ``separator_id`` is appended to each document and is the only token of a null or empty text.
    Duplicate rows are packed each time. Documents are packed in the partition and row order of
    ``docs``; sort them first for a layout that does not depend on the input partitioning.

    Args:
        tokenizer_file: Path to a ``tokenizers`` library file that all executors can read.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    text = utf8(F.make_valid_utf8("text")).alias("text")
    texts_df = docs.select(F.col("doc_id").cast("long"), text)
    encode = partial(
        _encode_documents,
        tokenizer_file=to_absolute_path(tokenizer_file),
        separator_id=separator_id,
    )
    encoded_df = materialize(map_batches(texts_df, encode, _ENCODED_SCHEMA))

    partition_totals = dict(
        sorted(encoded_df.groupBy("part").sum("doc_tokens").collect())
    )
    prefix_sums = zip(
        partition_totals, accumulate(partition_totals.values(), initial=0)
    )
    offsets_df = create_report_df(docs.sparkSession, prefix_sums, "part int, base long")
    positioned_df = encoded_df.join(broadcast_if_small(offsets_df), "part").selectExpr(
        "doc_id", "base + before AS position", "ids"
    )
    return map_batches(
        positioned_df,
        partial(_split_at_sequence_boundaries, sequence_length=sequence_length),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, padded ``ids`` and ``boundaries`` for each sequence.

    A sequence whose length is a power of two already suits accelerators and is not padded.
    """
    piece_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(pad_id.to_bytes(4, "little"))
    padded_ids = F.call_function("rpad", ids, F.lit(4 * sequence_length), padding)
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], tokenizer_file: str, separator_id: int
) -> Iterator[tuple]:
    partition_id = TaskContext.get().partitionId()
    batch_offset = 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _MAX_BATCH_BYTES):
            ids, offsets = word_encoder(tokenizer_file).encode(batch["text"][row_slice])
            ids = np.insert(ids, offsets[1:], separator_id).astype("<u4", copy=False)
            offsets = offsets + np.arange(len(offsets))
            doc_ids = batch["doc_id"][row_slice]
            lengths = np.diff(offsets)
            partition_ids = np.full(len(lengths), partition_id, np.int32)
            yield partition_ids, doc_ids, batch_offset + offsets[
                :-1
            ], lengths, pack_binary(ids, offsets)
            batch_offset += len(ids)
    pa.default_memory_pool().release_unused()


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], sequence_length: int
) -> Iterator[tuple]:
    for input_batch in batches:
        for row_slice in slice_by_bytes(input_batch["ids"], _MAX_BATCH_BYTES):
            batch = input_batch[row_slice]
            id_bytes, offsets = unpack_binary(batch["ids"])
            doc_starts = batch["position"].to_numpy()
            doc_lengths = np.diff(offsets) // 4
            piece_counts = (
                (doc_starts + doc_lengths - 1) // sequence_length
                - doc_starts // sequence_length
                + 1
            )
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            sequence_ids = concat_ranges(doc_starts // sequence_length, piece_counts)
            starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
            lengths = (
                np.minimum(
                    (doc_starts + doc_lengths)[doc_indices],
                    (sequence_ids + 1) * sequence_length,
                )
                - starts
            )
            yield (
                batch["doc_id"].take(doc_indices),
                starts - doc_starts[doc_indices],
                lengths,
                doc_lengths[doc_indices],
                sequence_ids,
                starts % sequence_length,
                pack_binary(id_bytes, sizes_to_offsets(4 * lengths)),
            )
