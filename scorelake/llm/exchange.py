"""Shuffle very small records as compressed blocks.

An n-gram or anchor holds about four bytes of information, but costs about forty bytes and a
microsecond as a Spark row. To avoid this overhead, each task serializes the records for a shard
into a small Parquet block, and Spark shuffles one row per block.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

from scorelake.llm.arrays import ascending, group_indices_by_value
from scorelake.llm.batches import map_batches
from scorelake.operators.frames import create_report_df

BLOCKS_SCHEMA = "route int, block binary"
Blocks = tuple[list[int], list[bytes]]


@dataclass(frozen=True)
class Shard:
    """All blocks sent to one shard, in no particular order."""

    number: int
    name: str
    blocks: pa.ChunkedArray

    def tables(self) -> Iterator[pa.Table]:
        """Deserialize the records, yielding one Arrow table per block."""
        for block in self.blocks:
            yield pq.ParquetFile(pa.BufferReader(block.as_buffer())).read(
                use_threads=False
            )


@dataclass(frozen=True)
class Exchange:
    """A multi-hop shuffle that routes records to ``shards`` tasks.

    Each sender targets at most ``2 ** fan_out_bits`` tasks, so its blocks stay large regardless
    of the shard count. Each additional shuffle resolves ``fan_out_bits`` more bits of the shard ID.
    """

    shards: int
    fan_out_bits: int = 8

    def send(self, shard_ids: np.ndarray, records: pa.Table) -> Blocks:
        """Serialize records into :data:`BLOCKS_SCHEMA` rows routed to their shards.

        Must be called inside a Spark task. The first column must hold integers. It compresses
        best because blocks are sorted by it.
        """
        return self._deal(
            records.append_column("shard", pa.array(shard_ids, pa.int32())), hop=1
        )

    def receive(
        self,
        blocks_df: DataFrame,
        handler: Callable[[Shard], Iterable[Sequence]],
        output_schema: str,
        shard_names: Sequence[str] = (),
    ) -> DataFrame:
        """Shuffle the blocks and return the output of ``handler`` for every shard, even if empty."""
        hop = 1
        while unresolved_bits := self._open_bits(hop):
            hop += 1
            relay_df = blocks_df.repartitionById(
                -(-self.shards >> unresolved_bits) << unresolved_bits, "route"
            )
            blocks_df = map_batches(
                relay_df, partial(self._relay, hop=hop), BLOCKS_SCHEMA
            )

        def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterable[Sequence]:
            table = pa.Table.from_batches(batches)
            shard_id = table["route"][0].as_py()
            name = table["name"].drop_null()[0].as_py()
            return handler(Shard(shard_id, name, table["block"].drop_null()))

        shard_rows = enumerate(shard_names or [""] * self.shards)
        all_shards_df = create_report_df(
            blocks_df.sparkSession, shard_rows, "route int, name string"
        ).coalesce(1)
        combined_df = blocks_df.unionByName(all_shards_df, allowMissingColumns=True)
        return map_batches(
            combined_df.repartitionById(self.shards, "route"),
            process_shard,
            output_schema,
        )

    def _open_bits(self, hop: int) -> int:
        """Return how many low bits of the shard ID are unresolved after ``hop`` shuffles."""
        return max(0, (self.shards - 1).bit_length() - hop * self.fan_out_bits)

    def _deal(self, records: pa.Table, hop: int) -> Blocks:
        unresolved_bits = self._open_bits(hop)
        shard_prefixes = records["shard"].to_numpy() >> unresolved_bits
        salt = TaskContext.get().partitionId() % 2**unresolved_bits
        sort_keys = records[0].to_numpy()
        records = (
            records if unresolved_bits else records.drop_columns("shard")
        ).combine_chunks()
        routes, blocks = [], []
        for prefix, indices in group_indices_by_value(shard_prefixes):
            routes.append(prefix << unresolved_bits | salt)
            blocks.append(
                _serialize_records(
                    records.take(indices[ascending(sort_keys[indices])[1]])
                )
            )
        return routes, blocks

    def _relay(self, batches: Iterator[pa.RecordBatch], hop: int) -> Iterator[Blocks]:
        for batch in batches:
            tables = Shard(0, "", batch["block"]).tables()
            yield self._deal(
                pa.concat_tables(tables, promote_options="permissive"), hop
            )


def _serialize_records(records: pa.Table) -> bytes:
    sort_column, *other_int_columns = (
        field.name for field in records.schema if pa.types.is_integer(field.type)
    )
    encodings = {sort_column: "DELTA_BINARY_PACKED"} | dict.fromkeys(
        other_int_columns, "BYTE_STREAM_SPLIT"
    )
    sink = pa.BufferOutputStream()
    pq.write_table(
        records,
        sink,
        compression="zstd",
        column_encoding=encodings,
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()
