"""Write and read sharded WARC archives of web pages.

The same pages produce byte-identical files regardless of input partitioning. Each file gets its
final name only once fully written, and the archive is committed only when its manifest exists, so
a task or the whole job can be safely retried after a failure.
"""

import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.errors import DataQualityError
from scorelake.folders import (
    to_absolute_path,
    get_hadoop_fs_and_path,
    generate_unique_name,
)
from scorelake.llm.batches import map_batches, slice_by_bytes, utf8
from scorelake.llm.files import open_file, publishing
from scorelake.llm.sampling import find_range_partition, compute_range_boundaries
from scorelake.llm.warc_records import (
    Capture,
    build_warcinfo_record,
    build_page_record,
    parse_records,
)
from scorelake.operators.scratch import ScratchDir

_MANIFEST_SCHEMA = "file string, shard int, records long, bytes long, sha256 string"
_RECORDS_SCHEMA = """file string, page_id long, url string, record_id string, record_type string,
    payload_bytes long, payload_digest string, refers_to long, refers_to_record string,
    payload binary"""
_SORT_COLUMNS = ("url", "page_id", "content")
_HEADER_BYTES = 500
_MAX_BATCH_BYTES = 2**22


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    min_shards: int = 16,
    shard_bytes: int = 2**29,
    max_file_bytes: int = 10**8,
) -> DataFrame:
    """Write one WARC record per row, sorted by URL and page ID, and return the manifest.

    Payloads are deduplicated: the row with the smallest ``page_id`` becomes the response record
    and the rest, including exact duplicate rows, become revisit records. Null IDs sort last and
    ties are broken by URL. Null ``html`` is written as an empty payload and a null ``url`` as
    ``about:blank``. Characters not allowed in a header are percent-encoded. Empty input produces
    an empty manifest.

    Args:
        folder: Output directory on shared storage. Must not already contain an archive.
        captured_at: Capture timestamp for all records.
        min_revisit_bytes: Payloads smaller than this are always stored as responses.
        min_shards: Minimum number of URL ranges to write in parallel, given enough pages.
        shard_bytes: Target payload size per shard for large archives.
        max_file_bytes: Maximum compressed file size. Only a single-page file may exceed it.
    """
    spark = pages.sparkSession
    folder = to_absolute_path(folder)
    fs, manifest_path = get_hadoop_fs_and_path(spark, f"{folder}/manifest")
    if fs.exists(manifest_path):
        raise FileExistsError(f"{folder} holds an archive already.")
    fs.mkdirs(manifest_path.getParent())
    payloads_df = pages.select(
        F.col("url").cast("string"),
        F.col("page_id").cast("long"),
        F.unhex(F.sha2(utf8("html"), 256)).alias("content"),
        utf8("html").alias("payload"),
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_shard = partial(_write_shard, folder, date, min_revisit_bytes, max_file_bytes)
    staging_path = f"{folder}/manifest.{generate_unique_name()}.open"

    with ScratchDir(spark) as scratch:
        sizes_df = payloads_df.select(
            *_SORT_COLUMNS, (F.length("payload") + _HEADER_BYTES).alias("size")
        )
        index_df, totals = scratch.keep_measured(sizes_df, size=F.sum("size"))
        total_bytes = totals["size"] or 1
        range_key = F.struct("url", "page_id")
        num_shards = max(min_shards, total_bytes // shard_bytes)
        boundaries = compute_range_boundaries(
            index_df, range_key, F.col("size") / total_bytes, num_shards
        )
        # Sort each duplicate marker just before its page; a join would shuffle the payloads twice.
        sorted_df = (
            payloads_df.unionByName(
                _find_duplicate_originals(index_df, scratch), allowMissingColumns=True
            )
            .repartitionById(
                num_shards, find_range_partition(range_key, boundaries, num_shards)
            )
            .sortWithinPartitions(*_SORT_COLUMNS, F.isnull("original"))
        )
        map_batches(sorted_df, write_shard, _MANIFEST_SCHEMA).write.json(staging_path)
    if fs.exists(manifest_path) or not fs.rename(
        get_hadoop_fs_and_path(spark, staging_path)[1], manifest_path
    ):
        raise OSError(f"The manifest of {folder} could not be committed.")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive ``file`` with its ``shard``, ``records``, ``bytes`` and ``sha256``."""
    return spark.read.json(
        f"{to_absolute_path(folder)}/manifest", _MANIFEST_SCHEMA, mode="FAILFAST"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read each page's ``file`` and :class:`Record` fields, using one task per file.

    Files not listed in the manifest are ignored. Corrupt or missing records raise an error.
    """
    manifest_df = read_manifest(spark, folder)
    files_df = manifest_df.repartition(max(1, manifest_df.count()))
    return map_batches(
        files_df, partial(_read_files, to_absolute_path(folder)), _RECORDS_SCHEMA
    )


def _find_duplicate_originals(index_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return a marker row identifying the ``original`` of each page with a duplicated payload."""
    first_page = F.min(
        F.struct(F.isnull("page_id").alias("last"), "page_id", "url")
    ).dropFields("last")
    groups_df = index_df.groupBy("content").agg(
        first_page.alias("original"), F.count("*").alias("rows")
    )
    # Both sides are materialized, so Spark can split partitions skewed by a common payload.
    return index_df.join(scratch.keep(groups_df.filter("rows > 1")), "content").select(
        *_SORT_COLUMNS, "original"
    )


def _iter_gzip_members(
    batches: Iterator[pa.RecordBatch], date: str, min_bytes: int
) -> Iterator[bytes]:
    rows = (
        row
        for batch in batches
        for chunk in slice_by_bytes(batch["payload"], _MAX_BATCH_BYTES)
        for row in batch[chunk].to_pylist()
    )
    for (url, page_id, _), group in groupby(rows, itemgetter(*_SORT_COLUMNS)):
        original = Capture(page_id, url)
        copy_counter = count()
        for row in group:
            if row["original"]:
                original = Capture(**row["original"])
                continue
            page = Capture(page_id, url, next(copy_counter))
            payload = row["payload"]
            yield build_page_record(
                page, payload, original if len(payload) >= min_bytes else page, date
            )


def _write_shard(
    folder: str,
    date: str,
    min_revisit_bytes: int,
    max_file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[list]]:
    shard_id = TaskContext.get().partitionId()
    file_counter = count()
    members = _iter_gzip_members(batches, date, min_revisit_bytes)
    member = next(members, None)
    while member:
        file_name = f"pages-{shard_id:06}-{next(file_counter):05}.warc.gz"
        warcinfo = build_warcinfo_record(file_name, date)
        num_records = 0
        file_bytes = len(warcinfo)
        digest = hashlib.sha256(warcinfo)
        with publishing(f"{folder}/{file_name}") as sink:
            sink.write(warcinfo)
            while member and (
                not num_records or file_bytes + len(member) <= max_file_bytes
            ):
                sink.write(member)
                digest.update(member)
                num_records, file_bytes, member = (
                    num_records + 1,
                    file_bytes + len(member),
                    next(members, None),
                )
        yield [
            [file_name],
            [shard_id],
            [num_records],
            [file_bytes],
            [digest.hexdigest()],
        ]


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Iterator[tuple]]:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        buffer = []
        buffer_bytes = 0
        remaining = entry["records"]
        with open_file(f"{folder}/{entry['file']}") as source:
            stream = io.BufferedReader(pa.CompressedInputStream(source, "gzip"), 2**20)
            for record in parse_records(stream):
                buffer.append((entry["file"], *record))
                buffer_bytes, remaining = (
                    buffer_bytes + record.payload_bytes + _HEADER_BYTES,
                    remaining - 1,
                )
                if buffer_bytes > _MAX_BATCH_BYTES or not remaining:
                    yield zip(*buffer)
                    buffer, buffer_bytes = [], 0
        if remaining:
            raise DataQualityError(
                f"{entry['file']} does not hold {entry['records']} records."
            )
