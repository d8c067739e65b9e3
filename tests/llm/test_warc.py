"""Tests for WARC archive round trips, file layout and failure handling."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from scorelake.llm.files import publishing
from scorelake.llm.queries import archived_pages
from scorelake.llm.warc import read_archive, write_archive
from tests.llm.corpus import (
    to_sorted_tuples,
    generate_prose,
    sample_rows,
    with_clashing_columns,
)
from tests.support import with_failing_task, create_df, sample_dir

EDGE_CASE_PAGES = [
    (5, "https://a.example/later", "same"),
    (4, "https://z.example/first", "same"),
    (4, "https://z.example/first", "same"),
    (None, "https://a.example/", "same"),
    (2, None, None),
    (3, "https://a.example/é \r\nWARC-Type: forged", ""),
    (
        6,
        "https://a.example/tricky",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00中",
    ),
    (7, "https://a.example/long", generate_prose(7, 50_000)),
]
SKEWED_PAGES = [
    (i, f"https://hot.example/{i * 7 % 400:03}", generate_prose(i % 300))
    for i in range(400)
]


def pages(spark, rows, partitions=3):
    pages_df = create_df(spark, "page_id long, url string, html string", *rows)
    return with_clashing_columns(pages_df.repartition(partitions))


def write(pages_df, output_dir, **options):
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    return write_archive(
        pages_df, str(output_dir), captured_at=captured_at, min_shards=4, **options
    )


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_edge_case_pages_round_trip(spark, tmp_path):
    write(pages(spark, EDGE_CASE_PAGES), tmp_path)
    records = read_archive(spark, str(tmp_path)).collect()
    payloads_by_record_id = {record.record_id: record.payload for record in records}
    assert len(payloads_by_record_id) == len(EDGE_CASE_PAGES)
    actual = [
        (
            r.page_id,
            payloads_by_record_id[r.refers_to_record or r.record_id],
            r.payload_bytes,
            r.payload_digest,
        )
        for r in records
    ]
    expected = [
        (page_id, (html or "").encode(), digest(html))
        for page_id, _, html in EDGE_CASE_PAGES
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [(i, body, len(body), sha) for i, body, sha in expected]
    )
    revisits = [(r.page_id, r.refers_to) for r in records if r.record_type == "revisit"]
    assert to_sorted_tuples(revisits) == [(3, 2), (4, 4), (5, 4), (None, 4)]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    write(pages(spark, EDGE_CASE_PAGES), tmp_path, min_revisit_bytes=4)
    revisits_df = read_archive(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert to_sorted_tuples(revisits_df.select("page_id")) == [(4,), (5,), (None,)]


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path
):
    manifest, other_manifest = (
        sorted(
            write(
                pages(spark, rows, n), tmp_path / str(n), max_file_bytes=20_000
            ).collect()
        )
        for rows, n in [(SKEWED_PAGES, 1), (SKEWED_PAGES[::-1], 5)]
    )
    assert (
        manifest == other_manifest
        and len(manifest) > len({entry.shard for entry in manifest}) > 2
    )
    target_uris = []
    for entry in manifest:
        content = (tmp_path / "5" / entry.file).read_bytes()
        assert len(content) == entry.bytes <= 20_000
        assert hashlib.sha256(content).hexdigest() == entry.sha256
        lines = gzip.decompress(content).decode().split("\r\n")
        assert lines[:2] == ["WARC/1.1", "WARC-Type: warcinfo"]
        target_uris += [
            line.split()[1] for line in lines if line.startswith("WARC-Target-URI")
        ]
    assert target_uris == sorted(url for _, url, _ in SKEWED_PAGES)
    assert not list(tmp_path.rglob("*.open"))


def test_archive_is_committed_only_on_success(spark, tmp_path):
    with pytest.raises(Exception, match="source broke off"):
        write(with_failing_task(pages(spark, EDGE_CASE_PAGES)), tmp_path)
    assert not (tmp_path / "manifest").exists()
    (tmp_path / "pages-000009-00000.warc.gz").write_bytes(b"left by a lost attempt")
    write(pages(spark, EDGE_CASE_PAGES), tmp_path)
    assert read_archive(spark, str(tmp_path)).count() == len(EDGE_CASE_PAGES)
    with pytest.raises(FileExistsError):
        write(pages(spark, EDGE_CASE_PAGES), tmp_path)


def test_read_raises_on_corrupted_record(spark, tmp_path):
    (entry,) = write(pages(spark, EDGE_CASE_PAGES[:1]), tmp_path).collect()
    warc_path = tmp_path / entry.file
    # Deliberately corrupt the payload.
    warc_path.write_bytes(
        gzip.compress(gzip.decompress(warc_path.read_bytes()).replace(b"same", b"sane"))
    )
    with pytest.raises(PySparkException, match="damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_failed_write_leaves_published_file_unchanged(tmp_path):
    (tmp_path / "file").write_bytes(b"whole")
    with pytest.raises(RuntimeError), publishing(str(tmp_path / "file")) as sink:
        sink.write(b"half")
        raise RuntimeError
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]


def test_handles_empty_input(spark, tmp_path):
    assert write(pages(spark, []), tmp_path).count() == 0
    assert read_archive(spark, str(tmp_path)).count() == 0


def test_archives_sample_pages_as_response_records(spark):
    expected = [
        (page_id, len(html.encode()), digest(html), "response", None)
        for page_id, html in sample_rows("pages", "page_id", "html")
    ]
    result_df = archived_pages(spark, sample_dir("sf0.001")).drop("file", "record_id")
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)
