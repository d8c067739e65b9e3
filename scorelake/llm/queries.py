"""Queries that run the operators on a corpus directory with production parameters.

The directory holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as ``<name>.parquet``.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.folders import to_absolute_path
from scorelake.llm.decontamination import find_contamination
from scorelake.llm.kneser_ney import score_documents, train_language_model
from scorelake.llm.line_quality import QualityModel, score_quality, train_quality_model
from scorelake.llm.packing import pack_documents
from scorelake.llm.repeats import deduplicate_substrings
from scorelake.llm.secret_examples import generate_synthetic_findings
from scorelake.llm.secret_scan import SecretModel, find_secrets, train_secret_model
from scorelake.llm.simhash import group_near_duplicates
from scorelake.llm.warc import read_archive, write_archive
from scorelake.operators.scratch import ScratchDir

# Favour recall: dropping a good document costs more than keeping a borderline one.
QUALITY_THRESHOLD = 0.3
_QUALITY_TEST_FOLD, _PERPLEXITY_TEST_FOLD = 0, 1
# Pages have no capture timestamp, and using the current time would make archives non-reproducible.
_UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{to_absolute_path(corpus_dir)}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, spans and benchmark items."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "spans",
    )


def leaked_secrets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the type and location of each document's secrets, along with its redacted text."""
    docs = read_table(spark, corpus_dir, "documents")
    return find_secrets(
        docs, build_secret_model(spark, corpus_dir), path="source"
    ).selectExpr(
        "doc_id",
        "n_candidates",
        "bigint(size(secrets)) AS n_secrets",
        "secrets",
        "redacted",
    )


def perplexities(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 80% of the corpus."""
    docs = read_table(spark, corpus_dir, "documents")
    is_held_out = _in_fold(_PERPLEXITY_TEST_FOLD)
    model = train_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    clusters_df = group_near_duplicates(read_table(spark, corpus_dir, "documents"))
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(
    spark: SparkSession, corpus_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, then read it back and return the record metadata.

    ``archive_dir`` defaults to a scratch directory that lasts for the lifetime of the application.
    """
    output_dir = archive_dir or ScratchDir(spark).folder
    write_archive(
        read_table(spark, corpus_dir, "pages"),
        output_dir,
        captured_at=_UNKNOWN_CAPTURE_TIME,
    )
    metadata_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return read_archive(spark, output_dir).select(
        *metadata_columns, "file", "record_id"
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return per-document substring deduplication statistics and a hash of the remaining text."""
    return deduplicate_substrings(
        read_table(spark, corpus_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    return pack_with_checksums(read_table(spark, corpus_dir, "documents")).drop("ids")


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_table(spark, corpus_dir, "documents")
    return score_quality(docs, build_quality_model(spark, corpus_dir)).select(
        "doc_id",
        _in_fold(_QUALITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        F.size(F.filter("good_lines", lambda is_good: ~is_good))
        .cast("long")
        .alias("n_bad_lines"),
    )


def build_quality_model(spark: SparkSession, corpus_dir: str) -> QualityModel:
    """Train a quality model on 80% of the labels, holding out the rest for evaluation."""
    labels = read_table(spark, corpus_dir, "labels").filter(
        ~_in_fold(_QUALITY_TEST_FOLD)
    )
    return train_quality_model(read_table(spark, corpus_dir, "documents"), labels)


def build_secret_model(spark: SparkSession, corpus_dir: str) -> SecretModel:
    """Train a secret detection model on synthetic findings, for a corpus with no labelled ones."""
    docs = read_table(spark, corpus_dir, "documents")
    return train_secret_model(generate_synthetic_findings(docs, path="source"))


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and add a CRC32 checksum of each piece's token ids.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return pack_documents(docs, tokenizer_file, separator_id=1).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _in_fold(fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)
