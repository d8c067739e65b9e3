"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first, so deduplication cannot retain a low-quality copy over a good one.
Secrets are redacted after all text comparisons and before tokenization.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm import queries
from scorelake.llm.decontamination import drop_contaminated
from scorelake.llm.line_quality import drop_low_quality
from scorelake.llm.secret_scan import redact_secrets
from scorelake.llm.simhash import drop_near_duplicates
from scorelake.operators.scratch import ScratchDir, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model, including those with null or empty text."""
    model = queries.build_quality_model(spark, sf_dir)
    return drop_low_quality(docs, model, threshold=queries.QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact copies, near-duplicates and repeated rows, keeping the smallest ID."""
    return drop_near_duplicates(docs, shingle=3, max_distance=3)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` without dropping any documents."""
    redacted_df = redact_secrets(
        docs, queries.build_secret_model(spark, sf_dir), path="source"
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and return them as segments of packed 2048-token sequences."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_quotes),
    ("secrets", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory. An empty corpus yields no rows.

    Each stage is checkpointed to shared storage, so losing an executor recomputes only part of
    one stage.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchDir(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
