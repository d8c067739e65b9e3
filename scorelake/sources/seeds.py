"""Read and write seeds: small, manually maintained CSV reference tables."""

from pyspark.sql import DataFrame, SparkSession

from scorelake.sources.landing import CSV_OPTIONS

# Preserve strings exactly: keep whitespace and treat empty fields as empty strings, not nulls.
_SEED_OPTIONS = {
    **CSV_OPTIONS,
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a seed CSV, failing on a header mismatch or malformed row."""
    return spark.read.options(**_SEED_OPTIONS, mode="FAILFAST").csv(path, schema)


def write_seed(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` as a new seed. ``output_dir`` must not already exist."""
    df.write.options(**_SEED_OPTIONS).csv(output_dir)
