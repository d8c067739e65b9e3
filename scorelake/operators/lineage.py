"""Lineage columns that record the source and ingestion time of each bronze row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.operators.conform import normalize_types

LINEAGE_COLUMNS = ("ingested_at", "season", "source")


def add_lineage_columns(df: DataFrame, source: str, ingested_at: str) -> DataFrame:
    """Normalize column types and add the ingestion timestamp and source label."""
    return normalize_types(df).withColumns(
        {"ingested_at": F.lit(ingested_at), "source": F.lit(source)}
    )


def find_missing_lineage_columns(df: DataFrame) -> list[str]:
    """Return the lineage columns missing from ``df``, in alphabetical order."""
    return [column for column in LINEAGE_COLUMNS if column not in df.columns]
