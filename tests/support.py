"""Helpers for comparing results and for building small landing zones."""

import io
import os
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.folders import generate_unique_name
from scorelake.operators.frames import create_report_df
from scorelake.settings import Settings
from scorelake.sources.schemas import LANDED_SCHEMAS


def sample_dir(scale: str = "sf0.01") -> str:
    """Return the sample feed directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_isolated_settings() -> Settings:
    """Return settings with a run time at the end of 2024 and a unique, isolated environment."""
    return Settings(run_time="2025-01-01T00:00:00", environment=generate_unique_name())


def utc(iso_time: str) -> datetime:
    """Parse an ISO timestamp as UTC."""
    return datetime.fromisoformat(iso_time).replace(tzinfo=UTC)


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from the given rows."""
    return create_report_df(spark, rows, schema)


def landed_schema(dataset: str) -> pa.Schema:
    """Return the Arrow schema of a dataset's landing files."""
    return pq.read_schema(f"{sample_dir('sf0.001')}/{dataset}.parquet")


def make_teams() -> list[dict]:
    """Build 30 synthetic teams, starting at AAA, in two leagues of three divisions."""
    codes = [f"A{second}{third}" for second in "ABC" for third in "ABCDEFGHIJ"]
    return [
        {
            "abbrev": code,
            "name": f"{code} Club",
            "league": f"L{i % 2}",
            "division": f"D{i % 3}",
        }
        for i, code in enumerate(codes)
    ]


def write_landing_file(
    landing_dir: Path, dataset: str, rows: list[dict], part: str = "part"
) -> str:
    """Write one Parquet file and return the landing zone path. Omitted columns are null."""
    schema = landed_schema(dataset)
    assert all(row.keys() <= set(schema.names) for row in rows)
    dataset_dir = landing_dir / f"{dataset}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores names with a leading underscore, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), dataset_dir / "_unfinished")
    (dataset_dir / "_unfinished").replace(dataset_dir / f"{part}.parquet")
    return str(landing_dir)


def query_duckdb(sql: str, landing_dir: str) -> pa.Table:
    """Run a DuckDB query against the datasets in a landing zone."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for dataset in LANDED_SCHEMAS:
            path = Path(landing_dir, f"{dataset}.parquet")
            if path.exists():
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {dataset} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, in an order robust to rounding errors."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, within floating-point tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        ), f"{actual_row} != {expected_row}"


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain("formatted")``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def session_config(spark: SparkSession, config: dict[str, object]) -> Iterator[None]:
    """Temporarily override config options on the shared Spark session."""
    original_config = {option: spark.conf.get(option) for option in config}
    for option, value in config.items():
        spark.conf.set(option, value)
    try:
        yield
    finally:
        for option, value in original_config.items():
            spark.conf.set(option, value)


def with_failing_task(df: DataFrame) -> DataFrame:
    """Add a partition to ``df`` whose task raises an error, simulating a source failure."""
    error = F.raise_error("source broke off").cast(df.schema[0].dataType)
    failing_df = df.sparkSession.range(1, numPartitions=1).select(
        error.alias(df.columns[0])
    )
    return df.unionByName(failing_df, allowMissingColumns=True)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return non_float_key, [
        f"{value:+030.6f}" if isinstance(value, float) else "" for value in row
    ]


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
