"""Run configuration: storage locations, input sources and the run timestamp."""

import os
from dataclasses import dataclass
from datetime import UTC, datetime


def utc_now() -> str:
    """Return the current UTC time as an ISO 8601 string without an offset."""
    return datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S.%f")


def default_run_time() -> str:
    """Return ``SCORELAKE_RUN_TIME`` if a scheduler has set it, otherwise the current UTC time."""
    return os.environ.get("SCORELAKE_RUN_TIME") or utc_now()


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Configuration shared by all jobs.

    Attributes:
        run_time: Run timestamp in UTC, as an ISO 8601 string without an offset. Used for
            ``ingested_at`` and as the reference time for freshness checks. Defaults to
            :func:`default_run_time`, evaluated when each job starts.
        warehouse_dir: Shared directory for tables, models and logs. Defaults to a location
            under ``spark.sql.warehouse.dir``.
        environment: Suffix for every namespace. For example, ``ci`` writes ``mlb_ci.batting``.
        from_stored: Build views, marts, reports and models from the layers stored by previous
            runs. Otherwise these jobs derive all their inputs from the landing files.
        strict: Fail on findings that would otherwise be logged as warnings.
        landing_format: File format of the feeds in the landing zone: parquet, json or csv.
        iceberg_catalog: Name of the session's Iceberg catalog for the bronze tables.
        jdbc_catalog: Name of the session's JDBC catalog for the serving schemas.
    """

    run_time: str | None = None
    warehouse_dir: str | None = None
    environment: str | None = None
    from_stored: bool = False
    strict: bool = False
    landing_format: str = "parquet"
    iceberg_catalog: str | None = None
    jdbc_catalog: str | None = None

    def __post_init__(self) -> None:
        if self.run_time and datetime.fromisoformat(self.run_time).tzinfo:
            raise ValueError(
                f"The run time {self.run_time} must be in UTC, without an offset."
            )


DEFAULTS = Settings()
