"""Access to a job's sources and sinks."""

import logging
from dataclasses import replace
from functools import cached_property

from pyspark.sql import SparkSession

from scorelake.errors import DataQualityError
from scorelake.folders import get_warehouse_dir
from scorelake.settings import DEFAULTS, Settings, default_run_time
from scorelake.sinks.iceberg import IcebergStore
from scorelake.sinks.jdbc import JdbcStore
from scorelake.sinks.store import PartitionedStore, Store
from scorelake.sinks.warehouse import Warehouse
from scorelake.sources.landing import LandingZone

_LOG = logging.getLogger(__name__)


class Lake:
    """The landing zone and data stores for one run, configured from its settings."""

    def __init__(
        self, spark: SparkSession, landing_dir: str, settings: Settings = DEFAULTS
    ):
        self.spark = spark
        self.run_time = settings.run_time or default_run_time()
        self.settings = replace(settings, run_time=self.run_time)
        self.landing = LandingZone(spark, landing_dir, settings.landing_format)

    @cached_property
    def warehouse(self) -> Warehouse:
        """Store for staging views, marts, features, models and logs."""
        root = (
            self.settings.warehouse_dir or f"{get_warehouse_dir(self.spark)}/scorelake"
        )
        return Warehouse(self.spark, root, self.settings.environment)

    @cached_property
    def bronze(self) -> PartitionedStore:
        """Store for season-partitioned feed copies: Iceberg if configured, else the warehouse."""
        if catalog := self.settings.iceberg_catalog:
            return IcebergStore(self.spark, catalog, self.settings.environment)
        return self.warehouse

    @cached_property
    def serving(self) -> Store:
        """Store for the ``raw_<sport>`` schemas: JDBC if configured, else the warehouse."""
        if catalog := self.settings.jdbc_catalog:
            return JdbcStore(self.spark, catalog, self.settings.environment)
        return self.warehouse

    def with_settings(self, **overrides: object) -> "Lake":
        """Return a new ``Lake`` for the same landing zone with the given settings overridden."""
        return Lake(
            self.spark, self.landing.folder, replace(self.settings, **overrides)
        )

    def warn(self, message: str) -> None:
        """Log a non-fatal data quality issue, or raise ``DataQualityError`` in strict mode."""
        if self.settings.strict:
            raise DataQualityError(message)
        _LOG.warning(message)
