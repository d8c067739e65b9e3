"""Base interfaces for reading and writing catalog tables."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.folders import generate_unique_name
from scorelake.functions.quoting import validate_identifier


@dataclass(frozen=True)
class WriteResult:
    """The outcome of a write."""

    row_count: int
    skipped: bool = False

    @property
    def status(self) -> str:
        """The write status: ``written`` or ``skipped``."""
        return "skipped" if self.skipped else "written"


SKIPPED_WRITE = WriteResult(0, skipped=True)
_NAMESPACE_CREATION_LOCK = Lock()


class Store(ABC):
    """Base class for accessing the tables of a Spark catalog, addressed as ``namespace.table``."""

    def __init__(
        self, spark: SparkSession, catalog: str, environment: str | None = None
    ):
        self.spark = spark
        self.catalog = validate_identifier(catalog)
        self._suffix = f"_{validate_identifier(environment)}" if environment else ""

    def namespace_name(self, namespace: str) -> str:
        """Return the fully qualified namespace name for this catalog and environment."""
        return f"{self.catalog}.{validate_identifier(namespace)}{self._suffix}"

    def name(self, table: str) -> str:
        """Return the fully qualified table name for this catalog and environment."""
        namespace, short_name = split_table_name(table)
        return f"{self.namespace_name(namespace)}.{short_name}"

    def relation(self, table: str) -> str:
        """Return the FROM clause expression for reading ``table`` in parallel."""
        return self.name(table)

    def exists(self, table: str) -> bool:
        """Return whether ``table`` exists in the catalog."""
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        """Read ``table`` as a DataFrame."""
        return self.spark.table(self.name(table))

    def create_namespace(self, namespace: str) -> None:
        """Create ``namespace`` if missing, under a lock as databases reject concurrent creation."""
        with _NAMESPACE_CREATION_LOCK:
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.namespace_name(namespace)}"
            )

    @abstractmethod
    def replace(
        self, df: DataFrame, table: str, partition_by: str | None = None
    ) -> WriteResult:
        """Create or replace ``table``, partitioned if the store supports it.

        A failed write leaves the existing table intact.
        """

    def store(self, df: DataFrame, table: str) -> DataFrame:
        """Replace ``table`` with ``df`` and return a DataFrame that reads the written table."""
        self.replace(df, table)
        return self.read(table)

    def _swap_in(self, staging_table: str, table: str) -> None:
        """Rename ``staging_table`` to ``table``, dropping the existing table only on success."""
        if not self.exists(table):
            self._rename(staging_table, table)
            return
        backup_table = temp_table_name(table)
        self._rename(table, backup_table)
        try:
            self._rename(staging_table, table)
        except BaseException:
            self._rename(backup_table, table)
            raise
        self.spark.sql(f"DROP TABLE {self.name(backup_table)}")

    def _rename(self, table: str, new_name: str) -> None:
        name_without_catalog = self.name(new_name).removeprefix(f"{self.catalog}.")
        self.spark.sql(
            f"ALTER TABLE {self.name(table)} RENAME TO {name_without_catalog}"
        )


class PartitionedStore(Store):
    """A store whose tables can be partitioned by an integer column."""

    @abstractmethod
    def replace(
        self,
        df: DataFrame,
        table: str,
        partition_by: str | None = None,
        skip_empty: bool = False,
    ) -> WriteResult:
        """Create or replace ``table``. With ``skip_empty``, skip the write if ``df`` is empty."""

    @abstractmethod
    def replace_partitions(
        self, df: DataFrame, table: str, partition_by: str
    ) -> WriteResult:
        """Overwrite the partitions present in ``df`` and leave the others untouched."""

    @abstractmethod
    def append(
        self, df: DataFrame, table: str, partition_by: str | None = None
    ) -> None:
        """Append ``df`` to ``table``, creating the table if it does not exist."""

    @abstractmethod
    def partitions(self, table: str, column: str) -> set[int | None]:
        """Return the partition values, or an empty set if not partitioned by ``column``."""


def split_table_name(table: str) -> tuple[str, str]:
    """Split ``namespace.table`` into the namespace and the unqualified table name."""
    namespace, separator, short_name = table.partition(".")
    if not separator:
        raise ValueError(f"{table!r} must be written as namespace.table.")
    return validate_identifier(namespace), validate_identifier(short_name)


def temp_table_name(table: str) -> str:
    """Return a unique name for a staging or backup table in the same namespace as ``table``."""
    return f"{table}__{generate_unique_name()}"


def partition_filter(column: str, values: Collection[int | None]) -> Column:
    """Build a predicate that matches the given partition values, which may include null."""
    partition_column = F.col(column)
    matches_value = partition_column.isNotNull() & partition_column.isin(
        [value for value in values if value is not None]
    )
    return (
        matches_value | partition_column.isNull() if None in values else matches_value
    )
