"""Serving schemas in a relational database, accessed through Spark's JDBC catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.errors import DataQualityError
from scorelake.functions.quoting import literal, quoted
from scorelake.sinks.store import Store, WriteResult, temp_table_name, split_table_name

_UPPERCASE_IDENTIFIER_URL_PREFIXES = ("jdbc:db2:", "jdbc:derby:", "jdbc:h2:")


class JdbcStore(Store):
    """JDBC-backed store. Executors connect directly, using up to ``max_connections`` per table."""

    def __init__(
        self,
        spark: SparkSession,
        catalog: str,
        environment: str | None = None,
        max_connections: int = 16,
        batch_size: int = 10_000,
    ):
        super().__init__(spark, catalog, environment)
        self.connections = max_connections
        self.batch_size = batch_size

    def name(self, table: str) -> str:
        """Return the fully qualified name, with the table name in the database's default case.

        Spark does not quote identifiers when renaming, so names must match the database's
        case folding.
        """
        url = self.spark.conf.get(f"spark.sql.catalog.{self.catalog}.url")
        namespace, short_name = split_table_name(table)
        normalized_name = (
            short_name.upper()
            if url.startswith(_UPPERCASE_IDENTIFIER_URL_PREFIXES)
            else short_name.lower()
        )
        return super().name(f"{namespace}.{normalized_name}")

    def replace(
        self, df: DataFrame, table: str, partition_by: str | None = None
    ) -> WriteResult:
        """Write ``df`` to a staging table and swap it in as ``table``.

        Each task commits independently, so a task retried after its commit inserts duplicates.
        The staging table is therefore only swapped in if it has exactly the expected row count.
        """
        staging_table = temp_table_name(table)
        self.create_namespace(split_table_name(table)[0])
        df.limit(0).writeTo(self.name(staging_table)).create()
        try:
            writer = df.writeTo(self.name(staging_table))
            writer.options(
                numPartitions=self.connections, batchsize=self.batch_size
            ).append()
            expected_count = df.count()
            actual_count = self.spark.table(self.name(staging_table)).count()
            if actual_count != expected_count:
                raise DataQualityError(
                    f"{table} received {actual_count} rows instead of {expected_count}."
                )
            self._swap_in(staging_table, table)
        except Exception:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(staging_table)}")
            raise
        return WriteResult(actual_count)

    def read(self, table: str) -> DataFrame:
        return self.spark.sql(f"SELECT * FROM {self.relation(table)}")

    def relation(self, table: str) -> str:
        """Return a relation that range-partitions the read on the table's first bigint column.

        Without the partitioning options, Spark reads the table in a single task.
        """
        qualified_name = self.name(table)
        df = self.spark.table(qualified_name)
        partition_column = next(
            (column for column, dtype in df.dtypes if dtype == "bigint"), None
        )
        if partition_column is None:
            return qualified_name
        lower_bound, upper_bound = df.agg(
            F.min(quoted(partition_column)), F.max(quoted(partition_column))
        ).first()
        if lower_bound is None:
            return qualified_name
        return (
            f"{qualified_name} WITH (partitionColumn = {literal(partition_column)}, lowerBound = '{lower_bound}', "
            f"upperBound = '{upper_bound}', numPartitions = '{self.connections}')"
        )
