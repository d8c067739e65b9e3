"""Idempotent upserts that write only changed rows and are safe to interrupt.

Each batch of changes is added as a new partition of the ``<table>_changes`` changelog in a single
statement. ``<table>`` is a view over the changelog that exposes the latest state of each record.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.operators.frames import hint_shuffle_join
from scorelake.operators.partitioning import repartition_by_key
from scorelake.operators.ranking import FETCH_ORDER, get_latest_records, top
from scorelake.operators.scratch import ScratchDir
from scorelake.sinks.store import WriteResult
from scorelake.sinks.warehouse import Warehouse

_LOG = logging.getLogger(__name__)

MAX_LISTED_IDS = 10_000
_ID_BUCKETS = 2**20
RowFilter = Callable[[DataFrame], DataFrame]


def build_id_filter(
    source_df: DataFrame, id_column: str, exact: bool = True
) -> RowFilter:
    """Build a filter that keeps target rows whose integer ID (e.g. game ID) is in ``source_df``.

    A small set of IDs is pushed down as a predicate, so the scan skips files with no match. A
    large set needs a semi join, which shuffles all target rows and is only applied if ``exact``
    is set.
    """
    ids_df = source_df.select(id_column).dropna().distinct()
    id_literals = [str(id_value) for (id_value,) in ids_df.take(MAX_LISTED_IDS + 1)]
    if len(id_literals) <= MAX_LISTED_IDS:
        return lambda target_df: target_df.filter(
            f"{id_column} IN ({', '.join(id_literals) or 'NULL'})"
        )
    if exact:
        return lambda target_df: target_df.join(
            hint_shuffle_join(ids_df), id_column, "left_semi"
        )
    return lambda target_df: target_df


@dataclass(frozen=True)
class CurrentTable:
    """A table that holds the latest version of each record.

    Attributes:
        key: Columns that identify a record, starting with an ID for :func:`build_id_filter`.
        version: Columns that order a record's versions. If empty, each merge overwrites the record.
        shown: SQL predicate for the rows visible to readers. Other rows act as tombstones that
            hide earlier rows with the same key.
    """

    warehouse: Warehouse
    table: str
    key: Sequence[str]
    version: Sequence[str] = FETCH_ORDER
    shown: str = "true"

    def merge(
        self,
        source_df: DataFrame,
        run_time: str,
        target_filter: RowFilter | None = None,
    ) -> WriteResult:
        """Insert new records and update existing ones if the source version is strictly newer.

        Only the keys and versions of target rows with matching IDs are compared. Each written
        row includes the merge timestamp and action.
        """
        changes_df = self._latest(source_df)
        if self.warehouse.exists(self.table):
            changes_df = self._newer(
                changes_df, target_filter or build_id_filter(source_df, self.key[0])
            )
        else:
            changes_df = changes_df.withColumn("replaces_held", F.lit(False))
        return self._put_noted(changes_df, run_time)

    def merge_refetch(self, source_df: DataFrame, run_time: str) -> WriteResult:
        """Upsert like :meth:`merge`, for wide rows that are cheap to rescan and may already exist.

        Keys and versions are compared first to determine which full rows need to be shuffled.
        Those rows are selected by ID, with the IDs hashed into a fixed number of buckets to keep
        the lookup small enough to broadcast. Hash collisions only cause extra rows to be shuffled.
        """
        with ScratchDir(source_df.sparkSession) as scratch:
            if not self.warehouse.exists(self.table):
                deduplicated_df = self._one_per_key(source_df, scratch)
                return replace(self, version=()).merge(deduplicated_df, run_time)
            return self._put_noted(self._changes(source_df, scratch), run_time)

    def put(self, df: DataFrame) -> WriteResult:
        """Append ``df`` to the changelog, superseding all existing rows with the same keys."""
        changelog_table = _changelog_table_name(self.table)
        if self.warehouse.exists(changelog_table):
            change_number = (
                max(self.warehouse.partitions(changelog_table, "change"), default=0) + 1
            )
            batch_df = df.withColumn("change", F.lit(change_number))
            write_result = self.warehouse.replace_partitions(
                batch_df, changelog_table, "change"
            )
        else:
            write_result = self.warehouse.replace(
                df.withColumn("change", F.lit(0)), changelog_table, "change"
            )
        rank_expr = (
            f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY change DESC)"
        )
        self.warehouse.create_view(
            self.table,
            f"""SELECT * EXCEPT (change, recency)
                FROM (SELECT *, {rank_expr} AS recency FROM {self.warehouse.name(changelog_table)})
                WHERE recency = 1 AND {self.shown}""",
        )
        _LOG.info("%s: %d rows changed", self.table, write_result.row_count)
        return write_result

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.warehouse.read(self.table)

    def read_with_action(self, run_time: str) -> DataFrame:
        """Return the current rows with the merge ``action`` applied by the run at ``run_time``."""
        action = F.when(F.col("merged_at") == run_time, F.col("merge_action"))
        df = self.read().withColumn("action", action.otherwise("unchanged"))
        return df.drop("merged_at", "merge_action")

    def _put_noted(self, changes_df: DataFrame, run_time: str) -> WriteResult:
        action = F.when(F.col("replaces_held"), "updated").otherwise("inserted")
        annotated_df = changes_df.withColumns(
            {"merged_at": F.lit(run_time), "merge_action": action}
        )
        return self.put(annotated_df.drop("replaces_held"))

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self.key, self.version) if self.version else df

    def _one_per_key(self, source_df: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Deduplicate to the latest row per key, shuffling only ID buckets with duplicate keys."""
        bucket = _id_bucket(self.key[0])
        keys_df = repartition_by_key(source_df.select(*self.key), self.key)
        duplicate_keys_df = top(keys_df, self.key, [F.col(self.key[0])], 2).filter(
            "place = 2"
        )
        duplicate_buckets_df = duplicate_keys_df.select(
            bucket.alias("listed_bucket")
        ).distinct()
        buckets_df, metrics = scratch.keep_measured(
            duplicate_buckets_df, buckets=F.count("*")
        )
        if not metrics["buckets"]:
            return source_df
        unique_df, possible_duplicates_df = (
            source_df.join(
                F.broadcast(buckets_df), bucket == F.col("listed_bucket"), join_type
            )
            for join_type in ("anti", "semi")
        )
        return unique_df.unionByName(
            self._latest(repartition_by_key(possible_duplicates_df, self.key))
        )

    def _changes(self, source_df: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Return the latest row of each new or updated record; ``replaces_held`` flags updates.

        A row older than every change for its ID cannot be a change and is dropped during the scan.
        """
        key = list(self.key)
        bucket = _id_bucket(self.key[0])
        newer_df = self._newer(
            source_df, build_id_filter(source_df, key[0], exact=False)
        )
        newer_df = scratch.keep(newer_df.select(*key, *self.version, "replaces_held"))

        version = F.col(self.version[0]) if self.version else F.lit(0)
        grouped_by_bucket = newer_df.groupBy(bucket.alias("listed_bucket"))
        buckets_df = scratch.keep(
            grouped_by_bucket.agg(F.min(version).alias("oldest_change"))
        )
        is_recent = version.isNull() | (version >= F.col("oldest_change"))
        join_condition = (bucket == F.col("listed_bucket")) & is_recent
        candidates_df = self._latest(
            repartition_by_key(
                source_df.join(F.broadcast(buckets_df), join_condition, "semi"), key
            )
        )

        changed_keys_df = get_latest_records(
            repartition_by_key(newer_df.drop(*self.version), key), key, order=key
        )
        # A record with a null key column never matches in a join, so it is always inserted.
        has_null_key = reduce(or_, map(F.isnull, key))
        joined_df = candidates_df.join(hint_shuffle_join(changed_keys_df), key, "left")
        return joined_df.filter(F.isnotnull("replaces_held") | has_null_key)

    def _newer(self, df: DataFrame, target_filter: RowFilter) -> DataFrame:
        """Return the rows of ``df`` to insert or update; ``replaces_held`` flags updates."""
        version = F.struct(*self.version or [F.lit(0)])
        target_version = F.col("held")
        target_df = target_filter(self.read()).select(*self.key, version.alias("held"))
        df = df.join(hint_shuffle_join(target_df), list(self.key), "left")
        if self.version:
            df = df.filter(target_version.isNull() | (version > target_version))
        return df.withColumn("replaces_held", target_version.isNotNull()).drop("held")


def compact(warehouse: Warehouse, table: str) -> WriteResult:
    """Compact a :class:`CurrentTable` changelog into one partition, dropping superseded rows."""
    current_df = warehouse.read(table).withColumn("change", F.lit(0))
    if not warehouse.exists(_changelog_table_name(table)):
        raise ValueError(f"{table} is not kept by merges.")
    return warehouse.replace(current_df, _changelog_table_name(table), "change")


def _id_bucket(id_column: str) -> Column:
    return F.pmod(F.xxhash64(F.col(id_column).try_cast("bigint")), F.lit(_ID_BUCKETS))


def _changelog_table_name(table: str) -> str:
    return f"{table}_changes"
