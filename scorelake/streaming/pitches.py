"""Streaming jobs for the pitch feed: bronze ingestion and live pitching lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.aggregates import total
from scorelake.lake import Lake
from scorelake.mlb.feeds import PITCH_KEY, STATCAST
from scorelake.mlb.pitches import HITS, valid_speed_or_null
from scorelake.operators.frames import union_with_label, hint_shuffle_join, query
from scorelake.operators.lineage import add_lineage_columns
from scorelake.operators.partitioning import SizeStats, repartition_by_key
from scorelake.operators.ranking import get_latest_records
from scorelake.operators.scratch import ScratchDir
from scorelake.plans.parallel import run_in_parallel
from scorelake.settings import DEFAULTS, Settings
from scorelake.sinks.merge import CurrentTable, RowFilter, build_id_filter
from scorelake.sinks.store import PartitionedStore, partition_filter
from scorelake.streaming.runner import run_stream

_DELIVERY_KEY = [*PITCH_KEY, "fetched_at"]


def stream_statcast(
    spark: SparkSession,
    landing_dir: str,
    *,
    table: str = "mlb.statcast_stream",
    quarantine_table: str = "quarantine.mlb_statcast_stream",
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append deduplicated pitch versions to bronze, quarantining those without a valid date.

    Returns the rows of both tables, labeled with a ``destination`` column.
    """
    lake = Lake(spark, landing_dir, settings)
    pitches_df = query(STATCAST.select, lake.landing.stream(STATCAST.landed))
    tables = {"bronze": table, "quarantine": quarantine_table}
    conditions = {"bronze": F.isnotnull("season"), "quarantine": F.isnull("season")}

    def write_batch(batch_df: DataFrame, batch_time: str) -> None:
        enriched_df = add_lineage_columns(batch_df, STATCAST.source, batch_time)
        with ScratchDir(spark) as scratch:
            # Every action rescans all columns of the batch, so compute stats once for both writes.
            game_counts_df, metrics = scratch.keep_measured(
                batch_df.groupBy("season", "game_pk").count(),
                seasons=F.collect_set("season"),
                **{
                    dest: _batch_size_expr(condition)
                    for dest, condition in conditions.items()
                },
            )
            batch_filter = _build_batch_filter(game_counts_df, metrics["seasons"])

            def append_to_destination(dest: str) -> None:
                routed_df = enriched_df.filter(conditions[dest])
                size = SizeStats(*metrics[dest])
                _append_new_deliveries(
                    lake.bronze, routed_df, tables[dest], batch_filter, size
                )

            run_in_parallel(spark, append_to_destination, tables)

    run_stream(lake, pitches_df, table, write_batch, every)
    output_dfs = {dest: lake.bronze.read(name) for dest, name in tables.items()}
    return union_with_label(output_dfs, "destination")


def stream_game_lines(
    spark: SparkSession,
    landing_dir: str,
    *,
    table: str = "marts.mlb_pitcher_game_lines",
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update each pitcher's per-game stat line as pitches and corrections arrive.

    A correction can reassign a pitch to another pitcher, so lines cannot be summed incrementally.
    The latest version of each pitch is kept in a narrow intermediate table, from which the lines
    are recomputed for the games in each batch.
    """
    lake = Lake(spark, landing_dir, settings)
    pitches_table = CurrentTable(lake.warehouse, f"{table}_pitches", PITCH_KEY)
    # Store null-pitcher rows too, so a game is still overwritten when no known pitcher remains.
    lines_table = CurrentTable(
        lake.warehouse, table, ["game_pk"], shown="pitcher IS NOT NULL"
    )
    raw_df = lake.landing.stream(STATCAST.landed)
    pitches_df = raw_df.select(*_DELIVERY_KEY, "pitcher", "pa_event", "release_speed")

    def write_batch(batch_df: DataFrame, batch_time: str) -> None:
        game_filter = build_id_filter(batch_df, "game_pk")
        pitches_table.merge(batch_df, batch_time, game_filter)
        lines_table.put(aggregate_game_lines(game_filter(pitches_table.read())))

    run_stream(lake, pitches_df, table, write_batch, every)
    return lines_table.read()


def aggregate_game_lines(pitches_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated pitches by game and pitcher, including null pitchers."""
    event = F.col("pa_event")
    return pitches_df.groupBy("game_pk", "pitcher").agg(
        F.count("*").alias("pitches"),
        F.count(event).alias("batters_faced"),
        F.count_if(event == "strikeout").alias("strikeouts"),
        F.count_if(event == "walk").alias("walks"),
        F.count_if(event.isin(HITS)).alias("hits"),
        F.max(valid_speed_or_null("release_speed")).alias("max_speed"),
    )


def _append_new_deliveries(
    store: PartitionedStore,
    df: DataFrame,
    table: str,
    batch_filter: RowFilter,
    size: SizeStats,
) -> None:
    """Deduplicate ``df`` and append the pitch versions not already in ``table``."""
    new_df = get_latest_records(
        repartition_by_key(df, _DELIVERY_KEY, size), _DELIVERY_KEY
    )
    if store.exists(table):
        if not size.rows:
            return
        existing_df = hint_shuffle_join(batch_filter(store.read(table)))
        new_df = new_df.join(existing_df, _DELIVERY_KEY, "left_anti")
    store.append(new_df, table, "season")


def _batch_size_expr(condition: Column) -> Column:
    """Aggregate per-game counts into :class:`SizeStats` fields for rows matching ``condition``.

    The largest per-game count is an upper bound on the duplicates of any one pitch.
    """
    pitch_count = F.when(condition, F.col("count"))
    return F.struct(total(pitch_count), F.zeroifnull(F.max(pitch_count)))


def _build_batch_filter(games_df: DataFrame, seasons: list[int]) -> RowFilter:
    """Build a filter for existing rows that the batch could duplicate.

    Duplicates are exact copies, so their game is in ``games_df`` and their season is either null
    or in ``seasons``.
    """
    game_filter = build_id_filter(games_df, "game_pk")
    return lambda df: game_filter(
        df.filter(partition_filter("season", [*seasons, None]))
    )
