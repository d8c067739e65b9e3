"""Extract versioned records from API response pages so they can be compared like feed rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from scorelake.functions.aggregates import last_non_null
from scorelake.mlb import counts, leaderboards
from scorelake.mlb.marts import SEASON_KEY
from scorelake.nba import feeds as nba
from scorelake.nhl import feeds as nhl
from scorelake.operators.frames import query
from scorelake.operators.ranking import get_latest_records
from scorelake.sources.responses import RECORD_ORDER


@dataclass(frozen=True)
class PageRecords:
    """All records from an endpoint. ``sparse`` means the set of columns can vary between pages."""

    rows: DataFrame
    key: Sequence[str] = SEASON_KEY
    sparse: bool = False

    def versions(self) -> DataFrame:
        """Deduplicate by key and fetch time, preferring the last page when pages overlap."""
        version_key = [*self.key, "fetched_at"]
        value_columns = [
            name for name in self.rows.columns if name not in (*self.key, *RECORD_ORDER)
        ]
        if self.sparse:
            agg_exprs = (last_non_null(name, *RECORD_ORDER) for name in value_columns)
            return self.rows.groupBy(version_key).agg(*agg_exprs)
        return get_latest_records(self.rows, version_key, RECORD_ORDER).select(
            *version_key, *value_columns
        )


def get_records_by_endpoint(responses_df: DataFrame) -> dict[str, PageRecords]:
    """Return each endpoint's records, parsed the same way as during ingestion."""
    parse_lines = leaderboards.typed_lines
    custom_df = parse_lines(
        responses_df, leaderboards.CUSTOM_ENDPOINT, leaderboards.BATTERS.metrics
    )
    records = {leaderboards.CUSTOM_ENDPOINT: PageRecords(custom_df, sparse=True)}
    for leaderboard in (leaderboards.BATTERS, leaderboards.PITCHERS):
        records[leaderboard.endpoint] = PageRecords(
            parse_lines(responses_df, leaderboard.endpoint, leaderboard.metrics)
        )
    for stat_group in (counts.HITTING, counts.PITCHING):
        splits_df = query(stat_group.select_splits, responses_df).drop("stat_group")
        records[stat_group.endpoint] = PageRecords(splits_df)
    for sport in (nba, nhl):
        for feed, key in (
            (sport.PLAYER_STATS, SEASON_KEY),
            (sport.SCHEDULES, ["game_id"]),
        ):
            records[f"{feed.sport}_{feed.name}"] = PageRecords(
                query(feed.select, responses_df), key
            )
    return records
