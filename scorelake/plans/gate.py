"""Rebuild marts only when their source data is fresh enough."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row

from scorelake.lake import Lake
from scorelake.operators.frames import union_with_label, create_report_df
from scorelake.plans.definitions import Feed, Mart
from scorelake.plans.parallel import run_in_parallel
from scorelake.plans.transform import validate_and_publish
from scorelake.quality.checks import check_freshness
from scorelake.quality.model_tests import run_tests

_LOG = logging.getLogger(__name__)

_LOG_LEVELS = {"warn": logging.WARNING, "error": logging.ERROR}
_FRESHNESS_SCHEMA = "source_name STRING, age_hours BIGINT, status STRING"
_ALERT_SCHEMA = f"{_FRESHNESS_SCHEMA}, as_of STRING"
_REPORT_SCHEMA = (
    f"{_FRESHNESS_SCHEMA}, published BOOLEAN, row_count BIGINT, total BIGINT"
)


def publish_if_fresh(
    lake: Lake,
    marts: Mapping[Feed, Mart],
    as_of: str,
    warn_after_hours: int,
    error_after_hours: int,
    alert_table: str,
) -> DataFrame:
    """Rebuild each feed's mart, unless its serving table is empty or its latest row is too old.

    Only rows fetched up to ``as_of`` are considered. All freshness checks and alerts run before
    any mart is built. Returns one row per feed, with the row count and control total of its stored
    mart after the run; both are null if the mart does not exist.
    """
    if warn_after_hours > error_after_hours:
        raise ValueError(
            "The age that draws a warning must not exceed the age that is an error."
        )
    thresholds = {
        "warn_after_hours": warn_after_hours,
        "error_after_hours": error_after_hours,
    }
    checks = {
        feed.landed: check_freshness(feed.stored(lake), as_of, **thresholds)
        for feed in marts
    }
    freshness_df = union_with_label(checks, "source_name").select(
        "source_name", "age_hours", "status"
    )
    freshness_by_source = {row.source_name: row for row in freshness_df.collect()}
    _emit_alerts(
        lake,
        [row for row in freshness_by_source.values() if row.status != "pass"],
        as_of,
        alert_table,
    )

    def rebuild_mart(feed: Feed) -> tuple:
        mart = marts[feed]
        freshness = freshness_by_source[feed.landed]
        if published := freshness.status != "error":
            result = validate_and_publish(lake, mart, mart.as_of(lake, as_of))
        elif lake.warehouse.exists(mart.table):
            result = run_tests(mart.stored(lake), control_total=mart.control_total)
        else:
            return (*freshness, published, None, None)
        return (*freshness, published, result.row_count, result.control_total)

    return create_report_df(
        lake.spark,
        run_in_parallel(lake.spark, rebuild_mart, marts).values(),
        _REPORT_SCHEMA,
    )


def _emit_alerts(lake: Lake, stale_sources: list[Row], as_of: str, table: str) -> None:
    for source, age_hours, status in stale_sources:
        message = "has no rows" if age_hours is None else f"is {age_hours} hours old"
        _LOG.log(_LOG_LEVELS[status], "As of %s, source %s %s", as_of, source, message)
    if stale_sources:
        alerts_df = create_report_df(
            lake.spark, [(*row, as_of) for row in stale_sources], _ALERT_SCHEMA
        )
        lake.warehouse.append(alerts_df, table)
