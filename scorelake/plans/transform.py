"""Build and validate staging views and marts from the serving schema."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from scorelake.lake import Lake
from scorelake.operators.frames import union_with_label, create_report_df
from scorelake.operators.partitioning import create_sized_session
from scorelake.operators.scratch import ScratchDir
from scorelake.plans.definitions import Feed, Mart, Model, Sport, View
from scorelake.plans.load import LoadResult
from scorelake.plans.parallel import run_in_parallel
from scorelake.quality.checks import check_freshness
from scorelake.quality.model_tests import ValidationResult, require_passed, run_tests
from scorelake.sources.schemas import LANDED_SCHEMAS

_REPORT_SCHEMA = (
    "model STRING, layer STRING, row_count BIGINT, total BIGINT, failed_tests BIGINT"
)


def transform(
    lake: Lake, sport: Sport, loads: Mapping[Feed, LoadResult] | None = None
) -> DataFrame:
    """Build and validate a sport's staging views over its serving schema, followed by its marts.

    Any failed step aborts the run. Source freshness is written to the table
    ``ops.<sport>_source_freshness``, and stale sources trigger a warning. Returns one row per
    model, with its row count and control total.

    The serving tables are scanned for row counts and freshness, unless ``loads`` from the same run
    already provides both metrics.
    """
    lake = lake.with_settings(from_stored=True)
    _report_freshness(lake, sport, loads)
    run_in_parallel(lake.spark, partial(_create_view, lake), sport.views)
    input_dfs = {
        source: source.stored(lake) for mart in sport.marts for source in mart.inputs
    }

    with ScratchDir(lake.spark) as scratch:

        def materialize_view(view: View, df: DataFrame) -> None:
            input_dfs[view] = lake.spark.read.schema(df.schema).parquet(
                *scratch.keep_files(df)
            )

        def validate_input(model: Model) -> ValidationResult:
            if not isinstance(model, View):
                return _validate_model(model, model.stored(lake))
            df = _read_in_sized_session(lake, model, loads)
            # Materialize views used by marts, so validation and all marts share one computation.
            return _validate_model(
                model,
                df,
                partial(materialize_view, model) if model in input_dfs else None,
            )

        def write_mart(mart: Mart) -> ValidationResult:
            return validate_and_publish(
                lake, mart, mart.build(*map(input_dfs.get, mart.inputs))
            )

        results = run_in_parallel(
            lake.spark, validate_input, [*sport.seeds, *sport.views]
        )
        results |= run_in_parallel(lake.spark, write_mart, sport.marts)
    report_rows = [
        (
            model.name,
            model.layer,
            result.row_count,
            result.control_total,
            len(result.failures),
        )
        for model, result in results.items()
    ]
    return create_report_df(lake.spark, report_rows, _REPORT_SCHEMA)


def publish_view(lake: Lake, view: View) -> DataFrame:
    """Create a staging view and return it as a DataFrame.

    The view reads the serving schema if ``from_stored`` is set, and the landed files otherwise.
    """
    _create_view(lake, view)
    return view.stored(lake)


def publish_mart(
    lake: Lake, mart: Mart, *extra_tests: Callable[[DataFrame], None]
) -> DataFrame:
    """Build, validate and write a mart, then return the stored table."""
    validate_and_publish(lake, mart, mart.derive(lake), *extra_tests)
    return mart.stored(lake)


def validate_and_publish(
    lake: Lake, mart: Mart, df: DataFrame, *extra_tests: Callable[[DataFrame], None]
) -> ValidationResult:
    """Replace a mart with ``df`` only after its tests pass, so readers never see invalid data."""
    with lake.warehouse.replacing(df, mart.table) as staged_df:
        result = _validate_model(mart, staged_df)
        for test in extra_tests:
            test(staged_df)
    return result


def _create_view(lake: Lake, view: View) -> None:
    sources = [
        (
            feed.served(lake)
            if lake.settings.from_stored
            else _build_landing_subquery(lake, feed)
        )
        for feed in view.feeds
    ]
    lake.warehouse.create_view(view.table, view.select(*sources))


def _build_landing_subquery(lake: Lake, feed: Feed) -> str:
    """Register a feed's landed files as a table so SQL can read them, and return its subquery."""
    landing = lake.landing
    table = f"landing.{feed.landed}"
    lake.warehouse.register(
        table,
        LANDED_SCHEMAS[feed.landed],
        landing.path(feed.landed),
        partition_by=landing.partition_column(feed.landed),
        file_format=landing.file_format,
        options=landing.options_of(feed.landed),
    )
    return f"({feed.select(lake.warehouse.name(table))})"


def _read_in_sized_session(
    lake: Lake, view: View, loads: Mapping[Feed, LoadResult] | None
) -> DataFrame:
    """Read a stored view in a session whose parallelism scales with its feeds' row counts."""

    def get_row_count(feed: Feed) -> int:
        return loads[feed].serving_rows.total() if loads else feed.stored(lake).count()

    session = create_sized_session(lake.spark, sum(map(get_row_count, view.feeds)))
    return session.table(lake.warehouse.name(view.table))


def _validate_model(
    model: Model, df: DataFrame, write: Callable[[DataFrame], None] | None = None
) -> ValidationResult:
    result = run_tests(
        df, model.key, model.not_null, model.accepted, model.control_total, write
    )
    require_passed(model.name, result)
    return result


def _report_freshness(
    lake: Lake, sport: Sport, loads: Mapping[Feed, LoadResult] | None
) -> None:
    def check_feed_freshness(feed: Feed) -> DataFrame:
        if not loads:
            return check_freshness(feed.stored(lake), lake.run_time)
        season_metrics_df = lake.spark.createDataFrame(loads[feed].seasons).coalesce(1)
        return check_freshness(season_metrics_df, lake.run_time, measured=True)

    reports = {
        f"{sport.schema}.{feed.name}": check_feed_freshness(feed)
        for feed in sport.feeds
    }
    table = f"ops.{sport}_source_freshness"
    report_rows = lake.warehouse.store(
        union_with_label(reports, "source_name"), table
    ).collect()
    if stale_sources := {
        row.source_name: row.age_hours for row in report_rows if row.status != "pass"
    }:
        lake.warn(f"Some sources are stale, by so many hours: {stale_sources}")
