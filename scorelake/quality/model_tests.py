"""Data-quality tests for staging views and marts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from scorelake.errors import DataQualityError
from scorelake.functions.aggregates import total, sum_columns


@dataclass(frozen=True)
class ValidationResult:
    """A model's row count, control total and number of failing rows per failed test."""

    row_count: int
    control_total: int | None
    failures: dict[str, int]


def run_tests(
    df: DataFrame,
    key: Sequence[str] = (),
    not_null: Sequence[str] = (),
    accepted_values: Mapping[str, Sequence[str]] | None = None,
    control_total: str | None = None,
    write: Callable[[DataFrame], None] | None = None,
) -> ValidationResult:
    """Run not-null, unique-key and accepted-values tests in a single scan.

    If ``write`` is given, the metrics are observed during that write, avoiding a separate scan.
    This suits the output of a window over ``key``; other inputs would need a full shuffle and sort.
    """
    violations = {
        f"{column}_not_null": F.isnull(column) for column in (*key, *not_null)
    }
    for column, values in (accepted_values or {}).items():
        violations[f"{column}_accepted"] = ~F.col(column).isin(*values)
    metrics = {test: F.count_if(condition) for test, condition in violations.items()}
    metrics["row_count"] = F.count("*")
    if key and write:
        running_window = Window.partitionBy(*key).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = df.withColumn("repeats_key", F.count("*").over(running_window) > 1)
        metrics["unique_key"] = F.count_if("repeats_key")
    elif key:
        metrics["unique_key"] = F.count("*") - 1
    if control_total:
        metrics["control_total"] = total(control_total)

    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    if write:
        observation = Observation()
        write(df.observe(observation, *agg_exprs).drop("repeats_key"))
        results = observation.get
    else:
        key_metrics_df = df.groupBy(*key).agg(*agg_exprs)
        (results,) = (
            row.asDict() for row in key_metrics_df.agg(*sum_columns(*metrics)).collect()
        )
    row_count = results.pop("row_count")
    control_sum = results.pop("control_total", None)
    return ValidationResult(
        row_count,
        control_sum,
        {test: count for test, count in results.items() if count},
    )


def require_passed(model_name: str, result: ValidationResult) -> None:
    """Raise ``DataQualityError`` listing the model's failed tests, if there are any."""
    if result.failures:
        raise DataQualityError(
            f"{model_name} failed tests, with so many rows: {result.failures}"
        )
