"""Exact model evaluation metrics computed with aggregations, overall or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.aggregates import sum_columns
from scorelake.operators.cumulative import add_bucketed_running_totals
from scorelake.operators.scratch import materialize


def regression_metrics(
    scored_df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``examples``, ``rmse``, ``mae`` and ``r2``. ``r2`` is null for a constant label."""
    error = F.col(prediction_col).cast("double") - F.col(label_col)
    mean_squared_error = F.avg(error * error)
    variance = F.when(F.min(label_col) < F.max(label_col), F.var_pop(label_col))
    return scored_df.groupBy(*by).agg(
        F.count("*").alias("examples"),
        F.sqrt(mean_squared_error).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        (1 - F.try_divide(mean_squared_error, variance)).alias("r2"),
    )


def classification_metrics(
    scored_df: DataFrame,
    label_col: str,
    score_col: str,
    prediction_col: str,
    by: Sequence[str] = (),
    band_width: float = 0.001,
) -> DataFrame:
    """Compute ``examples``, ``accuracy``, ``precision``, ``recall`` and ``auc``.

    Undefined metrics are null. AUC is the fraction of (positive, negative) pairs that ``score_col``
    ranks correctly, with ties counting as half. It is computed exactly without generating pairs:
    the positive count at each distinct score is weighted by the number of lower-scoring negatives.
    See :func:`add_bucketed_running_totals` for ``band_width``.
    """
    is_positive = F.col(label_col)
    is_predicted_positive = F.col(prediction_col)
    score_counts_df = materialize(
        scored_df.groupBy(*by, score_col).agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
            F.count_if(is_positive & is_predicted_positive).alias("true_positives"),
            F.count_if(~is_positive & is_predicted_positive).alias("false_positives"),
        )
    )
    return (
        add_bucketed_running_totals(
            score_counts_df, by, score_col, ["negatives"], band_width
        )
        .groupBy(*by)
        .agg(
            *sum_columns("positives", "negatives", "true_positives", "false_positives"),
            F.expr(
                "sum(positives * (negatives_below + negatives / 2)) AS ordered_pairs"
            ),
        )
        .selectExpr(
            *by,
            "positives + negatives AS examples",
            """try_divide(true_positives + negatives - false_positives, positives + negatives)
               AS accuracy""",
            "try_divide(true_positives, true_positives + false_positives) AS precision",
            "try_divide(true_positives, positives) AS recall",
            "try_divide(ordered_pairs, double(positives) * negatives) AS auc",
        )
    )


def quality_tag(metric: str, threshold: float) -> Column:
    """Return ``pass`` if ``metric`` is at least ``threshold``, or ``fail`` if lower or null."""
    return F.when(F.col(metric) >= threshold, "pass").otherwise("fail").alias("quality")
