"""Point spread baseline for evaluating the winner model."""

from pyspark.sql import DataFrame, SparkSession

from scorelake.lake import Lake
from scorelake.ml.metrics import classification_metrics, quality_tag
from scorelake.nfl import staging
from scorelake.settings import DEFAULTS, Settings


def spread_baseline(
    spark: SparkSession,
    landing_dir: str,
    *,
    min_auc: float = 0.6,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate, per season, how well the point spread predicts the winner, excluding ties.

    A positive spread predicts a home win. A model that cannot match these metrics underperforms
    the betting market.
    """
    games_df = staging.SCHEDULES.read(Lake(spark, landing_dir, settings))
    predictions_df = games_df.filter(
        "result != 'tie' AND spread_line IS NOT NULL"
    ).selectExpr(
        "season",
        "spread_line",
        "result = 'home_win' AS home_win",
        "spread_line > 0 AS favoured",
    )
    metrics_df = classification_metrics(
        predictions_df,
        "home_win",
        "spread_line",
        "favoured",
        by=["season"],
        band_width=0.1,
    )
    return metrics_df.select("*", quality_tag("auc", min_auc))
