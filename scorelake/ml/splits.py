"""Season-based train/test splits that prevent future data from leaking into training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class TrainTestSplit:
    """A split with one ``season`` as the test set and all earlier seasons as the training set."""

    season: int
    train: DataFrame
    test: DataFrame
    train_rows: int
    test_rows: int

    def __str__(self) -> str:
        return f"season {self.season}"


def season_splits(df: DataFrame) -> list[TrainTestSplit]:
    """Return an expanding-window split for each season after the first, oldest first."""
    season = F.col("season")
    splits = []
    train_rows = 0
    for test_season, test_rows in sorted(df.groupBy("season").count().collect()):
        if train_rows:
            train_df = df.filter(season < test_season)
            test_df = df.filter(season == test_season)
            splits.append(
                TrainTestSplit(test_season, train_df, test_df, train_rows, test_rows)
            )
        train_rows += test_rows
    return splits


def last_season_split(df: DataFrame) -> TrainTestSplit | None:
    """Return the split that holds out the latest season, or None if there is no training data."""
    splits = season_splits(df)
    return splits[-1] if splits else None
