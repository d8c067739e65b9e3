"""Seed table of MLB teams with their leagues and divisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.errors import DataQualityError
from scorelake.functions.cleaning import matches_fully
from scorelake.lake import Lake
from scorelake.plans.definitions import Seed
from scorelake.quality.model_tests import require_passed, run_tests
from scorelake.sources.schemas import LANDED_SCHEMAS
from scorelake.sources.seeds import read_seed

TEAM_COUNT = 30

TEAMS = Seed(name="mlb_teams", key=["abbrev"], not_null=["name", "league", "division"])


def find_team_list_error(teams_df: DataFrame) -> str | None:
    """Return an error message unless there are 30 rows with unique three-letter uppercase codes."""
    valid_code = F.when(F.expr(matches_fully("abbrev", "[A-Z]{3}")), F.col("abbrev"))
    row_count, code_count = teams_df.agg(
        F.count("*"), F.count_distinct(valid_code)
    ).first()
    if row_count == code_count == TEAM_COUNT:
        return None
    return (
        f"The team list has {row_count} rows and {code_count} unique three-letter codes, "
        f"but should have {TEAM_COUNT} of each."
    )


def load_team_seed(lake: Lake, teams_csv: str | None = None) -> None:
    """Load the team seed if it passes validation. Reads the landing data if no CSV is given."""
    if teams_csv is None:
        teams_df = TEAMS.from_landing(lake.landing)
    else:
        teams_df = read_seed(lake.spark, teams_csv, LANDED_SCHEMAS[TEAMS.name])
    with lake.warehouse.replacing(teams_df, TEAMS.table) as written_df:
        if error := find_team_list_error(written_df):
            raise DataQualityError(error)
        require_passed(TEAMS.name, run_tests(written_df, not_null=TEAMS.not_null))
