"""Team ratings based on scoring margin, adjusted for strength of schedule.

Within a season the strengths ``x`` solve ``(games + 2) * x - sum(opponents' x) = margin``. The
two prior games shrink teams with few results towards the mean and make the system positive
definite, so it can be solved with the conjugate gradient method. Each iteration joins the matchups
with the current vector; vectors stay distributed and the driver collects only three aggregates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.lake import Lake
from scorelake.nfl import staging
from scorelake.operators.frames import hint_shuffle_join
from scorelake.operators.games import filter_ratable_games, explode_team_games
from scorelake.operators.scratch import ScratchDir, materialize
from scorelake.settings import DEFAULTS, Settings

AVERAGE_RATING = 100
_PRIOR_GAMES = 2
_MAX_ITERATIONS = 1000


def compute_team_ratings(
    spark: SparkSession,
    landing_dir: str,
    *,
    tolerance: float = 0.0005,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rate each team per season; a team rated 103 beats an average team by about three points."""
    games = staging.SCHEDULES.read(Lake(spark, landing_dir, settings))
    return compute_margin_ratings(games, tolerance)


def compute_margin_ratings(games: DataFrame, tolerance: float) -> DataFrame:
    """Compute ratings from staged ``games``, each within ``tolerance`` of the exact solution."""
    with ScratchDir(games.sparkSession) as scratch:
        matchups = scratch.keep(
            explode_team_games(filter_ratable_games(games), "season")
            .groupBy("season", "team", "opponent")
            .agg(
                F.count("*").alias("games"),
                F.expr("sum(points_for - points_against) AS margin"),
            )
        )
        teams = _solve(matchups, tolerance, scratch)
        rating = (F.col("strength") + AVERAGE_RATING).alias("rating")
        return materialize(teams.select("team", "season", "games", "margin", rating))


def _solve(matchups: DataFrame, tolerance: float, scratch: ScratchDir) -> DataFrame:
    """Solve for the ``strength`` of each team in each season.

    Uses the single-reduction variant of preconditioned conjugate gradients (Chronopoulos and
    Gear, 1989). The matrix is diagonally dominant by two, so the error in any strength is at most
    half the maximum absolute residual. That bound is the stopping criterion.
    """
    teams = (
        matchups.groupBy("team", "season")
        .agg(F.sum("games").alias("games"), F.sum("margin").alias("margin"))
        .selectExpr(
            "*",
            "0D AS strength",
            "double(margin) AS residual",
            "0D AS direction",
            "0D AS effect",
        )
    )
    previous_norm = alpha = None
    for _ in range(_MAX_ITERATIONS):
        teams, metrics = scratch.keep_measured(
            _add_preconditioned_residual(teams, matchups),
            norm=F.sum(F.col("residual") * F.col("correction")),
            curvature=F.sum(F.col("correction") * F.col("correction_effect")),
            worst=F.zeroifnull(F.max(F.abs("residual"))),
        )
        if metrics["worst"] / _PRIOR_GAMES <= tolerance:
            return teams
        norm = metrics["norm"]
        beta = norm / previous_norm if previous_norm else 0.0
        alpha = norm / (metrics["curvature"] - (beta * norm / alpha if alpha else 0.0))
        teams = _apply_conjugate_gradient_step(teams, beta, alpha)
        previous_norm = norm
    raise ArithmeticError(
        f"The ratings were not within {tolerance} after {_MAX_ITERATIONS} steps."
    )


def _add_preconditioned_residual(teams: DataFrame, matchups: DataFrame) -> DataFrame:
    """Add the Jacobi-preconditioned residual (``correction``) and its matrix-vector product."""
    teams = teams.withColumn(
        "correction", F.col("residual") / (F.col("games") + _PRIOR_GAMES)
    )
    opponents = teams.selectExpr("season", "team AS opponent", "correction")
    opponent_sums = (
        matchups.join(hint_shuffle_join(opponents), ["season", "opponent"])
        .groupBy("team", "season")
        .agg(F.sum(F.col("games") * F.col("correction")).alias("pull"))
    )
    return (
        teams.join(hint_shuffle_join(opponent_sums), ["team", "season"])
        .withColumn("correction_effect", F.col("residual") - F.col("pull"))
        .drop("pull")
    )


def _apply_conjugate_gradient_step(
    teams: DataFrame, beta: float, alpha: float
) -> DataFrame:
    """Step by ``alpha`` along the next search direction; ``effect`` is the matrix times it."""
    direction = F.col("correction") + beta * F.col("direction")
    matvec = F.col("correction_effect") + beta * F.col("effect")
    return teams.withColumns(
        {
            "direction": direction,
            "effect": matvec,
            "strength": F.col("strength") + alpha * direction,
            "residual": F.col("residual") - alpha * matvec,
        }
    )
