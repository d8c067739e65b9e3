"""Tests for CLI job discovery and typed option parsing."""

from pathlib import Path

import pytest

from scorelake import cli
from scorelake.lake import Lake
from scorelake.ml.boosting import BoostingParams
from scorelake.settings import Settings, utc_now
from tests.rows import land_baseball
from tests.support import to_sorted_tuples


def test_help_lists_every_job(capsys):
    jobs = cli.find_jobs()
    assert {
        "mlb.weekly_refresh",
        "nhl.ingest",
        "streaming.stream_statcast",
    } < jobs.keys()
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    assert jobs.keys() <= set(capsys.readouterr().out.split())


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [job for job in cli.find_jobs() if f"`{job}`" not in job_docs] == []


def test_job_receives_options_and_settings(spark, lake, tmp_path, settings):
    options = f"--teams AAB --table trial.games --environment {settings.environment}"
    run_args = [
        "--run-time",
        "2024-05-06T07:00:00",
        "--output",
        str(tmp_path / "result"),
    ]
    cli.main(
        ["mlb.ingest_schedules", land_baseball(tmp_path), *options.split(), *run_args]
    )
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert to_sorted_tuples(result_df, "team", "ingested_at") == [
        ("AAB", "2024-05-06T07:00:00")
    ]
    assert lake.bronze.exists("trial.games")


def test_hyperparameters_override_job_defaults_and_run_time_defaults_to_now(
    spark, monkeypatch
):
    captured = {}

    def train(
        spark,
        landing_dir,
        *,
        boosting: BoostingParams = BoostingParams(trees=5),
        settings,
    ):
        """Capture the hyperparameters and run time without training a model."""
        captured.update(
            boosting=boosting, run_time=Lake(spark, landing_dir, settings).run_time
        )
        return spark.range(1)

    monkeypatch.setattr(cli, "find_jobs", lambda: {"train": train})
    monkeypatch.delenv("SCORELAKE_RUN_TIME", raising=False)
    start_time = utc_now()
    cli.main(["train", "zone", "--boosting", '{"max_depth": 9}'])
    assert captured["boosting"] == BoostingParams(max_depth=9, trees=5)
    assert captured["run_time"] >= start_time


def test_run_time_without_settings_uses_env_var_or_current_time(spark, monkeypatch):
    monkeypatch.delenv("SCORELAKE_RUN_TIME", raising=False)
    assert utc_now() <= Lake(spark, "zone").run_time <= utc_now()
    monkeypatch.setenv("SCORELAKE_RUN_TIME", "2024-05-06T07:00:00")
    assert Lake(spark, "zone").run_time == "2024-05-06T07:00:00"


def test_missing_required_option_exits_with_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["mlb.backfill_statcast", "zone"])
    assert "--run-id" in capsys.readouterr().err


@pytest.mark.parametrize("run_time", ["yesterday", "2024-05-06T07:00:00+02:00"])
def test_run_time_must_be_naive_utc_timestamp(run_time):
    with pytest.raises(ValueError):
        Settings(run_time=run_time)
