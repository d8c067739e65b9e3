"""NBA pipelines for game logs, plus player stats and schedules parsed from API responses."""
