"""NHL pipelines for nested box scores, plus player stats and schedules from API responses."""
