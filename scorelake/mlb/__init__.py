"""MLB pipelines for pitch tracking, season totals, schedules and leaderboards."""
