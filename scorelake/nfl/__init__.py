"""NFL pipelines for plays, weekly stats, rosters and schedules, plus ratings and a winner model."""
