"""Cross-sport jobs: the daily schedule and the full refresh of all four sports."""
