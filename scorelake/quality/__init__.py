"""Data-quality checks for any table, and the jobs that apply them to the landed feeds."""
