"""Streaming jobs that incrementally update tables from the landing zone.

Data can arrive out of order and months late, so the jobs use neither watermarks nor per-record
state. Each micro-batch is instead reconciled with the target table by key, which also makes
replaying a batch after a crash idempotent.
"""
