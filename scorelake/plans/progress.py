"""Persistent tracking of task completion across the attempts of a run."""

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.sinks.journal import Journal
from scorelake.sinks.warehouse import Warehouse

_EVENT_SCHEMA = "task STRING, attempt INT, event STRING, row_count BIGINT"


class TaskCompletion(NamedTuple):
    """The attempt that completed a task, and the number of rows the task wrote."""

    attempt: int
    row_count: int


class ProgressTracker:
    """Starts the next attempt of a ``job`` run, using only state persisted by earlier attempts.

    Attributes:
        attempt: The current attempt number, starting at 1.
        finished: The latest completion of each task, from this or an earlier attempt.
    """

    def __init__(self, warehouse: Warehouse, job: str, run_id: str):
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", run_id):
            raise ValueError(
                f"The run id {run_id!r} cannot serve as the name of a folder."
            )
        run_dir = f"{warehouse.folder(f'ops.{job}_runs')}/{run_id}"
        self._journal = Journal(warehouse.spark, run_dir, _EVENT_SCHEMA)
        events = sorted(self._journal.read().collect(), key=lambda event: event.attempt)
        self.attempt: int = events[-1].attempt + 1 if events else 1
        self.finished = {
            event.task: TaskCompletion(event.attempt, event.row_count)
            for event in events
            if event.event == "finished"
        }

    def start(self, tasks: Iterable[str]) -> None:
        """Mark ``tasks`` as started in this attempt."""
        self._journal.add((task, self.attempt, "started", None) for task in tasks)

    def finish(self, task: str, row_count: int) -> None:
        """Mark ``task`` as finished. Call this only after its output has been published."""
        self._journal.add([(task, self.attempt, "finished", row_count)])
        self.finished[task] = TaskCompletion(self.attempt, row_count)

    def tasks(self) -> DataFrame:
        """Return each task's ``starts`` count and its latest ``finished_in`` and ``row_count``."""
        finished_attempt = F.when(F.col("event") == "finished", F.col("attempt"))
        return (
            self._journal.read()
            .groupBy("task")
            .agg(
                F.count_if(F.col("event") == "started").cast("int").alias("starts"),
                F.max(finished_attempt).alias("finished_in"),
                F.max_by("row_count", finished_attempt).alias("row_count"),
            )
        )
