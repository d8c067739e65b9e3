"""Capture the Spark event log for a block of code and inspect its plans and task metrics."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


class EventLog(list):
    """A list of Spark listener events with helpers for inspecting plans and metrics."""

    def operators(self, node_name: str) -> list[dict]:
        """Return all physical plan nodes named ``node_name``."""
        plans = (event["sparkPlanInfo"] for event in self if "sparkPlanInfo" in event)
        return [
            node
            for plan in plans
            for node in _iter_plan_nodes(plan)
            if node["nodeName"] == node_name
        ]

    def sorts_by(self, column: str) -> bool:
        """Return whether any Sort node has ``column`` as its only sort key."""
        sorts = (node["simpleString"] for node in self.operators("Sort"))
        return any(
            sort.startswith(f"Sort [{column}#") and sort.count("#") == 1
            for sort in sorts
        )

    def largest_sort(self) -> int:
        """Return the maximum number of rows read by any task that ran a sort."""
        metric_ids = {
            metric["accumulatorId"]
            for node in self.operators("Sort")
            for metric in node["metrics"]
        }
        return max(
            task["Task Metrics"]["Input Metrics"]["Records Read"]
            + task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            for task in self._tasks()
            if any(acc["ID"] in metric_ids for acc in task["Task Info"]["Accumulables"])
        )

    def largest_shuffle_read(self) -> int:
        """Return the maximum number of shuffle records read by any task."""
        read_metrics = (
            task["Task Metrics"]["Shuffle Read Metrics"] for task in self._tasks()
        )
        return max(metrics["Total Records Read"] for metrics in read_metrics)

    def scanned_rows(self, node_name: str) -> int:
        """Return the total number of rows read by scan nodes named ``node_name``."""
        metrics = (
            metric for node in self.operators(node_name) for metric in node["metrics"]
        )
        metric_ids = {
            metric["accumulatorId"]
            for metric in metrics
            if metric["name"] == "number of output rows"
        }
        accumulators = (
            acc for task in self._tasks() for acc in task["Task Info"]["Accumulables"]
        )
        return sum(
            int(acc["Update"]) for acc in accumulators if acc["ID"] in metric_ids
        )

    def shuffled_bytes(self) -> int:
        """Return the total shuffle bytes written by all tasks."""
        write_metrics = (
            task["Task Metrics"]["Shuffle Write Metrics"] for task in self._tasks()
        )
        return sum(metrics["Shuffle Bytes Written"] for metrics in write_metrics)

    def memory_of_writes(self) -> int:
        """Return the peak execution memory of any write task, which reveals sorts not in plans."""
        task_metrics = (task["Task Metrics"] for task in self._tasks())
        write_metrics = (
            metrics
            for metrics in task_metrics
            if metrics["Output Metrics"]["Records Written"]
        )
        return max(
            metrics["Peak On Heap Execution Memory"] for metrics in write_metrics
        )

    def _tasks(self) -> list[dict]:
        return [event for event in self if "Task Metrics" in event]


@contextmanager
def recorded(spark: SparkSession) -> Iterator[EventLog]:
    """Capture Spark events within a ``with`` block. The yielded log is populated on exit."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    events = EventLog()
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", sc.applicationAttemptId(), log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield events
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events.extend(
            map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        )


def _iter_plan_nodes(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _iter_plan_nodes(child)
