"""Run independent pipeline steps as concurrent Spark jobs."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Call ``func`` on all items concurrently and return the results keyed by item.

    A failure does not cancel the other calls. Once all have finished, the first error is raised
    with a note for each failed item.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=len(items) or 1) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
    errors = {
        item: future.exception()
        for item, future in futures.items()
        if future.exception()
    }
    if errors:
        first_error = next(iter(errors.values()))
        for item, error in errors.items():
            first_error.add_note(
                f"{item} failed" + ("" if error is first_error else f" too: {error}")
            )
        raise first_error
    return {item: future.result() for item, future in futures.items()}
