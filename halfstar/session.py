"""Helpers for creating a SparkSession, sizing partitions and running jobs concurrently."""

import contextvars
import math
import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Ratings compress to a few bytes per row, so even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # The jobs share many stages, so a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
ROWS_PER_BUSY_TASK = 200_000
MOST_ROWS_PER_TASK = 1_000_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for rating data. Results do not depend on this tuning."""
    builder = SparkSession.builder.appName("halfstar")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_slots(spark: SparkSession) -> int:
    """Return the default parallelism: the number of tasks needed to use all cores."""
    return spark.sparkContext.defaultParallelism


def compute_bound_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count for CPU-bound work on narrow rows, which Spark would size by bytes."""
    return min(
        shuffle_partitions(spark), max(task_slots(spark), n_rows // ROWS_PER_BUSY_TASK)
    )


def memory_bound_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that limits in-memory rows per task, even with low parallelism."""
    return max(
        compute_bound_partitions(spark, n_rows), math.ceil(n_rows / MOST_ROWS_PER_TASK)
    )


def partitions_for_groups(spark: SparkSession, n_groups: int) -> int:
    """Return a partition count of one per group.

    The count is capped at the shuffle partition count or eight per core, whichever is larger.
    """
    return min(n_groups, max(shuffle_partitions(spark), 8 * task_slots(spark)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's context, job group and tags, so cancellation propagates.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [
            pool.submit(contextvars.copy_context().run, target) for target in targets
        ]
        return [future.result() for future in futures]


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of shuffle files as soon as each action finishes.

    Otherwise they remain until garbage collection and accumulate in jobs with many steps.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
