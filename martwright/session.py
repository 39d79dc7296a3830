"""Spark session setup for the CLI. Jobs can run on any session and leave its configuration unchanged."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from martwright.model import Table

Result = TypeVar("Result")

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The UI is disabled, so skip the verbose plan descriptions that Spark generates at every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions, Spark otherwise records only average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join to avoid sorting when every partition of one side is small enough at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Listing ten years of monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Recording the Python call site of each column costs a dozen calls to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default limit of 100, and streaming reuses them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

ROWS_PER_SMALL_TASK = 250_000
_BYTES_PER_SMALL_TASK = "8m"


def build_session(
    app_name: str = "martwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Table], Result], tables: Iterable[Table]
) -> dict[str, Result]:
    """Run ``func`` on all tables concurrently so stragglers do not idle the cluster. Return results by table name."""
    with ThreadPoolExecutor() as pool:
        futures = {
            table.name: pool.submit(inheritable_thread_target(spark)(func), table)
            for table in tables
        }
        return {name: future.result() for name, future in futures.items()}


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily configure small partitions, so that task count rather than task size scales with ``rows``.

    Spark sizes tasks by compressed bytes, but narrow rows use many times more memory in a sort or hash table.
    """
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = int(
        spark.conf.get(initial_partitions_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    settings = {
        initial_partitions_key: max(num_partitions, rows // ROWS_PER_SMALL_TASK),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _BYTES_PER_SMALL_TASK,
        "spark.sql.files.maxPartitionBytes": _BYTES_PER_SMALL_TASK,
    }
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
