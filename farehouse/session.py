"""Build and configure the Spark session, and run small jobs concurrently."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results, so jobs also run in an externally created session.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow a writer per month, including out-of-range months, so partitioned writes skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Merges and compactions read explicit file paths. Listing ~100 on the driver is faster than
    # launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Jobs and micro-batches repeat their query plans, so share and enlarge the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_CONCURRENT_JOBS = 8

# Reference counts of the defaults applied by `default_setting`, keyed by session and setting.
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = Lock()

T = TypeVar("T")
R = TypeVar("R")


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings; `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Override a session setting and restore its previous state on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def default_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Apply a default to an unset session setting until the last thread exits this context."""
    key = spark, name
    with _defaults_lock:
        if (
            is_default := key in _default_ref_counts
            or spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, str(value))
            _default_ref_counts[key] += 1
    try:
        yield
    finally:
        if is_default:
            with _defaults_lock:
                _default_ref_counts[key] -= 1
                if not _default_ref_counts[key]:
                    del _default_ref_counts[key]
                    spark.conf.unset(name)


def run_in_parallel(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run the independent Spark jobs of `func(item)` concurrently; return the results in order."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
