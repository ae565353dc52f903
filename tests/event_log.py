"""Collect shuffle metrics from a Spark event log enabled only for the duration of a test."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Shuffle write totals, peak execution memory of any one task, and physical plans."""

    records: int = 0
    bytes: int = 0
    task_memory: int = 0
    plans: list[str] = field(default_factory=list)


@contextmanager
def measured_shuffles(spark: SparkSession, log_dir: Path) -> Iterator[ShuffleMetrics]:
    """Yield metrics for the jobs in a `with` block, populated on exit. `log_dir` must be empty."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = ShuffleMetrics()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "events").read_text().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            metrics.records += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.bytes += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics.task_memory = max(
                metrics.task_memory, task_metrics["Peak Execution Memory"]
            )
        if plan := event.get("physicalPlanDescription"):
            metrics.plans.append(plan)
