"""Collect task metrics from Spark's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def recorded_writers(
    spark: SparkSession, folder: Path
) -> Iterator[list[tuple[int, int]]]:
    """Yield a list populated on exit with each task's records written and peak on-heap execution memory in bytes."""
    folder.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    task_metrics = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty(60_000)
    sc.addSparkListener(listener)
    try:
        yield task_metrics
        sc.listenerBus().waitUntilEmpty(60_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_text().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            task_metrics.append(
                (
                    metrics["Output Metrics"]["Records Written"],
                    metrics["Peak On Heap Execution Memory"],
                )
            )
