"""Collect task metrics for a block of code from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def recording_tasks(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated with the block's task metrics when the context exits."""
    folder.mkdir()
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    task_metrics = []
    conf = spark_context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        spark_context.hadoopConfiguration(),
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        yield task_metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "tasks").read_text().splitlines())
    task_metrics.extend(
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )


def count_shuffled_rows(task_metrics: list[dict]) -> int:
    """Return the total number of shuffle records written by the recorded tasks."""
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )
