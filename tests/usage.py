"""Collect task metrics from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    """A task's peak execution memory (bytes used for sorts, joins and aggregations) and shuffle records read."""

    memory: int
    shuffled_rows: int


@contextmanager
def logged_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Collect metrics for the tasks that run inside the ``with`` block.

    The yielded list is populated only after the block exits. The event log is
    written to ``folder``, which must not already exist.
    """
    folder.mkdir()
    jvm = spark._jvm
    scala_sc = spark.sparkContext._jsc.sc()
    conf = (
        scala_sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        scala_sc.hadoopConfiguration(),
    )
    listener.start()
    scala_sc.listenerBus().waitUntilEmpty()
    scala_sc.addSparkListener(listener)
    tasks: list[Task] = []
    try:
        yield tasks
    finally:
        scala_sc.listenerBus().waitUntilEmpty()
        scala_sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open(encoding="utf-8") as event_log:
        for metrics in filter(
            None, (json.loads(line).get("Task Metrics") for line in event_log)
        ):
            tasks.append(
                Task(
                    metrics["Peak Execution Memory"],
                    metrics["Shuffle Read Metrics"]["Total Records Read"],
                )
            )
