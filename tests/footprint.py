"""Test helpers for measuring a job's shuffle and output bytes."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path
from tempfile import TemporaryDirectory

from tests.support import at, event, facts

EVENT_COUNT = 20_000
KEY_BYTES = 32


def generate_events(spark):
    """Generate ``EVENT_COUNT`` events for 50 customers in March 2024, one minute apart."""
    return facts(
        spark,
        *(
            event(n % 50, at("2024-03-01") + timedelta(minutes=n))
            for n in range(EVENT_COUNT)
        ),
    )


@contextmanager
def footprint(spark):
    """Yield a counter that is populated on exit with the bytes ``shuffled`` and ``written``, from Spark's event log."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        for entry in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if task_metrics := entry.get("Task Metrics"):
                metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics["written"] += task_metrics["Output Metrics"]["Bytes Written"]
