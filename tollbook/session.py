"""Recommended Spark configuration and job tuning settings.

These settings only affect performance. Results are also independent of the session time zone and ANSI mode.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden in the session configuration."""

    name: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum measured size at which one side of a join is broadcast.
MAX_BROADCAST_BYTES = Setting("spark.tollbook.maxBroadcastBytes", 64 * 2**20)
# Row count above which a key is considered hot and worth splitting across tasks.
HOT_KEY_ROWS = Setting("spark.tollbook.busyKeyRows", 2_000)
# Target number of rows for one task to group or sort in memory.
ROWS_PER_TASK = Setting("spark.tollbook.taskRows", 500_000)

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when using ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("tollbook").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
