"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A result written there survives the loss of any executor and ends the lineage of an iterative job.
Only folders created here, under fresh random names, are ever removed.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tollbook.storage import files

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="tollbook-")
    fs, path = files.get_fs_and_path(spark, temp_dir)
    fs.deleteOnExit(path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """Create a directory that is deleted when the enclosing ``scope`` exits, or on application exit if there is none."""
    scope_dir = _current_scope.get()
    folder = f"{scope_dir or _shared_root(spark)}/tollbook-{uuid.uuid4().hex}"
    fs, path = files.get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    if not scope_dir:
        fs.deleteOnExit(path)
    return folder


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit. Required for long-running jobs."""
    folder = new_folder(spark)
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        fs, path = files.get_fs_and_path(spark, folder)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a DataFrame that reads them back.

    For the result to outlive a ``scope``, pass a directory created with ``new_folder`` before entering it.
    """
    spark = rows.sparkSession
    folder = folder or new_folder(spark)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metric(
    rows: DataFrame, metric_expr: Column
) -> tuple[DataFrame, Any]:
    """Like ``materialize``, but also return an aggregate metric computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric_expr.alias("value")))
    return materialized_df, observation.get["value"]
