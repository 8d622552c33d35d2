"""Run an operator as a series of materialized steps.

Each step is written to the cluster's shared scratch storage, so losing an executor only requires recomputing
its part of the current step, and the shuffle files of completed steps can be cleaned up immediately.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import wraps
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tollbook.llm.arrays import records
from tollbook.session import MAX_BROADCAST_BYTES, overridden
from tollbook.storage import scratch

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.compression.codec": "zstd",
}
# Most lookup tables here grow with the corpus, so only very small ones are worth broadcasting.
_BROADCAST_BYTES = 16 * 2**20
_BATCH_ROWS = 256


@contextmanager
def steps(spark: SparkSession) -> Iterator[str]:
    """Apply the step settings and clean up scratch tables on exit. Yields an output folder that outlives the block."""
    output_folder = scratch.new_folder(spark)
    broadcast_conf = {
        MAX_BROADCAST_BYTES.name: str(
            min(_BROADCAST_BYTES, MAX_BROADCAST_BYTES.value(spark))
        )
    }
    with overridden(spark, _STEP_SETTINGS | broadcast_conf), scratch.scope(spark):
        yield output_folder


def stored(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to run eagerly inside ``steps`` and retain only its materialized result."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        with steps(df.sparkSession) as output_folder:
            return scratch.materialize(operator(df, *args, **kwargs), output_folder)

    return wrapper


def map_rows(
    df: DataFrame, map_fn: Callable[[Iterable[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows as tuples through the generator ``map_fn``. Intended for file I/O."""
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = map_fn(records(batches))
        while batch_rows := list(islice(output_rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    return df.mapInArrow(map_batches, schema)
