"""Streaming sources and a shared ``foreachBatch`` query runner."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tollbook.schema import STAGED_SCHEMA
from tollbook.storage import scratch
from tollbook.storage.warehouse import Warehouse


def read_staged_stream(
    spark: SparkSession, folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Read staged rows as a stream from the Parquet files in ``folder``. Batches must arrive in order.

    ``max_bytes`` splits a backlog into micro-batches of that size. Files are assigned by modification time,
    so when it is set, the files within a staged batch must also arrive in row order.
    """
    options = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
    return spark.readStream.schema(STAGED_SCHEMA).options(**options).parquet(folder)


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    consume: Callable[[int, DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``consume`` with each micro-batch's ID (the increment) and rows.

    If ``every`` sets a trigger interval, such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    processes the available data and exits, which suits scheduled runs. The checkpoint is stored in the warehouse
    under ``name``. After a crash, Spark replays the unfinished micro-batch with the same ID and rows.
    """

    def process_batch(batch_df: DataFrame, increment: int) -> None:
        with scratch.scope(batch_df.sparkSession):
            consume(increment, batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.path(f"_checkpoints/{name}"))
        .trigger(**trigger)
        .start()
    )
