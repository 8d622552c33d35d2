"""Streaming ingestion of CSV deliveries from a landing directory."""

from datetime import timedelta
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tollbook.functions import utc
from tollbook.ingest import parsing, registry
from tollbook.ingest.loading import insert_new_events
from tollbook.lifecycle import privacy
from tollbook.operators.skew import LookupTable
from tollbook.schema import FILE_ORDER
from tollbook.sources import deliveries
from tollbook.storage import files, scratch
from tollbook.storage.increments import IncrementLog
from tollbook.storage.warehouse import Warehouse
from tollbook.streaming import runner

STREAM_QUARANTINE = "stream_quarantined_lines"


def load_on_arrival(
    warehouse: Warehouse,
    inbox: str,
    every: str | None = None,
    line_ending: str | None = None,
    max_file_age: timedelta = timedelta(days=36_500),
) -> StreamingQuery:
    """Watch the ``inbox`` directory, insert new events into the fact table and quarantine invalid lines.

    Move each delivery in only once it is fully written. Events are deduplicated against the fact table
    itself, so late events are never dropped and micro-batch retries are idempotent.

    Spark tracks the names of files within ``max_file_age`` of the newest file and ignores older
    ones. Lower it only if files never arrive with an old modification time.
    """
    reader = warehouse.spark.readStream.option(
        "maxFileAge", f"{max_file_age // utc.SECOND}s"
    )
    text = deliveries.with_split_metadata(
        reader.text(inbox, lineSep=line_ending, recursiveFileLookup=True)
    )
    return runner.start(
        text, warehouse, "file_load", partial(_load_increment, warehouse, inbox), every
    )


def _load_increment(
    warehouse: Warehouse, inbox: str, increment: int, text: DataFrame
) -> None:
    spark = text.sparkSession
    parsed_lines = scratch.materialize(
        parsing.parse_lines(deliveries.with_line_counter(text))
    )
    splits = deliveries.count_lines_per_split(
        parsed_lines, files.url_path(spark, inbox).rstrip("/").count("/") + 1
    )
    names = [
        unquote(path.rpartition("/")[2])
        for (path,) in splits.select("delivery").distinct().collect()
    ]
    batch_deliveries = deliveries.deliveries_from_entries(
        [files.get_entry(spark, f"{inbox}/{name}") for name in names]
    )
    registered = registry.assign_file_ids(warehouse, batch_deliveries)
    numbered_lines = deliveries.number_lines(
        parsed_lines, splits, {d.entry.url_path: d.file_id for d in registered}
    )

    manifest = LookupTable.counted(
        deliveries.build_manifest(spark, registered).drop("received_at"),
        len(registered),
    )
    rejected_lines = manifest.join(
        parsing.select_rejected_lines(numbered_lines), ["file_id"]
    ).hint("rebalance")
    IncrementLog(warehouse, STREAM_QUARANTINE, rejected_lines.schema).write(
        increment, rejected_lines
    )
    allowed_rows, _ = privacy.split_erased_rows(
        warehouse, parsing.select_valid_rows(numbered_lines)
    )
    insert_new_events(warehouse.facts, allowed_rows, FILE_ORDER)
