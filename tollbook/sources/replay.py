"""Replay archived input into a landing directory, for backfills and recovery drills.

Rows are written exactly as they were archived; none are added, modified or dropped.
"""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    monotonically_increasing_id,
    percentile_approx,
    when,
)

from tollbook.operators.skew import LookupTable
from tollbook.sources.deliveries import list_deliveries
from tollbook.storage import files, scratch

# The only line separator in restored files, so an embedded carriage return stays part of its line.
LINE_ENDING = "\n"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_ROWS_PER_TASK_ID = 2**33


def restore_files(lines_df: DataFrame) -> str:
    """Write archived lines (file_id, line_no, raw_line) to a new scratch directory and return its path.

    Each delivery becomes a ``file_id=<id>`` directory. Large ones are written in parallel as consecutive part files.
    The files are gzip-compressed because plain text would be several times the size of the archive.
    """
    first_lines_df = lines_df.groupBy("file_id").agg(
        F.min("line_no").alias("first_line_no")
    )
    sorted_df = (
        LookupTable.computed(first_lines_df)
        .join(lines_df, ["file_id"])
        .repartitionByRange("file_id", "line_no")
        .sortWithinPartitions("file_id", "line_no")
        .withColumn("row_in_task", monotonically_increasing_id() % _ROWS_PER_TASK_ID)
    )
    # Readers strip a file's leading BOM, so prepend an extra one if its first line already starts with a BOM.
    is_first_in_part = expr("line_no = first_line_no OR row_in_task = 0")
    needs_extra_bom = is_first_in_part & col("raw_line").startswith(_BYTE_ORDER_MARK)
    output_line = concat(
        when(needs_extra_bom, _BYTE_ORDER_MARK).otherwise(""), "raw_line"
    )
    folder = scratch.new_folder(lines_df.sparkSession)
    writer = (
        sorted_df.select("file_id", output_line)
        .write.mode("append")
        .partitionBy("file_id")
    )
    writer.text(folder, compression="gzip", lineSep=LINE_ENDING)
    return folder


def restore_deliveries(manifest_df: DataFrame, lines_df: DataFrame) -> str:
    """Like ``restore_files``, but also create directories for deliveries that were received empty."""
    folder = restore_files(lines_df)
    for (file_id,) in (
        manifest_df.filter("received_at IS NOT NULL").select("file_id").collect()
    ):
        files.ensure_folder(lines_df.sparkSession, f"{folder}/file_id={file_id}")
    return folder


def deliver_in_waves(lines_df: DataFrame, inbox: str, num_waves: int) -> Iterator[None]:
    """Restore deliveries and move them into ``inbox`` in file ID order, yielding after each wave."""
    spark = lines_df.sparkSession
    deliveries = list_deliveries(spark, restore_files(lines_df))
    for start, end in pairwise(
        sorted({len(deliveries) * i // num_waves for i in range(num_waves + 1)})
    ):
        for delivery in deliveries[start:end]:
            files.move_into(spark, delivery.entry, inbox)
        yield


def split_into_waves(
    df: DataFrame, id_column: str, num_waves: int
) -> Iterator[DataFrame]:
    """Split ``df`` into at most ``num_waves`` contiguous ranges of ``id_column``."""
    percentiles = [i / num_waves for i in range(1, num_waves)]
    boundaries = (
        df.select(id_column)
        .distinct()
        .agg(percentile_approx(id_column, percentiles))
        .first()[0]
        if percentiles
        else None
    )
    for lower_bound, upper_bound in pairwise(
        [None, *sorted(set(boundaries or ())), None]
    ):
        wave_df = df if lower_bound is None else df.filter(col(id_column) > lower_bound)
        yield (
            wave_df
            if upper_bound is None
            else wave_df.filter(col(id_column) <= upper_bound)
        )
