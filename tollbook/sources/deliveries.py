"""Read provider deliveries: headerless UTF-8 CSV with one record per line.

A delivery is a single file or a directory of part files ordered by name. Either may be compressed
and of any size. Lines are read as raw text so that malformed records can be counted, located and
quarantined verbatim; ``tollbook.ingest.parsing`` applies the nine-column schema.
A byte-order mark (BOM) at the start of a file is treated as the encoding signature and stripped.
"""

import codecs
import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    monotonically_increasing_id,
    regexp_replace,
    substring_index,
)

from tollbook.operators.skew import LookupTable, is_skewed
from tollbook.sources.local import create_local_df
from tollbook.storage import files, scratch

_SPLIT_KEY = ("part", "split_start")
_UNSPLITTABLE_EXTENSIONS = (".deflate", ".gz", ".lz4", ".snappy", ".zst")
_FILE_ID_PATTERN = re.compile(r".*/file_id=(-?\d+)")
_HEAD_READ_SIZES = (2**11, 2**18)
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class Delivery:
    """An expected input file. ``received_at`` and ``entry`` are ``None`` if it was not received.

    ``is_provisional`` marks an ID that the provider did not supply. Such an ID only orders deliveries
    within one listing, until a warehouse assigns a permanent one.
    """

    file_id: int
    file_name: str
    received_at: datetime | None = None
    entry: files.FileEntry | None = None
    is_provisional: bool = False


def list_deliveries(
    spark: SparkSession, path: str, manifest_df: DataFrame | None = None
) -> list[Delivery]:
    """Return one delivery for each file, glob match or directory entry at ``path``.

    Without a manifest, a nonexistent ``path`` yields one missing delivery. ``manifest_df`` (file_id,
    file_name, received_at) lists the expected deliveries: each row is matched to an entry named
    ``file_id=<id>`` and reported as missing if there is none. Entries not in the manifest are ignored.
    """
    try:
        entries = files.list_entries(spark, path)
    except FileNotFoundError:
        if manifest_df is None:
            return [Delivery(1, path, is_provisional=True)]
        entries = []
    if manifest_df is None:
        return deliveries_from_entries(entries)
    entries_by_id = {_parse_file_id(entry.url_path): entry for entry in entries}
    manifest_rows = (
        manifest_df.select("file_id", "file_name", "received_at").toArrow().to_pylist()
    )
    return [
        (
            Delivery(**row, entry=entries_by_id[row["file_id"]])
            if row["received_at"] and row["file_id"] in entries_by_id
            else Delivery(row["file_id"], row["file_name"])
        )
        for row in manifest_rows
    ]


def deliveries_from_entries(entries: Sequence[files.FileEntry]) -> list[Delivery]:
    """Build deliveries, taking each ID from the entry's ``file_id=<id>`` name.

    Entries with a missing or duplicate ID get provisional IDs after the highest parsed ID, in name order.
    """
    id_counts = Counter(_parse_file_id(entry.url_path) for entry in entries)
    provisional_ids = count(max(id_counts.keys() - {None}, default=0) + 1)
    deliveries = []
    for entry in sorted(entries, key=lambda entry: entry.url_path):
        parsed_id = _parse_file_id(entry.url_path)
        is_provisional = parsed_id is None or id_counts[parsed_id] > 1
        file_id = next(provisional_ids) if is_provisional else parsed_id
        deliveries.append(
            Delivery(file_id, entry.name, entry.modified_at, entry, is_provisional)
        )
    return sorted(deliveries, key=lambda delivery: delivery.file_id)


def _parse_file_id(url_path: str) -> int | None:
    match = _FILE_ID_PATTERN.fullmatch(url_path)
    return int(match[1]) if match else None


def build_manifest(spark: SparkSession, deliveries: Sequence[Delivery]) -> DataFrame:
    rows = [
        (delivery.file_id, delivery.file_name, delivery.received_at)
        for delivery in deliveries
    ]
    return create_local_df(
        spark, rows, "file_id bigint, file_name string, received_at timestamp"
    )


def read_lines(
    spark: SparkSession,
    deliveries: Sequence[Delivery],
    line_ending: str | None = None,
    convert: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read the received deliveries as rows of file_id, line_no (1-based) and raw_line.

    The files are scanned once and materialized to scratch storage. ``convert`` may parse raw_line before the
    write and must preserve the other columns. If ``line_ending`` is unset, LF, CRLF and CR are all accepted.
    """
    text_df = _scan_text(spark, deliveries, line_ending)
    # An unsplittable file is decompressed by a single task, but parsing costs far more and can be parallelized.
    if any(
        path.endswith(_UNSPLITTABLE_EXTENSIONS) for path in text_df.inputFiles()
    ) and _has_large_unsplittable_file(spark, deliveries):
        text_df = text_df.repartition("counter")
    return _materialize_numbered_lines(convert(text_df), deliveries)


def read_first_lines(
    spark: SparkSession,
    deliveries: Sequence[Delivery],
    num_lines: int,
    line_ending: str | None = None,
) -> DataFrame:
    """Like ``read_lines``, but read only the first ``num_lines`` lines of each delivery, without a full scan.

    A line that doesn't end within 256 KiB is omitted, along with all subsequent lines.
    """
    separator = re.compile(
        re.escape(line_ending.encode()) if line_ending else rb"\r\n|\n|\r"
    )
    rows = [
        (delivery.file_id, line_no, line.decode(errors="replace"))
        for delivery in deliveries
        if delivery.entry
        for line_no, line in enumerate(
            _read_head(spark, delivery.entry, num_lines, separator)[:num_lines], start=1
        )
    ]
    return create_local_df(
        spark, rows, "file_id bigint, line_no bigint, raw_line string"
    )


def _read_head(
    spark: SparkSession, entry: files.FileEntry, num_lines: int, separator: re.Pattern
) -> list[bytes]:
    lines = []
    part_paths = files.list_files_recursive(spark, entry.path)
    for part_path in sorted(
        part_paths,
        key=lambda path: re.sub(r"\d+", lambda match: match[0].zfill(20), path),
    ):
        with files.opened(spark, part_path) as read:
            buffer = b""
            for read_size in _HEAD_READ_SIZES:
                buffer += (chunk := read(read_size))
                *complete_lines, remainder = separator.split(
                    buffer.removeprefix(codecs.BOM_UTF8)
                )
                if (
                    len(chunk) < read_size
                    or len(lines) + len(complete_lines) >= num_lines
                ):
                    break
        lines += complete_lines
        if len(chunk) == read_size or len(lines) >= num_lines:
            break
        lines += [remainder] if remainder else []
    return lines


def _escaped_paths(deliveries: Sequence[Delivery]) -> list[str]:
    return [
        _GLOB_METACHARACTERS.sub(r"\\\g<0>", delivery.entry.path)
        for delivery in deliveries
        if delivery.entry
    ]


def _scan_text(
    spark: SparkSession, deliveries: Sequence[Delivery], line_ending: str | None = None
) -> DataFrame:
    return with_line_counter(
        with_split_metadata(
            spark.read.text(
                _escaped_paths(deliveries),
                lineSep=line_ending,
                recursiveFileLookup=True,
            )
        )
    )


def _has_large_unsplittable_file(
    spark: SparkSession, deliveries: Sequence[Delivery]
) -> bool:
    """Return whether an unsplittable file is large enough to cause a straggler task. Reads only file sizes."""
    glob_pattern = f"*{{{','.join(_UNSPLITTABLE_EXTENSIONS)}}}"
    unsplittable_df = spark.read.load(
        _escaped_paths(deliveries),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=glob_pattern,
    )
    max_bytes, total_bytes = unsplittable_df.agg(
        F.max("length"), F.sum("length")
    ).first()
    return bool(total_bytes) and is_skewed(spark, max_bytes, total_bytes)


def _materialize_numbered_lines(
    text_df: DataFrame, deliveries: Sequence[Delivery]
) -> DataFrame:
    file_ids_by_path = {
        delivery.entry.url_path: delivery.file_id
        for delivery in deliveries
        if delivery.entry
    }
    depths = {url_path.count("/") for url_path in file_ids_by_path}
    if len(depths) > 1:
        raise ValueError(
            "Deliveries that are read together must lie equally deep in their folders."
        )
    materialized_df = scratch.materialize(text_df)
    return number_lines(
        materialized_df,
        count_lines_per_split(materialized_df, max(depths, default=0)),
        file_ids_by_path,
    )


def with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file path and split offset to each line of a batch or streaming text scan."""
    return text_df.selectExpr(
        "value AS raw_line",
        "_metadata.file_path AS part",
        "_metadata.file_block_start AS split_start",
    )


def with_line_counter(text_df: DataFrame) -> DataFrame:
    """Add a ``counter`` column that is consecutive within each input split.

    Materialize the result before reusing it: Spark sizes splits by the number of cores currently
    available, so two scans may differ if an executor is added or removed in between.
    """
    return text_df.withColumn("counter", monotonically_increasing_id())


def count_lines_per_split(materialized_df: DataFrame, depth: int) -> DataFrame:
    """Count the lines in each split and derive ``delivery`` from the first ``depth`` segments of its file path."""
    url_path = regexp_replace("part", "^[^/]*:(//[^/]*)?", "")
    return (
        materialized_df.groupBy(*_SPLIT_KEY)
        .agg(F.count("*").alias("lines"), F.min("counter").alias("first_counter"))
        .withColumn("delivery", substring_index(url_path, "/", depth + 1))
    )


def number_lines(
    materialized_df: DataFrame, splits_df: DataFrame, file_ids_by_path: dict[str, int]
) -> DataFrame:
    """Number the lines of each delivery, offsetting each split by the line count of the preceding splits.

    This lets many tasks read a large file without sorting its text or moving it to a single partition.
    """
    # Zero-pad numbers in file names so that part-100000 sorts after part-99999.
    part_sort_key = expr(
        r"regexp_replace(regexp_replace(part, r'\d+', '000000000$0'), r'0*(\d{10,})', '$1')"
    )
    delivery_window = Window.partitionBy("file_id").orderBy(part_sort_key, *_SPLIT_KEY)
    line_offset = F.sum("lines").over(delivery_window) - expr(
        "lines + first_counter - 1"
    )
    file_ids_df = create_local_df(
        materialized_df.sparkSession,
        file_ids_by_path.items(),
        "delivery string, file_id bigint",
    )
    offset_lookup = LookupTable.computed(
        splits_df.join(file_ids_df, "delivery").select(
            *_SPLIT_KEY, "file_id", line_offset.alias("shift")
        )
    )
    data_columns = [
        name for name in materialized_df.columns if name not in (*_SPLIT_KEY, "counter")
    ]
    return offset_lookup.join(materialized_df, _SPLIT_KEY).selectExpr(
        "file_id", "counter + shift AS line_no", *data_columns
    )
