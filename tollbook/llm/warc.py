"""Read and write WARC 1.1 files (ISO 28500) with one gzip member per record.

Tasks stream files through Arrow's file systems, so any location that all executors share and Arrow can open
is supported (a mounted path, HDFS, S3, GCS). Memory usage depends on the largest record, not the file size.
"""

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, substr

from tollbook.llm.steps import map_rows, stored
from tollbook.storage import files

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 2**13
_BUFFER_BYTES = 2**20
# URL characters that don't need percent-encoding in a header.
_URL_CHARACTERS = "!#$%&'()*+,/:;=?@[]"


class Segment(NamedTuple):
    """A byte range in a file: either one valid record or, if ``headers`` is ``None``, a corrupt region."""

    offset: int
    length: int
    sha256: bytes
    headers: dict[str, str] | None
    block: bytes


@stored
def write(
    pages: DataFrame, folder: str, captured_at: datetime, file_bytes: int = 2**30
) -> DataFrame:
    """Write pages (page_id, url, html) to a new folder and return each ``file`` with its record and byte counts.

    Every row becomes a record, including duplicates. Null HTML is written as empty, and long pages are never
    truncated. A null page id is omitted from the headers, and a null URL falls back to the record id. Other
    columns are ignored, and empty input writes no files. Files are renamed to their final path only when
    complete, and task retries are idempotent.
    """
    spark = pages.sparkSession
    if not files.ensure_folder(spark, folder) and files.list_entries(spark, folder):
        raise FileExistsError(f"The folder '{folder}' is not empty.")
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    writer = partial(
        _write_partition,
        folder=folder_uri(spark, folder),
        date=date,
        file_bytes=file_bytes,
    )
    content = pages.select(
        "page_id", "url", coalesce(col("html").cast("binary"), lit(b"")).alias("html")
    )
    return map_rows(
        content.sortWithinPartitions(content.columns),
        writer,
        "file string, records bigint, bytes bigint",
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid records under a folder as file, offset, ``headers`` (keyed by lowercase name) and ``block``."""

    def read_valid_records(file_rows: Iterable[tuple]) -> Iterator[tuple]:
        for uri, name, _ in file_rows:
            yield from (
                (name, seg.offset, seg.headers, seg.block)
                for seg in scan_segments(uri)
                if seg.headers
            )

    schema = "file string, offset bigint, headers map<string, string>, block binary"
    return map_rows(list_files(spark, folder), read_valid_records, schema)


def folder_uri(spark: SparkSession, folder: str) -> str:
    file_system, path = files.get_fs_and_path(spark, folder)
    return file_system.makeQualified(path).toUri().toASCIIString()


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive's ``uri``, relative path (``file``) and ``size``, distributed across partitions by size."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    path = regexp_replace("_metadata.file_path", "^[^/]*:(//[^/]*)?", "")
    name = substr(path, lit(len(files.url_path(spark, folder)) + 2))
    return files_df.select(
        col("_metadata.file_path").alias("uri"),
        name.alias("file"),
        col("length").alias("size"),
    )


def scan_segments(uri: str) -> Iterator[Segment]:
    """Yield segments covering every byte of a file. After corrupt data, reading resumes at the next valid record."""
    file_system, path = FileSystem.from_uri(quote(uri, _URL_CHARACTERS))
    with file_system.open_input_file(path) as raw:
        stream, size, offset, corrupt_start = (
            io.BufferedReader(raw, _BUFFER_BYTES),
            raw.size(),
            0,
            0,
        )
        while offset < size:
            if not (record := _read_record_at(stream, offset)):
                offset = _find_next_gzip_magic(stream, offset + 1, size)
                continue
            if corrupt_start < offset:
                yield _read_corrupt_segment(stream, corrupt_start, offset)
            yield record
            corrupt_start = offset = offset + record.length
        if corrupt_start < size:
            yield _read_corrupt_segment(stream, corrupt_start, size)


def _read_record_at(stream: BinaryIO, offset: int) -> Segment | None:
    """Return the record at ``offset``, or ``None`` if its gzip checksum, version line or Content-Length is invalid."""
    stream.seek(offset)
    decompressor = zlib.decompressobj(wbits=31)
    digest = hashlib.sha256()
    length = 0
    parts = []
    try:
        while not decompressor.eof and (chunk := stream.read(_CHUNK_BYTES)):
            parts.append(decompressor.decompress(chunk))
            consumed = chunk[: len(chunk) - len(decompressor.unused_data)]
            digest.update(consumed)
            length += len(consumed)
    except zlib.error:
        return None
    header_bytes, _, body = b"".join(parts).partition(_BLANK_LINE)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    block = body.removesuffix(_BLANK_LINE)
    is_valid = (
        decompressor.eof
        and version.startswith("WARC/")
        and headers.get("content-length") == str(len(block))
    )
    return (
        Segment(offset, length, digest.digest(), headers, block) if is_valid else None
    )


def _find_next_gzip_magic(stream: BinaryIO, offset: int, size: int) -> int:
    while offset < size:
        stream.seek(offset)
        if (
            index := stream.read(_CHUNK_BYTES + len(_GZIP_MAGIC) - 1).find(_GZIP_MAGIC)
        ) >= 0:
            return offset + index
        offset += _CHUNK_BYTES
    return size


def _read_corrupt_segment(stream: BinaryIO, start: int, end: int) -> Segment:
    stream.seek(start)
    digest = hashlib.sha256()
    for offset in range(start, end, _CHUNK_BYTES):
        digest.update(stream.read(min(_CHUNK_BYTES, end - offset)))
    return Segment(start, end - start, digest.digest(), None, b"")


def _write_partition(
    pages: Iterable[tuple], folder: str, date: str, file_bytes: int
) -> Iterator[tuple]:
    file_system, path = FileSystem.from_uri(folder)
    task = TaskContext.get()
    members = (
        gzip.compress(_serialize_record(*page, date), compresslevel=6, mtime=0)
        for page in pages
    )
    for file_index, first_member in enumerate(members):
        name = f"part-{task.partitionId():05}-{file_index:03}.warc.gz"
        temp_path = f"{path}/_{name}.{task.taskAttemptId()}"
        record_count = 0
        size = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for member in chain([first_member], members):
                record_count, size = record_count + 1, size + stream.write(member)
                if size >= file_bytes:
                    break
        file_system.move(temp_path, f"{path}/{name}")
        yield name, record_count, size


def _serialize_record(
    page_id: int | None, url: str | None, html: bytes, date: str
) -> bytes:
    digest = hashlib.sha256(html).hexdigest()
    record_id = (
        f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}')}"
    )
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URL_CHARACTERS) if url else record_id,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return header_text.encode() + _BLANK_LINE + html + _BLANK_LINE
