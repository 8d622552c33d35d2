"""Tests for listing and reading delivered files. All file contents, including malformed ones, are synthetic."""

import gzip

import pytest

from tests.support import at, table, collect_tuples
from tollbook.sources import replay
from tollbook.sources.deliveries import list_deliveries, read_first_lines, read_lines

VALID_LINE = "1,2024-03-05 08:00:00,VOICE,10,0,1,60,0.5,2024-03\n"


def read_numbered_lines(spark, path, **options):
    return sorted(
        collect_tuples(read_lines(spark, list_deliveries(spark, str(path)), **options))
    )


def test_line_numbers_are_preserved_across_input_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [
        "" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 2001)
    ]
    (tmp_path / "large.csv").write_text("\n".join(lines))
    (tmp_path / "small.csv").write_text("only\n")
    assert read_numbered_lines(spark, tmp_path) == [
        *((1, n, line) for n, line in enumerate(lines, start=1)),
        (2, 1, "only"),
    ]


def test_line_numbers_are_stable_when_input_splits_change(spark, configure, tmp_path):
    (tmp_path / "usage.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 1001))
    )
    configure(
        {"spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "7"}
    )
    lines_df = read_lines(spark, list_deliveries(spark, str(tmp_path)))
    # Simulate executor loss between two steps of a load.
    configure({"spark.sql.files.minPartitionNum": "3"})
    assert lines_df.filter("line_no = bigint(raw_line)").count() == 1000


def test_directory_of_part_files_is_read_as_one_delivery(spark, tmp_path):
    parts_dir = tmp_path / "week 1"
    parts_dir.mkdir()
    (parts_dir / "part-99999").write_bytes(b"a\r\nb\r\n")
    (parts_dir / "part-100000.gz").write_bytes(gzip.compress(b"c\n"))
    (parts_dir / "_SUCCESS").write_text("ignored")
    assert read_numbered_lines(spark, tmp_path) == [
        (1, 1, "a"),
        (1, 2, "b"),
        (1, 3, "c"),
    ]


def test_file_names_may_contain_special_characters(spark, tmp_path):
    names = ["100% {done}.csv", "données [2].csv", "usage (2)+#.csv"]
    for name in names:
        (tmp_path / name).write_text(name)
    (tmp_path / "notes.txt").write_text("not matched")
    assert read_numbered_lines(spark, tmp_path / "*.csv") == [
        (n, 1, name) for n, name in enumerate(names, start=1)
    ]


def test_manifest_entry_is_missing_unless_received_and_on_disk(spark, tmp_path):
    for name in ("file_id=1", "file_id=3", "file_id=4", "stray.csv"):
        (tmp_path / name).write_text(name)
    received_at = at("2024-01-06")
    manifest_df = table(
        spark,
        "usage_files",
        [(1, "a.csv", received_at), (2, "b.csv", received_at), (3, "c.csv", None)],
    )
    deliveries = list_deliveries(spark, str(tmp_path), manifest_df)
    assert {delivery.file_id: delivery.received_at for delivery in deliveries} == {
        1: received_at,
        2: None,
        3: None,
    }
    assert collect_tuples(read_lines(spark, deliveries)) == [(1, 1, "file_id=1")]


def test_restored_files_round_trip_archived_lines(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    bom = "\N{BYTE ORDER MARK}"
    contents = {
        -7: [f"{bom}{n}" for n in range(200)],
        3: ["", "a\rb", " c ", ""],
        10: [f"{bom}header", "x"],
    }
    archived = [
        (file_id, 5 * n - 9, line)
        for file_id, lines in contents.items()
        for n, line in enumerate(lines)
    ]
    restored_dir = replay.restore_files(table(spark, "usage_lines", archived[::-1]))
    expected = [
        (file_id, n, line)
        for file_id, lines in contents.items()
        for n, line in enumerate(lines, start=1)
    ]
    assert (
        read_numbered_lines(spark, restored_dir, line_ending=replay.LINE_ENDING)
        == expected
    )


@pytest.mark.parametrize("line_ending", [None, "\n"])
def test_read_first_lines_matches_prefix_of_full_read(spark, tmp_path, line_ending):
    (tmp_path / "parts").mkdir()
    (tmp_path / "parts" / "part-9").write_bytes(b"\xef\xbb\xbfa\r\n\nb")
    (tmp_path / "parts" / "part-10.gz").write_bytes(
        gzip.compress(b"c\rd\n" + b"x" * 30_000 + b"\ne\n")
    )
    (tmp_path / "short.csv").write_bytes(b"one\n")
    (tmp_path / "empty.csv").touch()
    first_lines_df = read_first_lines(
        spark, list_deliveries(spark, str(tmp_path)), 5, line_ending
    )
    assert sorted(collect_tuples(first_lines_df)) == [
        row
        for row in read_numbered_lines(spark, tmp_path, line_ending=line_ending)
        if row[1] <= 5
    ]
