"""Tests for shuffle and write volume when seeding a table and replaying deliveries. All data is synthetic."""

import gzip

import pytest

from tests.footprint import footprint
from tests.support import event, facts, list_parquet_files, table, collect_tuples
from tollbook.functions import utc
from tollbook.functions.keys import event_key
from tollbook.schema import USAGE_COLUMNS
from tollbook.sources import replay
from tollbook.sources.dataset import create_temp_warehouse
from tollbook.sources.deliveries import list_deliveries, read_lines

ROWS_PER_SPLIT = 20_000


def make_parquet_events(spark, folder, splits, months=1):
    """Write unsorted events to ``splits`` Parquet files, each spanning all ``months``, and read them back."""
    ids_df = spark.range(0, splits * ROWS_PER_SPLIT, numPartitions=splits)
    time_expr = f"timestamp_seconds(1704153600 + id % {months} * 2678400 + pmod(hash(id), 1000000)) AS {utc.EVENT_TIME}"
    defaults_df = (
        facts(spark, event(1)).drop("customer_id", utc.EVENT_TIME).hint("broadcast")
    )
    path = str(folder / "usage_facts.parquet")
    ids_df.selectExpr("id AS customer_id", time_expr).crossJoin(
        defaults_df
    ).write.parquet(path)
    return spark.read.parquet(path)


def line(number):
    return f"{number},2024-03-05 08:{number % 60:02}:00+00,VOICE,7,0,1,{number % 900},0.5,2024-03"


def test_balanced_input_splits_are_written_without_shuffle(spark, tmp_path):
    events_df = make_parquet_events(
        spark, tmp_path, splits=spark.sparkContext.defaultParallelism
    )
    with footprint(spark) as metrics:
        stored_df = create_temp_warehouse(spark, str(tmp_path)).facts.events()
    assert stored_df.count() == events_df.count()
    assert events_df.select(event_key(), *USAGE_COLUMNS).exceptAll(stored_df).isEmpty()
    assert metrics["shuffled"] < events_df.count()


def test_insert_repartitions_by_week_to_avoid_small_files(spark, warehouse, tmp_path):
    events_df = make_parquet_events(
        spark, tmp_path, splits=spark.sparkContext.defaultParallelism, months=6
    )
    assert warehouse.facts.insert(events_df, from_files=True).rows == events_df.count()
    assert len(list_parquet_files(warehouse)) <= 6 * 3


def test_single_input_split_is_repartitioned(spark, warehouse, tmp_path):
    events_df = make_parquet_events(spark, tmp_path, splits=1)
    with footprint(spark) as metrics:
        assert warehouse.facts.insert(events_df, from_files=True).rows == ROWS_PER_SPLIT
    assert metrics["shuffled"] > ROWS_PER_SPLIT


def test_restored_files_are_compressed(spark):
    archived_lines = [
        (file_id, line_no, line(line_no))
        for file_id in (1, 2)
        for line_no in range(1, 2001)
    ]
    with footprint(spark) as metrics:
        folder = replay.restore_files(table(spark, "usage_lines", archived_lines))
    assert (
        sorted(
            collect_tuples(
                read_lines(spark, list_deliveries(spark, folder), replay.LINE_ENDING)
            )
        )
        == archived_lines
    )
    assert 0 < metrics["written"] < sum(len(text) for *_, text in archived_lines) / 3


@pytest.mark.parametrize("outsized", [False, True])
def test_compressed_input_is_shuffled_only_when_file_sizes_are_skewed(
    spark, tmp_path, outsized
):
    sizes = [
        20_000 if outsized else 1000,
        *[1000] * (2 * spark.sparkContext.defaultParallelism),
    ]
    for file_id, size in enumerate(sizes):
        (folder := tmp_path / f"file_id={file_id}").mkdir()
        (folder / "part.csv.gz").write_bytes(
            gzip.compress("\n".join(map(line, range(size))).encode())
        )
    with footprint(spark) as metrics:
        lines_df = read_lines(spark, list_deliveries(spark, str(tmp_path)))
    expected = [
        (file_id, i + 1, line(i))
        for file_id, size in enumerate(sizes)
        for i in range(size)
    ]
    assert sorted(collect_tuples(lines_df)) == expected
    assert (metrics["shuffled"] > 5 * sum(sizes)) == outsized
