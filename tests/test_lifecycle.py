from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    at,
    event,
    facts,
    get_physical_plan,
    list_parquet_files,
    table,
    collect_tuples,
)
from tollbook.lifecycle import archive, clustering, privacy, retention
from tollbook.sources import exports
from tollbook.storage.facts import FactTable

AS_OF = at("2024-08-31 12:00")
CUTOFF = at("2024-02-29 12:00")
CUTOFF_BOUNDARY_EVENTS = [
    event(1, "2023-12-01", month="2024-08"),
    event(2, "2024-02-29 11:59:59.999999"),
    event(3, "2024-02-29 12:00"),
    event(4, "2024-03-01", month="2000-01"),
]


def read_stored_customer_ids(warehouse):
    return sorted(
        n
        for path in list_parquet_files(warehouse)
        for n in pq.ParquetFile(path).read()["customer_id"].to_pylist()
    )


def test_retention_deletes_expired_rows_without_rewriting_later_partitions(
    spark, warehouse
):
    warehouse.facts.insert(facts(spark, *CUTOFF_BOUNDARY_EVENTS))
    files_before = list_parquet_files(warehouse)
    assert retention.apply_retention(warehouse.facts, AS_OF) == 0
    assert list_parquet_files(warehouse) == files_before

    assert retention.apply_retention(warehouse.facts, AS_OF, enabled=True) == 2
    assert read_stored_customer_ids(warehouse) == [3, 4]
    assert list_parquet_files(warehouse)[-1] == files_before[-1]
    assert (
        retention.apply_retention(warehouse.reopened().facts, AS_OF, enabled=True) == 0
    )


def test_fully_expired_table_is_empty_and_still_writable(spark, warehouse):
    warehouse.facts.insert(facts(spark, *CUTOFF_BOUNDARY_EVENTS))
    assert (
        retention.apply_retention(warehouse.facts, AS_OF, enabled=True, months=0) == 4
    )
    assert not list_parquet_files(warehouse)
    assert warehouse.reopened().facts.read().isEmpty()
    warehouse.facts.insert(facts(spark, CUTOFF_BOUNDARY_EVENTS[0]))
    assert warehouse.facts.read().count() == 1


@pytest.mark.parametrize("step", ["overwrite", "drop_partitions"])
def test_archive_counts_each_event_exactly_once_after_interruption(
    spark, warehouse, monkeypatch, step
):
    def raise_interrupted(*_):
        raise InterruptedError

    def get_event_counts():
        return collect_tuples(
            archive.long_term_usage(warehouse)
            .groupBy()
            .sum("archived_events", "live_events")
        )

    warehouse.facts.insert(facts(spark, *CUTOFF_BOUNDARY_EVENTS))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FactTable, step, raise_interrupted)
        archive.archive_and_delete(warehouse, CUTOFF)
    assert get_event_counts() == [(2, 2)]

    warehouse.facts.insert(
        facts(spark, event(5, "2023-12-01"), event(6, "2024-02-29 01:00"))
    )
    archive.archive_and_delete(warehouse.reopened(), CUTOFF + timedelta(hours=1))
    assert archive.archive_and_delete(warehouse, CUTOFF + timedelta(hours=1)) == 0
    assert get_event_counts() == [(5, 1)]
    assert read_stored_customer_ids(warehouse) == [4]
    assert "customer_id" not in warehouse.read(archive.ARCHIVE_TABLE).columns


def test_erasure_deletes_rows_from_disk_up_to_latest_request(spark, warehouse):
    events = [
        event(1, "2024-01-05"),
        event(1, "2024-02-10"),
        event(1, "2024-02-11"),
        event(2, "2024-03-01"),
    ]
    warehouse.facts.insert(facts(spark, *events, event(3, "2024-02-01")))
    unaffected_file = list_parquet_files(warehouse)[-1]
    requests = [
        (1, "ERASE", "2024-01-01"),
        (1, "ERASE", "2024-02-10"),
        (2, "ITEMISE", "2024-04-01"),
    ]
    rows = [
        (n, customer_id, kind, at(time), None, None, None)
        for n, (customer_id, kind, time) in enumerate(requests)
    ]
    requests_df = table(spark, "customer_requests", rows)

    assert collect_tuples(privacy.erase_customers(warehouse, requests_df)) == [
        (1, at("2024-02-10"), 2, 2, 1)
    ]
    assert read_stored_customer_ids(warehouse) == [1, 2, 3]
    assert warehouse.facts.partitions() == ["2024-02", "2024-03"]
    assert unaffected_file in list_parquet_files(warehouse)
    assert collect_tuples(
        privacy.erase_customers(warehouse, requests_df), "rows_erased", "rows_left"
    ) == [(0, 1)]
    assert warehouse.read(privacy.ERASURE_LOG).count() == 2


def test_clustering_compacts_small_files_and_sorts_rows(spark, warehouse):
    for batch in range(3):
        events = [
            event(
                9 - n, f"2024-0{1 + n % 2}-05", ["SMS", "DATA"][n % 4 // 2], plan=batch
            )
            for n in range(8)
        ]
        warehouse.facts.insert(facts(spark, *events))
    rows_before = collect_tuples(warehouse.facts.read())
    clustering.cluster(warehouse.facts, ["2024-01"])
    assert len(list_parquet_files(warehouse)) == 1 + 3
    clustering.cluster(warehouse.facts)
    assert len(list_parquet_files(warehouse)) == 2
    assert_same_rows(collect_tuples(warehouse.facts.read()), rows_before)
    for path in list_parquet_files(warehouse):
        sort_keys = collect_tuples(
            pq.ParquetFile(path).read(), "event_type", "customer_id"
        )
        assert sort_keys == sorted(sort_keys)


def test_time_range_uses_partition_pruning_and_predicate_pushdown(
    spark, configure, warehouse
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    warehouse.facts.insert(facts(spark, *CUTOFF_BOUNDARY_EVENTS))
    filtered_df = warehouse.facts.between(at("2024-02-01"), CUTOFF)
    assert collect_tuples(filtered_df, "customer_id") == [(2,)]
    partition_filters, _, pushed_filters = (
        get_physical_plan(filtered_df)
        .partition("PartitionFilters")[2]
        .partition("PushedFilters")
    )
    assert "= 2024-02)" in partition_filters
    assert "LessThan(event_start_time" in pushed_filters
    columns = (
        pq.ParquetFile(list_parquet_files(warehouse)[0])
        .metadata.row_group(0)
        .to_dict()["columns"]
    )
    (event_time_metadata,) = (
        column for column in columns if column["path_in_schema"] == "event_start_time"
    )
    assert event_time_metadata["statistics"]["min"] == at("2023-12-01")


def test_csv_export_round_trips_and_does_not_overwrite_existing_path(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " padded ",
        'a "b", c',
        '""',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "#x",
        "📞",
        "null",
    ]
    durations = [None, 0.1, 1e-7, float("nan"), float("inf")]
    rows = [
        event(
            n,
            "2023-11-05 05:30:00.000001",
            text,
            charge="1e-8",
            duration=durations[n % len(durations)],
        )
        for n, text in enumerate(texts)
    ]
    df = facts(spark, *rows)
    export_dir = str(tmp_path / "export")
    exports.write_csv(df, export_dir)
    assert_same_rows(
        collect_tuples(exports.read_csv(spark, export_dir, df.schema)), rows
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        exports.write_csv(df, export_dir)
