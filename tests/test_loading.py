from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, udf

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    event,
    facts,
    get_physical_plan,
    make_staged_df,
    list_parquet_files,
    collect_tuples,
)
from tollbook.ingest import accounting, loading
from tollbook.ingest.loading import OnError
from tollbook.operators import dedup
from tollbook.schema import USAGE_COLUMNS
from tollbook.session import MAX_BROADCAST_BYTES

REPORT_COLUMNS = (
    "batch_id",
    "loaded",
    "rows_incomplete",
    "rows_staged",
    "rows_inserted",
    "duplicates",
)
BATCHES = {
    1: [event(1, duration=1.0), event(1, duration=2.0), event(2, duration=1.0)],
    2: [event(2, duration=2.0), event(3), event(None)],
}


def test_load_is_idempotent_and_dedup_keeps_existing_or_first_row(spark, warehouse):
    warehouse.facts.insert(facts(spark, event(2, duration=9.0)))
    report_df = loading.load_batches(warehouse, make_staged_df(spark, BATCHES))
    assert sorted(collect_tuples(report_df, *REPORT_COLUMNS)) == [
        (1, True, 0, 3, 1, 2),
        (2, True, 1, 2, 1, 1),
    ]
    stored_rows = sorted(
        collect_tuples(warehouse.facts.read(), "customer_id", "duration", "source_id")
    )
    assert stored_rows == [(1, 1.0, 1), (2, 9.0, None), (3, 60.0, 2)]
    assert collect_tuples(warehouse.read(loading.ROW_QUARANTINE), "row_id") == [(2002,)]

    files_before = list_parquet_files(warehouse)
    assert loading.load_batches(warehouse, make_staged_df(spark, BATCHES)).isEmpty()
    reload_report_df = loading.load_batches(
        warehouse, make_staged_df(spark, BATCHES), reload=True
    )
    assert set(
        collect_tuples(reload_report_df, "rows_inserted", "inserted_charge")
    ) == {(0, Decimal(0))}
    assert list_parquet_files(warehouse) == files_before
    assert collect_tuples(warehouse.read(loading.ROW_QUARANTINE), "row_id") == [(2002,)]

    incremental_report_df = loading.load_batches(
        warehouse,
        make_staged_df(spark, BATCHES | {1: [*BATCHES[1], event(4)], 3: [event(5)]}),
    )
    assert sorted(
        collect_tuples(incremental_report_df, "batch_id", "rows_inserted")
    ) == [(1, 1), (3, 1)]


def test_batch_with_null_keys_fails_load_or_is_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="identifying values"):
        loading.load_batches(warehouse, make_staged_df(spark, BATCHES), OnError.FAIL)
    assert not list_parquet_files(warehouse)
    report_df = loading.load_batches(
        warehouse, make_staged_df(spark, BATCHES), OnError.REJECT
    )
    assert sorted(collect_tuples(report_df, *REPORT_COLUMNS)) == [
        (1, True, 0, 3, 2, 1),
        (2, False, 1, 0, 0, 0),
    ]
    assert sorted(collect_tuples(warehouse.facts.read(), "customer_id")) == [(1,), (2,)]
    assert set(collect_tuples(warehouse.read("alerts"), "source")) == {("batch 2",)}


def test_rerun_recovers_from_partial_commit(spark, warehouse):
    events = [event(n, f"2024-0{1 + n % 3}-10") for n in range(12)]
    loading.load_batches(warehouse, make_staged_df(spark, {1: events}))
    # Simulate a crash during commit: only some files exist, they are not in the catalog, and the batch log is empty.
    for table_name in ("usage_events", loading.BATCH_LOG):
        list_parquet_files(warehouse, table_name)[0].unlink()
        spark.sql(f"DROP TABLE {warehouse.sql_name(table_name)}")

    reopened_warehouse = warehouse.reopened()
    assert collect_tuples(
        loading.load_batches(reopened_warehouse, make_staged_df(spark, {1: events})),
        "rows_inserted",
    ) == [(4,)]
    assert_same_rows(
        collect_tuples(reopened_warehouse.facts.read(), *USAGE_COLUMNS), events
    )


def test_dedup_prunes_existing_rows_that_cannot_match(spark, configure, warehouse):
    warehouse.facts.insert(
        facts(
            spark,
            *(event(n, f"2024-0{month}-10") for n in range(5) for month in (1, 2, 3)),
        )
    )
    incoming_df = facts(
        spark,
        event(0, "2024-02-10"),
        *(event(n, "2024-03-10", plan=11) for n in range(100)),
    )
    configure({MAX_BROADCAST_BYTES.name: "1000"})
    candidate_counts_df = (
        dedup.find_candidate_matches(warehouse.facts.read(), incoming_df)
        .groupBy("event_month")
        .count()
    )
    assert dict(collect_tuples(candidate_counts_df)) == {"2024-02": 1, "2024-03": 5}


def test_dedup_pushes_down_batch_date_filters_without_broadcast(
    spark, configure, warehouse
):
    warehouse.facts.insert(
        facts(spark, *(event(day, f"2024-03-{day:02}") for day in range(1, 32)))
    )
    incoming_df = facts(
        spark,
        event(0, "2024-03-03"),
        event(0, "2024-03-20"),
        event(0, "2024-03-20 23:00"),
    )
    configure({**LARGE_DATA_CONF, "spark.sql.maxMetadataStringLength": "1000"})
    candidates_df = dedup.find_candidate_matches(warehouse.facts.read(), incoming_df)
    assert sorted(collect_tuples(candidates_df, "customer_id")) == [(3,), (20,)]
    assert (
        get_physical_plan(candidates_df)
        .partition("PushedFilters")[2]
        .count("GreaterThanOrEqual(event_start_time")
        == 2
    )


def test_insert_evaluates_input_once(spark, warehouse):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda customer_id: call_count.add(1) or customer_id, "bigint")
    warehouse.facts.insert(
        facts(spark, *map(event, range(9))).withColumn(
            "customer_id", counting_udf("customer_id")
        )
    )
    assert call_count.value == 9


def test_audit_detects_key_and_partition_violations(spark, warehouse):
    fact_table = warehouse.facts
    fact_table.insert(
        facts(spark, *(event(time=f"2024-0{month}-10") for month in (1, 2, 3)))
    )
    fact_table.append(fact_table.in_months(["2024-02"]))
    fact_table.append(
        fact_table.in_months(["2024-03"]).withColumn("customer_id", lit(2))
    )
    fact_table.append(
        fact_table.in_months(["2024-01"]).withColumn("event_month", lit("2024-04"))
    )
    assert sorted(collect_tuples(accounting.audit_constraints(fact_table.read()))) == [
        ("2024-01", 1, 0, 0, 0, True),
        ("2024-02", 2, 1, 0, 0, False),
        ("2024-03", 2, 0, 1, 0, False),
        ("2024-04", 1, 0, 0, 1, False),
    ]
