"""Recovery tests that interrupt jobs at each write and rerun them. All lines, valid or malformed, are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

import pytest

from tests.support import (
    at,
    event,
    facts,
    make_staged_df,
    list_parquet_files,
    table,
    collect_tuples,
)
from tollbook.ingest import corrections, loading, rollback
from tollbook.ingest.loading import OnError
from tollbook.lifecycle import clustering, privacy, retention
from tollbook.storage.facts import FactTable
from tollbook.storage.table import Table
from tollbook.storage.warehouse import Warehouse

STOP_AT = ContextVar("stop_at", default=None)


@pytest.fixture
def after_stops(spark, monkeypatch):
    """For each table, interrupt ``job`` on its first write to it and rerun. Return the common ``inspect`` result."""
    original_insert = Table._insert

    def insert_or_fail(target, *args, **kwargs):
        if target.name.partition(".")[2] == STOP_AT.get():
            raise InterruptedError
        original_insert(target, *args, **kwargs)

    def run(table_names, prepare, job, inspect):
        def interrupt_and_rerun(table_name):
            warehouse = Warehouse.temporary(spark.newSession())
            prepare(warehouse.spark, warehouse)
            STOP_AT.set(table_name)
            with pytest.raises(InterruptedError):
                job(warehouse.spark, warehouse)
            STOP_AT.set(None)
            job(warehouse.spark, warehouse.reopened())
            return inspect(warehouse.reopened())

        with ThreadPoolExecutor(len(table_names)) as pool:
            first_result, *other_results = pool.map(interrupt_and_rerun, table_names)
        assert other_results == [first_result] * len(other_results)
        return first_result

    monkeypatch.setattr(Table, "_insert", insert_or_fail)
    return run


def collect_fact_rows(warehouse, *columns):
    return sorted(collect_tuples(warehouse.facts.read(), "customer_id", *columns))


def make_erasure_request(spark):
    return table(
        spark,
        "customer_requests",
        [(1, 1, "ERASE", at("2024-03-10"), None, None, None)],
    )


def test_restarted_load_does_not_duplicate_events_quarantined_rows_or_alerts(
    after_stops,
):
    def load(spark, warehouse):
        loading.load_batches(
            warehouse,
            make_staged_df(spark, {1: [event(1)], 2: [event(2), event(None)]}),
            OnError.REJECT,
        )

    def inspect(warehouse):
        quarantined = collect_tuples(warehouse.read(loading.ROW_QUARANTINE), "row_id")
        return (
            collect_fact_rows(warehouse),
            quarantined,
            collect_tuples(warehouse.read("alerts"), "source"),
        )

    result = after_stops(
        ["alerts", "usage_events", "batch_loads"], lambda *_: None, load, inspect
    )
    assert result == ([(1,)], [(2001,)], [("batch 2",)])


def test_interrupted_erasure_preserves_retained_rows_and_audit_log(after_stops):
    def prepare(spark, warehouse):
        warehouse.facts.insert(
            facts(
                spark,
                event(1, "2024-01-05"),
                event(1),
                event(1, "2024-03-20"),
                event(2),
            )
        )

    def inspect(warehouse):
        log_rows = collect_tuples(
            warehouse.read(privacy.ERASURE_LOG).filter("rows_erased > 0"),
            "rows_erased",
            "rows_left",
        )
        return (
            collect_fact_rows(warehouse),
            log_rows,
            warehouse.read("usage_events_aside").count(),
        )

    result = after_stops(
        ["erasure_orders", "usage_events_aside", "usage_events", "erasure_log"],
        prepare,
        lambda spark, warehouse: privacy.erase_customers(
            warehouse, make_erasure_request(spark)
        ),
        inspect,
    )
    assert result == ([(1,), (2,)], [(2, 1)], 0)


def test_erasure_that_fails_to_delete_raises_and_is_not_logged(
    spark, warehouse, monkeypatch
):
    warehouse.facts.insert(facts(spark, event(1)))
    monkeypatch.setattr(FactTable, "replace_partitions", lambda *_: None)
    with pytest.raises(RuntimeError, match="still in"):
        privacy.erase_customers(warehouse, make_erasure_request(spark))
    assert warehouse.read(privacy.ERASURE_LOG).isEmpty()


def test_partition_lost_during_overwrite_is_restored(spark, warehouse, monkeypatch):
    def delete_files_and_fail(*_):
        for path in list_parquet_files(warehouse):
            path.unlink()
        raise InterruptedError

    warehouse.facts.insert(facts(spark, event(1, "2024-03-01"), event(2, "2024-03-20")))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FactTable, "overwrite", delete_files_and_fail)
        retention.delete_before(warehouse.facts, at("2024-03-10"))
    assert collect_fact_rows(
        Warehouse(spark, warehouse.root, f"{warehouse.database}_later")
    ) == [(2,)]


def test_interrupted_rollback_fully_reverts_batch_on_rerun(after_stops):
    batches = {
        1: [event(n, duration=1.0) for n in (1, 2, 3)],
        2: [event(2, duration=2.0), event(4, duration=2.0)],
    }

    def prepare(spark, warehouse):
        warehouse.facts.insert(
            facts(spark, event(3)).selectExpr("*", "1L AS file_id"), "file_id"
        )
        loading.insert_new_events(
            warehouse.facts, make_staged_df(spark, batches), ["batch_id", "row_id"]
        )

    def roll_back(spark, warehouse):
        rollback.roll_back_batches(
            warehouse,
            make_staged_df(spark, {1: [event()]}),
            make_staged_df(spark, batches),
        )

    def inspect(warehouse):
        log_df = warehouse.read(rollback.ROLLBACK_LOG).orderBy("restored_batch_id")
        return collect_fact_rows(warehouse, "duration"), collect_tuples(
            log_df, "withdrawn_batch_id", "restored_batch_id", "duration"
        )

    table_names = [
        "withdrawn_events",
        "usage_events_aside",
        "usage_events",
        "rollback_log",
    ]
    result = after_stops(table_names, prepare, roll_back, inspect)
    assert result == ([(2, 2.0), (3, 60.0), (4, 2.0)], [(1, None, None), (1, 2, 2.0)])


def test_interrupted_correction_reload_has_same_outcomes_on_rerun(after_stops):
    def make_line(customer_id, duration):
        return f"{customer_id},2024-03-05 08:00:00,SMS,10,,,{duration},1,"

    def prepare(spark, warehouse):
        lines = [
            (1, 0, make_line(1, 1)),
            *((1, n, "cut") for n in (10, 20, 30, 40, 50)),
        ]
        loading.load_lines(warehouse, table(spark, "usage_lines", lines))

    def reload(spark, warehouse):
        submitted = [
            (10, 2, 2),
            (20, 2, 3),
            (30, 1, 4),
            (40, 4, 4),
            (40, "x", 4),
            (0, 9, 9),
        ]
        rows = [
            (correction_id, 1, line_no, make_line(*values))
            for correction_id, (line_no, *values) in enumerate(submitted)
        ]
        corrections.reload(warehouse, table(spark, "usage_corrections", rows * 2))

    def inspect(warehouse):
        outcomes = collect_tuples(
            corrections.build_report(warehouse).orderBy("line_no"),
            "outcome",
            "reason",
            "duration",
        )
        quarantined = sorted(
            collect_tuples(
                warehouse.read(loading.LINE_QUARANTINE), "line_no", "raw_line"
            )
        )
        return (
            collect_fact_rows(warehouse),
            outcomes,
            quarantined,
            collect_tuples(
                warehouse.read(corrections.UNMATCHED_CORRECTIONS_TABLE), "line_no"
            ),
        )

    events, outcomes, quarantined, unmatched = after_stops(
        [
            "correction_log",
            "usage_events",
            "quarantined_lines_aside",
            "quarantined_lines",
        ],
        prepare,
        reload,
        inspect,
    )
    assert (events, quarantined, unmatched) == (
        [(1,), (2,)],
        [(40, make_line("x", 4)), (50, "cut")],
        [(0,)],
    )
    assert outcomes == [
        ("inserted", None, 2.0),
        ("duplicate", None, 2.0),
        ("duplicate", None, 1.0),
        ("still_bad", "bad_value", None),
        ("uncorrected", "field_count", None),
    ]


def test_load_interrupted_during_clustering_resumes_and_is_idempotent(after_stops):
    def prepare(spark, warehouse):
        warehouse.facts.insert(facts(spark, event(1, "2024-01-05"), event(3)))
        clustering.cluster_pending_months(warehouse)

    def load(spark, warehouse):
        loading.load_batches(
            warehouse,
            make_staged_df(spark, {1: [event(1, "2024-01-05"), event(2)]}),
            cluster=True,
        )

    def inspect(warehouse):
        files_before = list_parquet_files(warehouse)
        load(warehouse.spark, warehouse)
        clustered_months = sorted(
            collect_tuples(warehouse.read(clustering.CLUSTERING_LOG), "event_month")
        )
        return (
            collect_fact_rows(warehouse),
            len(files_before),
            list_parquet_files(warehouse) == files_before,
            clustered_months,
        )

    result = after_stops(
        ["usage_events_aside", "clustered_months"], prepare, load, inspect
    )
    assert result == (
        [(1,), (2,), (3,)],
        2,
        True,
        [("2024-01",), ("2024-03",), ("2024-03",)],
    )
