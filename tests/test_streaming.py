"""Streaming tests for late events, duplicates, restarts and crashes. All input lines are synthetic."""

import os
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import at, event, make_staged_df, table, collect_tuples
from tollbook.streaming import aggregates, customers, file_load, runner


@pytest.fixture
def run_through_a_crash(warehouse, monkeypatch):
    """Crash a streaming query after it writes a micro-batch but before it commits, then restart the query."""
    original_start = runner.start

    def start_with_crash(stream, target, name, consume, *args, **kwargs):
        def consume_and_crash(increment, batch_df):
            consume(increment, batch_df)
            raise InterruptedError("simulated crash")

        return original_start(stream, target, name, consume_and_crash, *args, **kwargs)

    def crash_and_restart(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="simulated crash"
        ):
            patch.setattr(runner, "start", start_with_crash)
            start_query(warehouse.reopened()).awaitTermination()
        start_query(warehouse.reopened()).awaitTermination()

    return crash_and_restart


@pytest.fixture
def feed(spark, warehouse, tmp_path, run_through_a_crash):
    """Write a batch of staged rows to the landing directory and process it with a streaming query."""

    def write_and_process_batch(start_stream, batch_id, events, crash=False):
        landing_dir = str(tmp_path / "landing")
        make_staged_df(spark, {batch_id: events}).coalesce(1).write.mode(
            "append"
        ).parquet(landing_dir)
        start_query = partial(
            start_stream, staged=runner.read_staged_stream(spark, landing_dir)
        )
        if crash:
            run_through_a_crash(start_query)
        else:
            start_query(warehouse.reopened()).awaitTermination()

    return write_and_process_batch


def test_files_are_loaded_exactly_once_regardless_of_file_or_event_age(
    warehouse, tmp_path, run_through_a_crash
):
    inbox = tmp_path / "in box"
    inbox.mkdir()
    (inbox / "week 2.csv").write_text("1,2024-08-01 00:00:00,SMS,10,,,1,1,\n")
    query = file_load.load_on_arrival(warehouse, str(inbox), every="1 second")
    query.processAllAvailable()
    query.stop()

    late_file = inbox / "week 1.csv"
    late_file.write_text(
        "1,2024-08-01 00:00:00,SMS,10,,,2,1,\ncut off\n2,2000-01-01 00:00:00,SMS,10,,,3,1,\n"
    )
    os.utime(late_file, (0, at("2001-01-01").timestamp()))
    run_through_a_crash(partial(file_load.load_on_arrival, inbox=str(inbox)))
    assert sorted(
        collect_tuples(warehouse.facts.read(), "customer_id", "duration")
    ) == [(1, 1.0), (2, 3.0)]
    quarantine_df = warehouse.read(file_load.STREAM_QUARANTINE)
    assert collect_tuples(quarantine_df, "file_name", "line_no", "raw_line") == [
        ("week 1.csv", 2, "cut off")
    ]


def test_usage_distribution_counts_distinct_events_and_customers(warehouse, feed):
    start_stream = aggregates.maintain_usage_distribution
    feed(
        start_stream,
        1,
        [
            event(1, duration=1.0),
            event(1, duration=50.0),
            event(1, service="SMS", duration=None),
        ],
    )
    feed(
        start_stream,
        2,
        [
            event(1, duration=99.0),
            event(1, "2020-01-01", duration=2.0),
            event(2, duration=4.0),
        ],
        crash=True,
    )
    totals_df = warehouse.read(aggregates.DISTRIBUTION_TABLE)
    assert sorted(
        collect_tuples(
            totals_df,
            "service_type",
            "event_count",
            "customer_count",
            "total_duration",
            "increment",
        )
    ) == [
        ("SMS", 1, 1, None, 0),
        ("VOICE", 3, 2, 7.0, 1),
    ]


def test_late_event_updates_only_its_hourly_window(spark, warehouse, feed):
    rate_plans_df = table(spark, "rate_plans", [(10, "Basic", "home", None, None)])
    start_stream = partial(aggregates.maintain_hourly_usage, rate_plans=rate_plans_df)
    feed(
        start_stream,
        1,
        [event(1, "2024-01-01 10:59:59"), event(1, "2030-01-01", plan=99)],
    )
    feed(
        start_stream,
        2,
        [event(2, "2024-01-01 10:00"), event(1, "2030-01-01", plan=99)],
        crash=True,
    )
    assert sorted(collect_tuples(warehouse.read(aggregates.HOURLY_TABLE))) == [
        (at("2024-01-01 10:00"), "home", 2, Decimal(2), 1),
        (at("2030-01-01"), None, 1, Decimal(1), 0),
    ]


def test_each_timestamped_row_counts_in_24_sliding_quality_windows(warehouse, feed):
    start_stream = aggregates.maintain_quality_windows
    feed(
        start_stream,
        1,
        [event(1, "2024-01-02 00:00"), event(1, "2024-01-02 00:00"), event(1, None)],
    )
    feed(start_stream, 2, [event(None, "2024-01-01 01:30")], crash=True)
    windows = {
        row[0]: row[1:]
        for row in collect_tuples(warehouse.read(aggregates.QUALITY_TABLE))
    }
    assert sum(counts[0] for counts in windows.values()) == 3 * 24
    assert windows[at("2024-01-02 00:00")] == (1, 1, 0, True)
    assert windows[at("2024-01-02 01:00")] == (3, 1, 0, True)
    assert windows[at("2024-01-02 02:00")] == (2, 0, 0, False)


def test_late_events_merge_sessions_and_update_start_times(warehouse, feed):
    def read_sessions():
        rows = collect_tuples(
            warehouse.read(customers.SESSION_TABLE),
            "session_start",
            "last_event_time",
            "event_count",
        )
        return [
            (f"{start:%H:%M}", f"{end:%H:%M}", count)
            for start, end, count in sorted(rows)
        ]

    start_stream = customers.maintain_sessions
    feed(
        start_stream,
        1,
        [
            event(time=time)
            for time in ("2024-01-31 23:30", "2024-02-01 00:30", "2024-02-01 09:00")
        ],
    )
    assert read_sessions() == [
        ("23:30", "23:30", 1),
        ("00:30", "00:30", 1),
        ("09:00", "09:00", 1),
    ]
    feed(
        start_stream,
        2,
        [event(time=time) for time in ("2024-02-01 00:00", "2024-02-01 08:45")],
        crash=True,
    )
    assert read_sessions() == [("23:30", "00:30", 3), ("08:45", "09:00", 2)]
    feed(
        start_stream,
        3,
        [event(time="2024-02-01 01:00"), event(time="2024-02-01 00:00")],
    )
    assert read_sessions() == [("23:30", "01:00", 4), ("08:45", "09:00", 2)]


def test_spend_alert_is_raised_once_in_micro_batch_that_exceeds_limit(
    spark, warehouse, feed
):
    subscribers_df = table(
        spark, "subscribers", [(1, None, None, None, None, Decimal(10), None, None)]
    )
    start_stream = partial(customers.raise_spend_alerts, subscribers=subscribers_df)
    feed(start_stream, 1, [event(charge="4"), event(charge="6"), event(2, charge="99")])
    assert warehouse.read(customers.SPEND_ALERT_TABLE).isEmpty()
    feed(
        start_stream,
        2,
        [event(charge="6"), event(charge="0.5"), event(charge="-9")],
        crash=True,
    )
    feed(start_stream, 3, [event(charge="20")])
    alerts_df = warehouse.read(customers.SPEND_ALERT_TABLE)
    assert collect_tuples(alerts_df) == [
        (1, "2024-03", 2001, Decimal("10.5"), Decimal(10), 1)
    ]


def test_backlog_is_processed_in_bounded_micro_batches_and_compacted_without_data_loss(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    for batch_id in range(7):
        events = [event(0, "2024-01-01"), event(batch_id + 1, "2024-01-01")]
        make_staged_df(spark, {batch_id: events}).coalesce(1).write.mode(
            "append"
        ).parquet(str(landing_dir))
    stream_df = runner.read_staged_stream(spark, str(landing_dir), max_bytes=1)
    aggregates.maintain_hourly_usage(
        warehouse, stream_df, table(spark, "rate_plans", [])
    ).awaitTermination()
    assert collect_tuples(warehouse.read(aggregates.HOURLY_TABLE)) == [
        (at("2024-01-01"), None, 8, Decimal(8), 6)
    ]
    assert set(collect_tuples(warehouse.read("hourly_usage_events"), "increment")) == {
        (3,),
        (4,),
        (5,),
        (6,),
    }
