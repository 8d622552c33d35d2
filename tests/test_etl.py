"""End-to-end ETL tests using files on disk. All input files, including malformed ones, are synthetic."""

import os
from dataclasses import replace
from decimal import Decimal

import pytest

from tests.support import at, list_parquet_files, table, collect_tuples
from tollbook.ingest.loading import FILE_LOG, LINE_QUARANTINE, OnError
from tollbook.lifecycle import privacy
from tollbook.plans import schedule
from tollbook.plans.etl import RUN_LOG_TABLE, RunReport, run_etl
from tollbook.sources.deliveries import list_deliveries
from tollbook.storage.warehouse import Warehouse
from tollbook.streaming.file_load import load_on_arrival

AS_OF = at("2016-08-31 12:00")

# Line 3 has the same event key as line 1, formatted differently. Lines 4 and 5 straddle the retention cutoff,
# lines 6 to 8 cover the data quality check boundaries, and the last two have the wrong number of fields.
TEN_LINES = """\
1,2016-01-05T10:00:00.120+02:00,VOICE,10,0,1,60.0,0.5,2016-01
2,2016-01-31 23:59:59+00,DATA,20,1,0,1024.0,0,2016-01
1,2016-01-05 08:00:00.12+00,VOICE,10,1,1,999.0,0.50,2016-02
3,2016-02-29 11:59:59.999999+00,SMS,10,0,0,,-0.123456785,2016-02
1,2016-02-29 12:00:00+00,VOICE,10,0,0,30.5,0.25,2016-02
2,2016-08-30 12:00:00+00,VOICE,10,,,10.0,1,2016-08
2,2016-08-31 12:00:00+00,DATA,20,0,0,2048.0,2,
4,2016-09-01 00:00:00+00,DATA,20,0,0,1.0,3,2016-09
5,2016-03-01 00:00:00+00,VOICE,10,0,0,1.0,1
5,2016-03-01 00:00:00+00,VOICE,10,0,0,1.0,1,2016-03,extra
"""
VALID_LINE = b"9,2016-08-01 00:00:00,SMS,10,,,1,0.1,\n"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_etl_loads_validates_publishes_and_applies_retention(spark, warehouse, inbox):
    path = inbox / "usage.csv"
    path.write_text(TEN_LINES)

    first_report = run_etl(warehouse, str(path), AS_OF)
    assert first_report == RunReport(
        AS_OF,
        files_loaded=1,
        files_failed=0,
        lines_skipped=2,
        rows_staged=8,
        rows_inserted=7,
        duplicates=1,
        future_date_count=1,
        rows_deleted=0,
        issues=["Future-dated events: 1."],
    )
    assert collect_tuples(spark.sql("SELECT * FROM analytics_usage_distribution")) == [
        ("DATA", 20, 3, 3073.0, Decimal("5"), 2),
        ("SMS", 10, 1, None, Decimal("-0.12345679"), 1),
        ("VOICE", 10, 3, 100.5, Decimal("1.75"), 2),
    ]
    assert collect_tuples(warehouse.read("analytics_monthly_trends")) == [
        ("2016-01", "DATA", 1, 1, 1024.0, Decimal("0")),
        ("2016-01", "VOICE", 1, 1, 60.0, Decimal("0.5")),
        ("2016-02", "SMS", 1, 1, None, Decimal("-0.12345679")),
        ("2016-02", "VOICE", 1, 1, 30.5, Decimal("0.25")),
        ("2016-08", "VOICE", 1, 1, 10.0, Decimal("1")),
        ("2016-09", "DATA", 1, 1, 1.0, Decimal("3")),
        (None, "DATA", 1, 1, 2048.0, Decimal("2")),
    ]
    assert collect_tuples(warehouse.read("alerts"), "severity", "subject", "body") == [
        ("warning", "Data Quality Issues Found", "- Future-dated events: 1.")
    ]
    assert sorted(
        collect_tuples(
            warehouse.read(LINE_QUARANTINE),
            "file_name",
            "line_no",
            "raw_line",
            "reason",
        )
    ) == [
        ("usage.csv", line_no, TEN_LINES.splitlines()[line_no - 1], "field_count")
        for line_no in (9, 10)
    ]

    reload_report = run_etl(
        warehouse.reopened(), str(path), AS_OF, retention_enabled=True, reload=True
    )
    assert reload_report == replace(
        first_report, rows_inserted=0, duplicates=8, rows_deleted=3
    )
    assert sorted(collect_tuples(warehouse.facts.read(), "event_uuid")) == [
        ("24e6ce7d1f386ca573b87013a134133b",),
        ("661ece667aee2d5316ec062d438ccd95",),
        ("aaccf94e9940628f9d13f643974cb204",),
        ("c12e4601897970748933b9bae2190864",),
    ]
    assert collect_tuples(
        spark.sql("SELECT sum(event_count) FROM analytics_monthly_trends")
    ) == [(4,)]

    post_retention_report = run_etl(
        warehouse, str(path), AS_OF, retention_enabled=True, reload=True
    )
    assert (
        post_retention_report.rows_inserted,
        post_retention_report.rows_deleted,
    ) == (3, 3)
    assert warehouse.read(RUN_LOG_TABLE).count() == 3
    assert warehouse.read(LINE_QUARANTINE).count() == 2


def test_invalid_files_are_rejected_with_alerts_while_valid_files_load(
    warehouse, inbox
):
    (inbox / "a_signature.csv").write_bytes(
        b"\xef\xbb\xbf" + b'8,2016-08-01 00:00:00,"VOICE,INTL",10,,,1,1,\r\n'
    )
    (inbox / "b_blank.csv").write_bytes(VALID_LINE * 4 + b"\n")
    (inbox / "c_header.csv").write_bytes(b"a,b,c,d,e,f,g,h,i\n" + VALID_LINE)
    (inbox / "d_encoding.csv").write_bytes(
        VALID_LINE * 6 + VALID_LINE.replace(b"SMS", b"S\xffS")
    )
    (inbox / "e_no_plan.csv").write_bytes(
        VALID_LINE * 7 + VALID_LINE.replace(b",10,", b",,")
    )
    report = run_etl(warehouse, str(inbox), AS_OF)
    assert (report.files_loaded, report.files_failed) == (1, 4)
    assert collect_tuples(warehouse.facts.read(), "customer_id", "event_type") == [
        (8, "VOICE,INTL")
    ]
    alerts = sorted(collect_tuples(warehouse.read("alerts"), "body", "subject"))
    assert [(body.partition(":")[0], subject) for body, subject in alerts] == [
        ("File 'b_blank.csv', row 5", "Data Validation Error"),
        ("File 'c_header.csv', row 1", "Database Error"),
        ("File 'd_encoding.csv', row 7", "Database Error"),
        ("File 'e_no_plan.csv', row 8", "Database Error"),
    ]


def test_fail_mode_alerts_raises_and_writes_no_events(warehouse, inbox):
    with pytest.raises(FileNotFoundError):
        run_etl(warehouse, str(inbox / "absent.csv"), on_error=OnError.FAIL)
    (inbox / "a.csv").write_bytes(VALID_LINE)
    (inbox / "b.csv").write_bytes(b"1,2\n")
    with pytest.raises(ValueError, match="row 1: needs 9 fields but has 2"):
        run_etl(warehouse, str(inbox), on_error=OnError.FAIL)
    assert not list_parquet_files(warehouse)
    subjects = [("Data Validation Error",), ("Input File Missing",)]
    assert collect_tuples(
        warehouse.read("alerts").filter("source_id IS NOT NULL"), "source"
    ) == [("b.csv",)]
    assert (
        sorted(
            collect_tuples(
                warehouse.read("alerts").filter("body LIKE 'The run was aborted%'"),
                "subject",
            )
        )
        == subjects
    )


def test_empty_file_warns_and_downstream_steps_still_run(warehouse, inbox):
    (inbox / "empty.csv").touch()
    report = run_etl(warehouse, str(inbox), retention_enabled=True)
    assert (report.files_loaded, report.rows_inserted, report.issues) == (1, 0, [])
    assert warehouse.read("analytics_usage_distribution").isEmpty()
    assert collect_tuples(warehouse.read("alerts"), "severity", "subject") == [
        ("warning", "No Rows Processed")
    ]


def test_negative_retention_period_is_rejected_before_loading(warehouse, inbox):
    (inbox / "a.csv").write_bytes(VALID_LINE)
    with pytest.raises(ValueError, match="negative"):
        run_etl(warehouse, str(inbox), retention_enabled=True, retention_months=-1)
    assert not list_parquet_files(warehouse)


def test_catch_up_matches_sequential_runs(spark, warehouse, inbox, monkeypatch):
    def make_csv(duration, *times):
        return "".join(
            f"1,2024-{time}:00:00,SMS,10,,,{duration},1,\n" for time in times
        )

    # The retention cutoff of the second run, 29 February at 13:00, is later than that of the fourth.
    backlog = {
        "2024-03-01 00:00": make_csv(
            1, "01-01 00", "02-29 06", "02-29 20", "08-30 00", "08-30 00"
        ),
        "2024-08-29 13:00": make_csv(2, "01-01 00", "02-29 20", "12-24 00"),
        "2024-08-29 23:00": "broken\n",
        "2024-08-30 01:00": make_csv(3, "02-29 00", "02-29 06", "02-29 20"),
    }
    sequential_warehouse = Warehouse.temporary(spark)
    expected = []
    for i, (received_at, text) in enumerate(backlog.items()):
        path = inbox / f"{9 - i}.csv"
        path.write_text(text)
        os.utime(path, (0, at(received_at).timestamp()))
        report = run_etl(
            sequential_warehouse,
            str(path),
            at(received_at),
            retention_enabled=text != "broken\n",
        )
        counts = (
            report.rows_staged,
            report.rows_inserted,
            report.future_date_count,
            report.rows_deleted,
        )
        expected.append(
            (
                *(counts if report.files_loaded else [None] * 4),
                sequential_warehouse.facts.read().count(),
            )
        )

    deliveries = list_deliveries(spark, str(inbox))
    columns = (
        "rows_staged",
        "rows_inserted",
        "future_date_count",
        "rows_deleted",
        "table_rows",
    )
    for target, runs_per_pass in (
        (warehouse, 64),
        (warehouse.reopened(), 64),
        (Warehouse.temporary(spark), 1),
    ):
        monkeypatch.setattr(schedule, "RUNS_PER_PASS", runs_per_pass)
        history_df = schedule.catch_up(target, deliveries, retention_enabled=True)
        assert collect_tuples(history_df.orderBy("received_at"), *columns) == expected
        assert sorted(collect_tuples(target.facts.events())) == sorted(
            collect_tuples(sequential_warehouse.facts.events())
        )


@pytest.mark.parametrize("way", [OnError.REJECT, OnError.QUARANTINE, "stream"])
def test_loads_sentinel_dates_outside_python_datetime_range(warehouse, inbox, way):
    (inbox / "a.csv").write_bytes(VALID_LINE)
    run_etl(warehouse, str(inbox), AS_OF)
    sentinels = (b"9999-12-31 23:59:59-05:00", b"0001-01-01 00:00:00+02:00")
    (inbox / "b.csv").write_bytes(
        b"".join(VALID_LINE.replace(b"2016-08-01 00:00:00", time) for time in sentinels)
    )
    if way == "stream":
        load_on_arrival(warehouse, str(inbox)).awaitTermination()
    else:
        run_etl(warehouse, str(inbox), AS_OF, on_error=way, cluster=True)
    assert warehouse.facts.read().count() == 3
    report = run_etl(
        warehouse.reopened(), str(inbox), AS_OF, retention_enabled=True, reload=True
    )
    assert (
        report.rows_staged,
        report.rows_inserted,
        report.future_date_count,
        report.rows_deleted,
    ) == (3, 0, 1, 1)


def test_adding_or_removing_files_does_not_reprocess_other_files(
    spark, warehouse, inbox
):
    def write_input_file(customer_id, file_name):
        (inbox / file_name).write_bytes(
            VALID_LINE.replace(b"9,", b"%d," % customer_id, 1)
        )

    write_input_file(1, "jan.csv")
    write_input_file(2, "jul.csv")
    initial_history = collect_tuples(
        schedule.catch_up(warehouse, list_deliveries(spark, str(inbox))),
        "file_name",
        "file_id",
    )
    write_input_file(3, "aug.csv")
    (inbox / "jan.csv").unlink()
    runs_df = schedule.catch_up(
        warehouse.reopened(), list_deliveries(spark, str(inbox))
    )
    history = collect_tuples(runs_df, "file_name", "file_id")
    file_ids = dict(history)
    assert len(history) == len(set(file_ids.values())) == 3 and set(
        initial_history
    ) < set(history)
    lineage = dict(collect_tuples(warehouse.facts.read(), "customer_id", "source_id"))
    assert lineage == {
        1: file_ids["jan.csv"],
        2: file_ids["jul.csv"],
        3: file_ids["aug.csv"],
    }


def test_aborted_run_is_alerted_logged_and_resumed_by_next_run(warehouse, inbox):
    with pytest.raises(FileNotFoundError):
        run_etl(warehouse, str(inbox))
    (inbox / "a.csv").write_text(TEN_LINES)
    (inbox / "b.csv").write_bytes(VALID_LINE.replace(b",", b";") * 50)
    with pytest.raises(ZeroDivisionError):
        run_etl(
            warehouse,
            str(inbox),
            AS_OF,
            retention_enabled=True,
            after_load=lambda _: 1 / 0,
        )
    run_etl(warehouse.reopened(), str(inbox), AS_OF, retention_enabled=True)

    runs_df = warehouse.read(RUN_LOG_TABLE).orderBy("ended_at")
    assert collect_tuples(
        runs_df,
        "exit_status",
        "subject",
        "files_loaded",
        "rows_inserted",
        "rows_deleted",
    ) == [
        (1, "Input File Missing", 0, 0, 0),
        (1, "Unexpected System Error", 1, 7, 0),
        (0, None, 0, 0, 3),
    ]
    critical_alerts = collect_tuples(
        warehouse.read("alerts").filter("severity = 'critical'").orderBy("raised_at"),
        "subject",
        "body",
    )
    subjects = [subject for subject, _ in critical_alerts]
    assert subjects == [
        "Input File Missing",
        "Data Validation Error",
        "Unexpected System Error",
    ]
    assert "ZeroDivisionError" in critical_alerts[-1][1]
    # The file with the wrong delimiter was rejected by a precheck of the start of the file, before a full read.
    assert (
        collect_tuples(warehouse.read(LINE_QUARANTINE), "file_name") == [("a.csv",)] * 2
    )


def test_redelivery_does_not_reinsert_erased_events(spark, warehouse, inbox):
    requests_df = table(
        spark,
        "customer_requests",
        [(1, 9, "ERASE", at("2016-08-01"), None, None, None)],
    )
    privacy.erase_customers(warehouse, requests_df)
    post_erasure_line = VALID_LINE.replace(b"00:00:00", b"00:00:00.000001")
    (inbox / "a.csv").write_bytes(
        b'"009",2016-08-01T02:00:00+02,SMS,10,,,1,0.1,\n' + post_erasure_line
    )
    report = run_etl(warehouse.reopened(), str(inbox), AS_OF)
    assert (report.rows_inserted, report.duplicates) == (1, 0)
    assert collect_tuples(warehouse.read(FILE_LOG), "rows_suppressed") == [(1,)]
    load_on_arrival(warehouse, str(inbox)).awaitTermination()
    assert collect_tuples(warehouse.facts.read(), "event_start_time") == [
        (at("2016-08-01 00:00:00.000001"),)
    ]
