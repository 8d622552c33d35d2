"""Tests that run jobs on small synthetic datasets and compare the output with hand-calculated results."""

from datetime import date
from decimal import Decimal as D

import pytest

from tests import datasets
from tests.support import (
    assert_same_rows,
    at,
    event,
    list_parquet_files,
    collect_tuples,
)
from tollbook import catalog
from tollbook.billing.bills import BILL_TABLE
from tollbook.storage.warehouse import Warehouse

NOON = at("2024-08-31 12:00")


@pytest.fixture
def expect(spark, tmp_path, warehouse, monkeypatch):
    """Run a job on the given tables, directing writes to ``warehouse``, and assert it returns the expected rows."""
    monkeypatch.setattr(Warehouse, "temporary", lambda _: warehouse)

    def assert_job_output(job, expected, **tables):
        (tmp_path / job).mkdir()
        assert_same_rows(
            collect_tuples(
                catalog.jobs()[job](spark, datasets.write(tmp_path / job, tables))
            ),
            expected,
        )

    return assert_job_output


def plan(plan_id, fee=None, allowance=None):
    return plan_id, "Plan", "home", fee and D(fee), allowance


def make_tariff(plan_id, service, valid_from, setup_fee, unit_price):
    return plan_id, service, at(valid_from), D(setup_fee), unit_price and D(unit_price)


def make_subscriber(customer_id, segment="youth", activated=None):
    return customer_id, None, segment, "North", activated, None, None, None


def change(update_id, customer_id, changed_at, segment=None, deleted=False):
    return (
        update_id,
        customer_id,
        changed_at and at(changed_at),
        deleted,
        segment,
        "North",
    )


def batch(batch_id, *events):
    return [
        (100 * batch_id + index, batch_id, NOON, *values)
        for index, values in enumerate(events)
    ]


def test_charges_are_audited_against_effective_tariff(expect):
    # 59.5 seconds rounds up to 60 units, which cost 0.70 before March and 1.30 from March 1.
    events = [
        event(1, "2024-02-29 23:59:59", charge="0.70", duration=59.5),
        event(2, "2024-03-01", charge="0.70", duration=59.5),
        event(3, "2024-03-02", charge="1.30000001"),
        event(4, "2023-12-31"),
        event(5, duration=None),
        event(6, "2024-04-01"),
        event(7, charge="-5"),
    ]
    prices = [("2024-01-01", "0.01"), ("2024-03-01", "0.02"), ("2024-04-01", None)]
    tariffs = [
        make_tariff(10, "VOICE", valid_from, "0.1", unit_price)
        for valid_from, unit_price in prices
    ]
    expect(
        "tariff_audit",
        [(10, "VOICE", 6, 3, 1, 1, D("1e-8"), D("0.6"))],
        usage_facts=events,
        plan_tariffs=tariffs,
    )


def test_bill_uses_latest_plan_fee_and_rounds_once(expect, warehouse):
    events = [
        event(1, "2024-03-01", plan=12, charge="1.002"),
        event(1, "2024-03-31 23:59:59", plan=10, charge="2.002", month="2024-04"),
        event(1, "2024-03-31 23:59:59", plan=11, charge="-0.5"),
        event(1, "2024-04-01", plan=99, charge="-0.005"),
    ]
    bills = [
        (1, "2024-03", 11, 3, D("3.004"), D("-0.5"), D("5.001"), D("7.51")),
        (1, "2024-04", 99, 1, D(0), D("-0.005"), None, D("-0.01")),
    ]
    expect(
        "customer_monthly_bill",
        bills,
        usage_facts=events,
        rate_plans=[plan(10, "9"), plan(11, "5.001")],
    )
    partitions = {
        path.parent.name for path in list_parquet_files(warehouse, BILL_TABLE)
    }
    assert partitions == {"event_month=2024-03", "event_month=2024-04"}


def test_cheapest_plan_uses_fee_per_active_month_and_current_tariffs(expect):
    def make_tariffs(
        plan_id, unit_price, valid_from="2024-01-01", services=("VOICE", "DATA", "SMS")
    ):
        return [
            make_tariff(plan_id, service, valid_from, "0.5", unit_price)
            for service in services
        ]

    # Plan 3 has no SMS tariff, plan 4 has a null fee, and plan 5 has the same pricing as plan 2.
    tariffs = [
        *make_tariffs(1, "0.1"),
        *make_tariffs(1, "0", "2024-09-01"),
        *make_tariffs(2, "0"),
        *make_tariffs(5, "0"),
        *make_tariffs(4, "0"),
    ]
    tariffs += make_tariffs(3, "0", services=("VOICE", "DATA"))
    events = [
        event(1, "2024-01-09", duration=9.5),
        event(1, "2024-02-09", "SMS", duration=1.0),
    ]
    expect(
        "cheapest_plan",
        [(1, 2, 1, D("4.1")), (2, 1, 2, D("5.5"))],
        usage_facts=[
            *events,
            event(2, duration=100.0),
            event(1, service="MMS"),
            event(3, charge="-1"),
        ],
        rate_plans=[plan(1, "1"), plan(2, "5"), plan(3, "0.01"), plan(4), plan(5, "5")],
        plan_tariffs=tariffs,
    )


def test_refund_matches_equal_charges_within_720_hour_lookback(expect):
    times = ["2024-02-29 23:59:59", "2024-03-01", "2024-03-20", "2024-03-31 00:00:01"]
    events = [*(event(time=time) for time in times), event(time="2024-03-30", plan=11)]
    refunds = [event(1, "2024-03-31", charge="-1"), event(2, "2024-03-31", charge="-1")]
    refund_fields = (at("2024-03-31"), "VOICE", 10, D(-1))
    expect(
        "refund_matching",
        [(1, *refund_fields, 2, at("2024-03-20")), (2, *refund_fields, 0, None)],
        usage_facts=events + refunds,
    )


def test_allowance_is_exceeded_only_when_usage_is_above_limit(expect):
    calls = [
        event(1, f"2024-03-0{day}", duration=seconds)
        for day, seconds in enumerate([59.1, 40.0, 0.1, 9.0], 1)
    ]
    expected = [(1, 10, "2024-03", 110, 10, at("2024-03-03"))]
    tables = {
        "usage_facts": [*calls, event(2, duration=100.0)],
        "rate_plans": [plan(10, "1", 100)],
    }
    expect("allowance_exhaustion", expected, **tables)


def test_call_overlap_uses_exclusive_end_time(expect):
    calls = [
        event(1, "2024-03-05 08:00"),
        event(1, "2024-03-05 08:00:45"),
        event(1, "2024-03-05 08:01:45"),
        event(2),
    ]
    start, end, previous_end = (
        at(f"2024-03-05 {time}") for time in ("08:00:45", "08:01:45", "08:01")
    )
    expect(
        "overlapping_calls",
        [(1, start, "VOICE", 10, D(1), end, previous_end, 15.0)],
        usage_facts=calls,
    )
    peaks = [(date(2024, 3, 5), 3, start), (date(2024, 3, 6), 1, at("2024-03-06"))]
    expect(
        "peak_concurrent_calls",
        peaks,
        usage_facts=[*calls, event(3, "2024-03-05 23:59:30")],
    )


def test_late_events_rebill_only_closed_months(expect):
    late_events = [
        event(1),
        *[event(1, "2024-03-09", plan=11, charge="2")] * 2,
        event(2),
        event(1, "2024-08-01"),
    ]
    expect(
        "late_usage_rebilling",
        [(1, "2024-03", 1, D(11), D(23), D(12)), (2, "2024-03", 1, None, D(11), D(11))],
        usage_facts=[event(1)],
        usage_staged=batch(1, *late_events),
        rate_plans=[plan(10, "10"), plan(11, "20")],
    )


def test_subscriber_history_has_one_period_per_effective_change(expect):
    changes = [
        change(1, 1, "2024-01-01", "youth"),
        change(3, 1, "2024-02-01", "work"),
        change(2, 1, "2024-02-01", "senior"),
        change(4, 1, "2024-03-01", deleted=True),
        change(5, 1, "2024-04-01", "work"),
        change(6, 1, None, "undated"),
        change(7, 2, "2024-05-01"),
    ]
    tables = {
        "subscribers": [make_subscriber(1, activated=date(2024, 1, 10))],
        "subscriber_updates": changes + changes[:2],
    }
    periods = [
        (1, None, at("2024-02-01"), "youth", "North"),
        (1, at("2024-02-01"), at("2024-03-01"), "work", "North"),
        (1, at("2024-04-01"), None, "work", "North"),
        (2, at("2024-05-01"), None, None, "North"),
    ]
    expect("subscriber_history", periods, **tables)

    usage_days = [
        (1, "01-09"),
        (1, "01-10"),
        (1, "03-01"),
        (1, "03-31"),
        (1, "04-01"),
        (2, "04-30"),
        (2, "05-01"),
    ]
    unsubscribed_usage = [
        (1, "not_activated", 1, D(1), date(2024, 1, 9), date(2024, 1, 9)),
        (1, "deleted", 2, D(2), date(2024, 3, 1), date(2024, 3, 31)),
        (2, "unknown", 1, D(1), date(2024, 4, 30), date(2024, 4, 30)),
    ]
    expect(
        "usage_outside_subscription",
        unsubscribed_usage,
        usage_facts=[event(n, f"2024-{day}") for n, day in usage_days],
        **tables,
    )


def test_cohort_activity_plan_migrations_and_share_projection(expect):
    usage = [
        (1, "06-01", 10),
        (1, "07-01", 10),
        (1, "07-01", 11),
        (2, "06-30", 10),
        (2, "07-09", 10),
        (2, "09-01", 10),
    ]
    events = [
        event(customer_id, f"2024-{day}", plan=plan_id)
        for customer_id, day, plan_id in usage
    ]
    cohorts = [
        ("2024-06", 0, 2, 2, 1.0, D(2)),
        ("2024-06", 1, 2, 2, 1.0, D(3)),
        ("2024-06", 3, 2, 1, 0.5, D(1)),
    ]
    expect("cohort_activity", cohorts, usage_facts=events)
    expect("plan_migrations", [("2024-07", 10, 11, 1, 1)], usage_facts=events)
    # Plan 10 starts with one customer, who has a 50% chance each month of migrating permanently to plan 11.
    projected = [
        row
        for horizon in range(1, 13)
        for row in [(horizon, 10, 0.5**horizon), (horizon, 11, 2 - 0.5**horizon)]
    ]
    expect("plan_share_projection", projected, usage_facts=events)


def test_campaign_response_is_measured_before_and_after_first_contact(expect):
    contacts = [
        (1, 1, at("2024-03-15"), "sms"),
        (1, 1, at("2024-03-20"), "sms"),
        (1, 2, at("2024-03-15"), None),
    ]
    times = [
        "2024-02-29 23:59:59",
        "2024-03-01",
        "2024-03-15",
        "2024-03-28 23:59:59",
        "2024-03-29",
    ]
    expect(
        "campaign_response",
        [(1, 2, 1, 1, 1, 2, D(1), D(2))],
        usage_facts=[event(time=time) for time in times],
        campaign_contacts=[*contacts, (2, None, at("2024-03-15"), "sms")],
    )


def test_revenue_growth_and_deciles(expect):
    charges = [(1, "2023-12", "4"), (2, "2024-01", "5"), (3, "2024-03", "-1")]
    events = [
        event(customer_id, f"{month}-09", charge=charge)
        for customer_id, month, charge in charges
    ]
    growth = [
        ("VOICE", "2023-12", D(4), None, None, D(4)),
        ("VOICE", "2024-01", D(5), D(4), 0.25, D(5)),
        ("VOICE", "2024-03", D(-1), None, None, D(4)),
    ]
    expect("monthly_growth", growth, usage_facts=events)
    deciles = [
        (1, 1, *[D(5)] * 3, 0.625),
        (4, 1, *[D(4)] * 3, 1.125),
        (7, 1, *[D(-1)] * 3, 1.0),
    ]
    expect("revenue_deciles", deciles, usage_facts=events)


def test_feed_gaps_and_late_arrivals(expect):
    events = [
        event(time=f"2024-{time}")
        for time in ("08-30 20:59", "08-30 22:00", "08-31 01:30", "09-05")
    ]
    expect(
        "feed_gaps",
        [("VOICE", at("2024-08-30 23:00"), at("2024-08-31 01:00"), 2)],
        usage_facts=events,
    )
    times = [
        None,
        "2024-08-31 12:00:01",
        *(f"2024-{day} 12:00" for day in ("08-30", "08-24", "08-01", "07-31")),
    ]
    staged_rows = batch(1, *(event(time=time) for time in times))
    expect(
        "late_arrival_profile",
        [(1, 1, 1, 1, 1, 1, 1, 31 * 86400.0, 2)],
        usage_staged=staged_rows,
    )


def test_month_label_mismatches_and_orphan_references(expect):
    events = [
        event(1, month="2024-03"),
        event(2, "2024-03-09", month="2024-3"),
        event(2, plan=99, charge="-3"),
    ]
    labels = [
        ("2024-03", True, 1, 1, D(1)),
        ("2024-3", False, 1, 1, D(1)),
        (None, False, 1, 1, D(-3)),
    ]
    expect(
        "month_label_reconciliation",
        [("2024-03", *row) for row in labels],
        usage_facts=events,
    )
    first_seen = at("2024-03-05 08:00")
    orphans = [
        ("customer", 2, 2, D(-2), first_seen, at("2024-03-09")),
        ("rate_plan", 99, 1, D(-3), first_seen, first_seen),
    ]
    expect(
        "orphan_references",
        orphans,
        usage_facts=events,
        subscribers=[make_subscriber(1)],
        rate_plans=[plan(10)],
    )


def test_detects_redelivery_when_at_least_half_of_smaller_file_overlaps(expect):
    contents = {1: "abcd", 2: "dcbaa", 3: "ax", 4: "byz"}
    lines = [
        (file_id, n, text)
        for file_id, texts in contents.items()
        for n, text in enumerate([*texts, ""])
    ]
    pairs = [(1, 2, 4, 4, 4, True), (1, 3, 4, 2, 1, False), (2, 3, 4, 2, 1, False)]
    expect("redelivered_files", pairs, usage_lines=lines)


def test_missing_plan_is_imputed_from_latest_prior_event(expect):
    existing_events = [
        event(1, "2024-03-01", plan=10),
        event(1, "2024-03-01", plan=11),
        event(1, "2024-03-09", plan=12),
    ]
    event_time = at("2024-03-05 08:00")
    expect(
        "missing_plan_repair",
        [(100, 1, event_time, 11, at("2024-03-01")), (101, 2, event_time, None, None)],
        usage_facts=existing_events,
        usage_staged=batch(
            1,
            event(1, plan=None),
            event(2, plan=None),
            event(None, plan=None),
            event(1),
        ),
    )


@pytest.mark.parametrize("job", ["quality_check_run", "quality_alerts"])
def test_quality_issues_are_formatted_and_written_as_alert(expect, warehouse, job):
    recent_events = [
        event(None, "2024-08-30 12:00"),
        event(None, "2024-08-31", None),
        event(1, "2024-08-31", ""),
    ]
    other_events = [
        event(None, None),
        event(None, NOON),
        event(1, "2024-08-31 12:00:00.000001"),
    ]
    missing_message = "Missing values (cust/time/type): 2/0/1 in 3 recent rows."
    future_message = "Future-dated events: 1."
    subject = "Data Quality Issues Found"
    body = f"- {missing_message}\n- {future_message}"
    issues = [("missing_values", missing_message), ("future_events", future_message)]
    source, expected = {
        "quality_check_run": (
            "usage_staged",
            [("usage_staged", *issue) for issue in issues],
        ),
        "quality_alerts": ("batch 1", [(1, NOON, subject, 2, body)]),
    }[job]
    expect(
        job,
        expected,
        usage_staged=batch(1, *recent_events, *other_events) + batch(2, event()),
    )
    alerts = collect_tuples(
        warehouse.read("alerts"), "severity", "source", "subject", "body"
    )
    assert alerts == [("warning", source, subject, body)]


def test_failed_deliveries_are_written_as_critical_alerts(expect, warehouse):
    failures = [
        (1, "a.csv", "Input File Missing", None, "File 'a.csv': was not received."),
        (
            2,
            "b.csv",
            "Data Validation Error",
            1,
            "File 'b.csv', row 1: needs 9 fields but has 2.",
        ),
    ]
    manifest = [(1, "a.csv", None), (2, "b.csv", NOON), (3, "c.csv", NOON)]
    expect(
        "failure_alerts", failures, usage_files=manifest, usage_lines=[(2, 70, "x,y")]
    )
    alerts = collect_tuples(
        warehouse.read("alerts"), "severity", "source", "subject", "body"
    )
    assert sorted(alerts) == [
        ("critical", file_name, subject, body)
        for _, file_name, subject, _, body in failures
    ]
