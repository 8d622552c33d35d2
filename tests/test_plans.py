"""Tests for query plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from tests.support import run_duckdb_query, get_physical_plan, collect_tuples
from tollbook import catalog
from tollbook.storage import scratch

JOBS = catalog.jobs()


@pytest.fixture
def plan(spark, configure, monkeypatch, sample_dir):
    """Return a function that captures the physical plans of a job's intermediate and final results."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    original_materialize = scratch.materialize
    intermediate_plans = []

    def capture_plan_and_materialize(df):
        intermediate_plans.append(get_physical_plan(df))
        return original_materialize(df)

    def get_job_plans(job_name):
        final_plan = get_physical_plan(JOBS[job_name](spark, sample_dir))
        return "\n".join([*intermediate_plans, final_plan])

    monkeypatch.setattr(scratch, "materialize", capture_plan_and_materialize)
    return get_job_plans


@pytest.mark.parametrize(
    "name",
    [
        "campaign_response",
        "cheapest_plan",
        "missing_type_inference",
        "redelivered_files",
        "refund_matching",
        "service_mix_drift",
        "tariff_audit",
    ],
)
def test_many_to_many_jobs_avoid_cross_joins_and_python_udfs(plan, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas|MapInArrow", plan(name)
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "usage_distribution",
            {"customer_id", "event_type", "rate_plan_id", "duration", "charge"},
        ),
        ("future_events", {"event_start_time"}),
        ("rolling_active_customers", {"customer_id", "event_start_time"}),
        ("plan_migrations", {"customer_id", "event_start_time", "rate_plan_id"}),
    ],
)
def test_unused_columns_are_pruned(plan, name, columns):
    assert (
        set(
            re.findall(
                r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan(name)))
            )
        )
        == columns
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("future_events", "GreaterThan(event_start_time"),
        ("missing_value_profile", "GreaterThanOrEqual(event_start_time"),
        ("peak_concurrent_calls", "EqualTo(event_type,VOICE)"),
        ("plan_migrations", "(customer_id,"),
    ],
)
def test_filters_are_pushed_down(plan, name, pushed):
    assert pushed in " ".join(re.findall("PushedFilters: .*", plan(name)))


@pytest.mark.parametrize("name", ["top_customers_per_plan", "csv_head_validation"])
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search("WindowGroupLimit .* Partial", plan(name))


def test_deduplication_partially_aggregates_before_single_shuffle(plan):
    _, before_shuffle = plan("dedup_batch").split("Exchange")
    assert "partial_min" in before_shuffle


@pytest.mark.parametrize("name", ["usage_distribution", "monthly_trends"])
def test_standard_reports_are_sorted_by_code_point_with_nulls_last(
    spark, awkward_dir, name
):
    expected = collect_tuples(run_duckdb_query(awkward_dir, catalog.load_sql(name)))
    assert [row[:2] for row in collect_tuples(JOBS[name](spark, awkward_dir))] == [
        row[:2] for row in expected
    ]
