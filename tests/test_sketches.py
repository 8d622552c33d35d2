"""Tests that approximate results match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import desc

from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    event,
    facts,
    collect_tuples,
)
from tollbook import catalog
from tollbook.plans.etl import run_etl
from tollbook.sketches import estimates, jobs, sampling
from tollbook.sketches.screen import EventBloomFilter
from tollbook.sources import exports
from tollbook.sources.dataset import read_table


@pytest.fixture(params=["large", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_reach_is_within_five_percent(spark, data_dir):
    sql = """
        SELECT event_type, coalesce(period, 'all') AS period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, strftime(event_start_time, '%Y-%m') AS period FROM usage_facts) events
        GROUP BY event_type, ROLLUP (events.period)"""
    exact_rows = sorted(collect_tuples(run_duckdb_query(data_dir, sql)))
    for estimate, exact in zip(
        sorted(collect_tuples(jobs.approx_customer_reach(spark, data_dir))),
        exact_rows,
        strict=True,
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3] == pytest.approx(exact[3], rel=0.05, abs=2)


def test_quantiles_are_observed_charges_within_rank_tolerance(spark, data_dir):
    sql = "SELECT event_type, rate_plan_id, list(charge ORDER BY charge) FROM usage_facts GROUP BY ALL"
    exact_rows = sorted(collect_tuples(run_duckdb_query(data_dir, sql)))
    estimated_rows = sorted(
        collect_tuples(jobs.approx_charge_quantiles(spark, data_dir))
    )
    for estimate, (*group_key, charges) in zip(estimated_rows, exact_rows, strict=True):
        assert estimate[:3] == (*group_key, len(charges))
        for quantile, charge in zip((0.5, 0.9, 0.99), estimate[3:], strict=True):
            min_rank = bisect_left(charges, charge) + 1
            max_rank = bisect_right(charges, charge)
            assert min_rank <= max_rank
            assert min_rank <= math.ceil((quantile + 0.002) * len(charges))
            assert max_rank >= math.floor((quantile - 0.002) * len(charges))


def test_reports_all_heavy_hitters_and_no_low_volume_customers(spark, data_dir):
    sql = """
        SELECT rate_plan_id, customer_id, sum(count(*)) OVER (PARTITION BY rate_plan_id)::BIGINT, count(*)
        FROM usage_facts GROUP BY rate_plan_id, customer_id"""
    reported = {
        row[:2]: row[2:]
        for row in collect_tuples(jobs.approx_heavy_customers(spark, data_dir))
    }
    for plan_id, customer_id, plan_event_count, event_count in collect_tuples(
        run_duckdb_query(data_dir, sql)
    ):
        if (plan_id, customer_id) in reported:
            assert event_count * 200 >= plan_event_count
            assert reported.pop((plan_id, customer_id)) == (
                plan_event_count,
                pytest.approx(event_count, abs=plan_event_count / 200),
            )
        else:
            assert event_count * 100 < plan_event_count
    assert not reported


def test_finds_heavy_hitter_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    customer_id_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 210 = 1 THEN -2 ELSE id END AS customer_id"
    events_df = spark.range(0, 400_000, numPartitions=16).selectExpr(
        "1L AS rate_plan_id", customer_id_expr
    )
    assert collect_tuples(estimates.find_heavy_hitters(events_df)) == [
        (1, -1, 400_000, pytest.approx(4000, abs=1000))
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    key_sql = catalog.load_sql("event_key")
    sql = f"""
        SELECT row_id, ({key_sql}) AS key, key IN (SELECT ({key_sql}) FROM usage_facts)
        FROM usage_staged WHERE key NOT NULL"""
    exact_rows = collect_tuples(run_duckdb_query(data_dir, sql))
    filter_results = dict(collect_tuples(jobs.approx_duplicate_screen(spark, data_dir)))
    assert filter_results.keys() == {row_id for row_id, _, _ in exact_rows}
    assert all(
        filter_results[row_id] for row_id, _, is_stored in exact_rows if is_stored
    )
    new_key_results = {
        (key, filter_results[row_id])
        for row_id, key, is_stored in exact_rows
        if not is_stored
    }
    assert len(new_key_results) == len(dict(new_key_results))
    assert (
        sum(maybe_stored for _, maybe_stored in new_key_results)
        <= 0.003 * len(new_key_results) + 3
    )


def test_bloom_filter_persists_across_sessions_and_rebuilds_single_month(
    spark, warehouse
):
    january_event = event(time="2024-01-05")
    february_events = [event(n, "2024-02-05") for n in range(100)]
    EventBloomFilter(warehouse).rebuild(facts(spark, january_event, february_events[0]))
    bloom_filter = EventBloomFilter(warehouse.reopened())
    bloom_filter.rebuild(facts(spark, *february_events))
    result_df = bloom_filter.screen(
        facts(spark, january_event, *february_events, event(time="2024-03-05"))
    )
    assert dict(collect_tuples(result_df.groupBy("maybe_stored").count())) == {
        True: 101,
        False: 1,
    }


def test_stratified_sample_is_exact_when_initial_margin_is_too_small(spark, sample_dir):
    reordered_df = read_table(spark, sample_dir, "usage_facts").orderBy(desc("charge"))
    expected = run_duckdb_query(sample_dir, catalog.load_sql("stratified_usage_sample"))
    assert_same_rows(
        collect_tuples(sampling.stratified_sample(reordered_df, margin=0)),
        collect_tuples(expected),
    )


def test_exported_sample_round_trips_through_etl(
    spark, warehouse, sample_dir, tmp_path
):
    sample_df = sampling.stratified_sample(
        read_table(spark, sample_dir, "usage_facts")
    ).drop("stratum_size")
    exports.write_delivery(sample_df, str(tmp_path / "inbox" / "sample"))
    run_etl(warehouse, str(tmp_path / "inbox"))
    assert_same_rows(
        collect_tuples(warehouse.facts.events()), collect_tuples(sample_df)
    )
