import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from tests.footprint import EVENT_COUNT, KEY_BYTES, footprint, generate_events
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    event,
    facts,
    collect_tuples,
)
from tollbook.ingest import accounting
from tollbook.lifecycle import clustering
from tollbook.sources.local import create_local_df


def test_clustering_and_key_counting_shuffle_less_than_total_key_size(spark, warehouse):
    warehouse.facts.insert(generate_events(spark))
    rows_before = sorted(collect_tuples(warehouse.facts.read()))
    with footprint(spark) as clustering_metrics:
        clustering.cluster(warehouse.facts)
    with footprint(spark) as count_metrics:
        assert collect_tuples(
            accounting.compute_control_totals(warehouse.facts.read()), "key_count"
        ) == [(EVENT_COUNT,)]
    assert sorted(collect_tuples(warehouse.facts.read())) == rows_before
    assert 0 < clustering_metrics["shuffled"] < EVENT_COUNT * KEY_BYTES
    assert 0 < count_metrics["shuffled"] < EVENT_COUNT * KEY_BYTES / 2


def test_multi_range_clustering_preserves_rows_including_mismatched_keys(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(clustering, "ROWS_PER_FILE", 2)
    warehouse.facts.insert(facts(spark, *map(event, range(11))))
    warehouse.facts.append(
        warehouse.facts.read()
        .filter("customer_id = 1")
        .withColumn("customer_id", lit(99))
    )
    rows_before = collect_tuples(warehouse.facts.read())
    clustering.cluster(warehouse.facts)
    assert_same_rows(collect_tuples(warehouse.facts.read()), rows_before)


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_key_counts_are_exact_with_duplicates_and_hash_collisions(
    spark, configure, monkeypatch, settings
):
    configure(settings)
    monkeypatch.setattr(F, "xxhash64", length)
    keys = {
        "2024-01": ["a", "a", "a", "b", "cc", None],
        "2024-02": ["a"],
        "2024-03": ["ddd"],
    }
    df = create_local_df(
        spark,
        [(m, key) for m in keys for key in keys[m]],
        "event_month string, event_uuid string",
    )
    assert sorted(collect_tuples(accounting.compute_monthly_totals(df))) == [
        ("2024-01", 6, 3),
        ("2024-02", 1, 1),
        ("2024-03", 1, 1),
    ]
