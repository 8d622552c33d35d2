from tests.footprint import EVENT_COUNT, KEY_BYTES, footprint, generate_events
from tests.support import at, table, collect_tuples
from tollbook.lifecycle import privacy


def test_erasure_writes_retained_keys_once_with_compression(spark, warehouse):
    warehouse.facts.insert(generate_events(spark))
    expected = sorted(collect_tuples(warehouse.facts.read().filter("customer_id != 1")))
    requests_df = table(
        spark,
        "customer_requests",
        [(1, 1, "ERASE", at("2024-04-01"), None, None, None)],
    )
    with footprint(spark) as metrics:
        privacy.erase_customers(warehouse, requests_df)
    assert sorted(collect_tuples(warehouse.facts.read())) == expected
    assert 0 < metrics["written"] < EVENT_COUNT * KEY_BYTES * 1.25
