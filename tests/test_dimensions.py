import pytest

from tests.support import at, event, facts, get_physical_plan, table, collect_tuples
from tollbook.dimensions import star, subscribers
from tollbook.storage import scratch


@pytest.fixture
def registered(spark):
    return table(
        spark,
        "subscribers",
        [(n, None, "youth", "North", None, None, None, None) for n in (1, 2)],
    )


@pytest.fixture
def built(spark, warehouse, registered):
    events_df = facts(
        spark, event(1, "2024-01-31 23:59:59"), event(7, "2024-02-01", plan=99)
    )
    star.build(
        warehouse,
        events_df,
        registered,
        table(spark, "rate_plans", [(10, "Basic", "home", None, None)]),
    )
    return warehouse


def test_month_filter_prunes_fact_table_partitions(built):
    february_df = built.read(star.FACT_TABLE).filter("event_month = '2024-02'")
    assert collect_tuples(february_df, "customer_key", "rate_plan_key", "date_key") == [
        (7, 99, 20240201)
    ]
    assert (
        "= 2024-02)"
        in get_physical_plan(february_df)
        .partition("PartitionFilters")[2]
        .partition("PushedFilters")[0]
    )


def test_validation_fails_on_duplicate_or_missing_dimension_key(built):
    customers_df = scratch.materialize(built.read("dim_customer"))
    built.replace(
        "dim_customer",
        customers_df.unionByName(customers_df.filter("customer_key = 2")),
    )
    with pytest.raises(ValueError, match="dim_customer has 2 rows for the key 2"):
        star.validate(built)
    built.replace("dim_customer", customers_df.filter("customer_key <> 7"))
    with pytest.raises(ValueError, match="dim_customer has 0 rows for the key 7"):
        star.validate(built)


def test_applying_change_feed_is_idempotent(spark, warehouse, registered):
    changes = [
        (1, 1, at("2024-01-01"), False, "work", None),
        (2, 2, at("2024-01-01"), True, None, None),
    ]
    updates_df = table(
        spark, "subscriber_updates", [*changes, (3, 1, None, False, "undated", None)]
    )
    dimension = subscribers.SubscriberDimension(warehouse)
    dimension.reset(registered)
    for _ in range(2):
        dimension.apply(updates_df)
        assert collect_tuples(dimension.read()) == [(1, "work", None, None, 1)]
        assert collect_tuples(
            warehouse.read(subscribers.UNDATED_CHANGES_TABLE), "change_id"
        ) == [(3,)]
