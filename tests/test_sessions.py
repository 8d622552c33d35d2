from datetime import timedelta

from tests.support import at, event, facts, collect_tuples
from tollbook.customers import behaviour
from tollbook.session import HOT_KEY_ROWS


def test_sessionize_scales_partitions_without_splitting_hot_key_sessions(
    spark, configure
):
    num_partitions = 5 * spark.sparkContext.defaultParallelism
    start = at("2024-03-05 08:00")
    configure({"spark.tollbook.taskRows": "10", HOT_KEY_ROWS.name: "10"})
    times = [start + timedelta(minutes=10 * n + 21 * (n >= 20)) for n in range(30)]
    hot_key_events = [
        event(0, time, ["SMS", "DATA"][n % 2]) for n, time in enumerate(times)
    ]
    other_customer_ids = range(1, 10 * num_partitions - len(hot_key_events) + 1)
    sessions_df = behaviour.sessionize(
        facts(spark, *hot_key_events, *map(event, other_customer_ids))
    )
    assert sorted(collect_tuples(sessions_df)) == [
        (0, times[0], times[19], 20, 2, 20),
        (0, times[20], times[29], 10, 2, 10),
        *((customer_id, start, start, 1, 1, 1) for customer_id in other_customer_ids),
    ]
    assert sessions_df.rdd.getNumPartitions() == num_partitions
