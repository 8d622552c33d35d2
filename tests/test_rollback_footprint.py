import pytest

from tests.footprint import EVENT_COUNT, footprint, generate_events
from tests.support import event, make_staged_df, collect_tuples
from tollbook.ingest import loading, rollback
from tollbook.schema import BATCH_ORDER

OUTCOME_COLUMNS = ("withdrawn_batch_id", "restored_batch_id", "duration")


def test_rollback_does_not_shuffle_rows_from_earlier_loads(spark, configure, warehouse):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    staged_df = make_staged_df(
        spark, {1: [event(100), event(101)], 2: [event(100, duration=2.0)]}
    )
    warehouse.facts.insert(generate_events(spark))
    loading.insert_new_events(warehouse.facts, staged_df, BATCH_ORDER)
    with footprint(spark) as metrics:
        log_df = rollback.roll_back_batches(
            warehouse, staged_df.filter("batch_id = 1"), staged_df
        )
    assert collect_tuples(log_df.orderBy("restored_batch_id"), *OUTCOME_COLUMNS) == [
        (1, None, None),
        (1, 2, 2.0),
    ]
    assert 0 < metrics["shuffled"] < EVENT_COUNT


def test_interrupted_rollback_is_logged_by_rollback_of_later_load(
    spark, warehouse, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    staged_df = make_staged_df(
        spark, {1: [event(1)], 2: [event(1, duration=2.0)], 3: [event(3)]}
    )
    loading.insert_new_events(
        warehouse.facts, staged_df.filter("batch_id < 3"), BATCH_ORDER
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rollback, "_log_outcomes", interrupt)
        rollback.roll_back_batches(
            warehouse,
            staged_df.filter("batch_id = 1"),
            staged_df.filter("batch_id < 3"),
        )
    loading.insert_new_events(
        warehouse.facts, staged_df.filter("batch_id = 3"), BATCH_ORDER
    )
    log_df = rollback.roll_back_batches(
        warehouse, staged_df.filter("batch_id = 3"), staged_df
    )
    assert sorted(collect_tuples(log_df, *OUTCOME_COLUMNS)) == [
        (1, 2, 2.0),
        (3, None, None),
    ]
