from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests.support import event, facts, make_staged_df, collect_tuples
from tollbook.reporting.summary import UsageSummary
from tollbook.sources.local import create_local_df
from tollbook.storage import scratch
from tollbook.storage.increments import UpsertTable, prune_partitions
from tollbook.storage.warehouse import Warehouse


def test_scratch_dir_is_under_checkpoint_dir_and_removed_on_scope_exit(spark):
    outer_scope_df = scratch.materialize(spark.range(3))
    with scratch.scope(spark):
        scratch_dir = Path(scratch.new_folder(spark).removeprefix("file:"))
        assert scratch_dir.is_dir()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.is_relative_to(checkpoint_dir.removeprefix("file:"))
    assert not scratch_dir.exists()
    assert outer_scope_df.count() == 3


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(cluster_session)


def test_warehouse_discovers_tables_from_existing_files(spark, tmp_path):
    root = str(tmp_path / "Bob's 100% warehouse")
    original = Warehouse(spark, root, "first_session")
    original.facts.insert(facts(spark, event()))
    original.append("notes", spark.range(2))
    reopened = Warehouse(spark, root, "second_session")
    assert (reopened.facts.read().count(), reopened.read("notes").count()) == (1, 2)


def test_rejects_conflicting_or_invalid_database_name(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="already belongs"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database)
    with pytest.raises(ValueError, match="not a valid"):
        Warehouse(spark, str(tmp_path), "two words")


def test_replacing_table_drops_stale_partitions(spark, warehouse):
    warehouse.replace(
        "bills",
        create_local_df(spark, [(1, "a"), (2, "b")], "n int, part string"),
        partition_by="part",
    )
    replaced_df = warehouse.replace(
        "bills",
        create_local_df(spark, [(3, "b")], "n int, part string"),
        partition_by="part",
    )
    assert collect_tuples(replaced_df) == [(3, "b")]


def test_upsert_inserts_updates_and_deletes_idempotently(spark, warehouse):
    table = UpsertTable(
        warehouse, "totals", StructType.fromDDL("key string, total int"), ["key"]
    )
    schema = "key string, total int, is_deleted boolean"
    table.upsert(
        0,
        create_local_df(
            spark, [("a", 1, False), ("b", 2, False), (None, 3, False)], schema
        ),
    )
    for _ in range(2):
        table.upsert(
            1,
            create_local_df(
                spark, [("b", None, True), (None, 4, False), ("c", 5, False)], schema
            ),
        )
    assert set(collect_tuples(table.read())) == {("a", 1, 0), (None, 4, 1), ("c", 5, 1)}
    assert table.read().count() == 3
    assert set(collect_tuples(table.before(1))) == {("a", 1), ("b", 2), (None, 3)}


def test_compacting_old_increments_keeps_read_cost_bounded(spark, warehouse):
    schema = StructType.fromDDL("month string, total int")
    table = UpsertTable(warehouse, "totals", schema, ["month"], period=col("month"))
    read_costs = []
    for increment in range(18):
        updates_df = create_local_df(
            spark,
            [("open", increment), *[("closed", 0)] * (not increment)],
            "month string, total int",
        )
        versions_df = prune_partitions(
            table.versions.before(increment),
            updates_df.toDF("period", "total"),
            "period",
        )
        if increment in (5, 17):
            read_costs.append(
                (versions_df.count(), len(table.versions.table.partitions()))
            )
            assert collect_tuples(versions_df.agg(F.max("total"))) == [(increment - 1,)]
        table.upsert(increment, updates_df)
    assert read_costs == [(2, 2), (2, 2)]
    assert sorted(collect_tuples(table.read(), "month", "total")) == [
        ("closed", 0),
        ("open", 17),
    ]
    with pytest.raises(ValueError, match="can't follow"):
        table.upsert(15, updates_df)


def test_repeated_refresh_does_not_double_count_events(spark, warehouse):
    base_df = facts(spark, event(1))
    staged_df = make_staged_df(spark, {1: [event(1), event(2)]})
    for increment in (0, 0, 1):
        summary = UsageSummary(
            warehouse.reopened(), "trends", ["month", "service_type"], base_df
        )
        summary.refresh(increment, staged_df)
        assert collect_tuples(summary.read(), "event_count", "customer_count") == [
            (2, 2)
        ]
    with pytest.raises(ValueError, match="started from a table"):
        UsageSummary(warehouse.reopened(), "trends", ["month", "service_type"])
