"""Tests that compare skew-resistant operators with brute-force results when one hot key holds half of the rows."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    at,
    get_physical_plan,
    collect_tuples,
)
from tollbook.functions.utc import HOUR
from tollbook.operators import graphs
from tollbook.operators.running import BlockSpec, as_of, with_running_aggregates
from tollbook.operators.skew import LookupTable
from tollbook.session import HOT_KEY_ROWS, MAX_BROADCAST_BYTES
from tollbook.sources.local import create_local_df

READINGS_SCHEMA = "key bigint, instant timestamp, id int, amount bigint"


def generate_readings(seed, count=600):
    rng = random.Random(seed)
    return [
        (
            rng.choice([0, rng.randrange(1, 80)]),
            at("2024-01-01") + timedelta(hours=7 * rng.randrange(200)),
            n,
            rng.choice([None, *range(-5, 9)]),
        )
        for n in range(count)
    ]


def total(amounts):
    non_null = [amount for amount in amounts if amount is not None]
    return sum(non_null) if non_null else None


def largest_task_share(df):
    sizes = Counter(
        collect_tuples(
            df.select("*", spark_partition_id().alias("task")).toArrow(), "task"
        )
    ).values()
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("cut_by", ["time", "busy", "range"])
def test_running_totals_match_brute_force_and_avoid_skew(
    spark, configure, cut_by, include_current
):
    configure({**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "8"})
    rows = generate_readings(1)
    df = create_local_df(spark, rows, READINGS_SCHEMA)
    block_specs = {
        "time": BlockSpec.of_time("instant", HOUR),
        "busy": BlockSpec.of_busy_keys(df, "key", "instant"),
    }
    aggs = {"total": (F.sum, col("amount"))}
    result_df = with_running_aggregates(
        df, ["key"], ["instant", "id"], aggs, block_specs.get(cut_by), include_current
    )

    def compute_expected_total(row):
        upper_bound = (row[1], row[2] + include_current)
        return total(
            other[3]
            for other in rows
            if other[0] == row[0] and other[1:3] < upper_bound
        )

    assert dict(collect_tuples(result_df, "id", "total")) == {
        row[2]: compute_expected_total(row) for row in rows
    }
    assert largest_task_share(result_df) < 0.3


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark, configure):
    configure({**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "8"})
    skewed_df = create_local_df(
        spark, [(0, at("2024-01-01"), n, 1) for n in range(2000)], READINGS_SCHEMA
    )
    block_spec = BlockSpec.of_busy_keys(skewed_df, "key", "instant")
    result_df = with_running_aggregates(
        skewed_df, ["key"], ["instant"], {"total": (F.sum, col("amount"))}, block_spec
    )
    assert sorted(collect_tuples(result_df, "total")) == [(n,) for n in range(1, 2001)]
    assert largest_task_share(result_df) < 0.3


def test_as_of_join_includes_exact_timestamp_matches(spark, configure):
    configure(LARGE_DATA_CONF)
    history = generate_readings(2)
    probes = generate_readings(3, 200)
    result_df = as_of(
        create_local_df(spark, probes, READINGS_SCHEMA),
        create_local_df(spark, history, READINGS_SCHEMA),
        ["key"],
        {"total": (F.sum, col("amount")), "latest": (F.max, col("instant"))},
    )
    expected = []
    for key, probe_time, probe_id, _ in probes:
        matches = [row for row in history if row[0] == key and row[1] <= probe_time]
        expected.append(
            (
                probe_id,
                total(row[3] for row in matches),
                max((row[1] for row in matches), default=None),
            )
        )
    assert sorted(collect_tuples(result_df, "id", "total", "latest")) == expected


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_join_matches_broadcast_join_and_avoids_skew(
    spark, configure, how
):
    left_df = create_local_df(
        spark, [*generate_readings(4), (None, None, -1, 0)], READINGS_SCHEMA
    ).repartition(8)
    lookup = LookupTable.of(
        create_local_df(
            spark, [(key, key % 3) for key in range(0, 60)], "key int, floor int"
        )
    )
    broadcast_df = lookup.join(left_df, ["key"], how, "amount > floor")
    assert "SortMergeJoin" not in get_physical_plan(broadcast_df)

    configure(
        {**LARGE_DATA_CONF, MAX_BROADCAST_BYTES.name: "500", HOT_KEY_ROWS.name: "50"}
    )
    shuffled_df = lookup.join(left_df, ["key"], how, "amount > floor")
    assert "SortMergeJoin" in get_physical_plan(shuffled_df)
    assert_same_rows(collect_tuples(shuffled_df), collect_tuples(broadcast_df))
    assert largest_task_share(shuffled_df) < 0.3

    configure({MAX_BROADCAST_BYTES.name: "0", "spark.sql.shuffle.partitions": "16"})
    salted_df = lookup.join(left_df, ["key"], how, "amount > floor")
    assert_same_rows(collect_tuples(salted_df), collect_tuples(broadcast_df))
    assert largest_task_share(salted_df) < 0.3


def test_lookup_size_estimate_includes_string_lengths(spark):
    assert (
        LookupTable.of(
            create_local_df(
                spark, [(1, "x" * 10_000), (2, None)], "key int, text string"
            )
        ).size
        > 10_000
    )


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    chain_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(-1, -n) for n in range(2, 100)]
    random_edges = [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    edges = [
        *chain_edges,
        *chain_edges[:5],
        *star_edges,
        *random_edges,
        (2**63 - 1, -(2**63)),
        (5000, 5000),
    ]

    expected = {}
    for a, b in edges:
        merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
        expected.update(dict.fromkeys(merged, merged))
    actual = defaultdict(set)
    for node, component in graphs.connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    ).collect():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == {
        nodes for nodes in expected.values() if len(nodes) > 1
    }


@pytest.mark.parametrize("chain_depth", [1, 7, 8, 300])
def test_tree_rollup_matches_brute_force_ancestor_traversal(spark, chain_depth):
    rng = random.Random(chain_depth)
    parents = {0: None, -1: None} | {n: n - 1 for n in range(1, chain_depth + 1)}
    parents |= {
        n: rng.choice([0, rng.randrange(chain_depth)]) for n in range(1000, 1100)
    }
    cyclic_parents = {2000: 2001, 2001: 2002, 2002: 2003, 2003: 2000, 2004: 2000}
    expected = {node: [None, None, 0, 0] for node in parents}
    for node in parents:
        path = [node]
        while parents[path[-1]] is not None:
            path.append(parents[path[-1]])
        expected[node][:2] = path[-1], len(path) - 1
        for ancestor in path:
            expected[ancestor][2] += 1
            expected[ancestor][3] += node
    rows = [(node, parent, node) for node, parent in (parents | cyclic_parents).items()]
    rollup_df = graphs.roll_up_trees(
        create_local_df(spark, rows, "node bigint, parent bigint, weight bigint")
    )
    assert sorted(collect_tuples(rollup_df)) == sorted(
        (node, *values) for node, values in expected.items()
    )
