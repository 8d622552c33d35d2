"""Exact Hamming-distance similarity search over 64-bit fingerprints using vantage-point trees.

Each node splits its points by Hamming distance to a vantage point (Yianilos, 1993). By the triangle
inequality, this distance differs by at most ``slack`` for two points within ``slack`` of each other.
Overlapping the inner and outer branches by ``slack`` therefore avoids any cross-branch search.

Using all 64 bits would put a third of a node's points in the overlap. Instead, the bits are split into a few
disjoint sets, each with its own tree that measures distance on those bits only. For example, fingerprints at
distance four differ by at most one bit in the first or second of three sets, or match exactly in the last.

Spark builds the upper levels until the nodes are shards of bounded size, and tasks build the rest locally.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tollbook.operators.skew import LookupTable
from tollbook.storage import scratch

# A split that leaves more than this fraction of the points in one branch isn't worth the cost of the overlap.
_MAX_BRANCH_FRACTION = 0.85
_LEAF_POINTS = 192


def links(
    fingerprints: DataFrame, max_distance: int, shard_points: int = 8192
) -> DataFrame:
    """Return edges (``a``, ``b``) between ``fingerprint`` values that preserve the connected components.

    Two values are connected if and only if a chain of pairs within ``max_distance`` connects them. Each shard
    emits a spanning forest of the pairs it finds, so dense clusters produce no more edges than points.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be between 0 and 63 bits.")
    num_trees = max_distance // 2 + 1
    roots = [
        struct(
            lit(tree).cast("bigint").alias("node"),
            lit(
                int(
                    np.uint64(sum(1 << bit for bit in range(tree, 64, num_trees))).view(
                        np.int64
                    )
                )
            ).alias("mask"),
            lit(1 if tree < num_trees - 1 else max_distance % 2).alias("slack"),
        )
        for tree in range(num_trees)
    ]
    points = (
        fingerprints.select("fingerprint")
        .distinct()
        .select("fingerprint", inline(array(*roots)))
    )
    shards = _assign_leaf_shards(_build_tree(points, shard_points), shard_points)
    search = partial(_search_shard, max_distance=max_distance)
    return shards.groupBy("shard").applyInArrow(
        lambda shard: search(shard), "a bigint, b bigint"
    )


def _build_tree(points: DataFrame, shard_points: int) -> DataFrame:
    """Split nodes level by level until each fits in a shard or cannot be split. Adds the node's ``size`` column."""
    vantage_distance = expr("bit_count((fingerprint ^ xxhash64(node)) & mask)")
    leaves = []
    while True:
        points_with_distance = scratch.materialize(points).withColumn(
            "distance", vantage_distance
        )
        split_plans, (num_nodes, num_splits) = scratch.materialize_with_metric(
            _best_radii(points_with_distance, shard_points),
            array(count("*"), count("radius")),
        )
        points_with_radius = LookupTable.counted(split_plans, num_nodes).join(
            points_with_distance, ["node"]
        )
        leaves.append(points_with_radius.filter("radius IS NULL"))
        if not num_splits:
            return reduce(DataFrame.unionByName, leaves)
        branches = expr(
            "sequence(int(distance > radius + slack), int(distance > radius))"
        )
        points = (
            points_with_radius.filter("radius IS NOT NULL")
            .withColumn("side", explode(branches))
            .select(
                "fingerprint", xxhash64("node", "side").alias("node"), "mask", "slack"
            )
        )


def _best_radii(points: DataFrame, shard_points: int) -> DataFrame:
    """Return each node's ``size`` and, if it should be split, the ``radius`` that minimizes its larger branch."""
    window = Window.partitionBy("node")
    size = F.sum("count").over(window)
    within_radius, with_overlap = (
        F.sum("count").over(
            window.orderBy("distance").rangeBetween(Window.unboundedPreceding, slack)
        )
        for slack in (0, 1)
    )
    max_branch_size = greatest(
        when(col("slack") == 0, within_radius).otherwise(with_overlap),
        size - within_radius,
    )
    should_split = expr(
        f"size > {shard_points} AND best.larger <= {_MAX_BRANCH_FRACTION} * size"
    )
    return (
        points.groupBy("node", "slack", "distance")
        .count()
        .select("node", "distance", size.alias("size"), max_branch_size.alias("larger"))
        .groupBy("node", "size")
        .agg(F.min(struct("larger", "distance")).alias("best"))
        .select(
            "node", "size", when(should_split, col("best.distance")).alias("radius")
        )
    )


def _assign_leaf_shards(leaves: DataFrame, shard_points: int) -> DataFrame:
    """Assign each leaf a ``shard``. Oversized leaves are hash-partitioned into tiles, with one shard per tile pair."""
    return (
        leaves.withColumn("tiles", ceil(col("size") / shard_points))
        .withColumn("tile", expr("pmod(xxhash64(fingerprint), tiles)"))
        .withColumn("other", expr("explode(sequence(0, tiles - 1))"))
        .withColumn(
            "shard", expr("xxhash64(node, least(tile, other), greatest(tile, other))")
        )
        .select("shard", "fingerprint", "mask", "slack")
    )


def _search_shard(shard: pa.Table, max_distance: int) -> pa.Table:
    fingerprints = shard["fingerprint"].to_numpy()
    points = fingerprints.view(np.uint64)
    mask = shard["mask"].to_numpy().view(np.uint64)[0]
    slack = shard["slack"][0].as_py()
    rng = np.random.default_rng(0).bit_generator
    roots = np.arange(len(points))
    stack = [np.arange(len(points))]
    while stack:
        members = stack.pop()
        if len(members) > _LEAF_POINTS:
            distances = np.bitwise_count(
                (points[members] ^ np.uint64(rng.random_raw())) & mask
            )
            within_radius = np.cumsum(np.bincount(distances, minlength=66))
            max_branch_sizes = np.maximum(
                within_radius[slack : 65 + slack], len(members) - within_radius[:65]
            )
            radius = max_branch_sizes.argmin()
            if max_branch_sizes[radius] <= _MAX_BRANCH_FRACTION * len(members):
                stack += [
                    members[distances <= radius + slack],
                    members[distances > radius],
                ]
                continue
        _link_leaf(points, members, max_distance, roots)
    non_roots = np.flatnonzero(roots != np.arange(len(points)))
    return pa.table({"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]})


def _link_leaf(
    points: np.ndarray, members: np.ndarray, max_distance: int, roots: np.ndarray
) -> None:
    """Compute a leaf's full 64-bit distances in blocks and merge matching pairs in the union-find array ``roots``."""
    for start in range(0, len(members), _LEAF_POINTS):
        block = members[start : start + _LEAF_POINTS]
        candidates = members[start:]
        rows, columns = np.nonzero(
            np.bitwise_count(points[block, None] ^ points[candidates]) <= max_distance
        )
        a = roots[block[rows]]
        b = roots[candidates[columns]]
        while (needs_union := a != b).any():
            a, b = a[needs_union], b[needs_union]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while (roots != (grandparents := roots[roots])).any():
                roots[:] = grandparents
            a, b = roots[a], roots[b]
