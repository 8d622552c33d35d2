"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Every iteration is materialised to scratch storage, which truncates lineage and survives executor loss. Only a
few metrics per iteration reach the driver, to check for convergence. High-degree nodes are safe: neighbours are
combined by partial aggregation and are never collected into a list.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from tollbook.functions.measures import coalesce_zero
from tollbook.operators.skew import LookupTable
from tollbook.storage import scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` an opaque ``component`` id, given edges between the bigint columns ``a`` and ``b``.

    Nodes that only have self-loops are excluded. The algorithm is randomised contraction
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020): every node merges
    into its minimum-hash neighbour, which removes a constant fraction of the nodes in each iteration.
    """
    mappings = []
    while True:
        distinct_edges = (
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, num_edges = scratch.materialize_with_metric(distinct_edges, F.count("*"))
        if mappings and not num_edges:
            break
        mapping = _min_neighbour_hash(edges)
        mappings.append((mapping, 2 * num_edges))
        for endpoint in ("a", "b"):
            relabelled = LookupTable.counted(
                mapping.toDF(endpoint, "merged"), 2 * num_edges
            ).join(edges, [endpoint])
            edges = relabelled.drop(endpoint).withColumnRenamed("merged", endpoint)

    # A component's id is the iteration in which it contracted to a single node, plus that node's id.
    labels = None
    for iteration, (mapping, max_nodes) in reversed(list(enumerate(mappings))):
        label = struct(lit(iteration).alias("pass"), "merged")
        if labels:
            mapping = labels.join(mapping, ["merged"], "left")
            label = coalesce("component", label)
        labels = LookupTable.counted(
            mapping.select(col("node").alias("merged"), label.alias("component")),
            max_nodes,
        )
        if not labels.is_small:
            labels = LookupTable.computed(labels.rows)
    return labels.rows.withColumnRenamed("merged", "node")


def _min_neighbour_hash(edges: DataFrame) -> DataFrame:
    # On a single bigint xxhash64 is a permutation, so hashes can serve as node ids without collisions.
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", "least(xxhash64(a), xxhash64(b)) AS hash"
    )
    return endpoints.groupBy("node").agg(F.min("hash").alias("merged"))


def roll_up_trees(nodes: DataFrame) -> DataFrame:
    """Find each node's ``root`` and ``depth``, and the ``size`` and ``total`` weight of its subtree.

    ``nodes`` has ``node``, ``weight`` and ``parent``, which is another node or null for a root. Nodes in a cycle
    and their descendants are excluded. The algorithm is pointer doubling: before each iteration a node points to
    its ancestor ``stride`` levels up and has aggregated its descendants fewer than ``stride`` levels down.
    """
    active, count = scratch.materialize_with_metric(
        nodes.selectExpr(
            "node",
            "parent AS ancestor",
            "if(parent IS NULL, node, NULL) AS root",
            "if(parent IS NULL, 0, NULL) AS depth",
            "1L AS size",
            "weight AS total",
        ),
        F.count("*"),
    )
    finished, stride, max_depth = [], 1, 0
    # Depths are contiguous, so once the maximum known depth is less than stride - 1, no deeper node exists.
    while max_depth == stride - 1:
        metrics = expr("array(max(depth), count_if(NOT is_final))")
        updated, (max_depth, count) = scratch.materialize_with_metric(
            _jump_pointers(active, count, stride), metrics
        )
        finished.append(updated.filter("is_final").drop("is_final"))
        active = updated.filter("NOT is_final").drop("is_final")
        stride *= 2
    return (
        reduce(DataFrame.unionByName, finished, active)
        .filter("root IS NOT NULL")
        .drop("ancestor")
    )


def _jump_pointers(nodes: DataFrame, num_nodes: int, stride: int) -> DataFrame:
    ancestors = nodes.selectExpr(
        "node AS ancestor", "struct(ancestor, root, depth) AS above"
    )
    descendant_totals = (
        nodes.filter("ancestor IS NOT NULL")
        .groupBy(col("ancestor").alias("node"))
        .agg(F.sum("size").alias("size_below"), F.sum("total").alias("total_below"))
    )
    with_ancestors = LookupTable.counted(ancestors, num_nodes).join(
        nodes, ["ancestor"], "left"
    )
    weight_type = nodes.schema["total"].dataType
    return with_ancestors.join(descendant_totals, "node", "left").select(
        "node",
        col("above.ancestor").alias("ancestor"),
        coalesce("root", "above.root").alias("root"),
        coalesce("depth", col("above.depth") + stride).alias("depth"),
        (col("size") + coalesce_zero("size_below")).alias("size"),
        (col("total") + coalesce_zero("total_below").cast(weight_type))
        .cast(weight_type)
        .alias("total"),
        expr("above.ancestor IS NULL AND size_below IS NULL").alias("is_final"),
    )
