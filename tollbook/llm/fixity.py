"""Audit replicas of a WARC collection against each other using Merkle trees.

One tree is built per file and replica. Its leaves are the SHA-256 digests of the stored records and of any
corrupt bytes between them. Each node covers a fixed offset range and hashes its children in order, so nodes
align across replicas regardless of changes to their records. The audit compares the roots and descends only into
branches that differ. Trees are plain tables and can be persisted to audit a collection against an earlier snapshot.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    get,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
)

from tollbook.llm.steps import map_rows, steps
from tollbook.llm.warc import list_files, scan_segments
from tollbook.storage import scratch

_NODE_KEY = ["file", "node"]
_LEAF_SCHEMA = (
    "replica string, file string, node bigint, digest binary, length bigint, "
    "is_readable boolean, record_id string, page_id string"
)


def build_merkle_trees(
    spark: SparkSession,
    replicas: Mapping[str, str],
    range_bytes: int = 2**16,
    fan_out: int = 32,
) -> list[DataFrame]:
    """Build a Merkle tree for each file in the replica directories. Return one DataFrame per level, leaves first.

    Each level has replica, file, ``node``, ``parent`` and ``digest``. A leaf's node id is its byte offset. Its
    parent covers ``range_bytes``, and each higher level ``fan_out`` times as much, which bounds every group's size.
    """
    if range_bytes < 1 or fan_out < 2:
        raise ValueError(
            "A range needs at least one byte and a node at least two children."
        )
    listings = (
        list_files(spark, path).withColumn("replica", lit(name))
        for name, path in replicas.items()
    )
    nodes = map_rows(
        reduce(DataFrame.unionByName, listings), _scan_leaves, _LEAF_SCHEMA
    )
    sorted_children = sort_array(collect_list(struct("node", "digest")))
    levels, is_root_level = [], False
    while True:
        parent = expr(f"node DIV {fan_out if levels else range_bytes}")
        level, max_parent = scratch.materialize_with_metric(
            nodes.withColumn("parent", parent), F.max("parent")
        )
        levels.append(level)
        if is_root_level:
            return levels
        is_root_level = not max_parent
        children = transform(
            sorted_children,
            lambda child: concat_ws(":", child["node"], F.hex(child["digest"])),
        )
        nodes = level.groupBy("replica", "file", "parent").agg(
            unhex(sha2(array_join(children, " "), 256))
        )
        nodes = nodes.toDF("replica", "file", "node", "digest")


def find_mismatched_leaves(levels: Sequence[DataFrame], n_replicas: int) -> DataFrame:
    """Descend from the roots to the leaves that are missing from a replica or whose digests differ."""
    mismatches = None
    for level in reversed(levels):
        nodes = (
            level
            if mismatches is None
            else level.join(
                mismatches.toDF("file", "parent"), ["file", "parent"], "semi"
            )
        )
        differs = (count("*") < n_replicas) | (F.min("digest") != F.max("digest"))
        compared = nodes.groupBy(_NODE_KEY).agg(differs.alias("differs"))
        mismatches = scratch.materialize(compared.filter("differs").select(_NODE_KEY))
    return levels[0].join(mismatches, _NODE_KEY, "semi")


def audit(
    spark: SparkSession,
    replicas: Mapping[str, str],
    range_bytes: int = 2**16,
    fan_out: int = 32,
) -> DataFrame:
    """Return one row per faulty (record, replica) pair, or no rows if the replicas match or are empty.

    The columns are file, offset, length, record_id, page_id, replica, ``fault`` and ``repair_from`` (a replica).
    A copy is "corrupt" if it is unreadable, "missing" if nothing starts at its offset, and "altered" if more
    readable copies agree on different bytes. Tied readable copies are all "disputed" and have no repair
    source. Inserted or deleted bytes shift the subsequent records, so those are reported too.
    """
    if len(replicas) < 2:
        raise ValueError("An audit needs at least two replicas.")
    with steps(spark) as output_scope:
        leaves = find_mismatched_leaves(
            build_merkle_trees(spark, replicas, range_bytes, fan_out), len(replicas)
        )
        return scratch.materialize(
            _identify_faulty_replicas(leaves, sorted(replicas)), output_scope
        )


def _identify_faulty_replicas(leaves: DataFrame, replicas: list[str]) -> DataFrame:
    copy_struct = struct(
        "replica", "digest", "length", "is_readable", "record_id", "page_id"
    )
    vote_count_sql = "size(filter(readable, other -> other.digest = copy.digest))"
    fault_sql = """CASE WHEN own IS NULL THEN if(best IS NULL, NULL, 'missing')
                    WHEN NOT own.is_readable THEN 'corrupt'
                    WHEN NOT array_contains(leaders.digest, own.digest) THEN 'altered'
                    WHEN is_tied THEN 'disputed' END"""
    return (
        leaves.groupBy(_NODE_KEY)
        .agg(sort_array(collect_list(copy_struct)).alias("copies"))
        .withColumn("readable", expr("filter(copies, copy -> copy.is_readable)"))
        .withColumn(
            "most_votes",
            expr(f"array_max(transform(readable, copy -> {vote_count_sql}))"),
        )
        .withColumn(
            "leaders", expr(f"filter(readable, copy -> {vote_count_sql} = most_votes)")
        )
        .withColumns(
            {
                "best": get("leaders", 0),
                "is_tied": expr("size(array_distinct(leaders.digest)) > 1"),
            }
        )
        .withColumn("replica", explode(lit(replicas)))
        .withColumn(
            "own", expr("get(filter(copies, copy -> copy.replica = replica), 0)")
        )
        .selectExpr(
            "file",
            "node AS offset",
            "coalesce(best.length, own.length) AS length",
            "best.record_id",
            "try_cast(best.page_id AS bigint) AS page_id",
            "replica",
            f"{fault_sql} AS fault",
            "if(is_tied, NULL, best.replica) AS repair_from",
        )
        .filter("fault IS NOT NULL")
    )


def _scan_leaves(listed: Iterable[tuple]) -> Iterator[tuple]:
    for uri, file_name, _, replica in listed:
        for offset, length, digest, headers, _ in scan_segments(uri):
            identifiers = [
                (headers or {}).get(header) for header in ("warc-record-id", "page-id")
            ]
            yield replica, file_name, offset, digest, length, headers is not None, *identifiers
