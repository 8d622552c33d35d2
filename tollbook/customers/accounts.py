"""Account hierarchy rollups and household resolution."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from tollbook.functions import measures
from tollbook.operators.graphs import connected_components, roll_up_trees
from tollbook.operators.skew import LookupTable
from tollbook.storage import scratch


def roll_up_account_charges(subscribers: DataFrame, events: DataFrame) -> DataFrame:
    """Return each account's root and depth, and the size and total charge of its subtree, including itself.

    An account is a root if its parent is null, itself or unknown. Accounts in or below a cycle
    never reach a root and report only their own charge.
    """
    parents = subscribers.selectExpr(
        "customer_id AS parent_id", "true AS parent_is_listed"
    )
    accounts = scratch.materialize(
        _with_own_charge(
            LookupTable.of(parents).join(subscribers, ["parent_id"], "left"), events
        ).selectExpr(
            "customer_id AS node",
            "if(parent_is_listed AND parent_id <> customer_id, parent_id, NULL) AS parent",
            "own_charge AS weight",
        )
    )
    return accounts.join(roll_up_trees(accounts), "node", "left").selectExpr(
        "node AS customer_id",
        "weight AS own_charge",
        "root AS root_id",
        "depth",
        "size AS tree_size",
        "total AS tree_charge",
    )


def resolve_households(subscribers: DataFrame, events: DataFrame) -> DataFrame:
    """Group subscribers into households, linking them transitively by shared e-mail address or payer.

    The household id is its lowest customer id. Connected components run on a graph with a node per shared
    address or payer and an edge per subscriber with both, so a payer shared by millions is a single node.
    """
    normalized_email = (
        f"translate(trim(email), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    match_keys = subscribers.selectExpr(
        "customer_id", f"{normalized_email} AS address", "payer_ref"
    )
    with_node_ids = match_keys
    for match_column, node_column in (("address", "a"), ("payer_ref", "b")):
        with_node_ids = (
            LookupTable.computed(
                _find_shared_values(match_keys, match_column, node_column)
            )
            .join(with_node_ids, [match_column], "left")
            .drop(match_column)
        )
    members = scratch.materialize(
        _with_own_charge(with_node_ids, events).withColumn(
            "node", coalesce("a", "b", "customer_id")
        )
    )

    # Isolated nodes each form their own household instead of being grouped under a null component.
    nodes = scratch.materialize(
        members.groupBy("node")
        .agg(
            F.min("customer_id").alias("lowest_id"),
            count("*").alias("size"),
            F.sum("own_charge").alias("charge"),
        )
        .join(connected_components(members), "node", "left")
        .withColumn("household", expr("coalesce(string(component), string(node))"))
    )
    household_totals = nodes.groupBy("household").agg(
        F.min("lowest_id").alias("household_id"),
        F.sum("size").alias("household_size"),
        measures.money_sum("charge").alias("household_charge"),
    )
    household_members = LookupTable.of(nodes.select("node", "household")).join(
        members.select("customer_id", "node"), ["node"]
    )
    return (
        LookupTable.of(household_totals)
        .join(household_members, ["household"])
        .drop("node", "household")
    )


def _find_shared_values(
    subscribers: DataFrame, match_column: str, node_column: str
) -> DataFrame:
    """Return non-blank values shared by multiple subscribers, each with its lowest customer id as ``node_column``."""
    return (
        subscribers.filter(f"trim({match_column}) <> ''")
        .groupBy(match_column)
        .agg(F.min("customer_id").alias(node_column), count("*").alias("sharers"))
        .filter("sharers > 1")
        .drop("sharers")
    )


def _with_own_charge(subscribers: DataFrame, events: DataFrame) -> DataFrame:
    charges = events.groupBy("customer_id").agg(
        measures.money_sum("charge").alias("own_charge")
    )
    return subscribers.join(charges, "customer_id", "left").fillna(0, ["own_charge"])
