"""Cluster customers by their service mix with k-means.

MLlib's KMeans only supports random initialisation. This implementation starts by grouping customers by their
largest share, and no iteration can increase the cost, so the result is deterministic and never worse than
that baseline. Each iteration is one aggregation that collects only the centroids to the driver.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, count_if, expr, get, lit

from tollbook.functions import measures
from tollbook.storage import scratch

SERVICES = ("voice", "data", "sms", "other")
SHARE_COLUMNS = tuple(f"{service}_share" for service in SERVICES)

Centroid = list[float]


def service_mix(events: DataFrame) -> DataFrame:
    """Return each customer's shares of voice, data, SMS and other events."""
    counts = events.groupBy("customer_id").agg(
        measures.event_count(), *measures.service_counts()
    )
    return counts.selectExpr(
        "customer_id",
        *(f"{name}_events / event_count AS {name}_share" for name in SERVICES),
    )


def cluster_by_service_mix(
    events: DataFrame, k: int = 5, tolerance: float = 0.02, max_passes: int = 1000
) -> DataFrame:
    """Return each customer's service shares and ``cluster_id``.

    The algorithm converges once at most a ``tolerance`` fraction of customers is closer to another cluster's mean.
    Raises ``RuntimeError`` if it doesn't converge within ``max_passes``, since the result would be unreliable.
    """
    customers = scratch.materialize(service_mix(events))
    # One-hot initial centroids assign each customer to the service with their largest share.
    centroids = [
        [float(i == j) for j in range(len(SHARE_COLUMNS))]
        for i in range(min(k, len(SHARE_COLUMNS)))
    ]
    stats = _compute_cluster_stats(customers, centroids, centroids)
    for _ in range(max_passes):
        if stats:
            candidates = [row.mean for row in stats] + _split_costliest_cluster(
                stats, k
            )
            new_stats = _compute_cluster_stats(
                customers,
                candidates,
                centroids,
                kept_ids=[row.cluster_id for row in stats],
            )
            reassigned, total = (
                sum(row[name] for row in new_stats) for name in ("moved", "size")
            )
            if reassigned > tolerance * total or len(new_stats) > len(stats):
                centroids, stats = candidates, new_stats
                continue
        return customers.withColumn("cluster_id", _nearest_centroid(centroids))
    raise RuntimeError(f"The clusters were still changing after {max_passes} passes.")


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    distances = [
        " + ".join(
            f"pow({share} - {value!r}D, 2)"
            for share, value in zip(SHARE_COLUMNS, centroid, strict=True)
        )
        for centroid in centroids
    ]
    return expr(
        f"array_min(array({', '.join(f'struct({d}, {i} AS id)' for i, d in enumerate(distances))})).id"
    )


def _compute_cluster_stats(
    customers: DataFrame,
    centroids: list[Centroid],
    prev_centroids: list[Centroid],
    kept_ids: list[int] | None = None,
) -> list[Row]:
    """Collect per-cluster statistics, where ``moved`` counts the customers reassigned since ``prev_centroids``.

    ``kept_ids`` are the previous ids of the leading centroids; ids are renumbered when a cluster becomes empty.
    """
    prev_id = get(lit(kept_ids or list(range(len(prev_centroids)))), col("cluster_id"))
    stats = (
        customers.withColumn("cluster_id", _nearest_centroid(centroids))
        .groupBy("cluster_id")
        .agg(
            count("*").alias("size"),
            count_if(~prev_id.eqNullSafe(_nearest_centroid(prev_centroids))).alias(
                "moved"
            ),
            expr(
                f"array({', '.join(f'avg({share})' for share in SHARE_COLUMNS)}) AS mean"
            ),
            expr(
                f"array({', '.join(f'stddev_pop({share})' for share in SHARE_COLUMNS)}) AS spread"
            ),
        )
    )
    return sorted(stats.collect())


def _split_costliest_cluster(stats: list[Row], k: int) -> list[Centroid]:
    """Return one extra centroid if there are fewer than ``k`` clusters.

    It lies one standard deviation from the highest-cost cluster's mean, along its highest-variance dimension.
    """
    if len(stats) >= k:
        return []
    costliest = max(
        stats, key=lambda row: row.size * sum(stddev**2 for stddev in row.spread)
    )
    split_axis = costliest.spread.index(max(costliest.spread))
    return [
        [
            value + costliest.spread[i] * (i == split_axis)
            for i, value in enumerate(costliest.mean)
        ]
    ]
