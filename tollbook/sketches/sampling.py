"""Deterministic sampling, stratified by service and plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, lit

from tollbook.functions.keys import event_key, has_complete_key
from tollbook.operators.running import BlockSpec, with_running_aggregates
from tollbook.operators.skew import LookupTable
from tollbook.schema import USAGE_COLUMNS
from tollbook.storage import scratch

_STRATUM_COLUMNS = ["event_type", "rate_plan_id"]
_ROWS_PER_BLOCK = 10_000


def stratified_sample(
    events: DataFrame, divisor: int = 100, margin: float = 6.0
) -> DataFrame:
    """Sample exactly the ceil(n / ``divisor``) events with the lowest keys from each service and plan with n events.

    Keys are uniformly distributed, so a key's value closely predicts its rank. Only events with an estimated rank
    at most ``margin`` standard deviations above the quota are ranked (Meng, "Scalable simple random sampling
    and stratified sampling", 2013). If any stratum has too few candidates, selection is retried with a wider margin.
    """
    keyed_events = events.filter(has_complete_key()).select(
        event_key().alias("event_uuid"), *USAGE_COLUMNS
    )
    strata = LookupTable.computed(
        keyed_events.groupBy(*_STRATUM_COLUMNS).agg(
            expr("count(*) AS stratum_size"),
            expr(f"(count(*) + {divisor - 1}) div {divisor} AS quota"),
        )
    )
    approx_rank = expr(
        "double(conv(substr(event_uuid, 1, 12), 16, 10)) / pow(16, 12) * stratum_size"
    )
    joined = strata.join(keyed_events, _STRATUM_COLUMNS)
    while True:
        candidates = scratch.materialize(
            joined.filter(approx_rank <= expr(f"quota + {margin} * (sqrt(quota) + 3)"))
        )
        strata_meeting_quota = (
            candidates.groupBy(*_STRATUM_COLUMNS, "quota")
            .count()
            .filter("count >= quota")
        )
        if strata.rows.join(
            strata_meeting_quota, _STRATUM_COLUMNS, "left_anti"
        ).isEmpty():
            break
        margin = 4 * margin + 1

    blocks = BlockSpec(floor(approx_rank / _ROWS_PER_BLOCK))
    ranked = with_running_aggregates(
        candidates, _STRATUM_COLUMNS, ["event_uuid"], {"place": (F.sum, lit(1))}, blocks
    )
    return ranked.filter("place <= quota").select(
        "event_uuid", *USAGE_COLUMNS, "stratum_size"
    )
