"""Deduplicate events within an incoming batch and against existing data."""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, struct, xxhash64

from tollbook.functions import utc
from tollbook.functions.keys import event_hash, has_complete_key
from tollbook.operators.skew import LookupTable, repartition_by_key, is_in
from tollbook.schema import EVENT_KEY_TIME_FIRST
from tollbook.session import MAX_BROADCAST_BYTES

_BYTES_PER_HASH = 48
_MAX_PUSHDOWN_PERIODS = 16


def deduplicate_events(
    df: DataFrame, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return each event's first row by ``order``, with a ``copies`` count. Rows with incomplete keys are dropped.

    ``within`` lists extra grouping columns that scope the deduplication. This uses an aggregation rather than
    a window, so even a heavily duplicated event is reduced to one row per task before the shuffle.
    """
    keys = [*EVENT_KEY_TIME_FIRST, *within]
    payload = [*order, *(name for name in df.columns if name not in (*keys, *order))]
    return (
        df.filter(has_complete_key())
        .groupBy(*keys)
        .agg(F.min(struct(*payload)).alias("first"), count("*").alias("copies"))
        .select(*keys, "first.*", "copies")
    )


def distinct_events(df: DataFrame) -> DataFrame:
    """Just the identifying values of each complete event, which is cheaper than finding its first row."""
    return df.filter(has_complete_key()).select(*EVENT_KEY_TIME_FIRST).distinct()


def find_new_events(events: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows of ``events`` whose event key is not in ``existing``."""
    return events.join(existing, EVENT_KEY_TIME_FIRST, "left_anti")


def count_duplicate_keys(df: DataFrame, *within: str) -> DataFrame:
    """Count the rows beyond the first per ``event_uuid`` as ``repeats``. Groups without duplicates may be omitted.

    The full shuffle carries only 64-bit hashes of the keys. Actual keys are compared only where a hash repeats.
    """
    keys = df.select(*within, "event_uuid", xxhash64("event_uuid").alias("hash"))
    dup_hashes = (
        repartition_by_key(keys.select("hash"), "hash")
        .groupBy("hash")
        .count()
        .filter("count > 1")
        .select("hash")
    )
    candidates = LookupTable.computed(dup_hashes).join(keys, ["hash"], "semi")
    return candidates.groupBy(*within).agg(
        expr("count(event_uuid) - count(DISTINCT event_uuid) AS repeats")
    )


def find_candidate_matches(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Prefilter ``existing`` to a superset of the events that match ``incoming``, before joining the two.

    Days with no incoming rows are excluded, and mostly never read, thanks to partition pruning by month and
    predicate pushdown of time ranges. Sparse days, typically late-arriving data, are semi-joined with the broadcast
    hashes of their incoming events. As many days are filtered as fit in one broadcast; the rest are returned in full.
    """
    # Keep timestamps numeric: UTC offsets can produce the years 0 and 10000, which Python dates can't represent.
    with_day = incoming.filter(has_complete_key()).withColumn(
        "day", utc.bucket_index(utc.DAY)
    )
    day_stats = sorted(
        with_day.groupBy("day")
        .agg(
            count("*").alias("rows"),
            F.min(utc.EVENT_TIME).alias("first"),
            F.max(utc.EVENT_TIME).alias("last"),
        )
        .withColumn("month", utc.month_of("first"))
        .selectExpr(
            "rows",
            "day",
            "month",
            "unix_micros(first) AS first",
            "unix_micros(last) AS last",
        )
        .collect()
    )
    max_hashes = MAX_BROADCAST_BYTES.value(incoming.sparkSession) // _BYTES_PER_HASH
    num_sparse_days = bisect_right(
        list(accumulate(day.rows for day in day_stats)), max_hashes
    )
    sparse = day_stats[:num_sparse_days]
    dense = day_stats[num_sparse_days:]
    hashes = with_day.filter(is_in("day", [day.day for day in sparse])).select(
        event_hash().alias("hash")
    )
    filtered = _filter_by_days(existing, sparse).join(
        broadcast(hashes), event_hash() == col("hash"), "left_semi"
    )
    return filtered.unionByName(_filter_by_days(existing, dense))


def _filter_by_days(events: DataFrame, days: list[Row]) -> DataFrame:
    if not days:
        return events.filter("false")
    days = sorted(days, key=lambda day: day.day)
    if "event_month" in events.columns:
        events = events.filter(col("event_month").isin({day.month for day in days}))
    # Push down a few time ranges, split at the largest gaps, then filter the scanned rows to the exact days.
    gap_indices = sorted(
        range(1, len(days)), key=lambda i: days[i - 1].day - days[i].day
    )
    split_points = sorted(
        i
        for i in gap_indices[: _MAX_PUSHDOWN_PERIODS - 1]
        if days[i].day - days[i - 1].day > 1
    )
    range_predicates = (
        f"{utc.EVENT_TIME} BETWEEN timestamp_micros({days[start].first}) AND timestamp_micros({days[end - 1].last})"
        for start, end in pairwise([0, *split_points, len(days)])
    )
    with_day = events.filter(" OR ".join(range_predicates)).withColumn(
        "_day", utc.bucket_index(utc.DAY)
    )
    return with_day.filter(is_in("_day", [day.day for day in days])).drop("_day")
