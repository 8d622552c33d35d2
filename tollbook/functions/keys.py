"""Column expressions for event keys and hashes."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, lit, ltrim, md5, xxhash64

from tollbook.functions import utc
from tollbook.schema import EVENT_KEY_COLUMNS, MONEY_TYPE


def has_complete_key() -> Column:
    """Return true where all five key columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in EVENT_KEY_COLUMNS))


def event_key() -> Column:
    """The content key ``event_uuid``: an MD5 digest of the five identifying values, null if one is.

    The digested text looks like ``42_2024-03-05 08:00:00.12+00_VOICE_7_-0.50000000``. That is how
    PostgreSQL prints these values in UTC, so a database can derive the same keys for itself.
    """
    # Unlike cast, try_cast never formats a decimal in scientific notation, even with ANSI mode off.
    charge_str = col("charge").cast(MONEY_TYPE).try_cast("string")
    hash_input = concat(
        col("customer_id").cast("string"),
        lit("_"),
        ltrim(utc.to_timestamp_ntz().cast("string"), lit("+")),
        lit("+00_"),
        col("event_type"),
        lit("_"),
        col("rate_plan_id").cast("string"),
        lit("_"),
        charge_str,
    )
    return md5(hash_input)


def event_hash() -> Column:
    """Compute a fast 64-bit hash of the key columns, for filters that tolerate false positives."""
    return xxhash64(*EVENT_KEY_COLUMNS)
