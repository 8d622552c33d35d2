"""A star schema: a usage fact table, partitioned by month, with customer, rate-plan and date dimensions.

Dimensions use natural keys: the source ids, and YYYYMMDD for dates. Keys are therefore stable across
builds, and writing the fact table needs no lookups. An id with usage but no source dimension record gets
an inferred member with null attributes, so no event is lost and customers stay distinct.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, grouping, lit

from tollbook.functions import measures, utc
from tollbook.operators.skew import LookupTable
from tollbook.storage import scratch
from tollbook.storage.warehouse import Warehouse

FACT_TABLE = "fact_usage"
DIMENSION_KEYS = {
    "dim_customer": "customer_key",
    "dim_rate_plan": "rate_plan_key",
    "dim_date": "date_key",
}


def build(
    warehouse: Warehouse,
    events: DataFrame,
    subscribers: DataFrame,
    rate_plans: DataFrame,
) -> None:
    """Write and validate the fact table and its three dimensions, overwriting any previous build."""
    facts = events.withColumn("event_date", utc.date_of()).selectExpr(
        "customer_id AS customer_key",
        "rate_plan_id AS rate_plan_key",
        "year(event_date) * 10000 + month(event_date) * 100 + day(event_date) AS date_key",
        "* EXCEPT (customer_id, rate_plan_id, event_date)",
    )
    warehouse.replace(
        FACT_TABLE,
        facts.withColumn("event_month", utc.month_of()),
        partition_by="event_month",
    )

    with scratch.scope(warehouse.spark):
        fact_keys = _get_distinct_fact_keys(warehouse)
        customers = subscribers.select(
            "customer_id", "parent_id", "segment", "area", "activated_on"
        )
        warehouse.replace(
            "dim_customer",
            _add_inferred_members(customers, "customer_id", fact_keys["customer_key"]),
        )
        warehouse.replace(
            "dim_rate_plan",
            _add_inferred_members(
                rate_plans, "rate_plan_id", fact_keys["rate_plan_key"]
            ),
        )
        warehouse.replace("dim_date", _build_date_dimension(fact_keys["date_key"]))
        _validate_dimension_keys(warehouse, fact_keys)


def validate(warehouse: Warehouse) -> None:
    """Raise ``ValueError`` unless dimension keys are unique and every fact row has a match in each dimension."""
    with scratch.scope(warehouse.spark):
        _validate_dimension_keys(warehouse, _get_distinct_fact_keys(warehouse))


def _get_distinct_fact_keys(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the distinct values of each foreign key in the stored fact table, using a single scan."""
    keys = list(DIMENSION_KEYS.values())
    grouped = warehouse.read(FACT_TABLE).groupingSets([[key] for key in keys], *keys)
    fact_keys = scratch.materialize(
        grouped.agg(*((grouping(key) == 0).alias(f"has_{key}") for key in keys))
    )
    return {key: fact_keys.filter(f"has_{key}").select(key) for key in keys}


def _validate_dimension_keys(
    warehouse: Warehouse, fact_keys: dict[str, DataFrame]
) -> None:
    def find_invalid_keys(dimension: str, key: str) -> DataFrame:
        foreign_keys = fact_keys[key].selectExpr(f"bigint({key}) AS key", "0 AS found")
        primary_keys = warehouse.read(dimension).selectExpr(
            f"bigint({key}) AS key", f"int({key} IS NOT NULL) AS found"
        )
        counts = (
            foreign_keys.unionByName(primary_keys)
            .groupBy("key")
            .agg(F.sum("found").alias("found"))
        )
        return counts.filter("found <> 1").withColumn("dimension", lit(dimension))

    if violation := reduce(
        DataFrame.unionByName,
        (find_invalid_keys(*pair) for pair in DIMENSION_KEYS.items()),
    ).first():
        raise ValueError(
            f"{violation.dimension} has {violation.found} rows for the key {violation.key} instead of one."
        )


def quarterly_report(warehouse: Warehouse) -> DataFrame:
    """Aggregate events, customers and revenue by quarter, weekend flag, customer segment and plan family."""
    # Pre-aggregate per customer to avoid skew in the join with the large customer dimension.
    customer_usage = (
        LookupTable.of(
            warehouse.read("dim_date").select("date_key", "event_quarter", "is_weekend")
        )
        .join(warehouse.read(FACT_TABLE), ["date_key"])
        .groupBy("event_quarter", "is_weekend", "customer_key", "rate_plan_key")
        .agg(measures.event_count(), F.sum("charge").alias("charge"))
    )
    return (
        LookupTable.of(
            warehouse.read("dim_rate_plan").select("rate_plan_key", "plan_family")
        )
        .join(customer_usage, ["rate_plan_key"])
        .join(warehouse.read("dim_customer"), "customer_key")
        .groupBy("event_quarter", "is_weekend", "segment", "plan_family")
        .agg(
            F.sum("event_count").alias("event_count"),
            measures.customer_count(),
            measures.total_charge(),
        )
    )


def _add_inferred_members(
    source: DataFrame, natural_key: str, fact_keys: DataFrame
) -> DataFrame:
    (key,) = fact_keys.columns
    known_members = source.withColumnRenamed(natural_key, key).withColumn(
        "is_listed", lit(True)
    )
    all_members = known_members.join(fact_keys, key, "full").fillna(
        False, ["is_listed"]
    )
    return all_members.selectExpr(key, f"{key} AS {natural_key}", f"* EXCEPT ({key})")


def _build_date_dimension(date_keys: DataFrame) -> DataFrame:
    return (
        date_keys.withColumn(
            "event_date",
            expr(
                "make_date(date_key div 10000, date_key div 100 % 100, date_key % 100)"
            ),
        )
        .selectExpr(
            "*",
            "format_string('%04d-Q%d', year(event_date), quarter(event_date)) AS event_quarter",
            "dayname(event_date) AS day_name",
            "weekday(event_date) >= 5 AS is_weekend",
        )
        .withColumn("event_month", utc.month_text(col("event_date")))
    )
