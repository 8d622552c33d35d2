"""The two standard reports, each defined once in SQL and exposed as both a function and a view.

Spark partially aggregates by customer within each task before the shuffle, so customer counts are exact
and neither a hot plan nor a hot customer overloads a task.
"""

from pyspark.sql import DataFrame

from tollbook.storage.warehouse import Warehouse

USAGE_DISTRIBUTION_VIEW = "analytics_usage_distribution"
MONTHLY_TRENDS_VIEW = "analytics_monthly_trends"

_MEASURES = {
    "event_count": "count(*)",
    "customer_count": "count(DISTINCT customer_id)",
    "total_duration": "sum(duration)",
    "total_charge": "sum(charge)",
}


def _build_report_sql(dimensions: str, *measures: str) -> str:
    columns = ", ".join(f"{_MEASURES[name]} AS {name}" for name in measures)
    return f"SELECT {dimensions}, {columns} FROM {{events}} GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST"


_VIEW_QUERIES = {
    USAGE_DISTRIBUTION_VIEW: _build_report_sql(
        "event_type AS service_type, rate_plan_id",
        "event_count",
        "total_duration",
        "total_charge",
        "customer_count",
    ),
    MONTHLY_TRENDS_VIEW: _build_report_sql(
        "month, event_type AS service_type",
        "event_count",
        "customer_count",
        "total_duration",
        "total_charge",
    ),
}


def usage_distribution(events: DataFrame) -> DataFrame:
    """Return event count, duration, revenue and customer count, grouped and sorted by service and rate plan."""
    return events.sparkSession.sql(
        _VIEW_QUERIES[USAGE_DISTRIBUTION_VIEW], events=events
    )


def monthly_trends(events: DataFrame) -> DataFrame:
    """Return the standard measures by the provider's raw month label and service, with null labels sorted last."""
    return events.sparkSession.sql(_VIEW_QUERIES[MONTHLY_TRENDS_VIEW], events=events)


def publish(warehouse: Warehouse) -> None:
    """Create or replace both views over the fact table.

    They are created in the warehouse database, and as unqualified temporary views in the current session.
    """
    for name, query in _VIEW_QUERIES.items():
        warehouse.publish_view(name, query.format(events=warehouse.facts.name))
        warehouse.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS TABLE {warehouse.sql_name(name)}"
        )
