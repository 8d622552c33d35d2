"""Reporting jobs that run on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tollbook.ingest.loading import insert_new_events
from tollbook.reporting import capacity, revenue, views
from tollbook.reporting.summary import UsageSummary
from tollbook.schema import BATCH_ORDER
from tollbook.sources.dataset import read_table, read_tables, create_temp_warehouse
from tollbook.storage.warehouse import Warehouse


def usage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events, duration, revenue and customers by service and rate plan."""
    return views.usage_distribution(read_table(spark, data_dir, "usage_facts"))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events, customers, duration and revenue by billing month and service."""
    return views.monthly_trends(read_table(spark, data_dir, "usage_facts"))


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both reporting views, then load the staged rows and return the union of the views."""
    warehouse = create_temp_warehouse(spark, data_dir)
    views.publish(warehouse)
    insert_new_events(
        warehouse.facts, read_table(spark, data_dir, "usage_staged"), BATCH_ORDER
    )
    distribution, trends = (
        warehouse.read(name).withColumn("view_name", lit(name))
        for name in (views.USAGE_DISTRIBUTION_VIEW, views.MONTHLY_TRENDS_VIEW)
    )
    keys = ["view_name", "month", "service_type", "rate_plan_id"]
    combined = distribution.unionByName(trends, allowMissingColumns=True)
    return combined.select(
        *keys, "event_count", "customer_count", "total_duration", "total_charge"
    )


def monthly_trends_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the monthly trends, then incrementally refresh only the groups with new staged events."""
    facts, staged = read_tables(spark, data_dir, "usage_facts", "usage_staged")
    trends = UsageSummary(
        Warehouse.temporary(spark),
        "monthly_trends",
        ["month", "service_type"],
        base=facts,
    )
    trends.refresh(1, staged)
    return (
        trends.read()
        .withColumn("events_added", expr("if(increment = 1, events_added, 0)"))
        .drop("increment")
    )


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all subtotals of usage by billing month, service and plan."""
    return revenue.build_usage_cube(read_table(spark, data_dir, "usage_facts"))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each service's month-on-month growth and year-to-date revenue."""
    return revenue.growth_by_service(read_table(spark, data_dir, "usage_facts"))


def top_customers_per_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten customers by spend for each plan and month."""
    return revenue.top_customers(read_table(spark, data_dir, "usage_facts"))


def revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by customer spend decile."""
    return revenue.spend_deciles(read_table(spark, data_dir, "usage_facts"))


def billing_flag_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down free, paid and refunded usage by the provider's two billing flags."""
    return revenue.flag_breakdown(read_table(spark, data_dir, "usage_facts"))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers per date over trailing 1-, 7- and 30-day windows."""
    return capacity.active_customers(read_table(spark, data_dir, "usage_facts"))


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent voice calls per date."""
    return capacity.concurrent_call_peaks(read_table(spark, data_dir, "usage_facts"))


def customer_usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report percentiles of monthly usage per customer by service and plan, for sizing allowances."""
    return capacity.monthly_usage_percentiles(
        read_table(spark, data_dir, "usage_facts")
    )
