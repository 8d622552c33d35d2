"""Billing and revenue-assurance jobs that read from a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.billing import assurance, bills, tariffs
from tollbook.functions import utc
from tollbook.operators import dedup
from tollbook.sources.dataset import SNAPSHOT_TIME, read_table, read_tables
from tollbook.storage.warehouse import Warehouse


def double_billing_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List charges repeated within two seconds, which deduplication on the event key misses."""
    return assurance.find_duplicate_charges(read_table(spark, data_dir, "usage_facts"))


def overlapping_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List calls that overlap an earlier call by the same customer, a sign of double rating or a cloned SIM."""
    return assurance.overlapping_calls(read_table(spark, data_dir, "usage_facts"))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original charge within the preceding 30 days."""
    return assurance.match_refunds(read_table(spark, data_dir, "usage_facts"))


def daily_spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a customer spends over five times their active-day average for the previous four weeks."""
    return assurance.detect_spend_spikes(read_table(spark, data_dir, "usage_facts"))


def customer_monthly_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every customer's monthly bills and store them in a table partitioned by month."""
    monthly_bills = bills.monthly_bills(
        *read_tables(spark, data_dir, "usage_facts", "rate_plans")
    )
    return (
        Warehouse.temporary(spark)
        .replace(bills.BILL_TABLE, monthly_bills, partition_by="event_month")
        .select(*monthly_bills.columns)
    )


def late_usage_rebilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bill corrections for closed months from late-arriving staged events."""
    stored, staged, rate_plans = read_tables(
        spark, data_dir, "usage_facts", "usage_staged", "rate_plans"
    )
    in_closed_month = f"event_start_time < {utc.timestamp_literal_sql(utc.midnight(SNAPSHOT_TIME.replace(day=1)))}"
    billed_events = stored.filter(in_closed_month)
    late_staged = staged.filter(in_closed_month)
    late_events = dedup.find_new_events(
        dedup.distinct_events(late_staged),
        dedup.find_candidate_matches(billed_events, late_staged),
    )
    return bills.compute_bill_corrections(billed_events, late_events, rate_plans)


def allowance_exhaustion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first call in each month that took a customer over their plan's voice allowance."""
    return bills.find_allowance_overages(
        *read_tables(spark, data_dir, "usage_facts", "rate_plans")
    )


def tariff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every charge with the tariff in effect at event time, and total over- and underbilling."""
    return tariffs.audit_charges(
        *read_tables(spark, data_dir, "usage_facts", "plan_tariffs")
    )


def cheapest_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the cheapest plan for each customer's usage at current prices."""
    tables = read_tables(spark, data_dir, "usage_facts", "rate_plans", "plan_tariffs")
    return tariffs.find_cheapest_plans(*tables, SNAPSHOT_TIME)


def implied_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each plan's setup fee and unit price per month from the billed charges."""
    return tariffs.fit_tariffs(read_table(spark, data_dir, "usage_facts"))
