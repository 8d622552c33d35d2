"""Customer analysis jobs that read from a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.customers import accounts, behaviour
from tollbook.sources.dataset import read_past_events, read_table, read_tables


def customer_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every customer's usage up to the snapshot time, for product and marketing teams."""
    return behaviour.build_usage_profiles(read_past_events(spark, data_dir))


def usage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's events into sessions, which end after more than 30 minutes of inactivity."""
    return behaviour.sessionize(read_table(spark, data_dir, "usage_facts"))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and spend for each monthly cohort of new customers."""
    return behaviour.build_cohorts(read_table(spark, data_dir, "usage_facts"))


def plan_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly migrations between rate plans."""
    return behaviour.count_plan_migrations(read_table(spark, data_dir, "usage_facts"))


def campaign_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare usage in the two weeks before and after each campaign reached a customer."""
    return behaviour.measure_campaign_effects(
        *read_tables(spark, data_dir, "campaign_contacts", "usage_facts")
    )


def account_tree_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up charges through corporate and family account hierarchies."""
    return accounts.roll_up_account_charges(
        *read_tables(spark, data_dir, "subscribers", "usage_facts")
    )


def linked_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subscribers into households by shared e-mail address or payer, with each household's spend."""
    return accounts.resolve_households(
        *read_tables(spark, data_dir, "subscribers", "usage_facts")
    )
