"""Sketching and sampling jobs that run on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.sketches import estimates, sampling
from tollbook.sketches.screen import EventBloomFilter
from tollbook.sources import exports
from tollbook.sources.dataset import read_table
from tollbook.storage import scratch
from tollbook.storage.warehouse import Warehouse


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily customer sketches and use them to estimate monthly and all-time distinct customers per service."""
    daily_sketches = estimates.daily_customer_sketches(
        read_table(spark, data_dir, "usage_facts")
    )
    return estimates.estimate_customer_reach(
        Warehouse.temporary(spark).replace(estimates.REACH_TABLE, daily_sketches)
    )


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile charge by service and plan."""
    return estimates.estimate_charge_quantiles(
        read_table(spark, data_dir, "usage_facts")
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers with at least 1% of a plan's events, without computing a count for every customer."""
    return estimates.find_heavy_hitters(read_table(spark, data_dir, "usage_facts"))


def approx_duplicate_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the fact table and flag staged rows that may duplicate stored events."""
    bloom_filter = EventBloomFilter(Warehouse.temporary(spark))
    bloom_filter.rebuild(read_table(spark, data_dir, "usage_facts"))
    return bloom_filter.screen(read_table(spark, data_dir, "usage_staged")).select(
        "row_id", "maybe_stored"
    )


def stratified_usage_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 1% sample of each service and plan, and export it in the loadable delivery format."""
    sample = scratch.materialize(
        sampling.stratified_sample(read_table(spark, data_dir, "usage_facts"))
    )
    exports.write_delivery(sample, f"{scratch.new_folder(spark)}/usage_sample")
    return sample
