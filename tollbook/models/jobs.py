"""Modelling jobs over a dataset directory. Predictive jobs hold out the last weeks of data for evaluation."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tollbook.functions import utc
from tollbook.models import (
    anomalies,
    churn,
    clusters,
    forecast,
    plan_shares,
    type_repair,
)
from tollbook.sources.dataset import read_table, read_tables

LAST_FULL_MONTH = date(2024, 7, 1)
CHURN_SCORING_DATE = date(2024, 7, 1)
FORECAST_ORIGIN = date(2024, 8, 17)
TYPE_TRAINING_END = datetime(2024, 8, 18, tzinfo=UTC)


def plan_share_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each plan's customer count twelve months ahead from historical plan transitions."""
    return plan_shares.project_plan_shares(
        read_table(spark, data_dir, "usage_facts"), LAST_FULL_MONTH
    )


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score active customers' risk of churn (60 days of inactivity), alongside the actual outcome."""
    return churn.score_churn(
        read_table(spark, data_dir, "usage_facts"), CHURN_SCORING_DATE
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five clusters by service mix."""
    return clusters.cluster_by_service_mix(read_table(spark, data_dir, "usage_facts"))


def daily_usage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each service's daily events two weeks ahead, alongside actuals and a seasonal naive baseline."""
    return forecast.forecast_daily_events(
        read_table(spark, data_dir, "usage_facts"), FORECAST_ORIGIN
    )


def missing_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the service type for staged rows where it is null, and for the latest rows as a holdout set."""
    staged = read_table(spark, data_dir, "usage_staged")
    is_training = expr(
        f"event_type IS NOT NULL AND received_at < {utc.timestamp_literal_sql(TYPE_TRAINING_END)}"
    )
    patterns = type_repair.learn_patterns(staged.filter(is_training))
    predictions = type_repair.predict_types(staged.filter(~is_training), patterns)
    return predictions.select("row_id", "event_type", "predicted_type")


def unusual_usage_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the days on which a customer's volume, timing, service mix or spend was far from their baseline."""
    return anomalies.build_review_queue(
        anomalies.score_customer_days(
            *read_tables(spark, data_dir, "usage_facts", "subscribers")
        )
    )
