"""Event rating: audit charges against effective tariffs, compare plans, and infer tariffs from charges.

An event costs a setup fee plus a unit price times its duration, rounded up to whole units.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, count_distinct, expr, lead, struct

from tollbook.functions import measures, utc
from tollbook.functions.measures import CORE_SERVICES
from tollbook.operators.skew import LookupTable

PAGE_BYTES = 2**17


def _exact_product_sql(price: str, quantity: str) -> str:
    """Return SQL for an exact product. Spark rounds decimals when a result's precision could exceed 38 digits."""
    return f"cast({price} * cast({quantity} AS decimal(19, 0)) AS decimal(37, 8))"


def _exact_sum_sql(*amounts: str) -> str:
    """Return SQL for the exact sum of ``_exact_product_sql`` expressions, as a decimal(38,8)."""
    return reduce(
        lambda total, amount: f"cast({total} AS decimal(37, 8)) + {amount}", amounts
    )


def build_tariff_periods(tariffs: DataFrame) -> DataFrame:
    """Add an exclusive ``valid_to``: the next ``valid_from`` for the same plan and service, or null if none."""
    tariff_window = Window.partitionBy("rate_plan_id", "event_type").orderBy(
        "valid_from"
    )
    return tariffs.withColumn("valid_to", lead("valid_from").over(tariff_window))


def audit_charges(events: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Re-rate all charges except refunds, and aggregate overbilling and underbilling by plan and service."""
    is_effective = (
        "event_start_time >= valid_from AND coalesce(event_start_time < valid_to, true)"
    )
    return (
        LookupTable.of(build_tariff_periods(tariffs))
        .join(
            events.filter("charge >= 0"),
            ["rate_plan_id", "event_type"],
            "left",
            is_effective,
        )
        .withColumn("units", measures.billed_units())
        .withColumn(
            "excess",
            expr(f"charge - setup_fee - {_exact_product_sql('unit_price', 'units')}"),
        )
        .groupBy("rate_plan_id", col("event_type").alias("service_type"))
        .agg(
            measures.event_count(),
            expr("count_if(excess IS NULL) AS unrated_count"),
            expr("count_if(excess > 0) AS overbilled_count"),
            expr("count_if(excess < 0) AS underbilled_count"),
            expr("sum(greatest(excess, 0)) AS overbilled_amount"),
            expr("sum(greatest(-excess, 0)) AS underbilled_amount"),
        )
    )


def find_cheapest_plans(
    events: DataFrame, rate_plans: DataFrame, tariffs: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the cheapest plan for each customer's voice, data and SMS usage, using prices in effect at ``as_of``.

    Cost is linear in usage, so each customer is first aggregated to seven metrics. These are priced against
    one page (an array of plans) per row, which avoids a row for every customer and plan pair.
    """
    plan_prices = LookupTable.computed(
        _get_current_plan_prices(rate_plans, tariffs, as_of)
    )
    page_count = plan_prices.size // PAGE_BYTES + 1
    pages = plan_prices.rows.groupBy(
        expr(f"pmod(hash(rate_plan_id), {page_count}) AS page")
    ).agg(collect_list(struct(*plan_prices.rows.columns)).alias("offers"))

    usage_aggregates = []
    cost_terms = [_exact_product_sql("offer.monthly_fee", "active_months")]
    for service in CORE_SERVICES:
        usage_aggregates += [
            expr(f"count_if(event_type = '{service}') AS {service}_events"),
            expr(
                f"sum(if(event_type = '{service}', ceil(duration), 0)) AS {service}_units"
            ),
        ]
        cost_terms += [
            _exact_product_sql(f"offer.{service}_setup_fee", f"{service}_events"),
            _exact_product_sql(f"offer.{service}_unit_price", f"{service}_units"),
        ]
    plan_cost_sql = (
        f"struct({_exact_sum_sql(*cost_terms)} AS cost, offer.rate_plan_id AS plan)"
    )
    customer_usage = (
        events.filter(
            col("event_type").isin(*CORE_SERVICES) & measures.has_billable_duration()
        )
        .filter("charge >= 0")
        .groupBy("customer_id")
        .agg(
            count_distinct(utc.month_start()).alias("active_months"), *usage_aggregates
        )
    )
    return (
        LookupTable(pages, plan_prices.size)
        .join(
            customer_usage.withColumn(
                "page", expr(f"explode(sequence(0, {page_count - 1}))")
            ),
            ["page"],
        )
        .selectExpr(
            "customer_id",
            "active_months",
            f"array_min(transform(offers, offer -> {plan_cost_sql})) AS best",
        )
        .groupBy("customer_id", "active_months")
        .agg(
            expr("min(best).plan AS best_plan_id"), expr("min(best).cost AS best_cost")
        )
    )


def _get_current_plan_prices(
    rate_plans: DataFrame, tariffs: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per plan that has a monthly fee and a current setup fee and unit price for every core service."""
    as_of_sql = utc.timestamp_literal_sql(as_of)
    price_aggregates = [
        expr(
            f"max({price_column}) FILTER (WHERE event_type = '{service}') AS {service}_{price_column}"
        )
        for service in CORE_SERVICES
        for price_column in ("setup_fee", "unit_price")
    ]
    return (
        build_tariff_periods(tariffs.filter(f"valid_from <= {as_of_sql}"))
        .filter("valid_to IS NULL")
        .groupBy("rate_plan_id")
        .agg(*price_aggregates)
        .join(rate_plans.select("rate_plan_id", "monthly_fee"), "rate_plan_id")
        .dropna()
    )


def fit_tariffs(events: DataFrame, min_events: int = 10) -> DataFrame:
    """Fit a least-squares regression of charge on duration for each plan, service and event month.

    The slope and intercept estimate the unit price and setup fee actually applied. Groups with fewer
    than ``min_events`` events, or with constant duration or charge, are excluded.
    """
    return (
        events.filter(expr("charge > 0") & measures.has_billable_duration())
        .withColumn("amount", col("charge").cast("double"))
        .groupBy(
            "rate_plan_id",
            col("event_type").alias("service_type"),
            utc.month_start().alias("event_month"),
        )
        .agg(
            measures.event_count(),
            expr("regr_slope(amount, duration) AS unit_price"),
            expr("regr_intercept(amount, duration) AS setup_fee"),
            expr(
                "try_divide(pow(covar_pop(amount, duration), 2), var_pop(amount) * var_pop(duration)) AS r_squared"
            ),
            expr(
                "min(duration) < max(duration) AND min(charge) < max(charge) AS varies"
            ),
        )
        .filter(f"event_count >= {min_events} AND varies")
        .withColumn("event_month", utc.month_text(col("event_month")))
        .drop("varies")
    )
