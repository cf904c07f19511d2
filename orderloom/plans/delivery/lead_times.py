"""Delivery lead time metrics. `delivered` is always the output of `bi.orders.delivered_orders`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.calendar import days_between, is_late_delivery, seconds_between
from orderloom.functions.decimals import mean, percent
from orderloom.operators.quantiles import percentile_of_days
from orderloom.operators.spellings import restore_display_labels
from orderloom.plans.bi.orders import (
    is_delivered,
    with_customer,
    with_lead_time,
    with_state_key,
)
from orderloom.plans.geography.positions import with_distance
from orderloom.plans.quality.time_rules import (
    DELIVERY,
    ESTIMATE,
    PURCHASE,
    REPAIRED,
    is_invalid,
)
from orderloom.plans.quality.views import orders_repaired

# The relative rank error of `percentile_approx` is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def lead_time_distribution(delivered: DataFrame, bucket_days: int = 1) -> DataFrame:
    """Count orders per lead time bucket, without truncating or merging the tail buckets."""
    days = F.col("lead_time_days")
    bucket = (days - F.pmod(days, F.lit(bucket_days))).alias("bucket_start")
    return (
        with_lead_time(delivered).groupBy(bucket).agg(F.count("*").alias("order_count"))
    )


def lead_time_percentiles(delivered: DataFrame) -> DataFrame:
    """Return one row with the mean and the exact 50th, 75th and 90th percentiles of lead time."""
    return with_lead_time(delivered).agg(
        mean("lead_time_days").alias("avg_lead_time_days"),
        *[percentile_of_days("lead_time_days", p).alias(f"p{p}") for p in (50, 75, 90)],
    )


def elapsed_hours_by_state(delivered: DataFrame, customers: DataFrame) -> DataFrame:
    """Approximate the p50, p90 and p95 hours to delivery per state using mergeable sketches."""
    percentiles = (50, 90, 95)
    hours = seconds_between("purchase_ts", "actual_delivery_date") / 3600
    estimates = F.percentile_approx(
        hours, [p / 100 for p in percentiles], SKETCH_ACCURACY
    )
    report = (
        with_state_key(with_lead_time(delivered), customers)
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("delivered_orders"),
            *[
                estimates[index].alias(f"p{p}_hours")
                for index, p in enumerate(percentiles)
            ],
        )
    )
    return restore_display_labels(report, "customer_state", customers)


def lead_time_by_distance(
    delivered: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    positions: DataFrame,
    band_km: int = 250,
) -> DataFrame:
    """Count shipments (order-seller pairs) and average their lead time per distance band."""
    orders = with_customer(
        with_lead_time(delivered), customers, "customer_zip_code_prefix"
    )
    shipments = (
        items.select("order_id", "seller_id")
        .distinct()
        .join(
            sellers.select("seller_id", "seller_zip_code_prefix"), "seller_id", "left"
        )
        .join(orders, "order_id")
    )
    band = (
        (F.floor(F.col("distance_km") / band_km) * band_km)
        .cast("int")
        .alias("band_start_km")
    )
    grouped_by_band = with_distance(shipments, positions).groupBy(band)
    return grouped_by_band.agg(
        F.count("*").alias("shipments"),
        mean("lead_time_days").alias("avg_lead_time_days"),
    )


def kpis_by_policy(orders: DataFrame) -> DataFrame:
    """Compute delivery KPIs in one pass, with invalid timestamps kept, excluded or repaired."""
    policies = {
        "as_recorded": (F.lit(True), DELIVERY),
        "exclude": (~is_invalid(), DELIVERY),
        "repair": (F.lit(True), REPAIRED[DELIVERY]),
    }
    kpi_structs = []
    for policy, (is_included, delivery_col) in policies.items():
        lead_time_days = F.when(is_included, days_between(PURCHASE, delivery_col))
        late_count = F.count_if(is_included & is_late_delivery(delivery_col, ESTIMATE))
        kpi_structs.append(
            F.struct(
                F.lit(policy).alias("policy"),
                F.count_if(is_included).alias("delivered_orders"),
                late_count.alias("late_orders"),
                percent(late_count, F.count_if(is_included)).alias("late_rate_pct"),
                F.sum(lead_time_days).alias("total_lead_days"),
                mean(lead_time_days).alias("avg_lead_time_days"),
            )
        )
    totals = orders_repaired(orders.filter(is_delivered())).agg(
        F.array(*kpi_structs).alias("policies")
    )
    return totals.select(F.inline("policies"))
