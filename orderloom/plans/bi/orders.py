"""Order-level views and the metrics derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.calendar import days_between, is_late_delivery
from orderloom.functions.decimals import fraction, mean, percent, ratio
from orderloom.functions.labels import matches_label, label_key
from orderloom.functions.rules import flag
from orderloom.operators.quantiles import histogram, percentile_of_days
from orderloom.operators.tally import count_rows, combine_single_rows
from orderloom.plans.quality.time_rules import DELIVERY, ESTIMATE, PURCHASE, REPAIRED
from orderloom.plans.quality.views import valid_orders


def is_delivered() -> Column:
    return matches_label(F.col("order_status"), "delivered")


def timeline(valid: DataFrame) -> DataFrame:
    """Project valid orders to the dashboard schema, adding lead time and delivered and late flags.

    Timestamp repair never changes a valid order, so the repaired columns hold the original values.
    An order without a delivery timestamp has a null lead time and is not flagged as late.
    """
    return valid.select(
        "order_id",
        "customer_id",
        "order_status",
        F.col(PURCHASE).alias("purchase_ts"),
        *[
            F.col(event_col).alias(repaired_col)
            for event_col, repaired_col in REPAIRED.items()
        ],
        F.col(ESTIMATE).alias("estimated_delivery_date"),
        F.col(DELIVERY).alias("actual_delivery_date"),
        flag(is_delivered()).alias("is_delivered"),
        days_between(PURCHASE, DELIVERY).alias("lead_time_days"),
        flag(is_late_delivery(DELIVERY, ESTIMATE)).alias("late_flag"),
    )


def filter_delivered(valid: DataFrame) -> DataFrame:
    """Return the `timeline` of the valid orders whose status is delivered."""
    return timeline(valid.filter(is_delivered()))


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Filter to valid, delivered orders and return their `timeline`, the input to most reports."""
    return filter_delivered(valid_orders(orders))


def with_lead_time(delivered: DataFrame) -> DataFrame:
    return delivered.filter(F.isnotnull("actual_delivery_date"))


def with_customer(
    orders: DataFrame, customers: DataFrame, *columns: Column | str
) -> DataFrame:
    """Left join customer columns onto orders; they are null if the customer is missing.

    Both sides come directly from a shuffle, so adaptive query execution splits skewed partitions.
    """
    return orders.join(customers.select("customer_id", *columns), "customer_id", "left")


def with_state_key(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `customer_state` as a label key, for grouping before `restore_display_labels`."""
    return with_customer(
        orders, customers, label_key("customer_state").alias("customer_state")
    )


def with_buyer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `customer_unique_id`, the person behind the order. Orders without one are left out."""
    buyers = customers.filter(F.isnotnull("customer_unique_id"))
    return orders.join(
        buyers.select("customer_id", "customer_unique_id"), "customer_id"
    )


def orders_core(valid: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the order `timeline` enriched with the customer's city and state."""
    orders = timeline(valid)
    location_cols = ["customer_city", "customer_state"]
    return with_customer(orders, customers, *location_cols).select(
        *orders.columns[:2], *location_cols, *orders.columns[2:]
    )


def delivery_lead_time(delivered: DataFrame) -> DataFrame:
    return with_lead_time(delivered).select(
        "order_id", F.to_date("purchase_ts").alias("purchase_date"), "lead_time_days"
    )


def late_orders(delivered: DataFrame) -> DataFrame:
    return delivered.filter("late_flag = 1").select(
        "order_id",
        "purchase_ts",
        "actual_delivery_date",
        "estimated_delivery_date",
        "lead_time_days",
        "late_flag",
    )


def state_lead_time(delivered: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile of lead time per customer state."""
    orders_with_state = with_customer(
        with_lead_time(delivered), customers, "customer_state"
    )
    order_count = F.col("weight")
    return (
        histogram(orders_with_state, ["customer_state"], F.col("lead_time_days"))
        .groupBy(label_key("customer_state").alias("state"))
        .agg(
            F.min("customer_state").alias("customer_state"),
            F.sum(order_count).alias("delivered_orders"),
            ratio(F.sum(order_count * F.col("value")), F.sum(order_count), 10, 2).alias(
                "avg_lead_time_days"
            ),
            percentile_of_days("value", 50, order_count).alias("p50_lead_time_days"),
            percentile_of_days("value", 90, order_count).alias("p90_lead_time_days"),
        )
        .drop("state")
    )


def kpi_summary(
    raw_orders: DataFrame,
    clean_orders: DataFrame,
    invalid_ids: DataFrame,
    valid: DataFrame,
) -> DataFrame:
    """Return the top-level KPIs in one row. Order validity is determined by the quality views."""
    delivery_metrics = {
        "delivered_orders_valid": F.count("late_flag"),
        "on_time_orders": F.count_if(F.col("late_flag") == 0),
        "avg_lead_time_days": mean("lead_time_days"),
        "late_rate_pct": percent(F.sum("late_flag"), F.count("late_flag")),
    }
    kpis = combine_single_rows(
        count_rows(raw_orders, "total_orders_raw"),
        count_rows(clean_orders, "total_orders_clean"),
        count_rows(invalid_ids, "invalid_orders"),
        filter_delivered(valid).agg(
            *[metric.alias(name) for name, metric in delivery_metrics.items()]
        ),
    )
    invalid_ratio = fraction(
        F.col("invalid_orders"), F.greatest("total_orders_raw", F.lit(1))
    )
    return kpis.select(
        "total_orders_raw",
        "total_orders_clean",
        "invalid_orders",
        invalid_ratio.alias("invalid_ratio_vs_raw"),
        *delivery_metrics,
    )
