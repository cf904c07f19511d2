"""Entry points for delivery reports on the valid, delivered orders in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.bi.orders import delivered_orders
from orderloom.plans.delivery import causes, lateness, lead_times, promises
from orderloom.plans.geography.positions import prefix_positions
from orderloom.sources.inputs import RawTables


def lead_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of lead times in days."""
    return lead_times.lead_time_distribution(
        delivered_orders(RawTables(spark, data_dir)["orders"])
    )


def lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and the exact 50th, 75th and 90th percentiles of lead time."""
    return lead_times.lead_time_percentiles(
        delivered_orders(RawTables(spark, data_dir)["orders"])
    )


def approx_lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p95 hours to delivery per customer state."""
    raw = RawTables(spark, data_dir)
    return lead_times.elapsed_hours_by_state(
        delivered_orders(raw["orders"]), raw["customers"]
    )


def lead_time_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean lead time per 250 km band of seller-to-customer distance."""
    raw = RawTables(spark, data_dir)
    return lead_times.lead_time_by_distance(
        delivered_orders(raw["orders"]),
        raw["order_items"],
        raw["customers"],
        raw["sellers"],
        prefix_positions(raw["geolocation"]),
    )


def repaired_kpi_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare late rate and lead time with out-of-order timestamps kept, excluded or repaired."""
    return lead_times.kpis_by_policy(RawTables(spark, data_dir)["orders"])


def monthly_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late delivery rate per purchase month."""
    return lateness.monthly_late_rates(
        delivered_orders(RawTables(spark, data_dir)["orders"])
    )


def weekly_late_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weekly late rates: alert after two consecutive weeks above 10%, critical above 15%."""
    delivered = delivered_orders(RawTables(spark, data_dir)["orders"])
    return lateness.with_alerts(lateness.weekly_late_rates(delivered))


def state_weekly_late_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly late rates and alerts per customer state."""
    raw = RawTables(spark, data_dir)
    return lateness.state_weekly_alerts(
        delivered_orders(raw["orders"]), raw["customers"]
    )


def extreme_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late orders at or above their week's 95th percentile of lead time."""
    delivered = delivered_orders(RawTables(spark, data_dir)["orders"])
    return lateness.extreme_late_orders(delivered).drop("actual_delivery_date")


def review_score_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delivery delay bucket."""
    raw = RawTables(spark, data_dir)
    return lateness.review_scores_by_lateness(
        delivered_orders(raw["orders"]), raw["reviews"]
    )


def late_order_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each late order one root cause: System, Address, Payment, Seller or Carrier."""
    raw = RawTables(spark, data_dir)
    return causes.root_causes(
        delivered_orders(raw["orders"]), raw["customers"], raw["geolocation"]
    )


def extreme_late_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly review queue of extreme late orders with root cause, owner and due date."""
    raw = RawTables(spark, data_dir)
    delivered = delivered_orders(raw["orders"])
    return causes.review_queue(
        lateness.extreme_late_orders(delivered),
        causes.root_causes(delivered, raw["customers"], raw["geolocation"]),
        raw["order_items"],
    )


def seller_delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, missed shipping deadlines, late deliveries and p90 lead time per seller."""
    raw = RawTables(spark, data_dir)
    return causes.seller_scorecard(delivered_orders(raw["orders"]), raw["order_items"])


def state_promise_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promised lead time (90-day lookback) and miss count per state and month."""
    raw = RawTables(spark, data_dir)
    return promises.promise_backtest(delivered_orders(raw["orders"]), raw["customers"])
