"""Dashboard entry points for a data directory. Raw tables are used in place of the clean layer."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.model.raw import ORDERS
from orderloom.model.spec import Layer
from orderloom.operators.tally import row_counts
from orderloom.plans.bi import dashboards, order_facts, orders, payments, peaks, sales
from orderloom.plans.bi.orders import delivered_orders
from orderloom.plans.bi.stored_sales import StoredDailySales
from orderloom.plans.clean.transforms import unvalidated_clean_tables
from orderloom.plans.quality.views import (
    invalid_orders_ids,
    filter_by_orders,
    build_quality_views,
    valid_orders,
)
from orderloom.plans.raw.layer import RawTable, prepare_staging_batch
from orderloom.sources.folders import new_run_folder, new_run_id
from orderloom.sources.inputs import RawTables, compute_load_id, read_staging
from orderloom.sources.views import publish


def orders_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid orders with customer location, lead time and the delivered and late flags."""
    raw = RawTables(spark, data_dir)
    return orders.orders_core(valid_orders(raw["orders"]), raw["customers"])


def order_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items of valid orders, enriched with product category and seller location."""
    raw = RawTables(spark, data_dir)
    items = filter_by_orders(raw["order_items"], valid_orders(raw["orders"]))
    return sales.order_items_enriched(items, raw["products"], raw["sellers"])


def payments_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total payment amount for each valid order."""
    raw = RawTables(spark, data_dir)
    return payments.payments_per_order(raw["payments"], valid_orders(raw["orders"]))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders, revenue and freight per purchase date."""
    raw = RawTables(spark, data_dir)
    return sales.daily_sales(delivered_orders(raw["orders"]), raw["order_items"])


def delivery_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days from purchase to delivery for each valid, delivered order."""
    return orders.delivery_lead_time(
        delivered_orders(RawTables(spark, data_dir)["orders"])
    )


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid orders delivered after their estimated delivery date."""
    return orders.late_orders(delivered_orders(RawTables(spark, data_dir)["orders"]))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment count and amount by payment type for valid orders."""
    raw = RawTables(spark, data_dir)
    return payments.payment_mix(
        filter_by_orders(raw["payments"], valid_orders(raw["orders"]))
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row: order totals, invalid ratio, on-time orders, mean lead time and late rate."""
    raw_df = RawTables(spark, data_dir)["orders"]
    return orders.kpi_summary(
        raw_df, raw_df, invalid_orders_ids(raw_df), valid_orders(raw_df)
    )


def category_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales of delivered orders by purchase month and product category."""
    raw = RawTables(spark, data_dir)
    delivered = delivered_orders(raw["orders"])
    return sales.category_sales_monthly(delivered, raw["order_items"], raw["products"])


def state_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th percentile of lead time per customer state."""
    raw = RawTables(spark, data_dir)
    return orders.state_lead_time(delivered_orders(raw["orders"]), raw["customers"])


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, repeat flag and gross sales per buyer."""
    raw = RawTables(spark, data_dir)
    delivered = delivered_orders(raw["orders"])
    return sales.repeat_customers(delivered, raw["customers"], raw["order_items"])


def payment_type_friction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order share, late rate and median minutes to approval by month and payment type."""
    raw = RawTables(spark, data_dir)
    return payments.payment_type_friction(
        delivered_orders(raw["orders"]), raw["payments"]
    )


def peak_week_instant_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare orders with instant and non-instant payments in peak and off-peak weeks."""
    raw = RawTables(spark, data_dir)
    return peaks.peak_week_payments(delivered_orders(raw["orders"]), raw["payments"])


def bi_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the quality views and the eleven dashboard views; return dashboard row counts."""
    return row_counts(_published_dashboards(spark, data_dir), "view_name")


def bi_showcase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views as `showcase_<view>` and query them by name for four ranked lists."""
    return dashboards.showcase(
        _published_dashboards(spark, data_dir, prefix="showcase_")
    )


def bi_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count core orders, sales days, late orders and payment types."""
    view_builders = (orders_core, daily_sales, late_orders, payment_mix)
    return dashboards.key_counts(
        {fn.__name__: fn(spark, data_dir) for fn in view_builders}
    )


def null_category_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all enriched items and those with a missing or 'unknown' category."""
    return dashboards.category_coverage(order_items_enriched(spark, data_dir))


def first_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest days with sales."""
    return dashboards.first_sales_days(daily_sales(spark, data_dir))


def slowest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten orders with the longest lead time."""
    return dashboards.slowest_deliveries(delivery_lead_time(spark, data_dir))


def slowest_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three customer states with the longest mean lead time."""
    return dashboards.slowest_states(state_lead_time(spark, data_dir))


def payment_mix_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment types by their share of the total amount, in descending order."""
    return dashboards.payment_mix_ranked(payment_mix(spark, data_dir))


def order_fact_mart(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write one wide row per valid order, partitioned by month, and read the table back."""
    table = order_facts.fact_table(spark, root or new_run_folder(spark, "order-facts"))
    return order_facts.write_order_facts(
        table, RawTables(spark, data_dir), new_run_id()
    )


def daily_sales_incremental_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Materialize daily sales, load the staged orders and refresh only the affected dates."""
    raw = RawTables(spark, data_dir)
    root = root or new_run_folder(spark, "daily-sales")
    stored_orders = RawTable(spark, root, ORDERS).create_if_missing(raw["orders"])
    stored_sales = StoredDailySales(spark, f"{root}/daily_sales")
    stored_sales.catch_up(stored_orders.table, raw["order_items"])
    staging_batch = prepare_staging_batch(read_staging(spark, data_dir, ORDERS), ORDERS)
    stored_orders.insert_missing(
        staging_batch, compute_load_id(spark, data_dir, "staging_orders")
    )
    stored_sales.catch_up(stored_orders.table, raw["order_items"])
    return stored_sales.read()


def _published_dashboards(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> Layer:
    raw = RawTables(spark, data_dir)
    clean = unvalidated_clean_tables(raw)
    quality_views = publish(build_quality_views(clean), prefix)
    return dashboards.publish_dashboards(raw["orders"], clean, quality_views, prefix)
