"""Entry points that stream all available data in a data folder and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.model.raw import KEYED_TABLES, ORDER_ITEMS, ORDERS, PAYMENTS, REVIEWS
from orderloom.plans.raw.layer import RawTable
from orderloom.plans.raw.load import build_delivery_load_report
from orderloom.sources.folders import new_run_folder
from orderloom.sources.inputs import (
    RawTables,
    split_by_arrival,
    land,
    read_csv_records,
    stream_raw,
    stream_staging,
)
from orderloom.streaming import ingest
from orderloom.streaming.reports import LiveBalances, LiveDailySales, LiveLateAlerts
from orderloom.streaming.runner import await_queries


def stream_raw_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the delivered files into the eight keyed raw tables and return the load report."""
    root = root or new_run_folder(spark, "stream-raw")
    delivery_batches = split_by_arrival(read_csv_records(spark, data_dir)).values()
    deliveries = land(spark, delivery_batches, root, "archive", KEYED_TABLES)
    await_queries(*ingest.load_deliveries(deliveries, root, RawTables(spark, data_dir)))
    return build_delivery_load_report(spark, root)


def stream_latest_reviews(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the staged exports and return the latest reviews with their source row IDs."""
    root = root or new_run_folder(spark, "stream-reviews")
    reviews = RawTable(spark, root, REVIEWS)
    reviews.create_if_missing(RawTables(spark, data_dir)["reviews"])
    exports = stream_staging(spark, data_dir, REVIEWS)
    await_queries(ingest.upsert_latest_reviews(exports, reviews, f"{root}/checkpoint"))
    return reviews.table.read().select(*REVIEWS.columns, "source_row_id")


def stream_time_logic_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the staged orders and return each order's route and time rule violations."""
    root = root or new_run_folder(spark, "stream-routes")
    await_queries(ingest.route_orders(stream_staging(spark, data_dir, ORDERS), root))
    routed_df = ingest.read_routed_orders(spark, root)
    return routed_df.select("row_id", "order_id", "route", "violation_codes")


def stream_daily_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream all order items and return daily sales."""
    sales = LiveDailySales(spark, root or new_run_folder(spark, "stream-sales"))
    items = stream_raw(spark, data_dir, ORDER_ITEMS)
    await_queries(sales.start(items, RawTables(spark, data_dir)["orders"]))
    return sales.read()


def stream_weekly_late_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream all orders and return weekly late-delivery rates and alerts."""
    alerts = LiveLateAlerts(spark, root or new_run_folder(spark, "stream-alerts"))
    await_queries(alerts.start(stream_raw(spark, data_dir, ORDERS)))
    return alerts.read()


def stream_payment_reconciliation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream all order items and payments and return each order's balance."""
    balances = LiveBalances(spark, root or new_run_folder(spark, "stream-balances"))
    items, payments = (
        stream_raw(spark, data_dir, spec) for spec in (ORDER_ITEMS, PAYMENTS)
    )
    await_queries(balances.start(items, payments))
    return balances.read()
