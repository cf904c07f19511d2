"""Entry points that audit a data directory, using its raw tables in place of the clean layer."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import tally
from orderloom.plans.clean import gate
from orderloom.plans.clean.transforms import clean_orders, unvalidated_clean_tables
from orderloom.plans.quality import audits, verification, views
from orderloom.sources.inputs import RawTables
from orderloom.sources.views import publish


def quality_sanity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and orphans per table in the raw layer and the clean layer derived from it."""
    raw = RawTables(spark, data_dir)
    return audits.sanity_audit(raw, gate.get_accepted_ids(raw))


def quality_deep_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six check categories and return their violation counts in one report."""
    return audits.deep_audit(RawTables(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table."""
    return tally.row_counts(RawTables(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's raw row count with the count accepted into the clean layer."""
    counts = gate.count_accepted_rows(RawTables(spark, data_dir))
    return counts.selectExpr("*", "raw_rows - clean_rows as diff")


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned child rows per foreign key."""
    return audits.orphan_counts(RawTables(spark, data_dir))


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys that occur more than once in each table."""
    return audits.duplicate_key_counts(RawTables(spark, data_dir))


def null_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each primary and foreign key column."""
    return audits.null_key_counts(RawTables(spark, data_dir))


def domain_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with an unknown status, an out-of-range review score or a negative payment."""
    return audits.domain_violation_counts(RawTables(spark, data_dir))


def foreign_key_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphan count per foreign key, flagging keys with orphans as not trusted."""
    return audits.foreign_key_status(RawTables(spark, data_dir))


def earlier_than_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with an approval, carrier handover or delivery before purchase."""
    return audits.earlier_than_purchase(RawTables(spark, data_dir)["orders"])


def economic_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments differ from items plus freight by at least one cent."""
    raw = RawTables(spark, data_dir)
    return audits.economic_consistency(raw["order_items"], raw["payments"])


def weekly_invalid_guardrail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count time rule violations per purchase week; alert if over 2% of orders are invalid."""
    return audits.weekly_invalid_guardrail(RawTables(spark, data_dir)["orders"])


def invalid_orders_time_logic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order and violated time rule."""
    return views.invalid_orders_time_logic(RawTables(spark, data_dir)["orders"])


def invalid_orders_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of orders that violate at least one time rule."""
    return views.invalid_orders_ids(RawTables(spark, data_dir)["orders"])


def invalid_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders excluded from the dashboards by the time rules."""
    return tally.count_rows(invalid_orders_ids(spark, data_dir), "invalid_orders")


def invalid_orders_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that violate each time rule."""
    return views.invalid_orders_summary(invalid_orders_time_logic(spark, data_dir))


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that pass all time rules, with their delivery metrics."""
    return views.valid_orders(clean_orders(RawTables(spark, data_dir)["orders"]))


def order_items_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items of valid orders."""
    raw = RawTables(spark, data_dir)
    return views.filter_by_orders(raw["order_items"], views.valid_orders(raw["orders"]))


def payments_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments for valid orders."""
    raw = RawTables(spark, data_dir)
    return views.filter_by_orders(raw["payments"], views.valid_orders(raw["orders"]))


def orders_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with timestamps shifted forward into sequence, alongside the originals."""
    return views.orders_repaired(RawTables(spark, data_dir)["orders"])


def orders_quality_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with total, invalid and valid order counts and the invalid ratio."""
    return views.orders_quality_snapshot(RawTables(spark, data_dir)["orders"])


def quality_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight quality views and return their row and distinct order counts."""
    clean = unvalidated_clean_tables(RawTables(spark, data_dir))
    return verification.view_sizes(publish(views.build_quality_views(clean)))


def validity_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the valid and invalid order counts against the total."""
    orders = RawTables(spark, data_dir)["orders"]
    return verification.validity_reconciliation(orders, views.build_order_views(orders))


def repair_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders changed by the timestamp repair and orders still invalid afterwards."""
    return verification.repair_residuals(orders_repaired(spark, data_dir))


def quality_views_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciliation, invalid ratio and repair check in one row."""
    orders = RawTables(spark, data_dir)["orders"]
    return verification.build_verification_summary(
        orders, views.build_order_views(orders)
    )
