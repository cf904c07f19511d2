"""Buyer report entry points for a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.bi.orders import delivered_orders
from orderloom.plans.buyers import cross_sell, experiments, retention
from orderloom.plans.quality.views import valid_orders
from orderloom.sources.inputs import RawTables, read_assignments


def repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of buyers with two or more delivered orders, and mean orders per buyer."""
    raw = RawTables(spark, data_dir)
    return retention.repeat_rate(delivered_orders(raw["orders"]), raw["customers"])


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per purchase date and over the trailing 90 days."""
    raw = RawTables(spark, data_dir)
    return retention.active_buyers(delivered_orders(raw["orders"]), raw["customers"])


def cohort_retention_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returning buyers and cumulative sales per buyer by month for each monthly cohort."""
    raw = RawTables(spark, data_dir)
    delivered = delivered_orders(raw["orders"])
    return retention.cohort_retention(delivered, raw["customers"], raw["order_items"])


def retention_nudge_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule messages 7, 14 and 30 days after each delivery and flag those that converted."""
    raw = RawTables(spark, data_dir)
    return retention.nudge_schedule(valid_orders(raw["orders"]), raw["customers"])


def nudge_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly conversion rate for each step of the post-delivery message schedule."""
    return retention.nudge_conversion_rates(retention_nudge_schedule(spark, data_dir))


def category_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each category, rank the categories that its buyers subsequently purchased."""
    raw = RawTables(spark, data_dir)
    purchases = cross_sell.category_purchases(
        delivered_orders(raw["orders"]),
        raw["customers"],
        raw["order_items"],
        raw["products"],
    )
    return cross_sell.category_transitions(purchases)


def promotion_experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report four metrics per logged A/B test over the 90 days after assignment, with 95% CIs."""
    raw = RawTables(spark, data_dir)
    outcomes = experiments.buyer_outcomes(
        experiments.enrolments(read_assignments(spark, data_dir)),
        delivered_orders(raw["orders"]),
        raw["customers"],
        raw["order_items"],
        raw["payments"],
    )
    return experiments.readout(outcomes)
