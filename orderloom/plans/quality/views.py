"""The eight quality views. They filter or extend the clean tables without modifying them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.decimals import fraction
from orderloom.model.spec import Layer
from orderloom.operators.joins import lookup
from orderloom.operators.key_filters import build_bloom_filter, apply_bloom_filter
from orderloom.plans.quality.time_rules import (
    TIME_RULES,
    TimeRule,
    time_rule_violations,
    is_invalid,
    repaired_times,
)


def invalid_orders_time_logic(
    orders: DataFrame, rules: Sequence[TimeRule] = TIME_RULES
) -> DataFrame:
    """Return one row per order and violated time rule."""
    violation_conditions = time_rule_violations(rules)
    rule_results = [
        F.struct(
            F.lit(rule.code).alias("violation_code"),
            F.lit(rule.description).alias("violation_desc"),
            violation_conditions[rule.code].alias("broken"),
        )
        for rule in rules
    ]
    exploded_df = orders.filter(is_invalid(rules)).select(
        "order_id", F.inline(F.array(*rule_results))
    )
    return exploded_df.filter("broken").drop("broken")


def invalid_orders_ids(
    orders: DataFrame, rules: Sequence[TimeRule] = TIME_RULES
) -> DataFrame:
    return orders.filter(is_invalid(rules)).select("order_id")


def invalid_orders_summary(violations: DataFrame) -> DataFrame:
    """Count the orders that violate each rule, sorted by descending count."""
    return (
        violations.groupBy("violation_code", "violation_desc")
        .agg(F.count("*").alias("violation_count"))
        .orderBy(F.desc("violation_count"), "violation_code")
    )


def valid_orders(
    orders: DataFrame, rules: Sequence[TimeRule] = TIME_RULES
) -> DataFrame:
    """Return orders that pass all time rules, regardless of status."""
    return orders.filter(~is_invalid(rules))


def filter_by_orders(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Keep the rows of `df`, such as items or payments, whose `order_id` is in `orders`."""
    return lookup(df, orders.select("order_id"), ["order_id"], "left_semi")


def filter_by_valid_orders(df: DataFrame, views: Layer) -> DataFrame:
    """Filter `df` to the valid orders from `build_order_views`, assuming it has no orphans.

    A Bloom filter limits the join to rows whose `order_id` may be invalid or null.
    """
    join_key = ["order_id"]
    null_key_df = df.sparkSession.sql("SELECT NULL")
    bloom_filter = build_bloom_filter(
        views["invalid_orders_ids"].union(null_key_df), join_key
    )
    false_positives_df = filter_by_orders(
        apply_bloom_filter(df, bloom_filter, join_key),
        apply_bloom_filter(views["valid_orders"], bloom_filter, join_key),
    )
    return apply_bloom_filter(df, bloom_filter, join_key, "anti").union(
        false_positives_df
    )


def orders_repaired(orders: DataFrame) -> DataFrame:
    """Return all orders with repaired timestamps alongside the originals."""
    return orders.withColumns(repaired_times())


def orders_quality_snapshot(
    orders: DataFrame, rules: Sequence[TimeRule] = TIME_RULES
) -> DataFrame:
    """Return one row with total, invalid and valid order counts and the invalid ratio."""
    total_count = F.count("*")
    invalid_count = F.count_if(is_invalid(rules))
    return orders.agg(
        total_count.alias("total_orders"),
        invalid_count.alias("invalid_orders"),
        (total_count - invalid_count).alias("valid_orders"),
        fraction(invalid_count, total_count).alias("invalid_ratio"),
    )


def build_order_views(
    orders: DataFrame, rules: Sequence[TimeRule] = TIME_RULES
) -> dict[str, DataFrame]:
    """Build the six views that depend only on the orders table."""
    violations = invalid_orders_time_logic(orders, rules)
    return {
        "invalid_orders_time_logic": violations,
        "invalid_orders_ids": invalid_orders_ids(orders, rules),
        "invalid_orders_summary": invalid_orders_summary(violations),
        "valid_orders": valid_orders(orders, rules),
        "orders_repaired": orders_repaired(orders),
        "orders_quality_snapshot": orders_quality_snapshot(orders, rules),
    }


def build_quality_views(
    clean: Layer, rules: Sequence[TimeRule] = TIME_RULES, validated: bool = False
) -> dict[str, DataFrame]:
    """Build all eight views, keyed by name. Set `validated` if foreign keys are known to hold."""
    views = build_order_views(clean["orders"], rules)

    def filter_valid_rows(df: DataFrame) -> DataFrame:
        return (
            filter_by_valid_orders(df, views)
            if validated
            else filter_by_orders(df, views["valid_orders"])
        )

    return views | {
        "order_items_valid": filter_valid_rows(clean["order_items"]),
        "payments_valid": filter_valid_rows(clean["payments"]),
    }
