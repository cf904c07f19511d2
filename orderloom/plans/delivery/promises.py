"""Backtest of per-state delivery promises, recomputed monthly from recent deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.calendar import month_start
from orderloom.operators.spellings import restore_display_labels
from orderloom.plans.bi.orders import with_lead_time, with_state_key

_SHORTEST_MONTH_DAYS = 28


def promise_backtest(
    delivered: DataFrame,
    customers: DataFrame,
    history_days: int = 90,
    coverage_pct: int = 90,
) -> DataFrame:
    """Return the promised lead time and the number of misses per state and purchase month.

    The promise is the shortest lead time that covers `coverage_pct` of the orders delivered to
    the state in the `history_days` before the month. The window functions run over counts
    pre-aggregated by lead time rather than over individual orders.
    """
    group_keys = ["customer_state", "month_start"]
    counts = _current_and_historical_lead_times(
        with_state_key(with_lead_time(delivered), customers), history_days
    )
    month_window = Window.partitionBy(group_keys)
    history_count = F.sum("past").over(month_window)
    cumulative_count = F.sum("past").over(month_window.orderBy("lead_time_days"))
    meets_coverage = (history_count > 0) & (
        cumulative_count * 100 >= history_count * coverage_pct
    )
    is_missed = (F.col("lead_time_days") > F.col("promise_days")).cast("int")
    report = (
        counts.withColumn("candidate", F.when(meets_coverage, F.col("lead_time_days")))
        .withColumn("promise_days", F.min("candidate").over(month_window))
        .groupBy(group_keys)
        .agg(
            F.sum("purchased").alias("delivered_orders"),
            F.sum("past").alias("history_orders"),
            F.min("promise_days").alias("promise_days"),
            F.sum(F.col("purchased") * is_missed).alias("missed_orders"),
        )
        .filter("delivered_orders > 0")
    )
    return restore_display_labels(report, "customer_state", customers)


def _current_and_historical_lead_times(
    orders: DataFrame, history_days: int
) -> DataFrame:
    """Count in-month (`purchased`) and lookback (`past`) orders per state, month and lead time."""
    daily_counts = orders.groupBy(
        "customer_state",
        "lead_time_days",
        month_start("purchase_ts").alias("purchase_month"),
        F.to_date("actual_delivery_date").alias("delivery_date"),
    ).count()
    # Step 0 is the purchase month; step n is the n-th month after delivery.
    steps = list(range(history_days // _SHORTEST_MONTH_DAYS + 2))
    is_purchase = F.col("step") == 0
    offset_month = F.add_months(month_start("delivery_date"), "step")
    report_month = F.when(is_purchase, F.col("purchase_month")).otherwise(offset_month)
    return (
        daily_counts.withColumn("step", F.explode(F.lit(steps)))
        .withColumn("month_start", report_month)
        .filter(
            is_purchase | (F.datediff("month_start", "delivery_date") <= history_days)
        )
        .groupBy("customer_state", "month_start", "lead_time_days")
        .agg(
            F.sum(F.when(is_purchase, F.col("count")).otherwise(0)).alias("purchased"),
            F.sum(F.when(is_purchase, 0).otherwise(F.col("count"))).alias("past"),
        )
    )
