"""Buyer retention and repeat purchase metrics.

A reseller can account for a large share of all orders. To avoid skew, each buyer's orders are
aggregated by month or day before windowing, so the date range bounds every window partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.calendar import month_start
from orderloom.functions.decimals import zero_if_null, percent, ratio
from orderloom.operators.joins import lookup
from orderloom.operators.sketches import distinct_sketch
from orderloom.plans.bi.orders import timeline, with_buyer, with_lead_time
from orderloom.plans.bi.sales import with_gross_sales

BUYER = "customer_unique_id"


def repeat_rate(delivered: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row with buyers, repeat buyers (2+ orders), repeat rate and orders per buyer."""
    buyer_count = F.count("*")
    repeat_buyer_count = F.count_if(F.col("count") >= 2)
    orders_per_customer = with_buyer(
        delivered.groupBy("customer_id").count(), customers
    )
    orders_per_buyer = orders_per_customer.groupBy(BUYER).agg(
        F.sum("count").alias("count")
    )
    return orders_per_buyer.agg(
        buyer_count.alias("customers"),
        repeat_buyer_count.alias("repeaters"),
        percent(repeat_buyer_count, buyer_count).alias("repeat_rate_pct"),
        ratio(F.sum("count"), buyer_count, 10, 2).alias("avg_orders_per_customer"),
    )


def active_buyers(
    delivered: DataFrame, customers: DataFrame, trailing_days: int = 90
) -> DataFrame:
    """Estimate distinct buyers per purchase date and over the `trailing_days` ending on that date.

    Orders are scanned once to build a daily HyperLogLog sketch. Only the sketches are exploded
    across the rolling windows.
    """
    daily_sketches = (
        with_buyer(delivered, customers)
        .groupBy(F.to_date("purchase_ts").alias("day"))
        .agg(F.count("*").alias("orders"), distinct_sketch(BUYER).alias("sketch"))
    )
    is_window_end = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("purchase_date"))
        .agg(
            F.max(F.when(is_window_end, F.col("orders"))).alias("delivered_orders"),
            F.max(F.when(is_window_end, F.hll_sketch_estimate("sketch"))).alias(
                "buyers_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"buyers_{trailing_days}_days"
            ),
        )
        .filter(F.isnotnull("delivered_orders"))
    )


def cohort_retention(
    delivered: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute monthly active buyers and cumulative sales per buyer by first-purchase cohort."""
    buyer_months = (
        with_gross_sales(with_buyer(delivered, customers), items)
        .groupBy(BUYER, month_start("purchase_ts").alias("month"))
        .agg(F.sum("gross_sales").alias("sales"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(BUYER)))
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = buyer_months.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_buyers"),
        zero_if_null(F.sum("sales")).alias("gross_sales"),
    )
    window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_buyers").over(window)
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_buyers"),
        "active_buyers",
        "gross_sales",
        ratio(F.sum("gross_sales").over(window), cohort_size, 38, 2).alias(
            "cumulative_sales_per_buyer"
        ),
    )


def nudge_schedule(
    valid_orders: DataFrame,
    customers: DataFrame,
    offsets: Sequence[int] = (7, 14, 30),
    conversion_days: int = 7,
) -> DataFrame:
    """Schedule messages `offsets` days after each delivery, unless the buyer has already reordered.

    A message is flagged `converted` if the buyer's next order, of any status, is placed within
    `conversion_days` days, counting the send date as the first day.
    """
    orders = with_buyer(timeline(valid_orders), customers).withColumn(
        "day", F.to_date("purchase_ts")
    )
    reorder_lookup = (
        orders.groupBy(BUYER, "day")
        .agg(
            F.max("purchase_ts").alias("last_that_day"), F.count("*").alias("purchases")
        )
        .withColumn(
            "next_day", F.lead("day").over(Window.partitionBy(BUYER).orderBy("day"))
        )
        .filter("purchases > 1 or next_day is not null")
    )
    has_same_day_reorder = F.col("purchase_ts") < F.col("last_that_day")
    next_purchase_date = F.when(has_same_day_reorder, F.col("day")).otherwise(
        F.col("next_day")
    )
    days_to_purchase = F.datediff(next_purchase_date, "send_date")
    return (
        lookup(
            with_lead_time(orders.filter("is_delivered = 1")),
            reorder_lookup,
            [BUYER, "day"],
        )
        .withColumn("offset_days", F.explode(F.lit(list(offsets))))
        .withColumn(
            "send_date", F.date_add(F.to_date("actual_delivery_date"), "offset_days")
        )
        .filter(days_to_purchase.isNull() | (days_to_purchase >= 0))
        .withColumn(
            "converted", F.coalesce(days_to_purchase < conversion_days, F.lit(False))
        )
        .select("order_id", "offset_days", BUYER, "send_date", "converted")
    )


def nudge_conversion_rates(schedule: DataFrame) -> DataFrame:
    """Compute message count, conversions and conversion rate by send month and offset."""
    message_count = F.count("*")
    conversion_count = F.count_if("converted")
    return schedule.groupBy(
        month_start("send_date").alias("send_month"), "offset_days"
    ).agg(
        message_count.alias("messages"),
        conversion_count.alias("conversions"),
        percent(conversion_count, message_count).alias("conversion_rate_pct"),
    )
