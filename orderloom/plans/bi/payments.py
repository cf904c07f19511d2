"""Payment views and metrics for valid orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.calendar import month_start, seconds_between
from orderloom.functions.decimals import percent, total
from orderloom.functions.labels import label_key, or_unknown
from orderloom.operators.joins import lookup
from orderloom.operators.merge import lowest_first
from orderloom.operators.quantiles import histogram, bucketed_percentile
from orderloom.operators.spellings import restore_display_labels

# Payment types that are confirmed at checkout.
INSTANT_PAYMENT_TYPES = ("credit_card", "debit_card", "pix", "bnpl")


def payments_per_order(payments: DataFrame, valid: DataFrame) -> DataFrame:
    """Return the total paid for each valid order that has payments."""
    totals = payments.groupBy("order_id").agg(
        total("payment_value").alias("order_payment_total")
    )
    return totals.join(valid.select("order_id"), "order_id")


def payment_mix(valid_payments: DataFrame, blank_as_unknown: bool = False) -> DataFrame:
    """Compute the count and amount per payment type, and each as a percentage of the total."""
    raw_label = or_unknown("payment_type", blank_as_unknown).alias("spelling")
    per_raw_label = valid_payments.groupBy(raw_label).agg(
        F.count("*").alias("payments"), F.sum("payment_value").alias("paid")
    )
    per_type = per_raw_label.groupBy(label_key("spelling").alias("type")).agg(
        F.min("spelling").alias("payment_type"),
        F.sum("payments").alias("txn_count"),
        total("paid").alias("amount"),
    )

    def percent_of_total(column: str) -> Column:
        """Compute the percentage share. The unpartitioned window has one row per payment type."""
        return percent(F.col(column), F.sum(column).over(Window.partitionBy()))

    shares = {
        "pct_txn": percent_of_total("txn_count"),
        "pct_amount": percent_of_total("amount"),
    }
    return per_type.drop("type").withColumns(shares)


def main_payment_type(payments: DataFrame) -> DataFrame:
    """Return the normalized type of each order's largest payment; ties go to the earliest one."""
    rank_by = F.struct("payment_value", lowest_first("payment_sequential"))
    main_types = payments.groupBy("order_id").agg(
        F.max_by("payment_type", rank_by).alias("spelling")
    )
    return main_types.select("order_id", label_key("spelling").alias("payment_type"))


def is_instant() -> Column:
    """Check whether the `main_payment_type` is confirmed at checkout; null without payments."""
    return F.col("payment_type").isin(*INSTANT_PAYMENT_TYPES)


def payment_type_friction(delivered: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute order share, late rate and median approval time per month and main payment type."""
    keys = ["month_start", "payment_type"]
    orders = delivered.withColumn("month_start", month_start("purchase_ts"))
    approval_histogram = histogram(
        orders.join(main_payment_type(payments), "order_id"),
        [*keys, "late_flag"],
        seconds_between("purchase_ts", "approved_fixed"),
    )
    volumes = approval_histogram.groupBy(keys).agg(
        F.sum("weight").alias("delivered_orders"),
        F.sum(F.col("weight") * F.col("late_flag")).alias("late_orders"),
    )
    order_count = F.col("delivered_orders")
    report = lookup(
        volumes, bucketed_percentile(approval_histogram, keys, 50, "seconds"), keys
    ).select(
        *keys,
        order_count,
        percent(
            order_count, F.sum(order_count).over(Window.partitionBy("month_start"))
        ).alias("share_pct"),
        percent(F.col("late_orders"), order_count).alias("late_rate_pct"),
        (F.col("seconds") / 60).alias("p50_approval_minutes"),
    )
    return restore_display_labels(report, "payment_type", payments)
