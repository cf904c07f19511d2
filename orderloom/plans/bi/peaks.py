"""Compare instant and non-instant payments in peak and off-peak weeks."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.calendar import seconds_between, week_start
from orderloom.functions.decimals import percent
from orderloom.operators.joins import lookup
from orderloom.operators.quantiles import histogram, bucketed_percentile
from orderloom.plans.bi.payments import is_instant, main_payment_type
from orderloom.sources.folders import materialized

PEAK_FACTOR = Decimal("1.2")
SEASON_DAYS = 91


def classify_peak_weeks(
    weekly_orders: DataFrame,
    factor: Decimal = PEAK_FACTOR,
    season_days: int = SEASON_DAYS,
) -> DataFrame:
    """Add `period`, classifying each `week_start` as 'peak' or 'other' by its `orders` count.

    A peak week exceeds `factor` times the centered rolling median of weekly orders. The rolling
    baseline keeps long-term growth from turning all later weeks into peaks.
    """
    rolling_window = Window.orderBy(F.unix_date("week_start")).rangeBetween(
        -season_days, season_days
    )
    rolling_median = (
        F.percentile("orders", 0.5).over(rolling_window).cast("decimal(20,1)")
    )
    return weekly_orders.withColumn(
        "period",
        F.when(F.col("orders") > rolling_median * F.lit(factor), "peak").otherwise(
            "other"
        ),
    )


def peak_week_payments(delivered: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute order share, late rate and median approval time per period and payment group.

    Orders without payments count as 'not_instant'. The 'all' group combines both payment groups.
    """
    orders = delivered.join(
        main_payment_type(payments), "order_id", "left"
    ).withColumns(
        {
            "week_start": week_start("purchase_ts"),
            "paid": F.when(is_instant(), "instant").otherwise("not_instant"),
        }
    )
    approval_seconds = seconds_between("purchase_ts", "approved_fixed")
    approval_histogram = materialized(
        histogram(orders, ["week_start", "paid", "late_flag"], approval_seconds)
    )
    period_window = Window.partitionBy("period")
    weeks = classify_peak_weeks(
        approval_histogram.groupBy("week_start").agg(F.sum("weight").alias("orders"))
    )
    weeks = weeks.withColumns(
        {
            "weeks": F.count("*").over(period_window),
            "orders": F.sum("orders").over(period_window),
        }
    )
    group_histogram = lookup(approval_histogram, weeks, ["week_start"]).withColumn(
        "payment_group", F.explode(F.array("paid", F.lit("all")))
    )
    keys = ["period", "payment_group"]
    order_count = F.sum("weight")
    late_count = F.sum(F.col("weight") * F.col("late_flag"))
    volumes = group_histogram.groupBy(*keys, "weeks").agg(
        order_count.alias("delivered_orders"),
        percent(order_count, F.max("orders")).alias("share_pct"),
        late_count.alias("late_orders"),
        percent(late_count, order_count).alias("late_rate_pct"),
    )
    report = lookup(
        volumes, bucketed_percentile(group_histogram, keys, 50, "seconds"), keys
    )
    return report.withColumn("p50_approval_minutes", F.col("seconds") / 60).drop(
        "seconds"
    )
