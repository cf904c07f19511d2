"""Late delivery rates over time, late-rate alerts, and the impact of delays on review scores."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.calendar import days_between, month_start, week_start
from orderloom.functions.decimals import percent, ratio
from orderloom.operators.quantiles import histogram, percentile_of_days
from orderloom.operators.spellings import restore_display_labels
from orderloom.plans.bi.order_facts import scored_reviews
from orderloom.plans.bi.orders import with_lead_time, with_state_key

# Two consecutive weeks above ALERT_RATE raise an alert; one week above CRITICAL_RATE is critical.
ALERT_RATE = Decimal("0.10")
CRITICAL_RATE = Decimal("0.15")

HIGHEST_LOW_SCORE = 2


def late_rates(delivered: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count delivered and late orders per group. An order without a delivery time is not late."""
    order_count = F.count("*")
    late_count = F.sum("late_flag")
    return delivered.groupBy(*group_cols).agg(
        order_count.alias("delivered_orders"),
        late_count.alias("late_orders"),
        percent(late_count, order_count).alias("late_rate_pct"),
    )


def monthly_late_rates(delivered: DataFrame) -> DataFrame:
    return late_rates(delivered, month_start("purchase_ts").alias("month_start"))


def weekly_late_rates(delivered: DataFrame, *group_cols: str) -> DataFrame:
    return late_rates(
        delivered, *group_cols, week_start("purchase_ts").alias("week_start")
    )


def with_alerts(
    weekly_rates: DataFrame,
    *group_cols: str,
    alert_rate: Decimal = ALERT_RATE,
    critical_rate: Decimal = CRITICAL_RATE,
) -> DataFrame:
    """Add `alert` and `critical` flags to `weekly_late_rates`, based on the unrounded rate.

    Each row is exploded into its own week and the week exactly seven days later, so a week without
    orders resets the streak and no sort is needed.
    """

    def exceeds(rate: Decimal) -> Column:
        return F.col("late_orders") > F.col("delivered_orders") * F.lit(rate)

    def get_current_week_value(value: Column) -> Column:
        return F.max(F.when(F.col("days_on") == 0, value))

    exploded_df = weekly_rates.withColumn("days_on", F.explode(F.lit([0, 7])))
    metric_cols = ("delivered_orders", "late_orders", "late_rate_pct")
    return (
        exploded_df.groupBy(
            *group_cols, F.date_add("week_start", "days_on").alias("week_start")
        )
        .agg(
            *[get_current_week_value(F.col(name)).alias(name) for name in metric_cols],
            (F.count_if(exceeds(alert_rate)) == 2).alias("alert"),
            get_current_week_value(exceeds(critical_rate)).alias("critical"),
        )
        .filter(F.isnotnull("delivered_orders"))
    )


def state_weekly_alerts(delivered: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the weekly alerts separately for each customer state."""
    weekly_rates = weekly_late_rates(
        with_state_key(delivered, customers), "customer_state"
    )
    return restore_display_labels(
        with_alerts(weekly_rates, "customer_state"), "customer_state", customers
    )


def extreme_late_orders(delivered: DataFrame, percentile: int = 95) -> DataFrame:
    """Return the late orders at or above the given lead time percentile for their purchase week."""
    orders = with_lead_time(delivered).withColumn(
        "week_start", week_start("purchase_ts")
    )
    thresholds = (
        histogram(orders, ["week_start"], F.col("lead_time_days"))
        .groupBy("week_start")
        .agg(
            percentile_of_days("value", percentile, F.col("weight")).alias("threshold")
        )
    )
    # Safe to broadcast: there is one row per week, regardless of data volume.
    return (
        orders.filter("late_flag = 1")
        .join(F.broadcast(thresholds), "week_start")
        .filter("lead_time_days >= threshold")
        .select(
            "week_start",
            "order_id",
            "lead_time_days",
            "threshold",
            "actual_delivery_date",
        )
    )


def review_scores_by_lateness(delivered: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the mean score and low-score percentage, bucketed by days past the estimated date."""
    days_late = days_between("estimated_delivery_date", "actual_delivery_date")
    lateness_bucket = (
        F.when(F.isnull("actual_delivery_date"), "no_date")
        .when(F.col("late_flag") == 0, "on_time")
        .when(days_late <= 3, "late_1_3")
        .when(days_late <= 7, "late_4_7")
        .when(days_late <= 14, "late_8_14")
        .otherwise("late_15_plus")
    )
    order_scores = (
        scored_reviews(reviews)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("scores"),
            F.sum("review_score").alias("points"),
            F.count_if(F.col("review_score") <= HIGHEST_LOW_SCORE).alias("low_scores"),
        )
    )
    return (
        order_scores.join(
            delivered.select("order_id", lateness_bucket.alias("lateness")), "order_id"
        )
        .groupBy("lateness")
        .agg(
            F.sum("scores").alias("reviews"),
            F.count("*").alias("reviewed_orders"),
            ratio(F.sum("points"), F.sum("scores"), 6, 2).alias("avg_score"),
            percent(F.sum("low_scores"), F.sum("scores")).alias("low_score_pct"),
        )
    )
