"""Analysis of A/B tests that assign buyers to a control arm and one or more treatment arms."""

from datetime import datetime
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.calendar import seconds_between
from orderloom.functions.rules import flag
from orderloom.operators.joins import lookup
from orderloom.operators.tally import union_by_name
from orderloom.plans.bi.orders import with_buyer
from orderloom.plans.bi.payments import is_instant, main_payment_type
from orderloom.plans.bi.sales import with_gross_sales
from orderloom.plans.buyers.retention import BUYER
from orderloom.sources.folders import materialized

CONTROL = "control"
PLACEBO_EXPERIMENT = "A/A test"
WINDOW_DAYS = 90

# Each metric is a ratio of two sums over the columns of `buyer_outcomes`.
METRICS = {
    "repeat_rate": ("returned", "buyers"),
    "revenue_per_buyer": ("revenue", "buyers"),
    "late_rate": ("late_orders", "orders"),
    "instant_payment_share": ("instant_orders", "paid_orders"),
}


def enrolments(assignments: DataFrame, start: datetime | None = None) -> DataFrame:
    """Return the `arm` and `assigned_at` of the first assignment per experiment and buyer.

    Ties are broken by the lowest `assignment_id`. A buyer later logged under another arm keeps the
    first, since only that assignment was randomized, and is flagged `crossed_over`. Assignments
    with a null buyer or dated before `start` are excluded.
    """
    eligible = assignments.filter(F.isnotnull(BUYER))
    if start:
        eligible = eligible.filter(
            F.col("assigned_at") >= F.lit(str(start)).cast("timestamp_ntz")
        )
    first_assignment = F.min(F.struct("assigned_at", "assignment_id", "arm"))
    return eligible.groupBy("experiment", BUYER).agg(
        first_assignment["arm"].alias("arm"),
        first_assignment["assigned_at"].alias("assigned_at"),
        (F.min("arm") != F.max("arm")).alias("crossed_over"),
    )


def placebo_assignments(customers: DataFrame, start: datetime) -> DataFrame:
    """Split all buyers by hash for an A/A test, which shows how much lift can arise by chance."""
    arm = F.when(F.sha2(BUYER, 256) < "8", CONTROL).otherwise("placebo")
    return customers.select(
        F.lit(0).alias("assignment_id"),
        F.lit(PLACEBO_EXPERIMENT).alias("experiment"),
        BUYER,
        arm.alias("arm"),
        F.lit(str(start)).cast("timestamp_ntz").alias("assigned_at"),
    )


def buyer_outcomes(
    enrolled: DataFrame,
    delivered: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Compute the numerators and denominators of `METRICS` for each row of `enrolments`.

    An order counts if it was placed after the assignment and at most `window_days` later. Buyers
    with no such orders, or missing from `customers`, are included with zero outcomes.
    """
    enrolled = materialized(enrolled)
    is_in_window = seconds_between("assigned_at", "purchase_ts").between(
        1, window_days * 86_400
    )
    orders = lookup(with_buyer(delivered, customers), enrolled, [BUYER], "inner")
    orders = with_gross_sales(orders.filter(is_in_window), items)
    return (
        union_by_name(
            [enrolled, orders.join(main_payment_type(payments), "order_id", "left")]
        )
        .groupBy("experiment", "arm", BUYER, "crossed_over")
        .agg(
            F.lit(1).alias("buyers"),
            F.count("order_id").alias("orders"),
            flag(F.count("order_id") > 0).alias("returned"),
            F.zeroifnull(F.sum("gross_sales")).alias("revenue"),
            F.zeroifnull(F.sum("late_flag")).alias("late_orders"),
            F.count("payment_type").alias("paid_orders"),
            F.count_if(is_instant()).alias("instant_orders"),
        )
    )


def readout(outcomes: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute the value, lift over control and confidence interval per experiment, arm and metric.

    The comparison is null for the control arm itself and for experiments without a control arm.
    `split_z_score` tests for sample ratio mismatch against an even split of buyers; a large
    magnitude indicates faulty assignment.
    """

    def get_control_value(column: str) -> Column:
        is_control = F.col("arm") == CONTROL
        window = Window.partitionBy("experiment", "metric")
        return F.when(
            ~is_control, F.max(F.when(is_control, F.col(column))).over(window)
        )

    estimates = F.array(
        *[_estimate_ratio_metric(name, *columns) for name, columns in METRICS.items()]
    )
    n_treatment = F.col("buyers")
    n_control = get_control_value("buyers")
    comparison = (
        outcomes.groupBy("experiment", "arm")
        .agg(
            F.count("*").alias("buyers"),
            F.count_if("crossed_over").alias("crossed_over"),
            estimates.alias("estimates"),
        )
        .select("*", F.inline("estimates"))
        .select(
            "experiment",
            "arm",
            "metric",
            "buyers",
            "crossed_over",
            ((n_treatment - n_control) / F.sqrt(n_treatment + n_control)).alias(
                "split_z_score"
            ),
            "value",
            get_control_value("value").alias("control_value"),
            F.sqrt(F.col("variance") + get_control_value("variance")).alias(
                "std_error"
            ),
        )
    )
    lift = F.col("value") - F.col("control_value")
    margin = F.col("std_error") * NormalDist().inv_cdf((1 + confidence) / 2)
    return comparison.withColumns(
        {
            "lift": lift,
            "relative_lift_pct": F.try_divide(100 * lift, F.abs("control_value")),
            "ci_low": lift - margin,
            "ci_high": lift + margin,
            "significant": F.coalesce(F.abs(lift) > margin, F.lit(False)),
        }
    )


def _estimate_ratio_metric(metric: str, numerator: str, denominator: str) -> Column:
    """Estimate a ratio and its delta-method variance, as a buyer's orders are not independent."""
    value = F.try_divide(F.sum(numerator).cast("double"), F.sum(denominator))
    residual_variance = (
        F.var_samp(numerator)
        - 2 * value * F.covar_samp(numerator, denominator)
        + value**2 * F.var_samp(denominator)
    )
    variance = F.try_divide(
        F.abs(residual_variance), F.count("*") * F.avg(denominator) ** 2
    )
    return F.struct(
        F.lit(metric).alias("metric"), value.alias("value"), variance.alias("variance")
    )
