"""Root cause analysis for late deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.calendar import seconds_between, week_start
from orderloom.functions.decimals import total
from orderloom.operators.joins import lookup
from orderloom.operators.quantiles import (
    histogram,
    percentile_of_days,
    bucketed_percentile,
)
from orderloom.plans.bi.orders import with_customer
from orderloom.plans.bi.sales import gross_amount

# Order stages in chronological order, each with its start and end timestamp columns.
STAGES = {
    "Payment": ("purchase_ts", "approved_fixed"),
    "Seller": ("approved_fixed", "carrier_fixed"),
    "Carrier": ("carrier_fixed", "customer_fixed"),
}


def median_stage_durations(delivered: DataFrame) -> DataFrame:
    """Return each stage's exact median duration in seconds, as one row with one struct column."""
    durations = [
        F.struct(
            F.lit(stage).alias("stage"), seconds_between(*ts_cols).alias("seconds")
        )
        for stage, ts_cols in STAGES.items()
    ]
    counts = histogram(
        delivered.select(F.inline(F.array(*durations))), ["stage"], F.col("seconds")
    )
    medians = [
        F.max(F.when(F.col("stage") == stage, F.col("norm"))).alias(stage)
        for stage in STAGES
    ]
    return bucketed_percentile(counts, ["stage"], 50, "norm").agg(
        F.struct(*medians).alias("norms")
    )


def root_causes(
    delivered: DataFrame, customers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Return one suggested root cause per late order.

    The cause is 'System' if an event timestamp is missing, 'Address' if the customer's zip prefix
    has no geolocation match, and otherwise the stage that most exceeded its median duration, with
    the difference in `excess_seconds`.
    """
    zip_col = "customer_zip_code_prefix"
    known_prefixes = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias(zip_col)
    ).distinct()
    late_orders = with_customer(delivered.filter("late_flag = 1"), customers, zip_col)
    late_orders = lookup(
        late_orders, known_prefixes.withColumn("is_mapped", F.lit(True)), [zip_col]
    )
    has_missing_event = F.isnull("approved_fixed") | F.isnull("carrier_fixed")
    non_stage_cause = F.when(has_missing_event, "System").when(
        F.isnull("is_mapped"), "Address"
    )
    return (
        late_orders.withColumn("norms", median_stage_durations(delivered).scalar())
        .withColumn("worst", _most_delayed_stage())
        .select(
            "order_id",
            F.coalesce(non_stage_cause, "worst.stage").alias("root_cause"),
            F.when(non_stage_cause.isNull(), F.col("worst.excess")).alias(
                "excess_seconds"
            ),
        )
    )


def review_queue(
    outliers: DataFrame, causes: DataFrame, items: DataFrame, due_days: int = 7
) -> DataFrame:
    """Build a review case for each extremely late order, with its root cause, owner and due date.

    `review_date` is the Monday after delivery. If the cause is 'Seller', `seller_id` identifies
    the case owner: the order's seller with the earliest shipping deadline.
    """
    review_date = F.date_add(week_start("actual_delivery_date"), 7)
    deadline = F.col("shipping_limit_date")
    earliest_due_seller = F.min(F.struct(deadline.isNull(), deadline, "seller_id"))[
        "seller_id"
    ]
    owners = items.groupBy("order_id").agg(earliest_due_seller.alias("seller_id"))
    cases = outliers.join(causes, "order_id").join(owners, "order_id", "left")
    return cases.select(
        "order_id",
        "lead_time_days",
        "threshold",
        "root_cause",
        F.when(F.col("root_cause") == "Seller", F.col("seller_id")).alias("seller_id"),
        review_date.alias("review_date"),
        F.date_add(review_date, due_days).alias("due_date"),
    )


def _most_delayed_stage() -> Column:
    return F.greatest(
        *[
            F.struct(
                (seconds_between(*ts_cols) - F.col("norms")[stage]).alias("excess"),
                F.lit(-position).alias("earliness"),
                F.lit(stage).alias("stage"),
            )
            for position, (stage, ts_cols) in enumerate(STAGES.items())
        ]
    )


def seller_scorecard(delivered: DataFrame, items: DataFrame) -> DataFrame:
    """Return sales, missed shipping deadlines, late deliveries and p90 lead time per seller.

    Rows are pre-aggregated by shipment and then by seller and lead time to limit skew: even the
    largest seller has only a few hundred rows in the final aggregation.
    """
    shipments = items.groupBy("order_id", "seller_id").agg(
        F.count("*").alias("item_count"),
        F.sum(gross_amount()).alias("gross_sales"),
        F.min("shipping_limit_date").alias("deadline"),
    )
    lead_time_totals = (
        shipments.join(delivered, "order_id")
        .groupBy("seller_id", "lead_time_days")
        .agg(
            F.sum("item_count").alias("item_count"),
            F.sum("gross_sales").alias("gross_sales"),
            F.count("*").alias("orders"),
            F.sum("late_flag").alias("late"),
            F.count_if(F.col("carrier_fixed") > F.col("deadline")).alias("missed"),
        )
    )
    return lead_time_totals.groupBy("seller_id").agg(
        F.sum("item_count").alias("item_count"),
        total("gross_sales").alias("gross_sales"),
        F.sum("orders").alias("delivered_orders"),
        F.sum("late").alias("late_orders"),
        F.sum("missed").alias("missed_limit_orders"),
        percentile_of_days("lead_time_days", 90, F.col("orders")).alias(
            "p90_lead_time_days"
        ),
    )
