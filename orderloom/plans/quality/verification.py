"""Checks on the quality views. Each metric is read from its own view to expose errors in it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rules import violates_any
from orderloom.model.spec import Layer
from orderloom.operators.tally import count_rows, combine_single_rows, union_by_name
from orderloom.plans.quality.time_rules import REPAIRED, is_invalid


def view_sizes(views: Layer) -> DataFrame:
    """Count the rows in each view, and the distinct orders in views with an `order_id`."""

    def get_view_counts(name: str, df: DataFrame) -> DataFrame:
        has_order_id = "order_id" in df.columns
        distinct_orders = (
            F.count_distinct("order_id") if has_order_id else F.lit(None).cast("bigint")
        )
        return df.agg(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            distinct_orders.alias("distinct_orders"),
        )

    return union_by_name(get_view_counts(name, df) for name, df in views.items())


def validity_reconciliation(orders: DataFrame, views: Layer) -> DataFrame:
    """Reconcile the valid and invalid order counts against the total."""
    counts = combine_single_rows(
        count_rows(orders, "total_orders"),
        count_rows(views["invalid_orders_ids"], "invalid_orders"),
        count_rows(views["valid_orders"], "valid_orders"),
    )
    difference = F.col("total_orders") - F.col("valid_orders") - F.col("invalid_orders")
    return counts.withColumn("diff_should_be_zero", difference)


def repair_residuals(repaired_df: DataFrame) -> DataFrame:
    """Count orders changed by the timestamp repair and orders still invalid afterwards."""
    change_conditions = {
        event: ~F.col(event).eqNullSafe(F.col(repaired))
        for event, repaired in REPAIRED.items()
    }
    repaired_columns = {event: F.col(repaired) for event, repaired in REPAIRED.items()}
    return repaired_df.withColumns(
        {"moved": violates_any(change_conditions), **repaired_columns}
    ).agg(
        F.count_if("moved").alias("changed_by_repair"),
        F.count_if(is_invalid()).alias("still_bad_after_fix"),
    )


def build_verification_summary(orders: DataFrame, views: Layer) -> DataFrame:
    """Combine the reconciliation, the snapshot's invalid ratio and the repair check in one row."""
    return combine_single_rows(
        validity_reconciliation(orders, views),
        views["orders_quality_snapshot"].select("invalid_ratio"),
        repair_residuals(views["orders_repaired"]),
    )
