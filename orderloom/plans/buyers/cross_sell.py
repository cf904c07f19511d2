"""Cross-sell analysis of buyer transitions between product categories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.decimals import percent
from orderloom.functions.labels import label_key
from orderloom.operators.joins import lookup
from orderloom.operators.spellings import restore_display_labels
from orderloom.plans.bi.orders import with_buyer
from orderloom.plans.buyers.retention import BUYER
from orderloom.sources.folders import materialized


def product_categories(products: DataFrame) -> DataFrame:
    """Return products with a `category`, standardized to its lexicographically first spelling."""
    labels = products.select(
        "product_id", F.col("product_category_name").alias("category")
    ).dropna()
    return restore_display_labels(
        labels.withColumn("category", label_key("category")), "category", labels
    )


def category_purchases(
    delivered: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per order item with a known buyer and category."""
    orders = with_buyer(delivered, customers).select("order_id", BUYER, "purchase_ts")
    enriched_items = items.join(product_categories(products), "product_id")
    return enriched_items.select("order_id", "order_item_id", "category").join(
        orders, "order_id"
    )


def category_transitions(purchases: DataFrame) -> DataFrame:
    """Count buyers who bought `to_category` at any time after `from_category`, for each pair.

    A buyer qualifies if and only if their last purchase in the target category is later than their
    first in the source category. This avoids a self-join on orders or items: purchases are
    aggregated to one row per buyer and category, single-purchase buyers are filtered out before
    the join, and each joined row contributes exactly one to an output count.
    """
    purchase_ranges = materialized(
        purchases.groupBy(BUYER, "category")
        .agg(F.min("purchase_ts").alias("first"), F.max("purchase_ts").alias("last"))
        .withColumns(
            {
                "has_later": F.col("first")
                < F.max("last").over(Window.partitionBy(BUYER)),
                "has_earlier": F.col("last")
                > F.min("first").over(Window.partitionBy(BUYER)),
            }
        )
    )
    from_col, to_col = (
        F.col("category").alias(name) for name in ("from_category", "to_category")
    )
    sources = purchase_ranges.filter("has_later").select(BUYER, from_col, "first")
    targets = purchase_ranges.filter("has_earlier").select(BUYER, to_col, "last")
    transitions = (
        sources.join(targets, BUYER)
        .filter("first < last")
        .groupBy("from_category", "to_category")
        .agg(F.count("*").alias("buyers"))
    )
    buyer_counts = purchase_ranges.groupBy(from_col).agg(
        F.count("*").alias("from_buyers")
    )
    rank_window = Window.partitionBy("from_category").orderBy(
        F.desc("buyers"), "to_category"
    )
    return lookup(transitions, buyer_counts, ["from_category"]).withColumns(
        {
            "confidence_pct": percent(F.col("buyers"), F.col("from_buyers")),
            "place": F.row_number().over(rank_window),
        }
    )
