"""Sales metrics for delivered orders. Items are pre-aggregated by order before joining to orders.

This reduces shuffle size, avoids skew from orders with many items, and replaces a distinct count
of orders with a plain count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.calendar import month_start
from orderloom.functions.decimals import zero_if_null, total
from orderloom.functions.labels import label_key, or_unknown
from orderloom.functions.rules import flag
from orderloom.model.raw import ORDER_ITEMS
from orderloom.operators.joins import salted_join
from orderloom.operators.spellings import restore_display_labels
from orderloom.plans.bi.orders import with_buyer

AMOUNTS = ("revenue_without_freight", "freight_total", "gross_sales")


def gross_amount() -> Column:
    return F.col("price") + F.col("freight_value")


def order_sales(items: DataFrame, *keys: str) -> DataFrame:
    """Compute the `AMOUNTS` columns, grouped by order and any additional `keys`."""
    return items.groupBy("order_id", *keys).agg(
        F.sum("price").alias("revenue_without_freight"),
        F.sum("freight_value").alias("freight_total"),
        F.sum(gross_amount()).alias("gross_sales"),
    )


def with_gross_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add a `gross_sales` column, which is null for orders without items."""
    return orders.join(
        order_sales(items).select("order_id", "gross_sales"), "order_id", "left"
    )


def order_items_enriched(
    valid_items: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    blank_as_unknown: bool = False,
) -> DataFrame:
    """Enrich items with their untranslated product category and seller location.

    Products and sellers grow with the data, so neither gets a broadcast hint. Adaptive query
    execution splits partitions skewed by a best-selling product or a large seller across tasks.
    """
    return (
        valid_items.join(products, "product_id", "left")
        .join(sellers, "seller_id", "left")
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            or_unknown("product_category_name", blank_as_unknown).alias(
                "product_category"
            ),
            "price",
            "freight_value",
            "seller_id",
            "seller_city",
            "seller_state",
        )
    )


def daily_sales(delivered: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate order count and sales amounts by purchase date, excluding orders without items."""
    order_dates = delivered.select(
        "order_id", F.to_date("purchase_ts").alias("purchase_date")
    )
    return _aggregate_sales(
        order_sales(items).join(order_dates, "order_id"), "purchase_date"
    )


def category_sales_monthly(
    delivered: DataFrame,
    items: DataFrame,
    products: DataFrame,
    blank_as_unknown: bool = False,
    unique_orders: bool = False,
) -> DataFrame:
    """Aggregate sales by purchase month and category, counting each order once per category.

    `unique_orders` requires order IDs to be unique. Orders are then joined first and counted by
    distinct ID, so a query that selects only the amounts can prune the IDs after one shuffle.
    """
    category_col = "product_category"
    category_labels = products.select(
        "product_id",
        or_unknown("product_category_name", blank_as_unknown).alias(category_col),
    )
    normalized = category_labels.withColumn(category_col, label_key(category_col))
    order_months = delivered.select(
        "order_id", month_start("purchase_ts").alias("month_start")
    )
    sold_items = items.join(order_months, "order_id") if unique_orders else items
    joined = salted_join(
        sold_items, normalized, "product_id", "left", ORDER_ITEMS.key, source=items
    )
    joined = joined.withColumn(category_col, or_unknown(category_col))
    if unique_orders:
        monthly_sales = joined.groupBy("month_start", category_col).agg(
            F.count_distinct("order_id").alias("delivered_orders"),
            total("price").alias("revenue_without_freight"),
            total("freight_value").alias("freight_total"),
            total(gross_amount()).alias("gross_sales"),
        )
    else:
        sales = order_sales(joined, category_col).join(order_months, "order_id")
        monthly_sales = _aggregate_sales(sales, "month_start", category_col)
    return restore_display_labels(monthly_sales, category_col, category_labels)


def repeat_customers(
    delivered: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the order count, repeat flag and gross sales per buyer."""
    orders = with_gross_sales(with_buyer(delivered, customers), items)
    return orders.groupBy("customer_unique_id").agg(
        F.count("*").alias("orders_count"),
        flag(F.count("*") >= 2).alias("is_repeater"),
        zero_if_null(F.sum("gross_sales")).alias("gross_sales"),
    )


def _aggregate_sales(sales: DataFrame, *keys: str) -> DataFrame:
    return sales.groupBy(*keys).agg(
        F.count("*").alias("delivered_orders"),
        *[total(name).alias(name) for name in AMOUNTS]
    )
