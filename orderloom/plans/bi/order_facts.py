"""A persisted, denormalized fact table with one row per valid order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.calendar import month_start
from orderloom.functions.decimals import zero_if_null
from orderloom.model.clean import REVIEW_SCORE
from orderloom.model.spec import Layer
from orderloom.plans.bi.orders import timeline, with_customer
from orderloom.plans.bi.sales import gross_amount
from orderloom.plans.quality.views import valid_orders
from orderloom.sources.tables import Table

SCHEMA = (
    "order_id string, purchase_month date, customer_unique_id string, customer_state string, "
    "is_delivered int, late_flag int, lead_time_days int, item_count bigint, seller_count bigint, "
    "gross_sales decimal(38,2), payment_count bigint, payment_total decimal(38,2), "
    "review_count bigint, lowest_score int"
)


def scored_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews whose score is within the valid range."""
    return reviews.filter(
        F.col("review_score").between(REVIEW_SCORE.low, REVIEW_SCORE.high)
    )


def order_facts(tables: Layer) -> DataFrame:
    """Build the order facts, pre-aggregating each child table per order to avoid join fan-out."""
    items = (
        tables["order_items"]
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_count"),
            F.count_distinct("seller_id").alias("seller_count"),
            F.sum(gross_amount()).alias("gross_sales"),
        )
    )
    payments = (
        tables["payments"]
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payment_count"),
            F.sum("payment_value").alias("payment_total"),
        )
    )
    reviews = (
        scored_reviews(tables["reviews"])
        .groupBy("order_id")
        .agg(
            F.count("*").alias("review_count"),
            F.min("review_score").alias("lowest_score"),
        )
    )
    orders = timeline(valid_orders(tables["orders"]))
    return (
        with_customer(
            orders, tables["customers"], "customer_unique_id", "customer_state"
        )
        .withColumn("purchase_month", month_start("purchase_ts"))
        .join(items, "order_id", "left")
        .join(payments, "order_id", "left")
        .join(reviews, "order_id", "left")
        .fillna(0, ["item_count", "seller_count", "payment_count", "review_count"])
        .withColumns(
            {name: zero_if_null(name) for name in ("gross_sales", "payment_total")}
        )
    )


def fact_table(spark: SparkSession, path: str) -> Table:
    """Return the fact table, partitioned by purchase month to allow partition pruning."""
    return Table(spark, path, SCHEMA, partition_by="purchase_month")


def write_order_facts(target: Table, tables: Layer, tag: str) -> DataFrame:
    """Overwrite the table, rebalancing so small partitions get one file and large ones several."""
    return target.replace(order_facts(tables).hint("rebalance", "purchase_month"), tag)
