"""Repeat purchase propensity model for new buyers."""

import calendar
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.labels import label_key
from orderloom.functions.rules import flag
from orderloom.model.spec import Layer
from orderloom.operators.learning import (
    DECIMALS,
    fit_logistic,
    training_means,
    with_target_encoding,
)
from orderloom.plans.bi.orders import with_buyer
from orderloom.plans.bi.payments import main_payment_type
from orderloom.plans.buyers.retention import BUYER
from orderloom.sources.folders import materialized

_PRIOR_BUYERS = 50


def first_orders(
    delivered: DataFrame, customers: DataFrame, within_days: int = 90
) -> DataFrame:
    """Return each buyer's first order and whether they reordered `within_days` calendar days.

    Orders are pre-aggregated by buyer and day, so the number of days bounds each window partition.
    """
    earliest_order = F.min(F.struct("purchase_ts", "order_id", "late_flag"))
    daily_orders = (
        with_buyer(delivered, customers)
        .groupBy(BUYER, F.to_date("purchase_ts").alias("day"))
        .agg(earliest_order.alias("first"), F.count("*").alias("orders"))
    )
    buyer_window = Window.partitionBy(BUYER).orderBy("day")
    gap_days = F.datediff(F.lead("day").over(buyer_window), "day")
    return (
        daily_orders.withColumn(
            "came_back", flag((F.col("orders") > 1) | (gap_days <= within_days))
        )
        .withColumn("visit", F.row_number().over(buyer_window))
        .filter("visit = 1")
        .select(BUYER, "day", "first.*", "came_back")
    )


def repeat_probability(
    delivered: DataFrame,
    tables: Layer,
    train_before: date,
    score_from: date,
    score_before: date,
) -> DataFrame:
    """Predict `repeat_probability` for buyers whose first order falls in the scoring period.

    Features come from the first order: target-encoded category, payment type and hour of day,
    plus flags for late delivery and weekend purchase.
    """
    if score_from < train_before:
        raise ValueError("buyers that were learned from cannot be scored")
    day = F.col("day")
    eligible_orders = (
        first_orders(delivered, tables["customers"])
        .filter((day < train_before) | ((day >= score_from) & (day < score_before)))
        .withColumn("is_training", day < train_before)
    )
    buyers = materialized(_with_first_order_features(eligible_orders, tables))
    base_rate = training_means(buyers, "came_back")["came_back"]
    relative_deviation = F.try_divide(F.col("came_back") - base_rate, F.lit(base_rate))

    features = [F.col("late_flag"), F.weekday(day) >= calendar.SATURDAY.value]
    for column in ("category", "payment_type", "hour"):
        buyers = with_target_encoding(
            buyers, column, relative_deviation, f"{column}_lift", _PRIOR_BUYERS
        )
        features.append(F.log1p(f"{column}_lift"))
    probability = fit_logistic(buyers, features, F.col("came_back"))
    return buyers.filter("not is_training").select(
        BUYER,
        F.col("order_id").alias("first_order_id"),
        "came_back",
        F.round(probability, DECIMALS).alias("repeat_probability"),
    )


def _with_first_order_features(orders: DataFrame, tables: Layer) -> DataFrame:
    """Add each order's first-item `category`, main `payment_type` and purchase `hour`."""
    first_product = F.min_by("product_id", "order_item_id").alias("product_id")
    first_products = tables["order_items"].groupBy("order_id").agg(first_product)
    categories = tables["products"].select(
        "product_id", label_key("product_category_name").alias("category")
    )
    return (
        orders.join(first_products, "order_id", "left")
        .join(main_payment_type(tables["payments"]), "order_id", "left")
        .join(categories, "product_id", "left")
        .withColumn("hour", F.hour("purchase_ts"))
        .drop("product_id", "purchase_ts")
    )
