"""Entry points that train on a data directory's earlier orders and score its later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.plans.bi.orders import delivered_orders
from orderloom.plans.buyers.cross_sell import category_purchases
from orderloom.plans.geography.positions import prefix_positions
from orderloom.plans.models import arrival, next_category, repeat_purchase
from orderloom.sources.inputs import RawTables

# Models are trained on data available before this date.
CUTOFF = date(2024, 7, 1)


def late_delivery_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the predicted late probability and actual outcome for orders from the cutoff on."""
    raw = RawTables(spark, data_dir)
    return arrival.late_risk(delivered_orders(raw["orders"]), raw, cutoff)


def delivery_eta_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the predicted (p50 and p90) and actual lead times for orders from the cutoff on."""
    raw = RawTables(spark, data_dir)
    positions = prefix_positions(raw["geolocation"])
    return arrival.arrival_window(
        delivered_orders(raw["orders"]), raw, positions, cutoff
    )


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2024, 4, 1),
    score_from: date = CUTOFF,
    score_before: date = date(2024, 10, 1),
) -> DataFrame:
    """Return the 90-day repeat purchase probability and actual outcome for a quarter's new buyers.

    The training period ends a quarter before scoring starts, so all labels are known by then.
    """
    raw = RawTables(spark, data_dir)
    return repeat_purchase.repeat_probability(
        delivered_orders(raw["orders"]), raw, train_before, score_from, score_before
    )


def next_category_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend three new categories to each buyer, based on purchases before the cutoff."""
    raw = RawTables(spark, data_dir)
    training_orders = delivered_orders(raw["orders"]).filter(
        F.to_date("purchase_ts") < cutoff
    )
    purchases = category_purchases(
        training_orders, raw["customers"], raw["order_items"], raw["products"]
    )
    return next_category.recommend(purchases)
