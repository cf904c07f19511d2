"""Delivery ETA and late risk models that predict at purchase time.

Lead time is the sum of three stages, each with its own predictors: payment type for approval,
the slowest seller for handling, and destination and season for transit. Target encodings are
computed from training orders only, so a scored order's post-purchase data cannot leak into a
prediction.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.calendar import days_between, seconds_between
from orderloom.functions.labels import label_key
from orderloom.model.spec import Layer
from orderloom.operators.learning import (
    DECIMALS,
    fit_linear,
    fit_logistic,
    training_means,
    with_target_encoding,
)
from orderloom.plans.bi.orders import with_customer, with_lead_time
from orderloom.plans.bi.payments import main_payment_type
from orderloom.plans.delivery.causes import STAGES
from orderloom.plans.geography.positions import with_distance
from orderloom.sources.folders import materialized

_SECONDS_PER_DAY = 86_400


def late_risk(delivered: DataFrame, tables: Layer, cutoff: date) -> DataFrame:
    """Predict `late_probability` for orders placed from `cutoff` on, training on earlier ones."""
    orders = order_features(delivered, tables, cutoff)
    features = [*_lead_time_features(), F.log1p(F.greatest("promised_days", F.lit(0)))]
    probability = fit_logistic(orders, features, F.col("late_flag"))
    return orders.filter("not is_training").select(
        "order_id",
        "late_flag",
        F.round(probability, DECIMALS).alias("late_probability"),
    )


def arrival_window(
    delivered: DataFrame,
    tables: Layer,
    positions: DataFrame,
    cutoff: date,
    coverage: float = 0.9,
) -> DataFrame:
    """Predict the median and `coverage` quantile of lead time for orders placed from `cutoff` on.

    Delays are multiplicative, so the model is fit on a log scale. The two predictions offset its
    estimate by the median and the `coverage` quantile of the training residuals.
    """
    orders = order_features(delivered, tables, cutoff, positions)
    target = F.log1p("lead_time_days")
    features = [*_lead_time_features(), F.sqrt("distance_km"), F.isnull("distance_km")]
    orders = orders.withColumn("estimate", fit_linear(orders, features, target))
    residuals = orders.filter("is_training").select(
        (target - F.col("estimate")).alias("error")
    )
    # Rounding to 0.001 leaves a few thousand distinct values, bounding the percentile's buffer.
    offsets = residuals.agg(F.percentile(F.round("error", 3), [0.5, coverage])).first()[
        0
    ] or [0, 0]
    eta, promise = (
        F.round(F.greatest(F.expm1(F.col("estimate") + offset), F.lit(0.0)), DECIMALS)
        for offset in offsets
    )
    return orders.filter("not is_training").select(
        "order_id",
        "lead_time_days",
        eta.alias("eta_days"),
        promise.alias("promise_days"),
    )


def order_features(
    delivered: DataFrame,
    tables: Layer,
    cutoff: date,
    positions: DataFrame | None = None,
) -> DataFrame:
    """Build features per order delivered before `cutoff` (`is_training`) or placed on/after it."""
    orders = materialized(_base_order_features(delivered, tables, cutoff))
    stage_means = training_means(orders, "approval", "handling", "transit")
    approval_delay, handling_delay, transit_delay = (
        F.col(stage) - mean for stage, mean in stage_means.items()
    )

    seller_features = _seller_features(orders, tables, handling_delay, positions)
    orders = with_target_encoding(
        orders, "payment_type", approval_delay, "payment_delay", prior_rows=10
    )
    orders = with_target_encoding(
        orders, "customer_state", transit_delay, "state_delay", prior_rows=3
    )
    transit_residual = transit_delay - F.col("state_delay")
    orders = with_target_encoding(
        orders, "week_of_year", transit_residual, "season_delay", prior_rows=30
    )
    expected_days = (
        (F.col("payment_delay") + stage_means["approval"])
        + (F.coalesce("seller_delay", F.lit(0)) + stage_means["handling"])
        + F.expm1(F.col("state_delay") + F.col("season_delay") + stage_means["transit"])
    )
    return materialized(
        orders.join(seller_features, "order_id", "left")
        .withColumn("expected_days", F.greatest(expected_days, F.lit(0)))
        .drop(
            *stage_means,
            "payment_type",
            "customer_state",
            "customer_zip_code_prefix",
            "week_of_year",
        )
    )


def _base_order_features(
    delivered: DataFrame, tables: Layer, cutoff: date
) -> DataFrame:
    """Return purchase-time features, labels and, for training orders only, stage durations."""
    is_training = F.to_date("actual_delivery_date") < cutoff
    approval, handling, transit = (
        F.when(is_training, seconds_between(*bounds) / _SECONDS_PER_DAY)
        for bounds in STAGES.values()
    )
    eligible_orders = with_lead_time(delivered).filter(
        is_training | (F.to_date("purchase_ts") >= cutoff)
    )
    orders = eligible_orders.select(
        "order_id",
        "customer_id",
        "lead_time_days",
        "late_flag",
        is_training.alias("is_training"),
        days_between("purchase_ts", "estimated_delivery_date").alias("promised_days"),
        F.weekofyear(F.to_date("purchase_ts")).alias("week_of_year"),
        approval.alias("approval"),
        handling.alias("handling"),
        F.log1p(transit).alias("transit"),
    )
    state_key = label_key("customer_state").alias("customer_state")
    orders_with_location = with_customer(
        orders, tables["customers"], state_key, "customer_zip_code_prefix"
    )
    payment_types = main_payment_type(tables["payments"])
    return orders_with_location.drop("customer_id").join(
        payment_types, "order_id", "left"
    )


def _seller_features(
    orders: DataFrame,
    tables: Layer,
    handling_delay: Column,
    positions: DataFrame | None,
) -> DataFrame:
    """Return the maximum of each seller delay and distance feature per order with items."""
    order_sellers = tables["order_items"].select("order_id", "seller_id").distinct()
    order_cols = (
        "order_id",
        "is_training",
        "handling",
        "customer_state",
        "customer_zip_code_prefix",
    )
    shipments = materialized(order_sellers.join(orders.select(*order_cols), "order_id"))
    sellers = tables["sellers"].withColumn("seller_state", label_key("seller_state"))
    shipments = with_target_encoding(
        shipments, "seller_id", handling_delay, "seller_delay", prior_rows=2
    )
    shipments = shipments.join(sellers, "seller_id", "left")
    features = {
        "seller_delay": F.col("seller_delay"),
        "crosses_states": F.col("seller_state") != F.col("customer_state"),
    }
    if positions is not None:
        shipments = with_distance(shipments, positions)
        features["distance_km"] = F.col("distance_km")
    max_exprs = [F.max(feature).alias(name) for name, feature in features.items()]
    return shipments.groupBy("order_id").agg(*max_exprs)


def _lead_time_features() -> list[Column]:
    feature_cols = (
        "payment_delay",
        "seller_delay",
        "state_delay",
        "season_delay",
        "crosses_states",
    )
    return [F.log1p("expected_days"), *map(F.col, feature_cols)]
