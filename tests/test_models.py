"""Tests for model predictions: row coverage, out-of-time accuracy and data leakage."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.plans.bi.orders import delivered_orders
from orderloom.plans.buyers.sql import CATEGORY_PURCHASES
from orderloom.plans.geography.positions import prefix_positions
from orderloom.plans.models import arrival, queries, repeat_purchase
from orderloom.plans.models.queries import CUTOFF
from orderloom.plans.quality.time_rules import PURCHASE, REPAIRED
from orderloom.plans.sql_terms import (
    ORDERS_WITH_DELIVERY_DATE,
    DELIVERED_ORDERS_WITH_CUSTOMER,
)
from orderloom.sources.inputs import RawTables
from tests.brute_force import area_under_roc
from tests.support import assert_same_rows, rows, sql_rows

SCORED_ORDERS_FROM_CLAUSE = (
    f"FROM {ORDERS_WITH_DELIVERY_DATE} WHERE purchase >= '{CUTOFF}'"
)

NEW_BUYERS_SQL = f"""
    SELECT customer_unique_id, order_id,
        EXISTS (SELECT 1 FROM {DELIVERED_ORDERS_WITH_CUSTOMER} n WHERE n.customer_unique_id = f.customer_unique_id
                AND n.order_id <> f.order_id AND n.purchase_date - f.purchase_date <= 90)::INT
    FROM (SELECT * FROM {DELIVERED_ORDERS_WITH_CUSTOMER} QUALIFY
          row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchase, order_id) = 1) f
    WHERE purchase_date BETWEEN '2024-07-01' AND '2024-09-30'"""


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, data_root):
    """Return a data directory and whether its dataset is large enough to evaluate accuracy."""
    if request.param == "large":
        return f"{data_root}/sf0.1", True
    return request.getfixturevalue(f"{request.param}_dir"), False


def test_late_risk(spark, folder):
    data_dir, is_large = folder
    predictions = rows(queries.late_delivery_risk_model(spark, data_dir))
    ground_truth = sql_rows(
        data_dir, f"SELECT order_id, late_flag {SCORED_ORDERS_FROM_CLAUSE}"
    )
    assert_same_rows([row[:2] for row in predictions], ground_truth)
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    if is_large:
        _, labels, probabilities = zip(*predictions, strict=True)
        assert area_under_roc(labels, probabilities) >= 0.8
        assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.01)


def test_arrival_window(spark, folder):
    data_dir, is_large = folder
    predictions = rows(queries.delivery_eta_model(spark, data_dir))
    ground_truth = sql_rows(
        data_dir, f"SELECT order_id, lead_time_days {SCORED_ORDERS_FROM_CLAUSE}"
    )
    assert_same_rows([row[:2] for row in predictions], ground_truth)
    assert all(0 <= eta <= promised_days for *_, eta, promised_days in predictions)
    if is_large:
        actual_days, eta, promised_days = np.array([row[1:] for row in predictions]).T
        baseline_sql = f"SELECT median(lead_time_days) FROM {ORDERS_WITH_DELIVERY_DATE} WHERE delivery < '{CUTOFF}'"
        ((median,),) = sql_rows(data_dir, baseline_sql)
        assert abs(actual_days - eta).mean() <= 0.7 * abs(actual_days - median).mean()
        assert 0.87 <= (actual_days <= promised_days).mean() <= 0.93


def test_repeat_purchase(spark, folder):
    data_dir, is_large = folder
    predictions = rows(queries.repeat_purchase_model(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in predictions], sql_rows(data_dir, NEW_BUYERS_SQL)
    )
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    if is_large:
        *_, labels, probabilities = zip(*predictions, strict=True)
        assert area_under_roc(labels, probabilities) >= 0.7


def test_next_category_recommendations(spark, folder):
    data_dir, is_large = folder
    train_categories = defaultdict(set)
    holdout_categories = defaultdict(set)
    for buyer, purchase_ts, category in sql_rows(data_dir, CATEGORY_PURCHASES):
        (train_categories if purchase_ts.date() < CUTOFF else holdout_categories)[
            buyer
        ].add(category)
    buyer_counts = Counter(
        category for purchased in train_categories.values() for category in purchased
    )

    recommended = defaultdict(list)
    for buyer, rank, category in rows(
        queries.next_category_recommendations(spark, data_dir)
    ):
        recommended[buyer].append(category)
        assert rank == len(recommended[buyer]) <= 3 and buyer in train_categories
    hits = best_seller_hits = 0
    best_sellers = [category for category, _ in buyer_counts.most_common()]
    for buyer, purchased in train_categories.items():
        eligible = [category for category in best_sellers if category not in purchased]
        assert (
            len(set(recommended[buyer]) & set(eligible))
            == len(recommended[buyer])
            == len(eligible[:3])
        )
        hits += bool(holdout_categories[buyer] & set(recommended[buyer]))
        best_seller_hits += bool(holdout_categories[buyer] & set(eligible[:3]))
    if is_large:
        assert hits >= 1.5 * best_seller_hits > 0


def test_arrival_predictions_ignore_post_purchase_data(spark, sample_dir):
    raw = dict(RawTables(spark, sample_dir))
    is_scored = F.to_date(PURCHASE) >= CUTOFF
    delay = F.when(is_scored, F.expr("INTERVAL 9 DAYS")).otherwise(
        F.expr("INTERVAL 0 DAYS")
    )
    valid_df = raw["orders"].join(
        delivered_orders(raw["orders"]), "order_id", "left_semi"
    )
    delayed_df = valid_df.withColumns(
        {name: F.col(name) + delay * i for i, name in enumerate(REPAIRED, 1)}
    )
    items_without_limits_df = raw["order_items"].drop("shipping_limit_date")
    perturbed = raw | {"orders": delayed_df, "order_items": items_without_limits_df}
    positions_df = prefix_positions(raw["geolocation"])

    def predict(tables):
        delivered_df = delivered_orders(tables["orders"])
        risk_df = arrival.late_risk(delivered_df, tables, CUTOFF)
        window_df = arrival.arrival_window(delivered_df, tables, positions_df, CUTOFF)
        return (
            risk_df.join(window_df, "order_id")
            .drop("late_flag", "lead_time_days")
            .collect()
        )

    assert_same_rows(predict(perturbed), predict(raw))


def test_repeat_predictions_ignore_subsequent_orders_of_scored_buyers(
    spark, sample_dir
):
    raw = RawTables(spark, sample_dir)
    period_bounds = date(2024, 4, 1), CUTOFF, date(2024, 10, 1)
    delivered_df = delivered_orders(raw["orders"])
    scored_df = repeat_purchase.repeat_probability(delivered_df, raw, *period_bounds)
    repeat_orders_df = (
        delivered_df.join(raw["customers"], "customer_id")
        .join(scored_df, "customer_unique_id")
        .filter("order_id != first_order_id")
    )
    remaining_df = delivered_df.join(repeat_orders_df, "order_id", "left_anti")
    rescored_df = repeat_purchase.repeat_probability(remaining_df, raw, *period_bounds)
    assert set(rows(scored_df, "came_back")) == {(0,), (1,)}
    assert set(rows(rescored_df, "came_back")) == {(0,)}
    assert_same_rows(
        rescored_df.drop("came_back").collect(), scored_df.drop("came_back").collect()
    )
