"""Check experiment readouts against NumPy and a known treatment effect in synthetic orders."""

from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.plans.buyers import experiments
from orderloom.plans.buyers.queries import promotion_experiment_readout
from orderloom.plans.sql_terms import DELIVERED_ORDERS_WITH_CUSTOMER, label
from tests.support import assert_same_rows, rows, run_sql

OUTCOMES_SQL = f"""
    WITH enrolled AS (
        SELECT * FROM experiment_assignments WHERE customer_unique_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY experiment, customer_unique_id ORDER BY assigned_at, assignment_id) = 1),
    bought AS (
        SELECT *,
            (SELECT sum(price + freight_value) FROM raw_order_items WHERE order_id = o.order_id)
                AS gross,
            (SELECT {label("payment_type")} FROM raw_payments WHERE order_id = o.order_id
             ORDER BY payment_value DESC, payment_sequential LIMIT 1) AS paid_by
        FROM {DELIVERED_ORDERS_WITH_CUSTOMER} o)
    SELECT experiment, arm, 1 AS buyers, count(order_id) AS orders, least(orders, 1) AS returned,
        coalesce(sum(gross), 0) AS revenue, coalesce(sum(late_flag), 0) AS late_orders,
        count(paid_by) AS paid_orders, count(*) FILTER (paid_by LIKE '%_card') AS instant_orders
    FROM enrolled e LEFT JOIN bought b ON b.customer_unique_id = e.customer_unique_id
        AND purchase > assigned_at AND purchase <= assigned_at + INTERVAL 90 DAY
    GROUP BY experiment, arm, e.customer_unique_id"""

LAUNCH = datetime(2024, 3, 1)


def ratio_and_variance(buyers, numerator, denominator):
    y, x = (
        np.array([buyer[name] for buyer in buyers], float)
        for name in (numerator, denominator)
    )
    if not x.any():
        return None, None
    ratio = y.sum() / x.sum()
    return ratio, np.var((y - ratio * x) / x.mean(), ddof=1) / len(buyers)


def test_readout_matches_numpy(spark, data_dir):
    columns, outcomes = run_sql(data_dir, OUTCOMES_SQL)
    arms = defaultdict(list)
    for outcome in outcomes:
        arms[outcome[:2]].append(dict(zip(columns, outcome, strict=True)))

    actual = promotion_experiment_readout(spark, data_dir).collect()
    assert len(actual) == 4 * len(arms)
    for row in actual:
        arm_buyers = arms[row.experiment, row.arm]
        control_buyers = arms.get((row.experiment, "control"))
        value, variance = ratio_and_variance(
            arm_buyers, *experiments.METRICS[row.metric]
        )
        assert (row.buyers, row.value) == pytest.approx((len(arm_buyers), value))
        if row.arm == "control" or not control_buyers:
            assert (row.lift, row.significant) == (None, False)
            continue
        control_value, control_variance = ratio_and_variance(
            control_buyers, *experiments.METRICS[row.metric]
        )
        lift = value - control_value
        margin = 1.959964 * (control_variance + variance) ** 0.5
        assert (row.control_value, row.lift) == pytest.approx((control_value, lift))
        assert (row.ci_low, row.ci_high) == pytest.approx(
            (lift - margin, lift + margin), rel=1e-5
        )
        assert row.significant == (abs(lift) > margin)


def test_readout_recovers_known_effect_and_ignores_orders_outside_window(spark):
    buyers_df = spark.range(40_000).selectExpr(
        "id", "string(id) as customer_id", "string(id) as customer_unique_id"
    )
    placebo_df = experiments.placebo_assignments(buyers_df, LAUNCH)
    arm = F.expr("if(customer_unique_id % 2 = 0, 'control', '5%')")
    coupon_df = placebo_df.withColumns({"experiment": F.lit("coupon"), "arm": arm})
    prelaunch_df = coupon_df.withColumns(
        {
            "arm": F.lit("control"),
            "assigned_at": F.expr("assigned_at - interval 30 days"),
        }
    )

    def make_orders(condition, delay):
        return buyers_df.filter(condition).selectExpr(
            f"id || '{delay}' as order_id",
            "customer_id",
            f"timestamp_ntz '{LAUNCH}' + interval {delay} as purchase_ts",
            "int(pmod(hash(id, 1), 100) < 8) as late_flag",
        )

    def compute_readout(delivered_df):
        items_df = delivered_df.selectExpr(
            "order_id", "10.00 as price", "0.00 as freight_value"
        )
        payments_df = delivered_df.selectExpr(
            "order_id",
            "1 as payment_sequential",
            "'pix' as payment_type",
            "10.00 as payment_value",
        )
        enrolled_df = experiments.enrolments(
            placebo_df.union(coupon_df).union(prelaunch_df), start=LAUNCH
        )
        outcomes_df = experiments.buyer_outcomes(
            enrolled_df, delivered_df, buyers_df, items_df, payments_df, 30
        )
        return experiments.readout(outcomes_df, confidence=0.999)

    in_window_df = make_orders("pmod(xxhash64(id), 100) < 3 + 3 * (id % 2)", "30 days")
    readout_rows = compute_readout(in_window_df).collect()
    effects = {row.metric: row for row in readout_rows if row.significant}
    assert {(row.experiment, row.arm) for row in effects.values()} == {("coupon", "5%")}
    assert effects.keys() == {"repeat_rate", "revenue_per_buyer"}
    assert effects["repeat_rate"].ci_low < 0.03 < effects["repeat_rate"].ci_high

    out_of_window_df = make_orders("id % 2 = 1", "0 seconds").union(
        make_orders("id % 2 = 1", "2592001 seconds")
    )
    assert_same_rows(
        rows(compute_readout(in_window_df.union(out_of_window_df))), readout_rows
    )
