"""Check sketch-based estimates against exact results, within their stated error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

from orderloom.model.raw import RAW
from orderloom.model.spec import STRING
from orderloom.plans.buyers.queries import approx_distinct_buyers
from orderloom.plans.delivery.queries import approx_lead_time_percentiles
from orderloom.plans.raw.queries import raw_layer_drift, raw_layer_snapshot
from orderloom.plans.raw.snapshot import SnapshotStore
from orderloom.plans.raw.sql import RAW_LAYER_LOAD
from orderloom.plans.sql_terms import (
    ORDERS_WITH_DELIVERY_DATE,
    DELIVERED_ORDERS_WITH_CUSTOMER,
    spellings,
)
from tests.support import rows, sql_rows


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_snapshot_profiles_every_raw_column(spark, data_dir):
    column_stats = {
        (tbl, name): stats
        for tbl, name, *stats in rows(raw_layer_snapshot(spark, data_dir))
    }
    for table, spec in RAW.items():
        stored_rows = sql_rows(data_dir, f"SELECT * FROM raw_{table}")
        for index, field in enumerate(spec.fields):
            values = [row[index] for row in stored_rows if row[index] is not None]
            max_length = (
                max(map(len, values), default=None) if field.dtype == STRING else None
            )
            *exact_stats, approx_distinct = column_stats.pop((table, field.name))
            assert exact_stats == [
                len(stored_rows),
                len(stored_rows) - len(values),
                max_length,
            ]
            assert_close_count(approx_distinct, len(set(values)))
    assert not column_stats


def test_snapshot_comparison_detects_column_changes(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))
    large_df = spark.range(500_000)
    snapshots.take(
        {"t": large_df.selectExpr("id", "1 as old", "'a' as name")}, "monday"
    )
    latest_df = snapshots.take(
        {"t": large_df.selectExpr("id", "1 as new", "'ab' as name")}, "friday"
    )
    changes = dict(rows(snapshots.compare("monday", "friday"), "column_name", "change"))
    assert changes == {
        "id": "same",
        "name": "changed",
        "old": "dropped",
        "new": "added",
    }
    assert_close_count(
        dict(rows(latest_df, "column_name", "approx_distinct"))["id"], 500_000
    )


def test_drift_row_counts_match_load_report(spark, awkward_dir):
    drift_df = raw_layer_drift(spark, awkward_dir)
    expected = [
        (name, before, after)
        for name, before, *_, after in sql_rows(awkward_dir, RAW_LAYER_LOAD)
    ]
    assert set(rows(drift_df, "tbl", "row_count_before", "row_count_after")) == set(
        expected
    )


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = f"""
        SELECT spelled, list_sort(list(date_diff('second', purchase, delivery) / 3600))
        FROM {ORDERS_WITH_DELIVERY_DATE} LEFT JOIN {spellings("raw_customers", "customer_state")} USING (customer_id)
        GROUP BY 1"""
    hours_by_state = dict(sql_rows(data_dir, query))
    for state, count, *estimates in approx_lead_time_percentiles(
        spark, data_dir
    ).collect():
        hours = hours_by_state.pop(state)
        assert count == len(hours) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.95), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert hours[min_rank - 1] <= estimate <= hours[max_rank - 1]
    assert not hours_by_state


def test_approx_distinct_buyers_per_day_and_trailing_window(spark, data_dir):
    buyers_by_day = defaultdict(list)
    for day, buyer in sql_rows(
        data_dir,
        f"SELECT purchase_date, customer_unique_id FROM {DELIVERED_ORDERS_WITH_CUSTOMER}",
    ):
        buyers_by_day[day].append(buyer)
    actual = rows(approx_distinct_buyers(spark, data_dir))
    assert [day for day, *_ in actual] == sorted(buyers_by_day)
    for day, order_count, daily_estimate, trailing_estimate in actual:
        window_buyers = {
            buyer
            for lag in range(90)
            for buyer in buyers_by_day.get(day - timedelta(lag), [])
        }
        assert order_count == len(buyers_by_day[day])
        assert_close_count(daily_estimate, len(set(buyers_by_day[day])))
        assert_close_count(trailing_estimate, len(window_buyers))
