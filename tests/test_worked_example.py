"""Tests on eleven sample orders with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.model.raw import (
    CATEGORY_TRANSLATION,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from orderloom.plans.bi import dashboards, payments, sales
from orderloom.plans.bi.orders import delivered_orders, kpi_summary, timeline
from orderloom.plans.clean.transforms import (
    clean_geolocation,
    clean_orders,
    clean_products,
)
from orderloom.plans.delivery import lateness, lead_times
from orderloom.plans.quality import audits, verification, views
from orderloom.plans.quality.time_rules import (
    HANDOVER,
    PURCHASE,
    REPAIRED,
    TIME_RULES,
    TimeRule,
)
from tests.support import make_df, rows, table

# Purchase, approval, handover and delivery in January 2018. Estimated delivery is always the 10th.
ORDER_TIMESTAMPS = {
    "o01": ("01 23:59", "01 23:59", "02 00:00", "02 00:01"),
    "o02": ("03 10:00", "03 11:00", "04 10:00", "11 00:00"),
    "o03": ("01 10:00", "01 11:00", "02 10:00", "11 00:00:01"),
    "o04": ("02 10:00", "02 09:00", "03 10:00", "05 10:00"),
    "o05": ("02 10:00", "06 10:00", "03 10:00", "05 10:00"),
    "o06": ("02 10:00", "02 11:00", "03 10:00", "01 10:00"),
    "o07": ("02 10:00", None, None, "01 10:00"),
    "o08": ("02 10:00", None, "01 10:00", "06 10:00"),
    "o09": ("02 10:00", "02 11:00", "03 10:00", None),
    "o10": ("02 10:00", None, None, None),
    "o11": ("02 10:00", "06 10:00", None, "04 10:00"),
}


def at(time):
    return time and datetime.fromisoformat(f"2018-01-{time}")


def to_decimals(*amounts):
    return tuple(map(Decimal, amounts))


@pytest.fixture(scope="module")
def orders(spark):
    records = [
        (
            order_id,
            "c",
            "canceled" if order_id == "o10" else "delivered",
            *map(at, times),
            "2018-01-10",
        )
        for order_id, times in ORDER_TIMESTAMPS.items()
    ]
    return table(spark, ORDERS, *records)


@pytest.fixture(scope="module")
def items(spark):
    lines = [
        ("o01", "10", "1"),
        ("o01", "20", "2"),
        ("o03", "5.50", "0.50"),
        ("o04", "99", "9"),
    ]
    lines += [("o09", "7", "0"), ("o10", "50", "5")]
    records = [
        (order, n, "p", "s", None, *amounts)
        for n, (order, *amounts) in enumerate(lines)
    ]
    return table(spark, ORDER_ITEMS, *records)


@pytest.fixture(scope="module")
def paid(spark):
    return table(
        spark,
        PAYMENTS,
        ("o01", 1, "credit_card", 1, "30.99"),
        ("o01", 2, "voucher", 1, "2.01"),
        ("o03", 1, "CREDIT_CARD", 1, "112"),
        ("o04", 1, "boleto", 1, "108"),
        ("o10", 1, "boleto", 1, "55"),
    )


def test_time_rules_use_strict_inequality_and_ignore_nulls(orders):
    actual = rows(views.invalid_orders_time_logic(orders), "order_id", "violation_code")
    assert actual == [
        ("o04", "T1"),
        ("o05", "T2"),
        ("o06", "T3"),
        ("o06", "T4"),
        ("o07", "T4"),
    ]
    assert rows(views.orders_quality_snapshot(orders)) == [
        (11, 4, 7, Decimal("0.3636"))
    ]
    assert rows(audits.earlier_than_purchase(orders)) == [(4, 1, 1, 2, 1)]


def test_custom_rule_detects_handover_before_purchase(orders):
    rules = [
        *TIME_RULES,
        TimeRule("T5", HANDOVER, PURCHASE, "handed over before purchase"),
    ]
    violations = views.invalid_orders_time_logic(orders, rules)
    assert rows(violations.filter("violation_code = 'T5'"), "order_id") == [("o08",)]
    assert views.valid_orders(orders, rules).count() == 6


def test_timestamp_repair_cascades_forward_and_preserves_nulls(orders):
    expected = ORDER_TIMESTAMPS | {
        "o04": ("02 10:00", "02 10:00", "03 10:00", "05 10:00"),
        "o05": ("02 10:00", "06 10:00", "06 10:00", "06 10:00"),
        "o06": ("02 10:00", "02 11:00", "03 10:00", "03 10:00"),
        "o07": ("02 10:00", None, None, "02 10:00"),
    }
    repaired_df = views.orders_repaired(orders)
    actual = rows(repaired_df, "order_id", *REPAIRED.values())
    assert actual == [
        (order_id, *map(at, times[1:])) for order_id, times in expected.items()
    ]

    updated_df = repaired_df.withColumns(
        {event: F.col(fixed) for event, fixed in REPAIRED.items()}
    )
    assert rows(verification.repair_residuals(views.orders_repaired(updated_df))) == [
        (0, 0)
    ]


def test_verification_passes_correct_views_and_flags_faulty_views(orders):
    correct_views = views.build_order_views(orders)
    assert rows(verification.build_verification_summary(orders, correct_views)) == [
        (11, 4, 7, 0, Decimal("0.3636"), 4, 0)
    ]
    faulty_views = correct_views | {
        "valid_orders": correct_views["valid_orders"].dropna(),
        "orders_repaired": orders.withColumns(
            {fixed: F.col(e) for e, fixed in REPAIRED.items()}
        ),
    }
    actual = rows(
        verification.build_verification_summary(orders, faulty_views),
        "diff_should_be_zero",
        "still_bad_after_fix",
    )
    assert actual == [(4, 4)]


def test_lead_time_uses_calendar_days_and_deadline_is_midnight_after_estimate(orders):
    on_time = [
        flag for _, flag in rows(clean_orders(orders), "order_id", "delivered_on_time")
    ]
    assert on_time == [1, 1, 0, 1, 1, 1, 1, 1, None, None, 1]
    timeline_df = timeline(views.valid_orders(orders))
    assert rows(timeline_df, "order_id", "lead_time_days", "late_flag") == [
        ("o01", 1, 0),
        ("o02", 8, 0),
        ("o03", 10, 1),
        ("o08", 4, 0),
        ("o09", None, 0),
        ("o10", None, 0),
        ("o11", 2, 0),
    ]


def test_kpi_summary_and_lead_time_statistics(orders):
    delivered_df = delivered_orders(orders)
    expected_kpis = (11, 11, 4, Decimal("0.3636"), 6, 5, *to_decimals("5.00", "16.67"))
    invalid_ids_df = views.invalid_orders_ids(orders)
    valid_df = views.valid_orders(orders)
    assert rows(kpi_summary(orders, orders, invalid_ids_df, valid_df)) == [
        expected_kpis
    ]
    assert rows(lead_times.lead_time_percentiles(delivered_df)) == [
        (Decimal("5.00"), 4, 8, 9.2)
    ]
    assert rows(lead_times.lead_time_distribution(delivered_df, 5)) == [
        (0, 3),
        (5, 1),
        (10, 1),
    ]


def test_daily_sales(orders, items):
    assert rows(sales.daily_sales(delivered_orders(orders), items)) == [
        (date(2018, 1, 1), 2, *to_decimals("35.50", "3.50", "39.00")),
        (date(2018, 1, 2), 1, *to_decimals("7.00", "0.00", "7.00")),
    ]


def test_payment_mix_groups_case_insensitively_and_rounds_half_up(orders, paid):
    mix_df = payments.payment_mix(
        views.filter_by_orders(paid, views.valid_orders(orders))
    )
    assert list(map(tuple, dashboards.payment_mix_ranked(mix_df).collect())) == [
        ("CREDIT_CARD", 2, *to_decimals("142.99", "50.00", "71.50")),
        ("boleto", 1, *to_decimals("55.00", "25.00", "27.50")),
        ("voucher", 1, *to_decimals("2.01", "25.00", "1.01")),
    ]


def test_reconciles_payments_with_item_totals(items, paid):
    expected_diffs = [("o03", Decimal(106)), ("o09", Decimal(-7))]
    assert (
        rows(audits.economic_consistency(items, paid), "order_id", "diff")
        == expected_diffs
    )
    above_tolerance_df = audits.economic_consistency(items, paid, Decimal(7))
    assert rows(above_tolerance_df, "order_id", "diff") == expected_diffs[:1]


def test_alerts_require_two_consecutive_weeks_above_threshold(spark):
    monday = date(2018, 1, 1)
    late_per_100k = {0: 10_000, 1: 10_001, 2: 11_000, 4: 15_001, 5: 15_000}
    weekly_df = make_df(
        spark,
        "week_start date, delivered_orders bigint, late_orders bigint, late_rate_pct int",
        [
            (monday + timedelta(weeks=n), 100_000, late, 0)
            for n, late in late_per_100k.items()
        ],
    )
    alerts = [row[-2:] for row in rows(lateness.with_alerts(weekly_df))]
    assert alerts == [
        (False, False),
        (False, False),
        (True, False),
        (False, True),
        (True, False),
    ]


def test_geolocation_deduplicates_city_variants_using_lexicographic_min(spark):
    lat_by_city = {
        "São Paulo": 1.0,
        "sao paulo ": 3.0,
        "SAO PAULO": 5.0,
        "Sao Paulo": None,
    }
    points = [(1001, lat, None, city, "SP") for city, lat in lat_by_city.items()]
    deduplicated_df = clean_geolocation(table(spark, GEOLOCATION, *points))
    assert rows(deduplicated_df) == [(1001, "SAO PAULO", "SP", 3.0, None)]


def test_out_of_range_product_measures_become_null(spark):
    records = [
        ("a", "CAMÁ ", 1, 40_000, 200),
        ("b", " cama", 1, -1, 256),
        ("c", None, 1, 1, -1),
    ]
    products = table(spark, PRODUCTS, *records)
    translation = table(
        spark, CATEGORY_TRANSLATION, ("cama", "bedding"), ("Cama", "bed")
    )
    columns = (
        "product_category_name_english",
        "product_description_lenght",
        "product_photos_qty",
    )
    assert rows(clean_products(products, translation), "product_id", *columns) == [
        ("a", "bed", None, 200),
        ("b", None, -1, None),
        ("c", None, 1, None),
    ]
