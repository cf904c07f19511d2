"""Test reports on synthetic orders against hand-computed results, covering ties and boundaries."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate

import pytest

from orderloom.catalog import all_queries
from orderloom.model.raw import RAW
from tests.support import row, rows, write_data_folder

JANUARY, FEBRUARY, APRIL = (date(2024, month, 1) for month in (1, 2, 4))


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query_name, **tables):
        raw_rows = {
            f"raw_{n}": [row(RAW[n], *values) for values in records]
            for n, records in tables.items()
        }
        return rows(
            all_queries()[query_name](spark, write_data_folder(tmp_path, raw_rows))
        )

    return run_report


def order(
    order_id,
    customer_id,
    purchased,
    delivered=None,
    due="12-31",
    approved=None,
    sent=None,
    **status,
):
    """Build an order row for 2024. Timestamps omit the year: MM-DD with an optional time."""
    timestamps = (
        ts and f"2024-{ts}" for ts in (purchased, approved, sent, delivered, due)
    )
    return order_id, customer_id, status.get("status", "delivered"), *timestamps


def make_order_item(
    order_id, item_id, price="1", product="p", seller="s", deadline=None
):
    return (
        order_id,
        item_id,
        product,
        seller,
        deadline and f"2024-{deadline}",
        price,
        "0",
    )


def test_late_order_root_causes_and_owners(report):
    def make_timed_order(
        order_id, customer_id, payment_days, seller, carrier_days, due="01-01"
    ):
        dates = [
            f"01-{1 + day:02d}"
            for day in accumulate((payment_days, seller, carrier_days))
        ]
        return order(order_id, customer_id, "01-01", dates[2], due, *dates[:2])

    tables = {
        # Baseline durations are one day for payment, two for the seller and three for the carrier.
        "orders": [
            *(
                make_timed_order(f"on time {n}", "c", 1, 2, 3, due="01-06")
                for n in range(9)
            ),
            make_timed_order("three-way tie", "c", 2, 3, 4),
            make_timed_order("seller ties with carrier", "c", 1, 9, 10),
            make_timed_order("carrier", "c", 1, 2, 4),
            make_timed_order("unmapped", "nowhere", 5, 2, 3),
            make_timed_order("no customer", "nobody", 5, 2, 3),
            order("unrecorded", "nowhere", "01-01", "01-02 00:00:01", "01-01"),
        ],
        "customers": [("c", "u", 1), ("nowhere", "v", 2)],
        "geolocation": [(1,), (1,)],
        "order_items": [
            make_order_item(
                "seller ties with carrier", n, seller=seller, deadline=deadline
            )
            for n, (seller, deadline) in enumerate(
                [("a", None), ("c", "01-03"), ("b", "01-03")]
            )
        ],
    }
    assert report("late_order_root_cause", **tables) == [
        ("carrier", "Carrier", 86_400),
        ("no customer", "Address", None),
        ("seller ties with carrier", "Seller", 7 * 86_400),
        ("three-way tie", "Payment", 86_400),
        ("unmapped", "Address", None),
        ("unrecorded", "System", None),
    ]
    (queue_entry,) = report("extreme_late_review_queue", **tables)
    assert queue_entry[3:] == ("Seller", "b", date(2024, 1, 22), date(2024, 1, 29))


def test_state_promise_backtest(report):
    # The 90-day lookback for April starts on 2 January. Nine of ten lead times are at most 8 days.
    history = [order(f"h{n}", "c", "01-02", f"01-{2 + n:02d}") for n in range(9)]
    actual = report(
        "state_promise_backtest",
        orders=[
            *history,
            order("last day of history", "d", "01-02", "03-31 23:59:59"),
            order("too early", "c", "01-01", "01-01 23:59:59"),
            order("too late", "c", "01-01", "04-01"),
            order("just kept", "c", "04-01", "04-09 23:59:59"),
            order("missed", "d", "04-01 23:59:59", "04-10"),
            order("stateless", "nobody", "04-01", "04-30"),
        ],
        customers=[("c", "u", 1, "rio", "rj "), ("d", "v", 1, "rio", "RJ")],
    )
    assert actual == [
        (None, APRIL, 1, 0, None, None),
        ("RJ", JANUARY, 12, 0, None, None),
        ("RJ", APRIL, 2, 10, 8, 1),
    ]


def test_seller_scorecard(report):
    actual = report(
        "seller_delivery_scorecard",
        orders=[
            order("shared", "c", "01-01", "01-11", due="01-10", sent="01-03"),
            order("late", "c", "01-01", "01-21 00:00:01", due="01-20"),
            order("untimed", "c", "01-01", sent="01-09"),
        ],
        order_items=[
            make_order_item("shared", 1, "10", seller="a", deadline="01-05"),
            make_order_item("shared", 2, "-1", seller="a", deadline="01-02 23:59:59"),
            make_order_item("shared", 3, "5", seller="A", deadline="01-03"),
            make_order_item("late", 1, "2", seller="a", deadline="01-01"),
            make_order_item("untimed", 1, "7", seller="b"),
        ],
    )
    assert actual == [
        ("A", 1, 5, 1, 0, 0, 10),
        ("a", 3, 11, 2, 1, 1, 19),
        ("b", 1, 7, 1, 0, 0, None),
    ]


def test_cohort_retention_revenue(report):
    actual = report(
        "cohort_retention_revenue",
        orders=[
            order("u1", "c", "01-31 23:59:59"),
            order("u2", "d", "02-01"),
            order("u3", "d", "02-29"),
            order("v1", "e", "01-01"),
            order("v2", "e", "04-01"),
            order("w0", "f", "01-01", status="canceled"),
            order("w1", "f", "02-01"),
            order("anonymous", "g", "01-01"),
        ],
        customers=[("c", "u"), ("d", "u"), ("e", "v"), ("f", "w"), ("g", None)],
        order_items=[
            make_order_item("u1", 1, "0.01"),
            make_order_item("u2", 1, "-0.04"),
            make_order_item("anonymous", 1, "9"),
        ],
    )
    assert actual == [
        (JANUARY, 0, 2, 2, Decimal("0.01"), Decimal("0.01")),
        (JANUARY, 1, 2, 1, Decimal("-0.04"), Decimal("-0.02")),
        (JANUARY, 3, 2, 1, 0, Decimal("-0.02")),
        (FEBRUARY, 0, 1, 1, 0, 0),
    ]


def test_retention_nudge_schedule(report):
    # Each first order is delivered on 1 January, so messages go out on the 8th, 15th and 31st.
    reorder_times = {
        "before": "01-07 23:59:59",
        "first day": "01-08",
        "last day": "01-14",
    }
    reorder_times |= {"next": "01-15", "same second": "01-01"}
    actual = report(
        "retention_nudge_schedule",
        orders=[
            *(order(buyer, buyer, "01-01", "01-01") for buyer in reorder_times),
            *(
                order(f"{b} again", b, ts, status="canceled")
                for b, ts in reorder_times.items()
            ),
        ],
        customers=[(buyer, buyer) for buyer in reorder_times],
    )
    assert [
        (buyer, send_date.day, converted)
        for buyer, _, _, send_date, converted in actual
    ] == [
        ("first day", 8, True),
        ("last day", 8, True),
        ("next", 8, False),
        ("next", 15, True),
        *(("same second", day, False) for day in (8, 15, 31)),
    ]


def test_cross_sell(report):
    baskets = [
        ("u", "01-01", "ab"),
        ("u", "01-02", "c"),
        ("u", "01-03", "A"),
        ("v", "01-01", "a"),
    ]
    baskets += [("v", "01-01", "b"), ("v", "01-02", "cx"), ("w", "01-01", "a")]
    actual = report(
        "category_cross_sell",
        orders=[
            order(f"o{n}", buyer, day) for n, (buyer, day, _) in enumerate(baskets)
        ],
        customers=[(buyer, buyer) for buyer in "uvw"],
        order_items=[
            make_order_item(f"o{n}", item_id, product=product)
            for n, (_, _, products) in enumerate(baskets)
            for item_id, product in enumerate(products)
        ],
        products=[("a", "art"), ("A", "ART "), ("b", "bed"), ("c", "car"), ("x", None)],
    )
    assert actual == [
        ("ART ", "ART ", 1, 3, Decimal("33.33"), 2),
        ("ART ", "car", 2, 3, Decimal("66.67"), 1),
        ("bed", "ART ", 1, 2, 50, 2),
        ("bed", "car", 2, 2, 100, 1),
        ("car", "ART ", 1, 2, 50, 1),
    ]


def test_payment_friction(report):
    actual = report(
        "payment_type_friction",
        orders=[
            order("tie", "c", "01-01", "01-03", due="01-01", approved="01-01 00:00:30"),
            order("largest", "c", "01-31 23:00:00", approved="01-31 23:02:00"),
            order("unapproved", "c", "01-01", "01-02", due="01-01"),
            order("unpaid", "c", "01-01"),
        ],
        payments=[
            ("tie", 3, "voucher", 1, "5"),
            ("tie", 2, "boleto", 1, "5"),
            ("largest", 1, "voucher", 1, "5"),
            ("largest", 2, "BOLETO ", 1, "5.01"),
            ("unapproved", 1, "voucher", 1, "0"),
        ],
    )
    assert actual == [
        (JANUARY, "BOLETO ", 2, Decimal("66.67"), 50, 1.25),
        (JANUARY, "voucher", 1, Decimal("33.33"), 0, None),
    ]


def test_peak_weeks(report):
    # The median is five orders. Six is exactly 1.2 times that, so it is not a peak; seven is. The
    # last week is more than 91 days from all others, so its median is its own order count.
    orders_per_week = {0: 5, 1: 5, 2: 5, 3: 6, 4: 7, 18: 50}
    orders = [
        order(
            f"{week}.{n}",
            "c",
            f"{JANUARY + timedelta(weeks=week, days=6 * (n % 2)):%m-%d}",
        )
        for week, order_count in orders_per_week.items()
        for n in range(order_count)
    ]
    payments = [("4.0", 1, "PIX", 1, "1"), ("4.1", 1, "boleto", 1, "1")]
    actual = report("peak_week_instant_payments", orders=orders, payments=payments)
    assert [record[:5] for record in actual] == [
        ("other", "all", 5, 71, 100),
        ("other", "not_instant", 5, 71, 100),
        ("peak", "all", 1, 7, 100),
        ("peak", "instant", 1, 1, Decimal("14.29")),
        ("peak", "not_instant", 1, 6, Decimal("85.71")),
    ]
