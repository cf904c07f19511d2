"""Tests for raw layer loads: inserted rows, idempotency and resuming after a failure."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from orderloom.model.raw import ORDER_ITEMS, ORDERS, REVIEWS, SELLERS
from orderloom.plans.bi.stored_sales import StoredDailySales
from orderloom.plans.raw.layer import (
    RawTable,
    order_progress_rank,
    read_raw_layer,
    prepare_staging_batch,
)
from orderloom.plans.raw.load import load_raw_layer
from orderloom.plans.raw.sql import ORDERS_INSERT_MISSING, ORDERS_UPSERT_LATEST
from orderloom.sources.csv_files import PlainDeliveries
from orderloom.sources.inputs import RawTables, read_staging, staging_schema
from orderloom.sources.tables import ConcurrentWriteError
from tests.shop import DELIVERY_FILES, make_stored_tables
from tests.support import (
    assert_same_rows,
    make_df,
    rows,
    sql_rows,
    stopping_at,
    table,
    write_files,
)

COUNT_COLUMNS = (
    "dataset",
    "rows_before",
    "rejected",
    "inserted",
    "skipped",
    "rows_after",
)

FIRST_LOAD_COUNTS = [
    ("category_translation", 1, 0, 1, 1, 2),
    ("customers", 1, 0, 1, 0, 2),
    ("geolocation", 2, 0, 2, 1, 4),
    ("order_items", 1, 0, 2, 1, 3),
    ("orders", 1, 1, 2, 1, 3),
    ("payments", 1, 0, 0, 0, 1),
    ("products", 1, 0, 0, 0, 1),
    ("reviews", 1, 1, 1, 1, 2),
    ("sellers", 1, 0, 0, 0, 1),
]


@pytest.fixture
def deliveries(spark, tmp_path):
    return PlainDeliveries(spark, write_files(tmp_path / "deliveries", DELIVERY_FILES))


def make_staged_orders(spark, *orders):
    """Build a staging batch of delivered orders from (row ID, order ID, purchase date) tuples."""
    staged_rows = [
        (
            row_id,
            datetime(2025, 1, 1),
            order_id,
            "c1",
            "delivered",
            day,
            None,
            None,
            "2025-01-01",
            day,
        )
        for row_id, order_id, day in orders
    ]
    return prepare_staging_batch(
        make_df(spark, staging_schema(ORDERS), staged_rows), ORDERS
    )


def test_interrupted_load_resumes_and_rerun_is_idempotent(spark, deliveries, tmp_path):
    root = f"{tmp_path}/raw"
    stored_tables = make_stored_tables(spark)
    with stopping_at("/orders"):
        load_raw_layer(deliveries, root, "week1", stored_tables)
    assert rows(read_raw_layer(spark, root)["orders"]) == rows(stored_tables["orders"])

    assert (
        rows(load_raw_layer(deliveries, root, "week1", stored_tables), *COUNT_COLUMNS)
        == FIRST_LOAD_COUNTS
    )
    orders = RawTable(spark, root, ORDERS)
    reviews = RawTable(spark, root, REVIEWS)
    assert {status for (status,) in rows(orders.read(), "order_status")} == {
        "delivered"
    }
    assert rows(reviews.read(), "review_id", "review_comment_message")[1] == (
        "r2",
        "too\nlate",
    )
    assert rows(reviews.rejected(), "reject_reason", "source_text") == [
        ("malformed", "r3,o2")
    ]
    ((reason, text),) = rows(orders.rejected(), "reject_reason", "source_text")
    assert reason == "missing:order_purchase_timestamp" and '"soon"' in text

    rerun_report_df = load_raw_layer(deliveries, root, "again", stored_tables)
    unchanged_counts = [
        (dataset, 0, row_count) for dataset, *_, row_count in FIRST_LOAD_COUNTS
    ]
    assert (
        rows(rerun_report_df, "dataset", "inserted", "rows_after") == unchanged_counts
    )
    assert orders.rejected().count() == reviews.rejected().count() == 1


def test_incremental_load_reads_only_new_files_and_keeps_first_record_per_key(
    spark, tmp_path
):
    root = f"{tmp_path}/raw"
    input_dir = tmp_path / "inbox"
    week1_csv = "".join(f"s{i % 100},{i},rio,RJ\n" for i in range(200))
    deliveries = PlainDeliveries(
        spark, write_files(input_dir, {"sellers/week1.csv": week1_csv})
    )
    load_raw_layer(deliveries, root, "week1")
    write_files(input_dir, {"sellers/week2.csv": "s1,7,rio,RJ\ns100,100,rio,RJ\n"})
    report_df = load_raw_layer(deliveries, root, "week2").filter("dataset = 'sellers'")
    assert rows(report_df, *COUNT_COLUMNS) == [("sellers", 100, 0, 1, 1, 101)]
    stored_rows = rows(
        RawTable(spark, root, SELLERS).read(), "seller_zip_code_prefix", "seller_id"
    )
    assert stored_rows == [(i, f"s{i}") for i in range(101)]


def test_load_fails_on_concurrent_write_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    slow_writer, fast_writer = (
        RawTable(spark, str(tmp_path), ORDERS) for _ in range(2)
    )
    batch_df = make_staged_orders(spark, (1, "o1", "2024-01-02"))
    original_append = slow_writer.table.append

    def append_after_concurrent_write(*args):
        fast_writer.insert_missing(batch_df, "quick")
        return original_append(*args)

    monkeypatch.setattr(slow_writer.table, "append", append_after_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        slow_writer.insert_missing(batch_df, "slow")
    assert rows(slow_writer.insert_missing(batch_df, "slow").after, "order_id") == [
        ("o1",)
    ]


def test_reset_overwrites_only_selected_tables_and_only_on_success(
    spark, deliveries, tmp_path
):
    root = f"{tmp_path}/raw"
    stored_tables = make_stored_tables(spark)
    with stopping_at("/reviews"):
        load_raw_layer(deliveries, root, "reload", stored_tables, reset_reviews=True)
    assert rows(read_raw_layer(spark, root)["reviews"], "review_id") == [("r1",)]

    load_raw_layer(deliveries, root, "reload", stored_tables, reset_reviews=True)
    raw = read_raw_layer(spark, root)
    assert rows(raw["reviews"], "review_id", "review_score") == [("r2", 1)]
    assert rows(raw["orders"], "order_id", "order_status")[0] == ("o1", "delivered")

    load_raw_layer(deliveries, root, "reload-all", reset_all=True)
    raw = read_raw_layer(spark, root)
    assert rows(raw["orders"], "order_id", "order_status")[0] == ("o1", "canceled")
    assert rows(raw["sellers"]) == []
    assert RawTable(spark, root, ORDERS).rejected().count() == 1


def test_overlapping_batches_insert_same_rows_as_single_batch(
    spark, awkward_dir, tmp_path
):
    staged_df = read_staging(spark, awkward_dir, ORDERS)
    orders = RawTable(spark, str(tmp_path), ORDERS)
    orders.create_if_missing(RawTables(spark, awkward_dir)["orders"])
    for i, predicate in enumerate(
        ["row_id < 200", "row_id between 100 and 400", "row_id > 300"]
    ):
        orders.insert_missing(
            prepare_staging_batch(staged_df.filter(predicate), ORDERS), f"part{i}"
        )
    expected = sql_rows(awkward_dir, ORDERS_INSERT_MISSING)
    assert_same_rows(
        rows(orders.table.read(), *ORDERS.columns, "source_row_id"), expected
    )
    rejected_df = prepare_staging_batch(staged_df, ORDERS).filter(
        "reject_reason is not null"
    )
    assert rows(orders.rejected(), "source_row_id") == rows(
        rejected_df, "source_row_id"
    )


def test_out_of_order_or_replayed_upserts_never_regress_orders(
    spark, awkward_dir, tmp_path
):
    staged_df = read_staging(spark, awkward_dir, ORDERS)
    orders = RawTable(spark, str(tmp_path), ORDERS)
    orders.create_if_missing(RawTables(spark, awkward_dir)["orders"])
    for i, predicate in enumerate(["row_id >= 300", "row_id < 300", "true"]):
        batch_df = prepare_staging_batch(staged_df.filter(predicate), ORDERS)
        result = orders.upsert(batch_df, f"part{i}", [order_progress_rank()])
    assert rows(result.written) == []
    expected = sql_rows(awkward_dir, ORDERS_UPSERT_LATEST)
    assert_same_rows(rows(orders.read()), [row[:-1] for row in expected])


def test_stored_sales_refresh_is_idempotent_and_writes_only_affected_dates(
    spark, tmp_path
):
    items_df = table(
        spark, ORDER_ITEMS, *[(f"o{i}", 1, "p", "s", None, "10", "1") for i in range(5)]
    )
    orders = RawTable(spark, str(tmp_path), ORDERS)
    orders.create_if_missing(make_stored_tables(spark)["orders"])
    sales = StoredDailySales(spark, f"{tmp_path}/sales")

    def read_sales_rows():
        return rows(
            sales.read(),
            "purchase_date",
            "delivered_orders",
            "gross_sales",
            "refreshed",
        )

    def make_row(day, order_count, refreshed):
        return date(2024, 1, day), order_count, Decimal(11 * order_count), refreshed

    sales.catch_up(orders.table, items_df)
    orders.insert_missing(make_staged_orders(spark, (1, "o2", "2024-01-02")), "monday")
    with stopping_at("sales"):
        sales.catch_up(orders.table, items_df)
    assert read_sales_rows() == [make_row(1, 1, False)]

    with_and_without_items_df = make_staged_orders(
        spark, (2, "o3", "2024-01-02"), (3, "o9", "2024-01-09")
    )
    orders.table.compact("before")
    orders.insert_missing(with_and_without_items_df, "tuesday")
    orders.table.compact("after")
    sales.catch_up(orders.table, items_df)
    sales.catch_up(orders.table, items_df)
    assert read_sales_rows() == [make_row(1, 1, False), make_row(2, 2, True)]
    assert sales.table.rows_of(sales.table.history.changes()[1:]).count() == 1

    redated_df = make_staged_orders(
        spark, (4, "o3", "2024-01-03"), (5, "o2", "2024-01-03")
    )
    orders.upsert(
        redated_df.filter("order_id = 'o3'"), "wednesday", [order_progress_rank()]
    )
    sales.table.compact("tidy")
    sales.catch_up(orders.table, items_df)
    assert read_sales_rows() == [
        make_row(1, 1, False),
        make_row(2, 1, True),
        make_row(3, 1, True),
    ]
    assert sales.table.rows_of(sales.table.history.changes()[-1:]).count() == 2

    orders.upsert(redated_df, "thursday", [order_progress_rank()])
    sales.catch_up(orders.table, items_df)
    assert read_sales_rows() == [make_row(1, 1, False), make_row(3, 2, True)]
