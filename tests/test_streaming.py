"""Test streams with rows split randomly across micro-batches and with injected failures.

Each result must still match the reference SQL run over the full dataset.
"""

import os
import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from orderloom.cli import main
from orderloom.model.raw import KEYED_TABLES, ORDER_ITEMS, ORDERS, REVIEWS
from orderloom.plans.raw.layer import RawTable
from orderloom.plans.raw.load import build_delivery_load_report
from orderloom.plans.raw.sql import missing_rows_sql, identity
from orderloom.plans.sql_terms import accepted, data_records_sql
from orderloom.sources.folders import create_file_stream_reader
from orderloom.sources.inputs import RawTables, split_by_arrival, land, read_csv_records
from orderloom.streaming import ingest, sql
from orderloom.streaming.reports import LiveBalances, LiveDailySales, LiveLateAlerts
from orderloom.streaming.runner import await_queries
from tests.shop import DELIVERY_FILES
from tests.support import (
    TABLE_SCHEMAS,
    make_arrow_table,
    assert_same_rows,
    row,
    rows,
    rows_scanned,
    sql_rows,
    stopping_at,
    table,
    write_files,
)

NUM_BATCHES = 3


class BatchFeeder:
    """Write a table's rows in random order to a stream source directory, one batch at a time."""

    def __init__(self, spark, data_dir, name, folder):
        self.rows = pq.read_table(f"{data_dir}/{name}.parquet")
        self.order = random.Random(name).sample(range(len(self.rows)), len(self.rows))
        self.folder = folder / name
        self.folder.mkdir()
        self.stream = (
            create_file_stream_reader(spark)
            .schema(TABLE_SCHEMAS[name])
            .parquet(str(self.folder))
        )

    def release(self, batch_id):
        path = self.folder / f"_{batch_id}.parquet"
        pq.write_table(self.rows.take(self.order[batch_id::NUM_BATCHES]), path)
        # Backdate each file's modification time to a month before the previous file's.
        os.utime(path, (0, (1000 - 30 * batch_id) * 86_400))
        path.rename(self.folder / f"{batch_id}.parquet")


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    return lambda name: BatchFeeder(spark, awkward_dir, name, tmp_path)


@pytest.fixture
def expected(awkward_dir):
    return lambda statement: sql_rows(awkward_dir, statement)


def run_with_crashes(start_query, table_name, *feeders):
    """Run three batches, crashing the second before its table commit and the third just after."""
    for batch_id in range(NUM_BATCHES):
        for feeder in feeders:
            feeder.release(batch_id)
        if batch_id:
            with stopping_at(table_name, after_publishing=batch_id == 2):
                await_queries(start_query())
        await_queries(start_query())


def test_daily_sales_count_each_order_once(
    spark, awkward_dir, feed, expected, tmp_path
):
    items = feed("raw_order_items")
    orders_df = RawTables(spark, awkward_dir)["orders"]
    sales = LiveDailySales(spark, f"{tmp_path}/out")
    run_with_crashes(lambda: sales.start(items.stream, orders_df), "daily_sales", items)
    assert_same_rows(sales.read().collect(), expected(sql.STREAM_DAILY_SALES))


def test_sales_batch_prunes_order_log_by_date(spark, tmp_path):
    days = [str(date(2024, 1, 1 + n)) for n in range(11)]
    orders_df = table(
        spark, ORDERS, *[(d, "c", "delivered", d, None, None, None, d) for d in days]
    )
    (tmp_path / "items").mkdir()
    for n in range(10):
        item_rows = [
            row(ORDER_ITEMS, day, n, "p", "s", None, "1", "0")
            for day in days[n : n + 2]
        ]
        pq.write_table(
            make_arrow_table(ORDER_ITEMS.schema, item_rows),
            tmp_path / f"items/{n}.parquet",
        )
        os.utime(tmp_path / f"items/{n}.parquet", (0, 60 + n))
    items_df = (
        create_file_stream_reader(spark, 1)
        .schema(ORDER_ITEMS.schema)
        .parquet(f"{tmp_path}/items")
    )
    sales = LiveDailySales(spark, f"{tmp_path}/out")
    await_queries(sales.start(items_df, orders_df))

    assert [count for (count,) in rows(sales.read(), "delivered_orders")] == [1] * 11
    log = sales.order_log
    prior_dfs = [
        sales.logged_before(batch.tag, log.rows_of([batch]))
        for batch in log.history.changes()
    ]
    assert [*map(rows_scanned, prior_dfs[1:])] == [2] * 9


def test_late_alerts_are_updated_when_earlier_weeks_change(
    spark, feed, expected, tmp_path
):
    orders = feed("raw_orders")
    alerts = LiveLateAlerts(spark, f"{tmp_path}/out")
    run_with_crashes(lambda: alerts.start(orders.stream), "weekly_late_alerts", orders)
    assert_same_rows(alerts.read().collect(), expected(sql.STREAM_WEEKLY_LATE_ALERTS))


def test_balances_are_independent_of_arrival_order(spark, feed, expected, tmp_path):
    items = feed("raw_order_items")
    payments = feed("raw_payments")
    balances = LiveBalances(spark, f"{tmp_path}/out")
    run_with_crashes(
        lambda: balances.start(items.stream, payments.stream),
        "balances",
        items,
        payments,
    )
    assert_same_rows(
        balances.read().collect(), expected(sql.STREAM_PAYMENT_RECONCILIATION)
    )


def test_upsert_keeps_latest_review(spark, awkward_dir, feed, expected, tmp_path):
    exports = feed("staging_reviews")
    reviews = RawTable(spark, f"{tmp_path}/out", REVIEWS)
    reviews.create_if_missing(RawTables(spark, awkward_dir)["reviews"])

    def start_query():
        return ingest.upsert_latest_reviews(
            exports.stream, reviews, f"{tmp_path}/checkpoint"
        )

    run_with_crashes(start_query, "/reviews", exports)
    actual = rows(reviews.table.read(), *REVIEWS.columns, "source_row_id")
    assert_same_rows(actual, expected(sql.STREAM_LATEST_REVIEWS))
    assert reviews.intake.read().agg({"records": "sum"}).first()[0] == len(exports.rows)
    assert reviews.rejected().filter("reject_reason is not null").count() > 0


def test_each_staged_order_is_routed_exactly_once(spark, feed, expected, tmp_path):
    exports = feed("staging_orders")
    root = tmp_path / "out"
    for batch_id in range(NUM_BATCHES):
        exports.release(batch_id)
        await_queries(ingest.route_orders(exports.stream, str(root)))
        if batch_id == 1:
            # Simulate a crash between writing the batch and committing it to the checkpoint.
            for commit_file in root.glob("checkpoint/commits/*1*"):
                commit_file.unlink()
    routed_df = ingest.read_routed_orders(spark, str(root))
    actual = rows(routed_df, "row_id", "order_id", "route", "violation_codes")
    assert_same_rows(actual, expected(sql.STREAM_TIME_LOGIC_QUARANTINE))
    assert len(list(root.glob("orders/route=*"))) == 3


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_each_key_is_loaded_from_its_earliest_delivery(
    spark, awkward_dir, expected, tmp_path, files_per_batch
):
    shuffled_df = read_csv_records(spark, awkward_dir).repartition(2, "record_text")
    deliveries = land(
        spark,
        split_by_arrival(shuffled_df).values(),
        str(tmp_path),
        "all",
        KEYED_TABLES,
    )
    root = f"{tmp_path}/raw"
    stored = RawTables(spark, awkward_dir)
    with stopping_at("/orders", after_publishing=True):
        await_queries(
            *ingest.load_deliveries(deliveries, root, stored, None, files_per_batch)
        )
    await_queries(
        *ingest.load_deliveries(deliveries, root, stored, None, files_per_batch)
    )

    assert_same_rows(
        build_delivery_load_report(spark, root).collect(), expected(sql.STREAM_RAW_LOAD)
    )
    for spec in (ORDERS, REVIEWS):
        new_rows_sql = missing_rows_sql(accepted(data_records_sql(spec), spec), spec)
        first_arrivals = expected(
            f"SELECT {identity(spec, 'b')[0]}, min(arrived_at) FROM {new_rows_sql} GROUP BY 1"
        )
        loaded_df = (
            RawTable(spark, root, spec).table.read().filter("arrived_at is not null")
        )
        assert_same_rows(rows(loaded_df, *spec.key, "arrived_at"), first_arrivals)


def test_cli_stream_ingests_plain_csv_files(spark, tmp_path):
    deliveries = write_files(tmp_path / "in", DELIVERY_FILES)
    output = f"{tmp_path}/ledger"
    main(
        [
            "stream",
            "--deliveries",
            deliveries,
            "--warehouse",
            str(tmp_path),
            "--output",
            output,
        ]
    )
    assert rows(spark.read.parquet(output).drop("arrived_at")) == [
        ("category_translation", 2, 0, 2, 0),
        ("customers", 1, 0, 1, 0),
        ("order_items", 3, 0, 2, 1),
        ("orders", 4, 1, 3, 0),
        ("reviews", 3, 1, 1, 1),
    ]


def test_query_failure_is_detected_while_other_queries_are_active(
    spark, feed, tmp_path
):
    orders = feed("raw_orders")
    exports = feed("staging_orders")
    healthy_query = ingest.route_orders(
        exports.stream, f"{tmp_path}/routes", interval="1 second"
    )
    with stopping_at("weekly_late_alerts"):
        failing_query = LiveLateAlerts(spark, f"{tmp_path}/out").start(
            orders.stream, "1 second"
        )
        orders.release(0)
        await_queries(healthy_query, failing_query)
    assert not healthy_query.isActive
