"""Report tables kept up to date by streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.calendar import month_start
from orderloom.functions.rules import flag
from orderloom.plans.bi.orders import delivered_orders
from orderloom.plans.bi.sales import AMOUNTS, order_sales
from orderloom.plans.bi.stored_sales import StoredDailySales
from orderloom.plans.delivery.lateness import weekly_late_rates, with_alerts
from orderloom.plans.quality.audits import order_balances
from orderloom.plans.quality.views import filter_by_orders
from orderloom.sources.folders import new_run_id
from orderloom.sources.tables import Table
from orderloom.streaming.runner import start_aggregation_query, start_foreach_batch


class LiveDailySales:
    """Daily sales from a stream of items and a static table of orders.

    Each batch is aggregated per order and appended to a log, which later batches check to avoid
    double-counting orders. The log is partitioned by purchase month and sorted by date, so each
    batch reads and writes only the affected dates.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.checkpoint = f"{root}/checkpoint"
        self.days = StoredDailySales(spark, f"{root}/daily_sales")
        amounts_ddl = ", ".join(f"{name} decimal(28,2)" for name in AMOUNTS)
        schema = f"order_id string, purchase_date date, {amounts_ddl}, month date"
        self.order_log = Table(spark, f"{root}/order_log", schema, partition_by="month")
        self.dates = Table(
            spark, f"{root}/order_dates", "order_id string, purchase_date date"
        )

    def start(
        self, items: DataFrame, orders: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. The purchase date lookup for delivered orders is built once, up front."""
        purchase_date = F.to_date("purchase_ts").alias("purchase_date")
        self.dates.replace(
            delivered_orders(orders).select("order_id", purchase_date), new_run_id()
        )
        order_dates = self.dates.read().withColumn(
            "month", month_start("purchase_date")
        )

        def process_batch(batch_df: DataFrame, tag: str) -> None:
            joined_df = (
                order_sales(batch_df)
                .join(order_dates, "order_id")
                .hint("rebalance", "month")
            )
            batch_sales = self.order_log.append(
                joined_df.sortWithinPartitions("month", "purchase_date"), tag
            )
            prior_counts = (
                filter_by_orders(self.logged_before(tag, batch_sales), batch_sales)
                .groupBy("order_id")
                .count()
            )
            sales_delta = (
                batch_sales.join(prior_counts, "order_id", "left")
                .withColumn("delivered_orders", flag(F.isnull("count")))
                .select("purchase_date", "delivered_orders", *AMOUNTS)
            )
            self.days.add(sales_delta, tag)

        return start_foreach_batch(items, process_batch, self.checkpoint, interval)

    def logged_before(self, tag: str, batch_sales: DataFrame) -> DataFrame:
        """Return the rows logged before `tag` for the purchase dates in `batch_sales`.

        There is at most one distinct date per calendar day, so they are safe to collect.
        """
        log_df = self.order_log.read(before=tag)
        if not log_df.inputFiles():
            return log_df
        dates = [
            day for (day,) in batch_sales.select("purchase_date").distinct().collect()
        ]
        months = list({day.replace(day=1) for day in dates})
        return log_df.filter(
            F.col("month").isin(months) & F.col("purchase_date").isin(dates)
        )

    def read(self) -> DataFrame:
        return self.days.read().drop("refreshed")


class LiveLateAlerts:
    """Weekly late-delivery rates and alerts from a stream of orders.

    The state is two counters per week. All alerts are recomputed after each batch, because
    late-arriving data for one week can raise or clear the next week's alert.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.checkpoint = f"{root}/checkpoint"
        self.weeks = Table(
            spark,
            f"{root}/weekly_late_alerts",
            "week_start date, delivered_orders bigint, late_orders bigint, "
            "late_rate_pct decimal(6,2), alert boolean, critical boolean",
        )

    def start(self, orders: DataFrame, interval: str | None = None) -> StreamingQuery:
        def overwrite_alerts(batch_df: DataFrame, tag: str) -> None:
            self.weeks.replace(with_alerts(batch_df), tag)

        rates = weekly_late_rates(delivered_orders(orders))
        return start_aggregation_query(
            rates, overwrite_alerts, self.checkpoint, "complete", interval
        )

    def read(self) -> DataFrame:
        return self.weeks.read()


class LiveBalances:
    """Charged and paid totals per order, computed from item and payment streams.

    Both totals stay in the state store indefinitely, since an order's rows can arrive arbitrarily
    far apart. Each batch writes only the updated orders and does not read the existing table.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.checkpoint = f"{root}/checkpoint"
        self.balances = Table(
            spark,
            f"{root}/balances",
            "order_id string, items_total decimal(38,2), payments_total decimal(38,2), "
            "diff decimal(38,2), balance string",
            key=["order_id"],
        )

    def start(
        self, items: DataFrame, payments: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        balances = order_balances(items, payments)
        return start_aggregation_query(
            balances, self.balances.upsert, self.checkpoint, "update", interval
        )

    def read(self) -> DataFrame:
        return self.balances.read()
