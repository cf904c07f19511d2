"""Materialized daily sales table with incremental refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.tally import union_by_name
from orderloom.plans.bi.orders import delivered_orders
from orderloom.plans.bi.sales import AMOUNTS, daily_sales
from orderloom.plans.quality.time_rules import PURCHASE
from orderloom.plans.quality.views import filter_by_orders
from orderloom.sources.tables import COMPACT, REPLACE, UPSERT, Table

METRIC_COLUMNS = ("delivered_orders", *AMOUNTS)

_SCHEMA = (
    "purchase_date date, delivered_orders bigint, revenue_without_freight decimal(38,2), "
    "freight_total decimal(38,2), gross_sales decimal(38,2), refreshed boolean"
)
_TAG_PREFIX = "orders-"


class StoredDailySales:
    """One row per purchase date. `refreshed` marks dates updated since the last full rebuild."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, _SCHEMA, key=["purchase_date"])

    def read(self) -> DataFrame:
        return self.table.read().filter("delivered_orders > 0")

    def catch_up(self, orders: Table, items: DataFrame) -> None:
        """Apply all order inserts and updates since the last refresh.

        Each write is tagged with the last processed version of the orders table, so reruns and
        retries are idempotent. An updated order is subtracted from its old date and added to its
        new one. A full rebuild runs only on the first call or after the orders table is replaced;
        compactions are ignored. Items of previously processed orders must not change.
        """
        tags = [change.tag for change in self.table.history.changes()]
        versions = [
            int(t.removeprefix(_TAG_PREFIX)) for t in tags if t.startswith(_TAG_PREFIX)
        ]
        high_watermark = max(versions, default=0)
        pending = [
            c for c in orders.history.changes()[high_watermark:] if c.kind != COMPACT
        ]
        if not pending:
            return
        tag = f"{_TAG_PREFIX}{pending[-1].number}"
        operations = {change.kind for change in pending}
        if not high_watermark or REPLACE in operations:
            sales = daily_sales(delivered_orders(orders.read()), items)
            self.table.replace(sales.withColumn("refreshed", F.lit(False)), tag)
            return
        changed = orders.rows_of(pending)

        def compute_sales_delta(order_rows: DataFrame, sign: int) -> DataFrame:
            sales = daily_sales(
                delivered_orders(order_rows), filter_by_orders(items, changed)
            )
            delta = sales.withColumns(
                {name: sign * F.col(name) for name in METRIC_COLUMNS}
            )
            return union_by_name(
                [delta, order_rows.select(F.to_date(PURCHASE).alias("purchase_date"))]
            )

        if UPSERT in operations:
            old = orders.read(before=pending[0].tag, keys=changed)
            new = orders.read(keys=changed)
            self.add(
                union_by_name(
                    [compute_sales_delta(old, -1), compute_sales_delta(new, 1)]
                ),
                tag,
            )
        else:
            self.add(compute_sales_delta(changed, 1), tag)

    def add(self, sales_delta: DataFrame, tag: str) -> None:
        """Add `sales_delta` to the stored totals, upserting only the affected purchase dates."""
        version = self.table.history.version()
        existing = self.table.read(before=tag).withColumn("refreshed", F.lit(False))
        merged = (
            union_by_name([existing, sales_delta.withColumn("refreshed", F.lit(True))])
            .groupBy("purchase_date")
            .agg(
                *[F.sum(c).alias(c) for c in METRIC_COLUMNS],
                F.max("refreshed").alias("refreshed"),
            )
        )
        self.table.upsert(
            merged.filter("refreshed and delivered_orders is not null"), tag, version
        )
