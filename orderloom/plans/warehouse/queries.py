"""Entry points that run a data directory through the warehouse layers."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.decimals import zero_if_null
from orderloom.functions.labels import UNKNOWN, matches_label
from orderloom.model.spec import TIME
from orderloom.operators.tally import union_by_name
from orderloom.plans.warehouse.run import WarehousePolicy, Warehouse
from orderloom.session import run_concurrently
from orderloom.sources.folders import new_run_folder
from orderloom.sources.inputs import (
    RawTables,
    split_by_arrival,
    land,
    land_csv_records,
    compute_load_id,
    read_csv_records,
)
from orderloom.sources.tables import Table

_BLANK_AS_UNKNOWN_POLICY = WarehousePolicy(blank_as_unknown=True)

# Dashboard views that report amounts by label: view name -> (label column, amount expression).
_LABEL_AND_AMOUNT_BY_VIEW = {
    "order_items_enriched": ("product_category", "price + freight_value"),
    "category_sales_monthly": ("product_category", "gross_sales"),
    "payment_mix": ("payment_type", "amount"),
}


def warehouse_full_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Build a warehouse from the stored raw tables and CSV deliveries, and return its KPIs.

    The default run ID is derived from the deliveries, so rerunning with the same `root` resumes.
    """
    root = root or new_run_folder(spark, "warehouse")
    run_id = run_id or compute_load_id(spark, data_dir, "csv_records")
    deliveries = land_csv_records(spark, data_dir, root, run_id)
    return Warehouse(spark, root).run(
        deliveries, run_id, stored=RawTables(spark, data_dir)
    )


def clean_layer_catch_up(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load deliveries incrementally and count the rows accepted, quarantined and released.

    Rerunning with the same `root` processes only the unfinished deliveries.
    """
    warehouse = Warehouse(spark, root or new_run_folder(spark, "clean-catch-up"))
    warehouse.seed(RawTables(spark, data_dir))
    reports = {None: warehouse.clean_layer.current().movements().limit(0)}
    for arrival, records in split_by_arrival(read_csv_records(spark, data_dir)).items():
        run_id = f"arrived-{arrival:%Y%m%dT%H%M%S.%f}"
        delivery = land(spark, [records], warehouse.root, run_id)
        reports[str(arrival)] = warehouse.catch_up(delivery, run_id)
    return union_by_name(
        report.select(F.lit(arrival).cast(TIME).alias("arrived_at"), "*")
        for arrival, report in reports.items()
    )


def warehouse_live_catalog(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    policy: WarehousePolicy = _BLANK_AS_UNKNOWN_POLICY,
) -> DataFrame:
    """Publish the four layers once and query them from another session before and after a run.

    Returns each view's row count and, for three dashboard views, the amount labelled 'unknown'.
    """
    root = root or new_run_folder(spark, "live-catalog")
    run_id = compute_load_id(spark, data_dir, "csv_records")
    catalog = f"shop_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
    warehouse = Warehouse(spark, root, policy=policy)
    reader_session = spark.newSession()
    warehouse.seed(RawTables(spark, data_dir))
    views_by_layer = warehouse.publish_catalog(catalog)
    views = [(layer, name) for layer, names in views_by_layer.items() for name in names]

    def snapshot_metrics(phase: str) -> DataFrame:
        metrics = union_by_name(
            run_concurrently(
                reader_session,
                lambda view: _compute_view_metrics(reader_session, catalog, *view),
                views,
            )
        )
        metrics = metrics.withColumnsRenamed(
            {n: f"{n}_{phase}" for n in ("rows", "unknown")}
        )
        return Table(spark, f"{root}/reports/seen_{phase}", metrics.schema).append(
            metrics, run_id
        )

    before_df = snapshot_metrics("before")
    warehouse.refresh(land_csv_records(spark, data_dir, root, run_id), run_id)
    return before_df.join(snapshot_metrics("after"), ["layer", "object_name"]).select(
        "layer",
        "object_name",
        "rows_before",
        "rows_after",
        "unknown_before",
        "unknown_after",
    )


def _compute_view_metrics(
    spark: SparkSession, catalog: str, layer: str, name: str
) -> DataFrame:
    metrics = {"layer": F.lit(layer), "object_name": F.lit(name), "rows": F.count("*")}
    if name in _LABEL_AND_AMOUNT_BY_VIEW:
        label, amount = map(F.expr, _LABEL_AND_AMOUNT_BY_VIEW[name])
        metrics["unknown"] = zero_if_null(
            F.sum(F.when(matches_label(label, UNKNOWN), amount))
        )
    view_df = spark.table(f"{catalog}_{layer}.{name}")
    return view_df.agg(*(metric.alias(column) for column, metric in metrics.items()))
