"""Entry points that load a data directory's pending records into a copy of its raw tables.

The load ID is derived from the input files, so loads are idempotent. Rerunning with the same
`root`, even after an interruption, completes any remaining work and reports the original results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.model.raw import GEOLOCATION, ORDERS, PAYMENTS
from orderloom.model.spec import TableSpec
from orderloom.operators.tally import union_by_name
from orderloom.plans.raw.layer import (
    RawTable,
    order_progress_rank,
    read_raw_layer,
    prepare_staging_batch,
    prepare_csv_batch,
)
from orderloom.plans.raw.load import load_raw_layer
from orderloom.plans.raw.snapshot import SnapshotStore
from orderloom.session import run_concurrently
from orderloom.sources.csv_records import parse_records
from orderloom.sources.folders import get_job_folder, new_run_folder, new_run_id
from orderloom.sources.inputs import (
    RawTables,
    land_csv_records,
    compute_load_id,
    read_csv_records,
    read_staging,
)


def raw_layer_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the CSV deliveries into the nine raw tables and return load counts per dataset."""
    root = root or new_run_folder(spark, "raw-load")
    load_id = compute_load_id(spark, data_dir, "csv_records")
    deliveries = land_csv_records(spark, data_dir, root, load_id)
    report_df = load_raw_layer(deliveries, root, load_id, RawTables(spark, data_dir))
    return report_df.select(
        "dataset", "rows_before", "rejected", "inserted", "skipped", "rows_after"
    )


def raw_layer_reset_reload(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reload two copies of the raw layer, resetting reviews in one and all tables in the other."""
    root = root or new_run_folder(spark, "raw-reload")
    load_id = compute_load_id(spark, data_dir, "csv_records")
    deliveries = land_csv_records(spark, data_dir, root, load_id)
    raw_tables = RawTables(spark, data_dir)

    def reload(mode: str) -> DataFrame:
        report_df = load_raw_layer(
            deliveries, f"{root}/{mode}", load_id, raw_tables, **{mode: True}
        )
        count_columns = ("rows_before", "deleted", "inserted", "rows_after")
        return report_df.select(
            F.lit(mode).alias("reset_mode"), "dataset", *count_columns
        )

    return union_by_name(
        run_concurrently(spark, reload, ["reset_reviews", "reset_all"])
    )


def orders_insert_missing(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert missing staged orders, keeping the first arrival per key, and return all orders."""
    orders_table = _initialize_raw_table(spark, data_dir, ORDERS, root)
    batch = prepare_staging_batch(read_staging(spark, data_dir, ORDERS), ORDERS)
    orders_table.insert_missing(
        batch, compute_load_id(spark, data_dir, "staging_orders")
    )
    return orders_table.table.read().select(*ORDERS.columns, "source_row_id")


def orders_upsert_latest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert staged orders and return all orders. Stale exports never overwrite newer state."""
    orders_table = _initialize_raw_table(spark, data_dir, ORDERS, root)
    batch = prepare_staging_batch(read_staging(spark, data_dir, ORDERS), ORDERS)
    orders_table.upsert(
        batch,
        compute_load_id(spark, data_dir, "staging_orders"),
        [order_progress_rank()],
    )
    outcome = F.coalesce("outcome", F.lit("unchanged"))
    return orders_table.table.read().select(*ORDERS.columns, outcome.alias("outcome"))


def payments_insert_missing(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert and return incoming payments whose (order ID, sequence number) key is new."""
    return _insert_missing_records(spark, data_dir, PAYMENTS, root)


def geolocation_insert_missing(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert and return geolocation rows that match no existing row, keeping batch duplicates."""
    return _insert_missing_records(spark, data_dir, GEOLOCATION, root)


def raw_layer_snapshot(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Profile each raw column: row count, null count, max length and approximate distinct count.

    Each call appends a run to a shared snapshot table. Use `SnapshotStore.compare` to diff runs.
    """
    snapshot_store = SnapshotStore(spark, root or get_job_folder(spark, "snapshots"))
    return snapshot_store.take(RawTables(spark, data_dir), new_run_id())


def raw_layer_drift(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Report drift per raw column by comparing snapshots taken before and after a load."""
    root = root or new_run_folder(spark, "raw-drift")
    load_id = compute_load_id(spark, data_dir, "csv_records")
    raw_tables = RawTables(spark, data_dir)
    snapshot_store = SnapshotStore(spark, f"{root}/snapshots")
    snapshot_store.take(raw_tables, f"{load_id}-before")
    load_raw_layer(
        land_csv_records(spark, data_dir, root, load_id), root, load_id, raw_tables
    )
    snapshot_store.take(read_raw_layer(spark, root), f"{load_id}-after")
    return snapshot_store.compare(f"{load_id}-before", f"{load_id}-after")


def _initialize_raw_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, root: str | None
) -> RawTable:
    table = RawTable(spark, root or new_run_folder(spark, f"raw-{spec.name}"), spec)
    return table.create_if_missing(RawTables(spark, data_dir)[spec.name])


def _insert_missing_records(
    spark: SparkSession, data_dir: str, spec: TableSpec, root: str | None
) -> DataFrame:
    batch = prepare_csv_batch(
        parse_records(read_csv_records(spark, data_dir), spec), spec
    )
    table = _initialize_raw_table(spark, data_dir, spec, root)
    result = table.insert_missing(
        batch, compute_load_id(spark, data_dir, "csv_records")
    )
    return result.written.select(spec.columns)
