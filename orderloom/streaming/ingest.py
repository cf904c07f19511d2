"""Streaming ingestion of delivered files and staged exports into the raw layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.rules import violated_rule_names
from orderloom.model.raw import KEYED_TABLES, ORDERS, REVIEWS
from orderloom.model.spec import Layer, TableSpec
from orderloom.operators.screening import cast_and_validate
from orderloom.plans.quality.time_rules import time_rule_violations, is_invalid
from orderloom.plans.raw.layer import RawTable, prepare_staging_batch, prepare_csv_batch
from orderloom.session import run_concurrently
from orderloom.sources.csv_files import Deliveries
from orderloom.sources.folders import scratch_space
from orderloom.streaming.runner import start_foreach_batch, create_stream_writer

_ROUTED_SCHEMA = (
    f"row_id bigint, staged_at timestamp_ntz, {ORDERS.schema}, reject_reason string, "
    "source_text string, violation_codes string, route string"
)


def load_deliveries(
    deliveries: Deliveries,
    root: str,
    initial_tables: Layer | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Start one query per raw table under `root` to insert delivered rows with new keys.

    Files are processed oldest first and each batch keeps the earliest delivery of a key, so the
    result is independent of batch boundaries. Missing tables are seeded from `initial_tables`, if
    given. Geolocation is excluded because it has no key, so its deduplication would depend on
    batch boundaries.
    """

    def start_table_query(spec: TableSpec) -> StreamingQuery:
        table = RawTable(deliveries.spark, root, spec)
        if initial_tables is not None:
            table.create_if_missing(initial_tables[spec.name])

        def insert_batch(files_df: DataFrame, tag: str) -> None:
            with scratch_space(deliveries.spark):
                batch_df = prepare_csv_batch(deliveries.records(files_df, spec), spec)
                table.insert_missing(batch_df, tag, by_delivery=True)

        file_stream = deliveries.stream(spec, files_per_batch)
        return start_foreach_batch(
            file_stream, insert_batch, f"{root}/checkpoints/{spec.name}", interval
        )

    return run_concurrently(deliveries.spark, start_table_query, KEYED_TABLES)


def upsert_latest_reviews(
    exports: DataFrame, reviews: RawTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each review from a stream of staged exports."""

    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        reviews.upsert(batch_df, tag, REVIEWS.recency)

    return start_foreach_batch(
        prepare_staging_batch(exports, REVIEWS), upsert_batch, checkpoint, interval
    )


def route_orders(
    exports: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Write staged orders partitioned by route: valid, quarantined or rejected.

    A single file sink commits all three partitions atomically, so each row is in exactly one.
    """
    is_rejected = F.isnotnull("reject_reason")
    route = (
        F.when(is_rejected, "rejected")
        .when(is_invalid(), "quarantined")
        .otherwise("valid")
    )
    routed_df = cast_and_validate(exports, ORDERS).withColumns(
        {
            "violation_codes": F.when(
                ~is_rejected, violated_rule_names(time_rule_violations())
            ),
            "route": route,
        }
    )
    writer = (
        create_stream_writer(routed_df, f"{root}/checkpoint", interval)
        .format("parquet")
        .partitionBy("route")
    )
    return writer.start(f"{root}/orders")


def read_routed_orders(spark: SparkSession, root: str) -> DataFrame:
    """Read the committed rows from all three route partitions."""
    return spark.read.schema(_ROUTED_SCHEMA).parquet(f"{root}/orders")
