"""Helpers for running streaming queries with exactly-once semantics."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.session import session_settings

# For state that grows with the data: store it on local disk and checkpoint only the changelog.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# For small state keyed by calendar period: thousands of shuffle partitions would be mostly empty.
SMALL_STATE_PARTITION_CONF = {"spark.sql.shuffle.partitions": "4"}


def create_stream_writer(
    stream_df: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    """Create a writer triggered every `interval` (e.g. '1 minute'), or `availableNow` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream_df.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call `process_batch(batch_df, tag)` for each micro-batch. Replayed batches keep their tag.

    The tag includes the query ID, which is stored in the checkpoint. Batch IDs reset with a new
    checkpoint, so on their own they would collide with the tags of already committed batches.
    """

    def process_with_tag(batch_df: DataFrame, batch_id: int) -> None:
        query_id = stream_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"batch-{batch_id}-of-{query_id}")

    return (
        create_stream_writer(stream_df, checkpoint, interval)
        .foreachBatch(process_with_tag)
        .start()
    )


def start_aggregation_query(
    aggregated_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    output_mode: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call `write_batch(batch_df, tag)` with the running totals of a streaming aggregation.

    'complete' mode emits all groups and suits low-cardinality keys; 'update' mode emits changed
    groups and keeps state on disk. State only advances when a batch is consumed, so a replayed
    batch gets a new tag and is written again. This is safe because the running totals are the same.
    """

    def write_with_tag(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, f"batch-{batch_id}-{uuid.uuid4().hex}")

    state_conf = (
        ROCKSDB_STATE_CONF if output_mode == "update" else SMALL_STATE_PARTITION_CONF
    )
    with session_settings(aggregated_df.sparkSession, state_conf):
        writer = create_stream_writer(aggregated_df, checkpoint, interval).outputMode(
            output_mode
        )
        return writer.foreachBatch(write_with_tag).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
