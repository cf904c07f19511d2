"""Helpers for running NumPy code on bounded-size Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.arrays import find_equal_runs, lengths_to_offsets
from orderloom.session import session_settings
from orderloom.shipping import ship_package
from orderloom.sources import folders

# Arrays built from this many bytes of text fit in the CPU cache.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

type Batches = Iterator[pa.RecordBatch]


def prepare(spark: SparkSession) -> None:
    """Ship the package to executors and set a small Arrow batch size unless one is configured.

    With the default size, every task holds several off-heap copies of a 64 MB batch.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "6m")


def materialized(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared folder and immediately clean up its shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return folders.materialized(df)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    prepare(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices holding about `slice_bytes` of `column`, without splitting rows."""

    @wraps(func, updated=())
    def process_partition(batches: Batches) -> Batches:
        return map(func, slice_batches(batches, column, slice_bytes))

    return map_partitions(df, process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by `keys` and apply `func` to each group. The caller must keep group sizes bounded."""
    prepare(df.sparkSession)
    return (
        repartition_without_coalescing(df, keys)
        .groupBy(keys)
        .applyInArrow(func, schema)
    )


def repartition_without_coalescing(df: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition by `keys`, preventing AQE from coalescing small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices holding at most `limit` bytes of `column`, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, length in zip(
            *find_equal_runs(lengths_to_offsets(sizes)[:-1] // limit), strict=True
        ):
            yield batch.slice(start, length)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Regroup batches sorted by `key` so that no key spans multiple batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        last_key_start = find_equal_runs(batch[key].to_numpy())[0][-1]
        if last_key_start or (buffer and buffer[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_key_start)])
            buffer = []
        buffer.append(batch.slice(last_key_start))
    if buffer:
        yield pa.concat_batches(buffer)


def coalesce_arrays(
    arrays: Iterable[np.ndarray], min_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate (columns, rows) arrays so every result but the last has at least `min_rows` rows."""
    buffer, row_count = [], 0
    for array in arrays:
        buffer.append(array)
        row_count += array.shape[1]
        if row_count >= min_rows:
            combined = np.concatenate(buffer, axis=1)
            buffer = []
            row_count = 0
            yield combined
    if row_count:
        yield np.concatenate(buffer, axis=1)


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split `values` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
