"""Shuffle billions of small integer records as compressed binary payloads instead of rows.

One Spark row per record would multiply the data size several times and dominate CPU time. In this
module, a table is an int64 array of shape (columns, records).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from orderloom.llm.arrays import find_equal_runs
from orderloom.llm.tasks import Batches, coalesce_arrays, map_partitions, materialized

PAYLOAD_SCHEMA = "bucket int, parcel binary"
# With half a million records per step, this gives about a thousand records per payload.
FAN_OUT = 512

_RECORDS_PER_STEP = 1 << 19


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition hashes into equal-width buckets, so sorted hashes have sorted buckets."""
    high_bits = hashes >> np.uint64(32)
    return (high_bits * np.uint64(num_buckets) >> np.uint64(32)).view(np.int64)


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records to `buckets` buckets, partitioning at most `fan_out` ways per stage.

    Partitioning one step's records directly into thousands of buckets would produce payloads too
    small to be worth compressing. Instead, each payload is routed to a span (a range of buckets),
    then unpacked and repartitioned into narrower spans along with the other payloads of that span.
    Each stage costs a shuffle and leaves the records unchanged.
    """

    buckets: int
    fan_out: int = FAN_OUT

    def packed(self, table: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
        """Pack records sorted by bucket into payloads. An ascending first column compresses best."""
        return _build_payloads(table, bucket_ids, self._spans()[0])

    def delivered(self, payloads: DataFrame) -> DataFrame:
        """Repartition the output of `packed` until each payload holds a single bucket."""
        for span in self._spans()[1:]:
            colocated = payloads.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket"
            )
            repartition = partial(_repartition_payloads, span=span)
            payloads = materialized(
                map_partitions(colocated, repartition, PAYLOAD_SCHEMA)
            )
        return payloads

    def _spans(self) -> list[int]:
        if self.fan_out < 2:
            raise ValueError("records must be divided at least two ways")
        spans = [1]
        while spans[0] * self.fan_out < self.buckets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


def unpack_payloads(payloads: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decompress one or more payloads into a single table of records."""
    decompressor = zstandard.ZstdDecompressor()
    tables = [
        _decode_table(decompressor.decompress(payload.as_py()))
        for payload in payloads["parcel"]
    ]
    return np.concatenate(tables, axis=1)


def _build_payloads(
    table: np.ndarray, bucket_ids: np.ndarray, span: int
) -> pa.RecordBatch:
    """Build one payload per span, keyed by the span's first bucket.

    If `span` > 1, an extra last column stores each record's bucket offset within its span.
    """
    bucket_offsets = bucket_ids % span
    base_buckets = bucket_ids - bucket_offsets
    if span > 1:
        table = np.vstack([table, bucket_offsets]).take(
            np.lexsort((table[0], base_buckets)), axis=1
        )
    compressor = zstandard.ZstdCompressor(level=1)
    starts, lengths = find_equal_runs(base_buckets)
    payloads = [
        _compress_table(table[:, start : start + length], compressor)
        for start, length in zip(starts, lengths, strict=True)
    ]
    return pa.record_batch(
        {
            "bucket": base_buckets[starts].astype(np.int32),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _repartition_payloads(batches: Batches, span: int) -> Batches:
    decompressor = zstandard.ZstdDecompressor()

    def decode_payloads() -> Iterator[np.ndarray]:
        for batch in batches:
            for base_bucket, payload in zip(
                batch["bucket"], batch["parcel"], strict=True
            ):
                table = _decode_table(decompressor.decompress(payload.as_py()))
                table[-1] += base_bucket.as_py()
                yield table

    for table in coalesce_arrays(decode_payloads(), _RECORDS_PER_STEP):
        sorted_table = table.take(np.lexsort((table[0], table[-1])), axis=1)
        yield _build_payloads(sorted_table[:-1], sorted_table[-1], span)


def _compress_table(table: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress a table as its column count, column byte widths, then each column's byte planes.

    Each plane gets its own block, since high and low bytes need different Huffman codes.
    """
    table = np.array(table, "<i8", order="C")
    table[0, 1:] = np.diff(table[0])
    widths = [
        max(1, (int(col_max).bit_length() + 7) // 8)
        for col_max in table.view("<u8").max(axis=1)
    ]
    header = bytes([len(widths), *widths])
    planes = table.view(np.uint8).reshape(*table.shape, 8)
    stream = compressor.compressobj(size=len(header) + sum(widths) * table.shape[1])
    parts = [stream.compress(header)]
    for column, byte in _list_byte_planes(widths):
        parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        parts.append(stream.compress(planes[column, :, byte].tobytes()))
    return b"".join([*parts, stream.flush()])


def _list_byte_planes(widths: Sequence[int]) -> list[tuple[int, int]]:
    return [
        (column, byte) for column, width in enumerate(widths) for byte in range(width)
    ]


def _decode_table(data: bytes) -> np.ndarray:
    widths = data[1 : 1 + data[0]]
    planes = np.frombuffer(data, np.uint8, offset=1 + len(widths)).reshape(
        sum(widths), -1
    )
    table = np.zeros((len(widths), planes.shape[1], 8), np.uint8)
    for plane, (column, byte) in zip(planes, _list_byte_planes(widths), strict=True):
        table[column, :, byte] = plane
    table = table.view("<i8")[:, :, 0]
    np.cumsum(table[0], out=table[0])
    return table
