"""Pack documents into fixed-length training sequences with minimal splitting.

Only documents longer than a sequence are split, and each full-length piece is its own sequence.
Shorter pieces are hash-partitioned into groups of bounded size, and each group is bin-packed using
best fit and local search. Pieces from underfilled sequences are then pooled across groups and
repacked in a second pass.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    find_equal_runs,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from orderloom.llm.bin_search import assign_bins
from orderloom.llm.inputs import deduplicate_documents
from orderloom.llm.tasks import map_groups, map_slices, materialized
from orderloom.llm.texts import Texts
from orderloom.llm.tokenizing import encoder
from orderloom.operators.tally import union_by_name

# Pieces per group times the capacity. Bounds the size of the search table (four bytes per cell).
CELLS_PER_GROUP = 1 << 24

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append `end_id` and split it into pieces of `capacity` tokens.

    Only a document's first piece may be shorter. Returns one row per piece with `doc_id`, `piece`
    (zero-based), `start` within the document, `length`, and `ids` as little-endian uint32 values.
    A null or empty text yields one piece containing `end_id`. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the smallest text.
    """

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, counts = encoder(tokenizer_path).encode(batch["text"], end_id)
        pieces_per_doc = -(-counts // capacity)
        doc_index = lengths_to_run_ids(pieces_per_doc)
        piece_index = concat_ranges(0, pieces_per_doc)
        end = (
            counts[doc_index] - (pieces_per_doc[doc_index] - 1 - piece_index) * capacity
        )
        length = np.minimum(end, capacity)
        offsets = 4 * lengths_to_offsets(length)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": Texts(ids.astype("<u4").tobytes(), offsets)
                .cut(offsets)
                .cast(pa.binary()),
            }
        )

    return map_slices(
        deduplicate_documents(docs), split_batch, _PIECES_SCHEMA, slice_bytes=2 << 20
    )


def pack(pieces: DataFrame, capacity: int, group_size: int | None = None) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    `pieces` requires `doc_id` and `piece`, which form a unique key and break ties, and a `length`
    from 1 to `capacity`. Other columns pass through; `sequence_id` and `offset` are overwritten.
    """
    group_size = group_size or max(CELLS_PER_GROUP // capacity, 1)
    pieces = pieces.drop("sequence_id", "offset")
    numbered = materialized(
        pieces.select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("sequence"),
        )
    )
    is_full = F.col("row.length") >= capacity
    first_pass = _assign_sequences(numbered.filter(~is_full), capacity, group_size)
    # At most one sequence per group is half empty, so there are few of them to repack together.
    is_underfilled = 2 * F.col("fill") <= capacity
    parts = [
        numbered.filter(is_full).withColumn("offset", F.lit(0)),
        first_pass.filter(~is_underfilled),
        _assign_sequences(first_pass.filter(is_underfilled), capacity, group_size),
    ]
    return union_by_name(
        part.select(
            "row.*", (len(parts) * F.col("sequence") + i).alias("sequence_id"), "offset"
        )
        for i, part in enumerate(parts)
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, with `doc_ids` and `lengths` for an attention mask."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequence_tokens = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            sequence_tokens.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _assign_sequences(pieces: DataFrame, capacity: int, group_size: int) -> DataFrame:
    """Return each piece's `row` struct with its `sequence`, `offset` and the sequence's `fill`."""
    num_groups = max(-(-pieces.count() // group_size), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        bins = assign_bins(group["length"].to_numpy(), capacity)
        order = np.argsort(bins, kind="stable")
        bins = bins[order]
        lengths = group["length"].to_numpy()[order]
        starts, _ = find_equal_runs(bins)
        offsets = lengths_to_offsets(lengths)[:-1]
        return pa.table(
            {
                "row": group["row"].take(order),
                "sequence": bins * num_groups + group["group"][0].as_py(),
                "offset": offsets - offsets[starts][bins],
                "fill": np.add.reduceat(lengths, starts)[bins],
            }
        )

    grouped_pieces = pieces.selectExpr(
        "row",
        "row.doc_id",
        "row.piece",
        "bigint(row.length) as length",
        f"pmod(xxhash64(row.doc_id, row.piece), {num_groups}) as group",
    )
    schema = (
        f"{pieces.select('row').schema.toDDL()}, sequence long, offset long, fill long"
    )
    return materialized(map_groups(grouped_pieces, ["group"], pack_group, schema))
