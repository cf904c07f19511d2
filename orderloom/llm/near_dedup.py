"""Near-duplicate document clustering using banded LSH over min-max hash signatures.

Two documents are linked if the Jaccard similarity of their word shingles reaches a threshold.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Signatures are split into bands; documents that match on a band share a bucket. With the default
   48 bands of 5 rows, a pair exactly at the threshold is missed with a probability of about 2e-6.
3. Each candidate is verified within a block of documents with the same smallest-id neighbour. This
   takes linear work and merges most of any near-duplicate group, however large.
4. Buckets that still span several clusters are compared exhaustively, in tiles, skipping only
   pairs that are already connected or provably cannot be linked. Bucket size is never capped.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import combine_hashes, mix_hashes, lengths_to_run_ids
from orderloom.llm.inputs import deduplicate_documents
from orderloom.llm.set_links import tile_links
from orderloom.llm.shingles import ShingleSets
from orderloom.llm.tasks import to_list_array, map_slices, materialized
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup

_DIGEST_COLUMNS = ["first_sum", "second_sum"]
_SKETCHES_SCHEMA = (
    "doc_id long, n_shingles long, first_sum long, second_sum long, buckets array<long>"
)
# Minimum weight of a document, in shingles. This bounds the number of documents per block.
_MIN_DOC_WEIGHT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. `block_shingles` limits task memory without affecting results."""

    width: int = 5
    threshold: Fraction = Fraction(3, 4)
    bands: int = 48
    rows: int = 5
    block_shingles: int = 1 << 18


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (its cluster's smallest id) per document.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width
    forms a single shingle. A null or blank text has no shingles and is never linked. The similarity
    threshold is inclusive. Rows with a null id are dropped; for duplicate ids, the smallest text
    is used.
    """
    docs = deduplicate_documents(docs)
    sketches = materialized(
        map_slices(
            docs, partial(_compute_sketches, similarity=similarity), _SKETCHES_SCHEMA
        )
    )
    canonical_ids = (
        sketches.filter("n_shingles > 0")
        .groupBy(_DIGEST_COLUMNS)
        .agg(F.min("doc_id").alias("first"))
    )
    members = materialized(_find_shared_buckets(sketches, canonical_ids))
    leaders = members.groupBy("doc_id", "n_shingles").agg(F.min("leader").alias("pool"))
    candidates = materialized(docs.join(leaders.hint("shuffle_hash"), "doc_id"))

    find_edges = partial(
        tile_links,
        docs=candidates,
        width=similarity.width,
        threshold=similarity.threshold,
    )
    roots = connected_components(
        find_edges(_assign_leader_tiles(candidates, similarity))
    )
    pools = materialized(_find_unresolved_pools(members, roots))
    if not pools.isEmpty():
        extra_edges = find_edges(_assign_all_pairs_tiles(pools, candidates, similarity))
        roots = connected_components(roots.union(extra_edges))

    doc_nodes = lookup(sketches, canonical_ids, _DIGEST_COLUMNS).withColumn(
        "node", F.coalesce("first", "doc_id")
    )
    return lookup(doc_nodes, roots, ["node"]).select(
        "doc_id", "n_shingles", F.coalesce("root", "node").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep rows whose id is null or the smallest in its cluster, preserving all columns."""
    duplicate_ids = (
        find_duplicate_clusters(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(
        duplicate_ids.hint("shuffle_hash"),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def _compute_sketches(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    sets = ShingleSets.of(batch["text"], similarity.width)
    bands, rows = similarity.bands, similarity.rows
    signatures = sets.signatures(permutations=(bands * rows + 1) // 2)[
        :, : bands * rows
    ]
    banded = mix_hashes(signatures).reshape(-1, bands, rows)
    buckets = combine_hashes([banded[:, :, row] for row in range(rows)]).view(
        np.int64
    ) + np.arange(bands)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.sizes,
            **dict(zip(_DIGEST_COLUMNS, sets.digests().T, strict=True)),
            "buckets": to_list_array(np.full(len(batch), bands), buckets.ravel()),
        }
    )


def _find_shared_buckets(sketches: DataFrame, canonical_ids: DataFrame) -> DataFrame:
    """Return members of buckets with several distinct shingle sets; `leader` is the smallest id."""
    deduplicated = sketches.join(
        canonical_ids.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"
    )
    banded = deduplicated.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    return lookup(
        banded, shared_buckets.drop("members").hint("shuffle_hash"), ["bucket"], "inner"
    )


def _block_count(
    similarity: SimilarityConfig, condition: Column | bool = True
) -> Column:
    """Count the blocks needed for documents matching `condition`, or return null if none match.

    An oversized document counts as one block.
    """
    size = F.greatest("n_shingles", F.lit(_MIN_DOC_WEIGHT))
    weight = F.least(size, F.lit(similarity.block_shingles))
    return F.ceil(F.sum(F.when(F.lit(condition), weight)) / similarity.block_shingles)


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks)


def _explode_blocks(num_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), num_blocks - 1))


def _assign_leader_tiles(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each document to one block of its pool and replicate the leader to every block."""
    pools = candidates.groupBy("pool").agg(_block_count(similarity).alias("blocks"))
    num_blocks = F.col("blocks")
    member_blocks = lookup(candidates, pools, ["pool"]).select(
        "doc_id", "pool", _assign_block(num_blocks)
    )
    assignments = member_blocks.union(
        pools.select("pool", "pool", _explode_blocks(num_blocks))
    )
    return assignments.toDF("doc_id", "pool", "block").select(
        F.xxhash64("pool", "block").alias("tile"), "doc_id"
    )


def _find_unresolved_pools(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of buckets that span several clusters, pooled by smallest cluster id.

    Near-duplicates collide in many bands, and pooling compares them once instead of once per band.
    """
    clustered = members.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    clustered = clustered.withColumn("root", F.coalesce("root", "doc_id"))
    mixed_buckets = (
        clustered.groupBy("bucket")
        .agg(F.min("root").alias("pool"), F.max("root").alias("last"))
        .filter("pool < last")
    )
    pooled = lookup(clustered, mixed_buckets, ["bucket"], "inner")
    return pooled.select("pool", "doc_id", "n_shingles", "root").distinct()


def _count_exclusive_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Count the shingles unique to each `doc_id` within `docs`, as the `private` column."""

    def explode_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = ShingleSets.of(batch["text"], width)
        doc_ids = batch["doc_id"].take(lengths_to_run_ids(sets.sizes))
        return pa.record_batch(
            {"shingle": sets.hashes.view(np.int64), "doc_id": doc_ids}
        )

    return (
        map_slices(
            docs.select("doc_id", "text"), explode_shingles, "shingle long, doc_id long"
        )
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )


def _assign_all_pairs_tiles(
    pools: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign tiles that cover every pair of documents in a pool that could add a new link.

    At threshold t, a document cannot be linked if more than 1 - t of its shingles are exclusive to
    it, and two documents cannot be linked if that fraction exceeds (1 - t) / (1 + t) for both.
    Documents within the second bound are called central. Two comparisons remain: central documents
    outside the pool's largest cluster against all documents, and non-central documents outside
    that cluster against its central members.
    """
    numerator, denominator = similarity.threshold.as_integer_ratio()
    size = F.col("n_shingles")
    num_exclusive = F.coalesce("private", F.lit(0))
    cluster_sizes = pools.groupBy("pool", "root").count()
    largest_clusters = cluster_sizes.groupBy("pool").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    exclusive_counts = _count_exclusive_shingles(
        candidates.join(pools, "doc_id", "left_semi"), similarity.width
    )
    is_central = num_exclusive * (denominator + numerator) <= size * (
        denominator - numerator
    )
    is_outside_largest = F.col("root") != F.col("largest")

    def assign_side(condition: Column, comparison_id: int, is_left: bool) -> Column:
        return F.when(
            condition, F.expr(f"struct({comparison_id} as match, {is_left} as left)")
        )

    comparison_sides = F.array(
        assign_side(is_outside_largest & is_central, 1, True),
        assign_side(F.lit(True), 1, False),
        assign_side(is_outside_largest & ~is_central, 2, True),
        assign_side(~is_outside_largest & is_central, 2, False),
    )
    comparison_docs = materialized(
        lookup(pools, largest_clusters, ["pool"])
        .join(exclusive_counts, "doc_id", "left")
        .filter(num_exclusive * denominator <= size * (denominator - numerator))
        .select(
            "pool", "doc_id", "n_shingles", F.inline(F.array_compact(comparison_sides))
        )
    )
    is_left = F.col("left")
    block_counts = comparison_docs.groupBy("pool", "match").agg(
        _block_count(similarity, is_left).alias("lefts"),
        _block_count(similarity, ~is_left).alias("rights"),
    )

    def select_by_side(if_left: str, if_right: str) -> Column:
        return F.when(is_left, F.col(if_left)).otherwise(F.col(if_right))

    assignments = lookup(
        comparison_docs, block_counts.dropna(), ["pool", "match"], "inner"
    ).select(
        "*",
        _assign_block(select_by_side("lefts", "rights")).alias("own"),
        _explode_blocks(select_by_side("rights", "lefts")).alias("other"),
    )
    tile = F.xxhash64(
        "pool", "match", select_by_side("own", "other"), select_by_side("other", "own")
    )
    return assignments.select(tile.alias("tile"), "doc_id")
