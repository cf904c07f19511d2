"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.key_filters import build_bloom_filter, apply_bloom_filter

# Salting the top N keys leaves no unsalted key with more than about 1/N of the rows.
_SALTED_KEYS = 64
_ROWS_PER_SAMPLE = 256


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would broadcast `df` at planning time, avoiding a join shuffle."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one row per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and
    otherwise splits skewed partitions. However, it skips skew handling when a join shares its
    partitioning with an adjacent aggregation or join on the same key. Null-safe keys hash
    differently from plain ones, so this join shares its partitioning with neither an aggregation
    nor a plain equi-join.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def prefilter_by_batch_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key appears in `batch`, without shuffling the whole of a large table.

    The keys of a small batch are broadcast directly; a larger batch uses a broadcast Bloom filter.
    """
    batch_keys = batch.select(*keys)
    if not fits_broadcast(batch_keys) and batch_keys.dtypes == df.select(*keys).dtypes:
        df = apply_bloom_filter(df, build_bloom_filter(batch_keys, keys), keys)
    return lookup(df, batch_keys.distinct(), keys, "left_semi")


def mark_unique_key(df: DataFrame, key: str) -> DataFrame:
    """Tell the optimizer that an already unique `key` is unique, since Parquet declares no keys.

    Spark can then eliminate a left join to `df` when none of its columns are read. Rebalancing stops
    the join from reusing the aggregation's partitioning, so hot keys can still be split; see `lookup`.
    """
    return df.dropDuplicates([key]).hint("rebalance")


def salted_join(
    df: DataFrame,
    parents: DataFrame,
    key: str,
    how: str,
    row_id: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Compute `df.join(parents, key, how)`, salting hot keys across all shuffle partitions.

    AQE detects skew by compressed size, so it misses hot keys whose rows hold little other data.
    Here those rows are salted by a hash of `row_id`, and their parents are replicated per salt.
    Hot keys are detected in a sample of `source`, which defaults to `df`. Salting is skipped if
    `parents` is small enough to broadcast. Otherwise null keys are always salted, since they match
    nothing. `how` must not keep unmatched parents.
    """
    if fits_broadcast(parents):
        return df.join(parents, key, how)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot_key = F.array_contains(_find_hot_keys(source or df, key, row_id), F.col(key))
    parent_salt_count = F.when(is_hot_key, num_partitions).otherwise(1)
    row_salt_count = F.when(F.isnull(key), num_partitions).otherwise(parent_salt_count)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*row_id), row_salt_count))
    replicated_parents = parents.withColumn("_salts", parent_salt_count).select(
        *parents.columns,
        F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt"),
    )
    return salted_df.join(replicated_parents, [key, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, key: str, row_id: Sequence[str]) -> Column:
    """Return an array of the most frequent keys in a sample of `df`.

    Sampling and tie-breaking are deterministic, so both sides of a join get the same keys.
    """
    sample_df = df.filter(F.xxhash64(*row_id) % _ROWS_PER_SAMPLE == 0)
    top_keys = (
        sample_df.groupBy(key).count().orderBy(F.desc("count"), key).limit(_SALTED_KEYS)
    )
    return top_keys.agg(F.collect_list(key)).scalar()
