"""Exact, linearly interpolated percentiles of integers, computed from value counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup

_BUCKET_BITS = 12


def percentile_of_days(
    days: Column | str, percentile: int, weight: Column | int = 1
) -> Column:
    """Return an aggregate expression for a percentile of a day count.

    The aggregation buffer holds one counter per distinct day count, regardless of group size. The
    exact result is a multiple of 0.01, so rounding only removes floating-point error.
    """
    return F.round(F.percentile(days, percentile / 100, weight), 2)


def histogram(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count rows per group and `value` as `weight`, including null values."""
    return df.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("weight"))


def bucketed_percentile(
    value_counts: DataFrame, keys: Sequence[str], percentile: int, output_col: str
) -> DataFrame:
    """Compute a percentile per group from a `histogram` with a wide value range, such as seconds.

    Finds the one or two buckets of 4096 consecutive values that contain the target ranks, then
    ranks only those, so that no single task has to process a group's entire histogram.
    Nulls are ignored, and groups with only null values are omitted.
    """
    weight = F.when(F.isnotnull("value"), F.col("weight")).otherwise(0)
    bucket_weight = F.col("bucket_weight")
    rank_hundredths = (F.col("size") - 1) * percentile
    rank = F.call_function("div", rank_hundredths, F.lit(100))

    bucketed = value_counts.withColumn("bucket", F.shiftright("value", _BUCKET_BITS))
    target_buckets = (
        bucketed.groupBy(*keys, "bucket")
        .agg(F.sum(weight).alias("bucket_weight"))
        .withColumn("before", _preceding_weight(bucket_weight, keys, "bucket"))
        .withColumn("size", F.sum(bucket_weight).over(Window.partitionBy(*keys)))
        .filter(
            _contains_rank(rank, bucket_weight)
            | _contains_rank(rank + 1, bucket_weight)
        )
    )
    ranked = lookup(bucketed, target_buckets, [*keys, "bucket"], "inner").withColumn(
        "before",
        F.col("before") + _preceding_weight(weight, [*keys, "bucket"], "value"),
    )
    lower = F.max(F.when(_contains_rank(rank, weight), F.col("value"))).cast("bigint")
    upper = F.coalesce(
        F.max(F.when(_contains_rank(rank + 1, weight), F.col("value"))), lower
    )
    interpolated = (lower * 100 + (upper - lower) * F.max(rank_hundredths % 100)) / 100
    return ranked.groupBy(*keys).agg(interpolated.alias(output_col))


def _preceding_weight(
    weight: Column, partition_cols: Sequence[str], order: str
) -> Column:
    cumulative_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(cumulative_window) - weight


def _contains_rank(rank: Column, weight: Column) -> Column:
    """Check whether the 0-based `rank` is in the row's range [`before`, `before` + `weight`)."""
    return (F.col("before") <= rank) & (rank < F.col("before") + weight)
