"""Deduplication, and the two strategies for merging a batch into a table: insert and upsert."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.labels import label_key
from orderloom.model.spec import Field, TableSpec
from orderloom.operators.joins import lookup, prefilter_by_batch_keys


def normalize_for_comparison(field: Field) -> Column:
    """Return the normalized key for a label field, or the unchanged column for other fields."""
    return label_key(field.name) if field.label else F.col(field.name)


def lowest_first(column: str) -> Column:
    """Invert the ordering of an integer column so that its lowest value ranks highest."""
    return F.bitwise_not(column)


def deduplicate_by_rank(
    df: DataFrame,
    keys: Sequence[str],
    rank_by: Sequence[Column | str],
    **aggregations: Column,
) -> DataFrame:
    """Keep the highest-ranked row per key, adding `aggregations` over all rows of that key.

    Nulls rank lowest. Partial aggregation reduces a skewed key to one row per task before the
    shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    top_row = F.max_by(F.struct(*value_cols), F.struct(*rank_by)).alias("best")
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    return (
        df.groupBy(*keys)
        .agg(top_row, *agg_exprs)
        .select(*keys, "best.*", *aggregations)
    )


def get_rows_to_insert(
    batch: DataFrame,
    target: DataFrame,
    spec: TableSpec,
    rank_by: Sequence[Column | str],
) -> DataFrame:
    """Return the rows of `batch` that are missing from `target`, for an idempotent append.

    For a keyed table, return the highest-ranked row of each new key. For a keyless table, return
    every row that matches no target row, keeping duplicates because they weight its averages.
    """
    key_exprs = {
        f"_{name}": normalize_for_comparison(spec.field(name))
        for name in spec.key or spec.columns
    }
    if not spec.key:
        # Prefilter on the exact-match columns to leave few target labels to normalize and shuffle.
        target = prefilter_by_batch_keys(
            target, batch, [field.name for field in spec.fields if not field.label]
        )
    existing_keys = target.select(
        [expr.alias(name) for name, expr in key_exprs.items()]
    )
    batch = batch.withColumns(key_exprs)
    join_keys = list(key_exprs)
    if spec.key:
        new_rows = deduplicate_by_rank(batch, join_keys, rank_by).join(
            prefilter_by_batch_keys(existing_keys, batch, join_keys),
            join_keys,
            "left_anti",
        )
    else:
        new_rows = lookup(batch, existing_keys.distinct(), join_keys, "left_anti")
    return new_rows.drop(*join_keys)


def get_rows_to_upsert(
    batch: DataFrame,
    target: DataFrame,
    spec: TableSpec,
    rank_by: Sequence[Column | str],
) -> DataFrame:
    """Return the highest-ranked row per key in `batch` if it is new or outranks the target row.

    `target` only needs to contain the batch's keys. The `outcome` column gives each row's effect
    on the table's values: inserted, updated or unchanged.
    """
    join_keys = list(spec.key)
    existing = target.select(
        *join_keys,
        F.struct(*rank_by).alias("_rank"),
        F.struct(*spec.columns).alias("_values"),
    )
    outcome = (
        F.when(F.isnull("_rank"), "inserted")
        .when(F.col("_values").eqNullSafe(F.struct(*spec.columns)), "unchanged")
        .otherwise("updated")
    )
    return (
        deduplicate_by_rank(batch, join_keys, rank_by)
        .join(existing, join_keys, "left")
        .filter(F.isnull("_rank") | (F.struct(*rank_by) > F.col("_rank")))
        .withColumn("outcome", outcome)
        .drop("_rank", "_values")
    )
