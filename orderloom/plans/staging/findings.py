"""Data quality checks on incoming CSV records, run before they are loaded into any table.

Each report scans the archive once for all datasets.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.conversion import convert
from orderloom.functions.csv_text import unquote
from orderloom.functions.evaluation import with_pushdown_barrier
from orderloom.functions.labels import label_key
from orderloom.model.spec import STRING, Field, TableSpec
from orderloom.operators.tally import union_by_name
from orderloom.sources.csv_records import (
    case_by_dataset,
    filter_data_records,
    split_records,
)

EMPTY = "empty"
CONVERTED = "converted"
UNCONVERTIBLE = "unconvertible"


def count_conversion_losses(
    records_df: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    """Count the values that convert, and those that would silently become null, per typed column."""
    outcome = F.col("outcome")
    counts_df = (
        _get_conversion_outcomes(records_df, specs, _needs_conversion)
        .withColumn("has_comma", F.col("text").contains(","))
        .withColumn("lost_text", F.when(outcome == UNCONVERTIBLE, F.col("text")))
        .groupBy("dataset", "column_name", "outcome", "has_comma", "lost_text")
        .count()
    )
    typed_columns = [
        f"{s.name}.{f.name}" for s in specs for f in s.fields if _needs_conversion(f)
    ]
    typed_columns_df = (
        records_df.sparkSession.range(0, 1, numPartitions=1)
        .select(F.explode(F.lit(typed_columns)).alias("name"))
        .select(*[F.substring_index("name", ".", side) for side in (1, -1)])
        .toDF("dataset", "column_name")
    )

    def count_values_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        union_by_name([counts_df, typed_columns_df])
        .groupBy("dataset", "column_name")
        .agg(
            count_values_where(outcome == EMPTY).alias("empty_values"),
            count_values_where(outcome == CONVERTED).alias("converted_values"),
            count_values_where(outcome == UNCONVERTIBLE).alias("lost_values"),
            count_values_where((outcome == CONVERTED) & F.col("has_comma")).alias(
                "comma_values"
            ),
            F.min("lost_text").alias("smallest_lost"),
        )
    )


def find_missing_required_values(
    records_df: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    """Return one row per record and required column that would be null, with the `cause`."""
    return (
        _get_conversion_outcomes(records_df, specs, lambda field: field.required)
        .filter(F.col("outcome") != CONVERTED)
        .select("record_id", "dataset", "column_name", F.col("outcome").alias("cause"))
    )


def find_duplicate_delivered_keys(
    records_df: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    """Return keys that occur in more than one record, compared after type conversion."""
    keyed_specs = [spec for spec in specs if spec.key]
    keys_df = filter_data_records(split_records(records_df, keyed_specs)).withColumn(
        "key_value", F.lit("")
    )
    for key_index in range(max(len(spec.key) for spec in keyed_specs)):
        keys_df = _append_key_part(
            keys_df,
            [spec for spec in keyed_specs if key_index < len(spec.key)],
            key_index,
        )
    is_label = case_by_dataset(
        keyed_specs, lambda spec: all(spec.field(name).label for name in spec.key)
    )
    normalized_key = F.when(is_label, label_key("key_value")).otherwise(
        F.col("key_value")
    )
    return (
        keys_df.filter(F.isnotnull("key_value"))
        .groupBy("dataset", "key_value")
        .agg(
            F.count("*").alias("occurrences"),
            F.min("record_id").alias("first_record_id"),
        )
        .filter(is_label | (F.col("occurrences") > 1))
        .groupBy("dataset", normalized_key.alias("identity"))
        .agg(
            F.min("key_value").alias("key_value"),
            F.sum("occurrences").alias("occurrences"),
            F.min("first_record_id").alias("first_record_id"),
        )
        .filter("occurrences > 1")
        .drop("identity")
    )


def _needs_conversion(field: Field) -> bool:
    return field.dtype != STRING


def _convert_by_dtype(
    fields: Iterable[Field], transform: Callable[[Column], Column]
) -> Column:
    """Convert `text` to the row's `dtype` (one of the types in `fields`) and apply `transform`."""
    dtypes = sorted({field.dtype for field in fields})
    cases = [
        F.when(F.col("dtype") == t, transform(convert(F.col("text"), t)))
        for t in dtypes
    ]
    return F.coalesce(*cases)


def _append_key_part(
    keys_df: DataFrame, specs: Sequence[TableSpec], key_index: int
) -> DataFrame:
    """Append one converted key field to `key_value`, which becomes null if the field is null."""
    key_fields = {spec.name: spec.field(spec.key[key_index]) for spec in specs}
    position = case_by_dataset(
        specs, lambda spec: spec.fields.index(key_fields[spec.name])
    )
    key_part = _convert_by_dtype(
        key_fields.values(), lambda converted: converted.cast(STRING)
    )
    extended_key = F.concat("key_value", F.lit("|" if key_index else ""), key_part)
    key_value = F.when(F.isnull("dtype"), F.col("key_value")).otherwise(extended_key)
    return (
        keys_df.withColumn(
            "dtype", case_by_dataset(specs, lambda spec: key_fields[spec.name].dtype)
        )
        .withColumn("text", with_pushdown_barrier(unquote(F.get("fields", position))))
        .withColumn("key_value", with_pushdown_barrier(key_value))
    )


def _get_conversion_outcomes(
    records_df: DataFrame,
    specs: Sequence[TableSpec],
    field_filter: Callable[[Field], bool],
) -> DataFrame:
    """Return the `text` and conversion `outcome`, one row per data record and selected field."""

    def build_field_metadata(spec: TableSpec) -> Column:
        return F.array(
            *[
                F.struct(
                    F.lit(position).alias("position"),
                    F.lit(field.name).alias("column_name"),
                    F.lit(field.dtype).alias("dtype"),
                )
                for position, field in enumerate(spec.fields)
                if field_filter(field)
            ]
        )

    specs = [spec for spec in specs if any(map(field_filter, spec.fields))]
    is_convertible = _convert_by_dtype(
        (f for spec in specs for f in spec.fields if field_filter(f)), F.isnotnull
    )
    outcome = (
        F.when(F.isnull("text"), EMPTY)
        .when(is_convertible, CONVERTED)
        .otherwise(UNCONVERTIBLE)
    )
    return (
        filter_data_records(split_records(records_df, specs))
        .select(
            "record_id",
            "dataset",
            "fields",
            F.inline(case_by_dataset(specs, build_field_metadata)),
        )
        .withColumn(
            "text", with_pushdown_barrier(unquote(F.get("fields", F.col("position"))))
        )
        .select("record_id", "dataset", "column_name", "text", outcome.alias("outcome"))
    )
