"""Parse delivered CSV records stored in a table with one text row per record.

Each record is classified as header, malformed (invalid quoting or wrong field count) or data. This
module and `csv_files` return the same schema: `LINEAGE_COLUMNS`, `kind`, `malformed_text` and the
dataset's columns as strings. `line_number` is populated only for records from plain files.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.csv_text import is_header, split_record, unquote
from orderloom.functions.evaluation import with_pushdown_barrier
from orderloom.model.spec import TableSpec

HEADER = "header"
MALFORMED = "malformed"
DATA = "data"

LINEAGE_COLUMNS = ("record_id", "arrived_at", "file_name", "line_number")


def case_by_dataset(
    specs: Iterable[TableSpec], get_value: Callable[[TableSpec], object]
) -> Column:
    """Build a CASE expression that returns `get_value(spec)` for records of each spec's dataset."""
    first_spec, *other_specs = specs
    case_expr = F.when(F.col("dataset") == first_spec.name, get_value(first_spec))
    for spec in other_specs:
        case_expr = case_expr.when(F.col("dataset") == spec.name, get_value(spec))
    return case_expr


def split_records(records: DataFrame, specs: Iterable[TableSpec]) -> DataFrame:
    """Filter to the given datasets and add `kind` and the still-quoted `fields` in one pass."""
    specs = list(specs)
    first_column = case_by_dataset(specs, lambda spec: spec.columns[0])
    field_count = case_by_dataset(specs, lambda spec: len(spec.columns))
    kind = (
        F.when(is_header(F.col("record_text"), first_column), HEADER)
        .when(F.array_size("fields") == field_count, DATA)
        .otherwise(MALFORMED)
    )
    return (
        records.filter(F.col("dataset").isin([spec.name for spec in specs]))
        .withColumn("fields", with_pushdown_barrier(split_record(F.col("record_text"))))
        .withColumn("kind", kind)
    )


def parse_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse a dataset's records into one string column per field."""
    field_columns = {
        name: unquote(F.get("fields", i)) for i, name in enumerate(spec.columns)
    }
    return to_parsed_schema(
        split_records(records, [spec]).withColumns(field_columns), spec
    )


def to_parsed_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project to the shared schema. Only data records keep fields; only malformed ones keep text."""
    kind = F.col("kind")
    if "line_number" not in df.columns:
        df = df.withColumn("line_number", F.lit(None).cast("bigint"))
    return df.select(
        *LINEAGE_COLUMNS,
        kind,
        F.when(kind == MALFORMED, F.col("record_text")).alias("malformed_text"),
        *[F.when(kind == DATA, F.col(name)).alias(name) for name in spec.columns],
    )


def filter_data_records(records: DataFrame) -> DataFrame:
    return records.filter(F.col("kind") == DATA)
