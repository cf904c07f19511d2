"""Cast string columns permissively and record a reject reason for rows that fail validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.conversion import convert
from orderloom.functions.rules import violated_rule_names
from orderloom.model.spec import TableSpec
from orderloom.operators.constraints import null_and_length_rules


def cast_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast `spec`'s columns from strings; invalid values become null. Other columns are kept."""
    return df.withColumns(
        {field.name: convert(F.col(field.name), field.dtype) for field in spec.fields}
    )


def cast_and_validate(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast rows to the table schema and add `reject_reason`, which is null for valid rows.

    Rejected rows keep their raw values as JSON in `source_text`, since casting can be lossy.
    """
    typed = cast_to_schema(df.withColumn("source_text", F.struct(*spec.columns)), spec)
    return typed.withColumn(
        "reject_reason", violated_rule_names(null_and_length_rules(spec.fields))
    ).withColumn(
        "source_text", F.when(F.isnotnull("reject_reason"), F.to_json("source_text"))
    )


def accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.isnull("reject_reason")).drop("reject_reason", "source_text")
