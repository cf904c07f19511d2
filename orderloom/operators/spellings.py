"""Map the normalized label keys that reports group by back to display labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.labels import label_key
from orderloom.operators.joins import lookup


def spellings(source: DataFrame, column: str) -> DataFrame:
    """Return the minimum `spelling`, in code point order, for each label `key` in `column`."""
    return source.groupBy(label_key(column).alias("key")).agg(
        F.min(column).alias("spelling")
    )


def restore_display_labels(
    report: DataFrame, column: str, source: DataFrame
) -> DataFrame:
    """Replace each label key in `column` with its minimum spelling in the same column of `source`.

    Keys with no match in `source` are left unchanged.
    """
    display_labels = spellings(
        source.select(column).distinct(), column
    ).withColumnRenamed("key", column)
    joined = lookup(report, display_labels, [column])
    return joined.withColumn(column, F.coalesce("spelling", column)).drop("spelling")
