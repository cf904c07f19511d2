"""Column profiles of a layer, stored per run for comparison across runs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.model.spec import STRING
from orderloom.operators.sketches import distinct_sketch
from orderloom.operators.tally import union_by_name
from orderloom.sources.tables import Table

_PROFILE_METRICS = ("row_count", "null_count", "max_length", "approx_distinct")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row count, null count, max length and approximate distinct count per column.

    Each table is scanned once.
    """
    return union_by_name(
        _profile_table(table_name, df) for table_name, df in tables.items()
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    profiles = F.array(*[_profile_column(column, dtype) for column, dtype in df.dtypes])
    return df.agg(profiles.alias("columns")).select(
        F.lit(table_name).alias("tbl"), F.inline("columns")
    )


def _profile_column(column: str, dtype: str) -> Column:
    max_length = F.max(F.length(column)) if dtype == STRING else F.lit(None).cast("int")
    return F.struct(
        F.lit(column).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(column)).alias("null_count"),
        max_length.alias("max_length"),
        F.hll_sketch_estimate(distinct_sketch(column)).alias("approx_distinct"),
    )


class SnapshotStore:
    """Stores the column profiles of all runs in a single table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(
            spark,
            path,
            "run string, tbl string, column_name string, row_count bigint, null_count bigint, "
            "max_length int, approx_distinct bigint",
        )

    def take(self, tables: Mapping[str, DataFrame], run_id: str) -> DataFrame:
        return self.table.append(
            profile_tables(tables).withColumn("run", F.lit(run_id)), run_id
        ).drop("run")

    def compare(self, before_run_id: str, after_run_id: str) -> DataFrame:
        """Compare two runs' metrics and mark each column as added, dropped, same or changed."""
        run_ids = {"before": before_run_id, "after": after_run_id}
        comparison_df = (
            self.table.read()
            .filter(F.col("run").isin(before_run_id, after_run_id))
            .groupBy("tbl", "column_name")
            .agg(
                *[
                    F.max(F.when(F.col("run") == run_id, F.col(metric))).alias(
                        f"{metric}_{side}"
                    )
                    for metric in _PROFILE_METRICS
                    for side, run_id in run_ids.items()
                ]
            )
        )
        exact_metrics = {
            side: F.struct(*[f"{metric}_{side}" for metric in _PROFILE_METRICS[:3]])
            for side in run_ids
        }
        return comparison_df.withColumn(
            "change",
            F.when(F.isnull("row_count_before"), "added")
            .when(F.isnull("row_count_after"), "dropped")
            .when(exact_metrics["before"].eqNullSafe(exact_metrics["after"]), "same")
            .otherwise("changed"),
        )
