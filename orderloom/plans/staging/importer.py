"""Import incoming CSV files into all-string staging tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.model.raw import RAW
from orderloom.model.spec import TableSpec
from orderloom.operators.tally import union_by_name
from orderloom.session import run_concurrently
from orderloom.sources.csv_files import Deliveries
from orderloom.sources.csv_records import DATA, HEADER, MALFORMED
from orderloom.sources.tables import Table


def import_dataset(
    deliveries: Deliveries, spec: TableSpec, root: str, run_id: str
) -> DataFrame:
    """Overwrite one dataset's staging table under `root` and return the written rows.

    A single pass over the files writes three partitions: staged rows (`kind=data`), headers
    and malformed records.
    """
    records_df = deliveries.read(spec)
    table = Table(
        deliveries.spark, f"{root}/{spec.name}", records_df.schema, partition_by="kind"
    )
    return table.replace(records_df, run_id)


def import_all(deliveries: Deliveries, root: str, run_id: str) -> dict[str, DataFrame]:
    """Overwrite all nine staging tables concurrently."""
    imported_dfs = run_concurrently(
        deliveries.spark,
        lambda spec: import_dataset(deliveries, spec, root, run_id),
        RAW.values(),
    )
    return dict(zip(RAW, imported_dfs, strict=True))


def build_import_report(imported_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count files, records by kind, and staged null fields and characters for each dataset."""
    return union_by_name(
        _build_dataset_report(records_df, RAW[name])
        for name, records_df in imported_dfs.items()
    )


def _build_dataset_report(records_df: DataFrame, spec: TableSpec) -> DataFrame:
    kind = F.col("kind")
    file_metrics_df = records_df.groupBy("file_name").agg(
        F.count_if(kind == HEADER).alias("header_records"),
        F.count_if(kind == MALFORMED).alias("malformed_records"),
        F.count_if(kind == DATA).alias("staged_rows"),
        F.sum(
            F.when(
                kind == DATA, sum(F.isnull(name).cast("int") for name in spec.columns)
            )
        ).alias("null_fields"),
        F.sum(F.when(kind == DATA, F.length(F.concat_ws("", *spec.columns)))).alias(
            "characters"
        ),
    )
    return file_metrics_df.agg(
        F.lit(spec.name).alias("dataset"),
        F.count("*").alias("files"),
        *[
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in file_metrics_df.columns[1:]
        ],
    )
