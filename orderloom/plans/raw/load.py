"""Load a directory of file deliveries into all nine raw tables and report record counts."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.model.raw import KEYED_TABLES, RAW, REVIEWS
from orderloom.model.spec import TableSpec
from orderloom.operators.tally import count_grid, union_by_name
from orderloom.plans.raw.layer import (
    ACCEPTED,
    REJECTED,
    LoadResult,
    RawTable,
    prepare_csv_batch,
)
from orderloom.session import run_concurrently
from orderloom.sources.csv_files import Deliveries
from orderloom.sources.folders import scratch_space


def load_tables(
    deliveries: Deliveries,
    root: str,
    tag: str,
    stored: Mapping[str, DataFrame] | None = None,
    reset: Collection[str] = (),
) -> dict[str, LoadResult]:
    """Insert new rows from unprocessed files into the raw tables under `root`.

    Missing tables are initialized from `stored`, if provided. Tables named in `reset` are fully
    reloaded from all files instead. Each table is updated atomically, and calling again with
    the same `tag` resumes an interrupted load.
    """

    def load_table(spec: TableSpec) -> LoadResult:
        table = RawTable(deliveries.spark, root, spec)
        is_reset = spec.name in reset
        if committed_result := table.finished(tag):
            return committed_result
        if stored is not None:
            table.create_if_missing(stored[spec.name])
        loaded_files = (
            table.loaded_files()
            if deliveries.files_are_final and not is_reset
            else None
        )
        with scratch_space(deliveries.spark):
            batch = prepare_csv_batch(
                deliveries.read(spec, except_files=loaded_files), spec
            )
            return table.insert_missing(batch, tag, is_reset)

    return dict(
        zip(
            RAW,
            run_concurrently(deliveries.spark, load_table, RAW.values()),
            strict=True,
        )
    )


def load_raw_layer(
    deliveries: Deliveries,
    root: str,
    tag: str,
    stored: Mapping[str, DataFrame] | None = None,
    reset_all: bool = False,
    reset_reviews: bool = False,
) -> DataFrame:
    """Run `load_tables` and return row counts per dataset for the whole load, even if resumed."""
    reset_tables = [
        name for name in RAW if reset_all or (reset_reviews and name == REVIEWS.name)
    ]
    results = load_tables(deliveries, root, tag, stored, reset_tables)
    tables = {
        name: {
            "rows_before": result.before,
            "inserted": result.written,
            "rows_after": result.after,
        }
        for name, result in results.items()
    }
    append_only_tables = [
        name for name, result in results.items() if result.only_appended
    ]
    for name in append_only_tables:
        del tables[name]["rows_after"]
    intake_counts = (
        _select_intake_counts(result.intake, name) for name, result in results.items()
    )
    rows_after = F.col("rows_before") + F.col("inserted")
    if len(append_only_tables) < len(results):
        rows_after = F.when(
            F.col("dataset").isin(append_only_tables), rows_after
        ).otherwise(F.col("rows_after"))
    row_counts = count_grid(tables, "dataset").withColumn("rows_after", rows_after)
    load_counts = _aggregate_load_counts([row_counts, *intake_counts], "dataset")
    deleted_count = F.when(
        F.col("dataset").isin(reset_tables), F.col("rows_before")
    ).otherwise(0)
    return load_counts.withColumn("deleted", deleted_count)


def build_delivery_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Count total, rejected, inserted and skipped records per delivery and keyed dataset.

    `inserted` counts the currently stored rows by their source delivery.
    """
    count_dfs = []
    for spec in KEYED_TABLES:
        raw_table = RawTable(spark, root, spec)
        loaded_df = raw_table.table.read().filter(F.isnotnull("source_row_id"))
        count_dfs.append(
            loaded_df.selectExpr(
                "arrived_at", f"'{spec.name}' as dataset", "1L as inserted"
            )
        )
        count_dfs.append(
            _select_intake_counts(raw_table.intake.read(), spec.name, "arrived_at")
        )
    return _aggregate_load_counts(count_dfs, "arrived_at", "dataset").selectExpr(
        "arrived_at",
        "dataset",
        "accepted + rejected as records",
        "rejected",
        "inserted",
        "skipped",
    )


def _select_intake_counts(intake: DataFrame, dataset: str, *keys: str) -> DataFrame:
    count_exprs = (
        f"if(verdict = '{status}', records, 0) as {status}"
        for status in (ACCEPTED, REJECTED)
    )
    return intake.selectExpr(*keys, f"'{dataset}' as dataset", *count_exprs)


def _aggregate_load_counts(count_dfs: list[DataFrame], *keys: str) -> DataFrame:
    combined_df = union_by_name(count_dfs)
    sum_exprs = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in combined_df.columns
        if name not in keys
    )
    return (
        combined_df.groupBy(*keys)
        .agg(*sum_exprs)
        .withColumn("skipped", F.col(ACCEPTED) - F.col("inserted"))
    )
