"""Persisted raw tables and their insert and upsert operations."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.model.raw import RAW
from orderloom.model.spec import TableSpec
from orderloom.operators.joins import lookup
from orderloom.operators.merge import (
    lowest_first,
    get_rows_to_insert,
    get_rows_to_upsert,
)
from orderloom.operators.screening import cast_and_validate
from orderloom.operators.tally import union_by_name
from orderloom.sources.csv_records import HEADER, MALFORMED
from orderloom.sources.folders import materialized, scratch_space
from orderloom.sources.tables import APPEND, Table

ACCEPTED, REJECTED = "accepted", "rejected"

_SOURCE_METADATA_SCHEMA = "source_row_id bigint, arrived_at timestamp_ntz"


def prepare_csv_batch(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Build a `RawTable` batch from parsed CSV, dropping headers and rejecting malformed rows."""
    is_malformed = F.col("kind") == MALFORMED
    return cast_and_validate(records.filter(F.col("kind") != HEADER), spec).withColumns(
        {
            "source_row_id": F.col("record_id"),
            "reject_reason": F.when(is_malformed, MALFORMED).otherwise(
                F.col("reject_reason")
            ),
            "source_text": F.coalesce("malformed_text", "source_text"),
        }
    )


def prepare_staging_batch(staging_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Build a `RawTable` batch from the rows of a nightly staging table."""
    lineage_renames = {"row_id": "source_row_id", "staged_at": "arrived_at"}
    return cast_and_validate(staging_df, spec).withColumnsRenamed(lineage_renames)


@dataclass(frozen=True)
class LoadResult:
    """The result of a single load. Each DataFrame is backed by persisted files.

    `only_appended` means that `after` is exactly the union of `before` and `written`.
    """

    before: DataFrame
    intake: DataFrame
    written: DataFrame
    after: DataFrame
    only_appended: bool


class RawTable:
    """A raw table with an intake log of every batch submitted to it.

    Each row carries lineage columns (`source_row_id`, `arrived_at`) and, after a merge, an
    `outcome`. These are null for the table's initial rows.
    The intake log stores each rejected row once, with its reject reason. For accepted rows it
    stores only a `records` count per arrival time and file.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.table = Table(
            spark,
            f"{root}/{spec.name}",
            f"{spec.schema}, {_SOURCE_METADATA_SCHEMA}, outcome string",
            spec.key,
        )
        self.intake = Table(
            spark,
            f"{root}/{spec.name}_intake",
            f"{spec.schema}, {_SOURCE_METADATA_SCHEMA}, file_name string, line_number bigint, "
            "reject_reason string, source_text string, records bigint, verdict string",
            partition_by="verdict",
        )

    def create_if_missing(self, initial_df: DataFrame) -> "RawTable":
        self.table.create_if_missing(initial_df)
        return self

    def read(self) -> DataFrame:
        return self.table.read().select(self.spec.columns)

    def rejected(self) -> DataFrame:
        """Return the rejected rows from all batches so far."""
        return self.intake.read().filter(F.col("verdict") == REJECTED)

    def loaded_files(self) -> DataFrame | None:
        """Return `arrived_at` and `file_name` from committed loads, or None if there are none."""
        committed_tags = {change.tag for change in self.table.history.changes()}
        intake_commits = [
            change
            for change in self.intake.history.changes()
            if change.tag in committed_tags
        ]
        return (
            self.intake.rows_of(intake_commits).select("arrived_at", "file_name")
            if intake_commits
            else None
        )

    def finished(self, tag: str) -> LoadResult | None:
        """Return the result of the load with this tag, or None if it has not been committed."""
        if commit := self.table.history.find(tag):
            intake = self.intake.rows_of([self.intake.history.find(tag)])
            before = self.table.read(before=tag)
            after = self.table.read()
            only_appended = (commit.kind, commit.number) == (
                APPEND,
                self.table.history.version(),
            )
            return LoadResult(
                before, intake, self.table.rows_of([commit]), after, only_appended
            )
        return None

    def insert_missing(
        self, batch: DataFrame, tag: str, reset: bool = False, by_delivery: bool = False
    ) -> LoadResult:
        """Insert rows that are not yet in the table, leaving existing rows unchanged.

        New keys are deduplicated by recency, if the table defines it, and then by earliest
        arrival. With `by_delivery`, the earliest `arrived_at` takes precedence, as if each
        delivery were loaded as a separate batch. With `reset`, the new rows atomically
        overwrite the table.
        """
        rank_columns = [*self.spec.recency, lowest_first("source_row_id")]
        if by_delivery:
            rank_columns.insert(
                0, F.lit("1970-01-01").cast("timestamp_ntz") - F.col("arrived_at")
            )

        def write(accepted_df: DataFrame, version: int) -> None:
            existing_df = self.table.rows_of([]) if reset else self.table.read()
            new_rows = get_rows_to_insert(
                accepted_df, existing_df, self.spec, rank_columns
            )
            (self.table.replace if reset else self.table.append)(new_rows, tag, version)

        return self._load(batch, tag, write)

    def upsert(
        self, batch: DataFrame, tag: str, sequence_by: Sequence[Column | str]
    ) -> LoadResult:
        """Upsert the row with the highest `sequence_by` per key, breaking ties by latest import.

        The result does not depend on how row versions are split across batches.
        """

        def write(accepted_df: DataFrame, version: int) -> None:
            existing_df = self.table.read(keys=accepted_df)
            rank_columns = [*sequence_by, "source_row_id"]
            self.table.upsert(
                get_rows_to_upsert(accepted_df, existing_df, self.spec, rank_columns),
                tag,
                version,
            )

        return self._load(batch, tag, write)

    def _load(
        self, batch: DataFrame, tag: str, write: Callable[[DataFrame, int], None]
    ) -> LoadResult:
        """Load the batch once per tag, materializing it temporarily so it is parsed only once."""
        committed_tags = [change.tag for change in self.table.history.changes()]
        if tag not in committed_tags:
            with scratch_space(self.spark):
                batch = materialized(batch.to(self.intake.schema))
                self.intake.append(self._intake_rows(batch), tag)
                columns = (*self.spec.columns, "source_row_id", "arrived_at")
                write(
                    batch.filter(F.isnull("reject_reason")).select(*columns),
                    len(committed_tags),
                )
        return self.finished(tag)

    def _intake_rows(self, batch: DataFrame) -> DataFrame:
        """Return accepted row counts and any rejected rows not logged by an earlier batch."""
        accepted_counts = (
            batch.filter(F.isnull("reject_reason"))
            .groupBy("arrived_at", "file_name")
            .agg(F.count("*").alias("records"), F.lit(ACCEPTED).alias("verdict"))
        )
        rejected_df = batch.filter(F.isnotnull("reject_reason"))
        rejected_df = rejected_df.withColumns(
            {"records": F.lit(1), "verdict": F.lit(REJECTED)}
        )
        if self.intake.exists():
            position = F.coalesce("line_number", "source_row_id").alias("position")
            logged_df = self.rejected().select("arrived_at", "file_name", position)
            rejected_df = lookup(
                rejected_df.select("*", position),
                logged_df,
                logged_df.columns,
                "left_anti",
            )
        return union_by_name([rejected_df, accepted_counts])


def read_raw_layer(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the nine raw tables under `root`. Tables that were never written are returned empty."""
    return {name: RawTable(spark, root, spec).read() for name, spec in RAW.items()}


def order_progress_rank() -> Column:
    """Rank an order version by stage: delivered (3), with carrier (2), approved (1) or none (0)."""
    return (
        F.when(F.isnotnull("order_delivered_customer_date"), 3)
        .when(F.isnotnull("order_delivered_carrier_date"), 2)
        .when(F.isnotnull("order_approved_at"), 1)
        .otherwise(0)
    )
