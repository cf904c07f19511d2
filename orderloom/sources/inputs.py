"""Readers for input Parquet tables. Explicit schemas avoid running a schema inference job."""

from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.model.raw import RAW
from orderloom.model.spec import TableSpec
from orderloom.sources.csv_files import LandedDeliveries
from orderloom.sources.folders import (
    create_file_stream_reader,
    compute_folder_fingerprint,
    make_folder,
)
from orderloom.sources.tables import REPLACE, CommitLog

CSV_RECORDS_SCHEMA = (
    "record_id bigint, dataset string, file_name string, arrived_at timestamp_ntz, "
    "record_text string"
)
ASSIGNMENTS_SCHEMA = (
    "assignment_id bigint, experiment string, customer_unique_id string, arm string, "
    "assigned_at timestamp_ntz"
)


def compute_load_id(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return a run ID that is stable as long as the input table's files are unchanged.

    This lets a rerun or restarted job resume its original run automatically.
    """
    return f"{table_name}-{compute_folder_fingerprint(spark, f'{data_dir}/{table_name}.parquet')}"


def raw_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/raw_{spec.name}.parquet"


def staging_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/staging_{spec.name}.parquet"


def staging_schema(spec: TableSpec) -> str:
    """Return the nightly export schema: row ID, staging time and the table's columns as strings."""
    return f"row_id bigint, staged_at timestamp_ntz, {spec.text_schema}"


class RawTables(Mapping[str, DataFrame]):
    """Mapping of table names to stored raw-layer DataFrames, opened lazily on access."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        spec = RAW[name]
        return self._spark.read.schema(spec.schema).parquet(
            raw_path(self._data_dir, spec)
        )

    def __iter__(self) -> Iterator[str]:
        return iter(RAW)

    def __len__(self) -> int:
        return len(RAW)


def read_staging(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(staging_schema(spec)).parquet(staging_path(data_dir, spec))


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files, one row per record."""
    return spark.read.schema(CSV_RECORDS_SCHEMA).parquet(
        f"{data_dir}/csv_records.parquet"
    )


def read_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of customer assignments to A/B test arms."""
    path = f"{data_dir}/experiment_assignments.parquet"
    return spark.read.schema(ASSIGNMENTS_SCHEMA).parquet(path)


def split_by_arrival(records: DataFrame) -> dict[datetime, DataFrame]:
    """Split archived records into one DataFrame per arrival time, earliest first."""
    arrival_times = sorted(
        arrived_at
        for (arrived_at,) in records.select("arrived_at").distinct().collect()
    )
    return {
        arrived_at: records.filter(
            F.col("arrived_at") == F.lit(str(arrived_at)).cast("timestamp_ntz")
        )
        for arrived_at in arrival_times
    }


def land(
    spark: SparkSession,
    batches: Iterable[DataFrame],
    root: str,
    tag: str,
    specs: Iterable[TableSpec] = RAW.values(),
) -> LandedDeliveries:
    """Write archived record batches as CSV files under `root`, in order. Idempotent per `tag`."""
    commit_log = CommitLog(spark, f"{root}/deliveries")
    change = commit_log.find(tag)
    if change is None:
        change = commit_log.begin(REPLACE, tag)
        make_folder(spark, commit_log.folder(change))
        for records in batches:
            LandedDeliveries(spark, commit_log.folder(change)).land(records, specs)
        commit_log.publish(change)
    return LandedDeliveries(spark, commit_log.folder(change))


def land_csv_records(
    spark: SparkSession,
    data_dir: str,
    root: str,
    tag: str,
    specs: Iterable[TableSpec] = RAW.values(),
) -> LandedDeliveries:
    """Write the entire archive in `data_dir` as CSV files in a single batch. See `land`."""
    return land(spark, [read_csv_records(spark, data_dir)], root, tag, specs)


def stream_raw(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return _read_table_stream(spark, raw_path(data_dir, spec), spec.schema)


def stream_staging(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return _read_table_stream(spark, staging_path(data_dir, spec), staging_schema(spec))


def _read_table_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream a table's files as they arrive. The glob supports both a folder and a single file."""
    parent_dir, basename = path.rsplit("/", 1)
    return (
        create_file_stream_reader(spark)
        .schema(schema)
        .parquet(f"{parent_dir}/{{{basename}}}")
    )
