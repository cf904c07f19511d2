"""Helpers for building test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import zip_longest
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.model.raw import ORDERS, RAW, REVIEWS
from orderloom.model.spec import DATE, MONEY, TIME, TableSpec
from orderloom.sources.inputs import (
    ASSIGNMENTS_SCHEMA,
    CSV_RECORDS_SCHEMA,
    staging_schema,
)
from orderloom.sources.tables import CREATED_MARKER, Change, CommitLog

TABLE_SCHEMAS = {
    **{f"raw_{name}": spec.schema for name, spec in RAW.items()},
    "staging_orders": staging_schema(ORDERS),
    "staging_reviews": staging_schema(REVIEWS),
    "csv_records": CSV_RECORDS_SCHEMA,
    "experiment_assignments": ASSIGNMENTS_SCHEMA,
}


def make_arrow_table(schema: str, records: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [dict(zip(arrow_schema.names, row, strict=True)) for row in records]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark: SparkSession, schema: str, records: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def row(spec: TableSpec, *values: object) -> tuple:
    """Build a row padded with trailing nulls; timestamps, dates and money may be given as strings."""
    parsers = {TIME: datetime.fromisoformat, DATE: date.fromisoformat, MONEY: Decimal}
    return tuple(
        (
            parsers[field.dtype](value)
            if isinstance(value, str) and field.dtype in parsers
            else value
        )
        for field, value in zip_longest(spec.fields, values)
    )


def table(spark: SparkSession, spec: TableSpec, *records: Sequence) -> DataFrame:
    return make_df(spark, spec.schema, [row(spec, *record) for record in records])


def evaluate_expression(
    spark: SparkSession, expression: Callable[[Column], Column], texts: Iterable
) -> list:
    """Evaluate a column expression on each text and return the results in input order."""
    df = make_df(spark, "text string", [(text,) for text in texts])
    return [value for (value,) in df.select(expression(F.col("text"))).collect()]


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at(table_name: str, after_publishing: bool = False) -> Iterator[None]:
    """Inject a crash when committing to the named table and assert that the block raises it.

    The crash occurs after the change is written but before it is published, or just after it
    is published if `after_publishing` is set.
    """
    original_publish = CommitLog.publish

    def publish_with_crash(commit_log: CommitLog, change: Change) -> None:
        is_target = (
            commit_log.path.endswith(table_name) and change.tag != CREATED_MARKER
        )
        if after_publishing or not is_target:
            original_publish(commit_log, change)
        if is_target:
            raise SimulatedCrash("stopped on purpose")

    with patch.object(CommitLog, "publish", publish_with_crash), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def write_data_folder(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables as Parquet and return the folder path; omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since they may have rounding errors."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [(v is not None, None if isinstance(v, float) else v) for v in row]
        return exact_key, [round(v, 6) for v in row if isinstance(v, float)]

    return sorted(map(tuple, records), key=sort_key)


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((result.select(*columns) if columns else result).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(map(_values_match, actual_row, expected_row)) and len(
            actual_row
        ) == len(expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return type(ours) is type(theirs) and ours == theirs


def physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def rows_scanned(result: DataFrame) -> int:
    """Run the query and return its scan's output row count. Assumes one scan and no shuffles."""
    result.collect()
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB with the tables in `data_dir` as views; return column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return run_sql(data_dir, statement)[1]
