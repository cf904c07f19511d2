"""Register DataFrames and stored tables as SQL views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.sources.folders import make_folder, qualify_path
from orderloom.sources.tables import (
    BASE_CHANGE_TYPES,
    UPSERT,
    CommitLog,
    create_empty_df,
)


def publish(views: Mapping[str, DataFrame], prefix: str = "") -> dict[str, DataFrame]:
    """Create or replace a temp view per DataFrame, and return DataFrames that read those views.

    Views store no data. A `prefix` lets several warehouses share one session.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return {name: df.sparkSession.table(prefix + name) for name, df in views.items()}


def create_permanent_views(
    spark: SparkSession, namespace: str, location: str, statements: Mapping[str, str]
) -> None:
    """Create or replace a view per statement, in order, for all sessions sharing the catalog."""
    location = qualify_path(spark, location, encoded=False)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {to_sql_literal(location)}"
    )
    for name, statement in statements.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {statement}")


def published_rows_sql(
    commit_log: CommitLog,
    folder: str,
    schema: str,
    partition: tuple[str, str] | None = None,
    last_only: bool = False,
) -> str:
    """Build a query that reads the changes under `folder` that are active at execution time.

    The query checks the commit log on every run and prunes the other folders, so a view on it needs
    no refresh and never exposes uncommitted writes. It fails on a table with pending upserts until
    the table is compacted. An empty file is written to provide the schema while there are no rows.
    """
    spark = commit_log.spark
    parsed_schema = StructType.fromDDL(schema)
    subfolder = "/{}={}".format(*partition) if partition else ""
    create_empty_df(spark, parsed_schema).write.mode("ignore").parquet(
        f"{folder}/change=schema{subfolder}"
    )
    make_folder(spark, commit_log.claims)

    def format_table_ref(file_format: str, path: str) -> str:
        return f"{file_format}.`{qualify_path(spark, path, encoded=False).replace('`', '``')}`"

    change_type = "split_part(name, '-', 2)"
    is_base = "true" if last_only else f"{change_type} IN {BASE_CHANGE_TYPES}"
    error_expr = f"raise_error({to_sql_literal(f'compact {folder} before reading it through a view')})"
    active_changes_sql = f"""
        SELECT aggregate(sort_array(collect_list(value)), array(''), (earlier, name) -> CASE
            WHEN {is_base} THEN array(name)
            WHEN {change_type} != '{UPSERT}' THEN array_append(earlier, name) END)
        FROM {format_table_ref("text", commit_log.claims)}"""
    partition_filter = " AND {} = '{}'".format(*partition) if partition else ""
    return f"""SELECT {", ".join(parsed_schema.names)} FROM {format_table_ref("parquet", folder)}
        WHERE array_contains(coalesce(({active_changes_sql}), {error_expr}), change){partition_filter}"""


def to_sql_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
