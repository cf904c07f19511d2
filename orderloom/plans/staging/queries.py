"""Entry points for importing and validating a data directory's CSV records and staging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.model.raw import CATEGORY_TRANSLATION, ORDER_ITEMS, ORDERS, RAW, REVIEWS
from orderloom.model.spec import TableSpec
from orderloom.operators.merge import deduplicate_by_rank
from orderloom.operators.screening import accepted, cast_and_validate, cast_to_schema
from orderloom.plans.staging import findings, importer
from orderloom.sources.csv_records import filter_data_records, parse_records
from orderloom.sources.folders import new_run_folder, new_run_id
from orderloom.sources.inputs import land_csv_records, read_csv_records, read_staging


def staging_csv_import(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Import all nine datasets from CSV as text and report staged and excluded record counts."""
    root = root or new_run_folder(spark, "staging")
    run_id = new_run_id()
    deliveries = land_csv_records(spark, data_dir, root, run_id)
    return importer.build_import_report(importer.import_all(deliveries, root, run_id))


def reviews_csv_read(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Import incoming reviews as text, preserving multiline comments exactly."""
    return _import_as_text(spark, data_dir, REVIEWS, root)


def translation_header_repair(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Import category translations with the schema's column names, regardless of file headers."""
    return _import_as_text(spark, data_dir, CATEGORY_TRANSLATION, root)


def staged_orders_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged orders to the raw schema and flag whether each row is loadable."""
    validated_df = cast_and_validate(read_staging(spark, data_dir, ORDERS), ORDERS)
    return validated_df.select(
        "row_id", *ORDERS.columns, F.isnull("reject_reason").alias("loadable")
    )


def order_items_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast incoming order items to the raw schema, accepting commas as decimal separators."""
    records_df = filter_data_records(
        parse_records(read_csv_records(spark, data_dir), ORDER_ITEMS)
    )
    return cast_to_schema(records_df, ORDER_ITEMS).select(
        "record_id", *ORDER_ITEMS.columns
    )


def reviews_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest loadable version of each staged review, with its version count."""
    versions_df = accepted(
        cast_and_validate(read_staging(spark, data_dir, REVIEWS), REVIEWS)
    ).drop("staged_at")
    latest_df = deduplicate_by_rank(
        versions_df, REVIEWS.key, [*REVIEWS.recency, "row_id"], versions=F.count("*")
    )
    return latest_df.drop("row_id")


def conversion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming values that conversion would turn into null, per typed column."""
    return findings.count_conversion_losses(
        read_csv_records(spark, data_dir), list(RAW.values())
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate single-column and composite keys in the incoming records."""
    return findings.find_duplicate_delivered_keys(
        read_csv_records(spark, data_dir), list(RAW.values())
    )


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming records that would violate a NOT NULL constraint, with the cause."""
    return findings.find_missing_required_values(
        read_csv_records(spark, data_dir), list(RAW.values())
    )


def _import_as_text(
    spark: SparkSession, data_dir: str, spec: TableSpec, root: str | None
) -> DataFrame:
    root = root or new_run_folder(spark, "staging")
    run_id = new_run_id()
    deliveries = land_csv_records(spark, data_dir, root, run_id, [spec])
    return filter_data_records(
        importer.import_dataset(deliveries, spec, root, run_id)
    ).select(spec.columns)
