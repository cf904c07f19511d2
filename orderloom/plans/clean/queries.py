"""Entry points that validate a data directory's raw tables and build clean tables from them."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.model.clean import GEOLOCATION
from orderloom.plans.clean import gate, transforms
from orderloom.plans.clean.layer import CleanLayer
from orderloom.sources.folders import new_run_folder, new_run_id
from orderloom.sources.inputs import RawTables
from orderloom.sources.tables import Table


def clean_layer_rebuild(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the clean layer only if every raw row is valid, and return the violation counts."""
    layer = CleanLayer(spark, root or new_run_folder(spark, "clean"))
    return layer.rebuild_strict(RawTables(spark, data_dir), new_run_id())


def clean_layer_quarantine_rebuild(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the clean layer, quarantining invalid rows, and return row counts per table."""
    layer = CleanLayer(spark, root or new_run_folder(spark, "clean"))
    counts = layer.rebuild_with_quarantine(
        RawTables(spark, data_dir), new_run_id()
    ).movements()
    return counts.selectExpr(
        "tbl", "admitted + held as raw_rows", "quarantined_rows", "clean_rows"
    )


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with actual and estimated days to delivery and an on-time flag."""
    return transforms.clean_orders(RawTables(spark, data_dir)["orders"])


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with their English category and downcast numeric columns."""
    raw = RawTables(spark, data_dir)
    return transforms.clean_products(raw["products"], raw["category_translation"])


def clean_geolocation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the mean coordinates per zip prefix, city and state.

    Invalid points are written to a quarantine table with their reasons.
    """
    validated_df = gate.with_quarantine_reason(
        RawTables(spark, data_dir)["geolocation"], GEOLOCATION, {}
    )
    quarantine_table = Table(
        spark,
        root or new_run_folder(spark, "geolocation-left-out"),
        validated_df.schema,
    )
    quarantine_table.replace(gate.quarantined(validated_df), new_run_id())
    return transforms.clean_geolocation(gate.admitted(validated_df))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted customers: those whose state is at most two characters long."""
    return _load_accepted_rows(spark, data_dir, "customers")


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted sellers: those whose state is at most two characters long."""
    return _load_accepted_rows(spark, data_dir, "sellers")


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items with no negative amount whose order, product and seller are accepted."""
    return _load_accepted_rows(spark, data_dir, "order_items")


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments with no negative value or installments whose order is accepted."""
    return _load_accepted_rows(spark, data_dir, "payments")


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews scored 1 to 5 whose order is accepted."""
    return _load_accepted_rows(spark, data_dir, "reviews")


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw string values that exceed their clean column's length limit."""
    return gate.find_overlong_values(RawTables(spark, data_dir))


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items, payments and reviews that fail a range check."""
    return gate.find_out_of_range_rows(RawTables(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphan rows for all six foreign keys."""
    return gate.find_orphan_rows(RawTables(spark, data_dir))


def _load_accepted_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return gate.get_accepted_rows(RawTables(spark, data_dir), name)
