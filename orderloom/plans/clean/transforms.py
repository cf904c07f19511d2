"""Transformations from raw tables to clean tables."""

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.calendar import days_between, is_late_delivery
from orderloom.functions.labels import label_key
from orderloom.model.clean import GEOLOCATION, ORDERS, PRODUCTS
from orderloom.model.spec import SMALLINT
from orderloom.operators.joins import lookup

MAX_PHOTOS = 255


def clean_orders(orders: DataFrame) -> DataFrame:
    """Add the actual and estimated days to delivery and an on-time flag."""
    purchase_col = "order_purchase_timestamp"
    delivery_col = "order_delivered_customer_date"
    estimate_col = "order_estimated_delivery_date"
    return orders.withColumns(
        {
            "delivered_delay_days": days_between(purchase_col, delivery_col),
            "estimated_delay_days": days_between(purchase_col, estimate_col),
            "delivered_on_time": (~is_late_delivery(delivery_col, estimate_col)).cast(
                "int"
            ),
        }
    )


def clean_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Add the English category and downcast numeric columns; out-of-range values become null."""
    category_key = label_key("product_category_name").alias("category")
    english_names = translations.groupBy(category_key).agg(
        F.min("product_category_name_english").alias("product_category_name_english")
    )
    downcast_cols: dict[str, Column] = {
        field.name: F.col(field.name).try_cast(SMALLINT)
        for field in PRODUCTS.fields
        if field.dtype == SMALLINT
    }
    photo_count = downcast_cols["product_photos_qty"]
    downcast_cols["product_photos_qty"] = F.when(
        photo_count.between(0, MAX_PHOTOS), photo_count
    )
    translated_df = lookup(
        products.select("*", category_key), english_names, ["category"]
    )
    return translated_df.withColumns(downcast_cols).select(PRODUCTS.columns)


def clean_geolocation(geolocation: DataFrame) -> DataFrame:
    """Return the mean coordinates per zip prefix and normalized city and state."""
    # Pre-aggregate by raw label: this uses hash aggregation and leaves few labels to normalize
    # and compare.
    partial_sums = geolocation.groupBy(*GEOLOCATION.key).agg(
        F.sum("geolocation_lat").alias("lat_sum"),
        F.count("geolocation_lat").alias("lat_count"),
        F.sum("geolocation_lng").alias("lng_sum"),
        F.count("geolocation_lng").alias("lng_count"),
    )
    return (
        partial_sums.groupBy(
            "geolocation_zip_code_prefix",
            label_key("geolocation_city").alias("city"),
            label_key("geolocation_state").alias("state"),
        )
        .agg(
            F.min("geolocation_city").alias("geolocation_city"),
            F.min("geolocation_state").alias("geolocation_state"),
            F.try_divide(F.sum("lat_sum"), F.sum("lat_count")).alias("geolocation_lat"),
            F.try_divide(F.sum("lng_sum"), F.sum("lng_count")).alias("geolocation_lng"),
        )
        .select(GEOLOCATION.columns)
    )


def clean_table(name: str, df: DataFrame, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Transform `df` from raw table `name`. Five of the eight tables pass through unchanged.

    Extra columns are preserved, except for products and geolocation.
    """
    if name == ORDERS.name:
        df = clean_orders(df)
    elif name == PRODUCTS.name:
        df = clean_products(df, raw["category_translation"])
    elif name == GEOLOCATION.name:
        df = clean_geolocation(df)
    return df


def unvalidated_clean_tables(raw: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
    """Expose the unfiltered raw tables as a clean layer, with delivery metrics added to orders."""
    return ChainMap({ORDERS.name: clean_orders(raw[ORDERS.name])}, raw)
