"""Zip prefix coordinates and distances."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.geo import great_circle_km, is_valid_coordinate
from orderloom.operators.geometric_median import geometric_medians
from orderloom.operators.joins import lookup
from orderloom.sources.folders import materialized

_FIXED_POINT_SCALE = 1e15


def valid_points(geolocation: DataFrame) -> DataFrame:
    """Return `zip_code_prefix`, `lat` and `lng` for valid coordinates, keeping duplicates."""
    points = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    )
    return points.filter(is_valid_coordinate(F.col("lat"), F.col("lng")))


def prefix_positions(geolocation: DataFrame) -> DataFrame:
    """Return the mean `lat` and `lng` of each zip prefix.

    Coordinates are summed as fixed-point integers for determinism. A floating-point sum would
    depend on partitioning, and so would the downstream zones and models.
    """

    def fixed_point_mean(column: str) -> Column:
        scaled = (
            F.rint(F.col(column) * _FIXED_POINT_SCALE)
            .cast("bigint")
            .cast("decimal(24,0)")
        )
        return (F.sum(scaled).cast("double") / F.count("*") / _FIXED_POINT_SCALE).alias(
            column
        )

    return (
        valid_points(geolocation)
        .groupBy("zip_code_prefix")
        .agg(fixed_point_mean("lat"), fixed_point_mean("lng"))
    )


def with_distance(shipments: DataFrame, positions: DataFrame) -> DataFrame:
    """Add `distance_km` between the seller and customer zip prefixes; null if either is unknown."""
    positions = materialized(positions)
    for party in ("seller", "customer"):
        renamed = positions.toDF(*[f"{party}_{name}" for name in positions.columns])
        shipments = lookup(shipments, renamed, [f"{party}_zip_code_prefix"])
    coord_cols = ("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    return shipments.withColumn(
        "distance_km", great_circle_km(*map(F.col, coord_cols))
    ).drop(*coord_cols)


def robust_centers(geolocation: DataFrame) -> DataFrame:
    """Return the geometric median of each zip prefix, which is robust to outliers."""
    medians = geometric_medians(valid_points(geolocation).toDF("key", "x", "y"))
    return medians.toDF(
        "geolocation_zip_code_prefix", "points", "center_lat", "center_lng"
    )
