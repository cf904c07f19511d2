"""Entry points for queries on the geolocation points in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.geography import places, positions, zones
from orderloom.sources.inputs import RawTables


def geolocation_robust_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometric median of each zip prefix's points."""
    return positions.robust_centers(RawTables(spark, data_dir)["geolocation"])


def city_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group city names by shared zip prefixes to detect typos and aliases."""
    return places.city_alias_groups(RawTables(spark, data_dir)["geolocation"])


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer zip prefixes into 20 compact delivery zones."""
    raw = RawTables(spark, data_dir)
    return zones.delivery_zones(
        positions.prefix_positions(raw["geolocation"]), raw["customers"]
    )
