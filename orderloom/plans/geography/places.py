"""Entity resolution for city names that likely refer to the same place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.labels import label_key
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup
from orderloom.sources.folders import materialized

PREFIX = "geolocation_zip_code_prefix"
CITY = "geolocation_city"
STATE = "geolocation_state"


def city_alias_groups(geolocation: DataFrame) -> DataFrame:
    """Return each place with the size and main city of its alias group.

    Places in the same state are linked when they share a zip prefix, and each connected component
    forms a group. The main city is the group's place with the most geolocation points.
    """
    point_counts = materialized(_count_place_points(geolocation))
    places = point_counts.groupBy("node").agg(
        F.min(STATE).alias(STATE),
        F.min(CITY).alias(CITY),
        F.sum("points").alias("points"),
    )
    members = places.join(
        connected_components(_build_place_edges(point_counts)), "node", "left"
    ).withColumn("root", F.coalesce("root", "node"))
    top_place = F.min(F.struct((-F.col("points")).alias("fewer_points"), CITY))
    groups = members.groupBy("root").agg(
        F.count("*").alias("group_size"), top_place[CITY].alias("main_city")
    )
    enriched = lookup(members, groups, ["root"])
    return enriched.select(STATE, CITY, "points", "group_size", "main_city")


def _count_place_points(geolocation: DataFrame) -> DataFrame:
    """Count points per prefix and raw city and state. `node` is the normalized place key."""
    named_points = geolocation.filter((F.trim(CITY) != "") & (F.trim(STATE) != ""))
    return (
        named_points.groupBy(PREFIX, CITY, STATE)
        .agg(F.count("*").alias("points"))
        .withColumn("state", label_key(STATE))
        .withColumn(
            "node", F.concat_ws(":", F.length("state"), "state", label_key(CITY))
        )
    )


def _build_place_edges(point_counts: DataFrame) -> DataFrame:
    """Link places to one hub per prefix and state, giving the same components as all pairs."""
    hubs = point_counts.groupBy(PREFIX, "state").agg(F.min("node").alias("hub"))
    return lookup(point_counts, hubs, [PREFIX, "state"], "inner").select("node", "hub")
