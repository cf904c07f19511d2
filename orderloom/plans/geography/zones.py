"""Delivery zones: k-means clustering of zip prefixes, weighted by customer count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.sources.folders import materialized

_PREFIXES_PER_TASK = 100_000
_MIN_TASKS = 4
_SEED = 20
# Lloyd's algorithm always converges, so the limit Spark requires is effectively unbounded.
_MAX_ITERATIONS = 2**31 - 1
_CONVERGENCE_TOLERANCE_DEGREES = 1e-5
_DECIMALS = 6


def delivery_zones(
    positions: DataFrame, customers: DataFrame, num_zones: int = 20
) -> DataFrame:
    """Assign the nearest zone and its center to each prefix that has coordinates and customers."""
    customer_counts = customers.groupBy(
        F.col("customer_zip_code_prefix").alias("zip_code_prefix")
    ).agg(F.count("*").alias("customers"))
    prefixes = materialized(positions.join(customer_counts, "zip_code_prefix"))
    nearest_zone = F.array_min(
        F.transform(
            F.lit(_fit_zone_centers(prefixes, num_zones)).cast("array<array<double>>"),
            lambda center, index: F.struct(
                F.hypot(F.col("lat") - center[0], F.col("lng") - center[1]).alias(
                    "distance"
                ),
                index.alias("zone_id"),
                center[0].alias("zone_lat"),
                center[1].alias("zone_lng"),
            ),
        )
    )
    return (
        prefixes.withColumn("zone", nearest_zone)
        .select(*prefixes.columns, "zone.*")
        .drop("distance")
    )


def _fit_zone_centers(prefixes: DataFrame, num_zones: int) -> list[list[float]]:
    """Fit k-means and return the cluster centers, sorted from south to north.

    Initialization samples by row position within each partition, so the input is repartitioned
    and sorted by zip prefix to make the zones deterministic.
    """
    distinct_positions = prefixes.select("lat", "lng").distinct().take(num_zones + 1)
    if len(distinct_positions) <= num_zones:
        # There are at most `num_zones` distinct positions, so each becomes its own zone.
        return sorted(map(list, distinct_positions))
    num_partitions = max(prefixes.count() // _PREFIXES_PER_TASK, _MIN_TASKS)
    training_data = (
        prefixes.repartition(num_partitions, "zip_code_prefix")
        .sortWithinPartitions("zip_code_prefix")
        .withColumn("features", array_to_vector(F.array("lat", "lng")))
    )
    kmeans = KMeans(
        k=num_zones,
        weightCol="customers",
        seed=_SEED,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE_DEGREES,
    )
    centers = kmeans.fit(training_data).clusterCenters()
    return sorted(center.round(_DECIMALS).tolist() for center in centers)
