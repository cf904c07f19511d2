"""Next-category recommendations based on other buyers' purchase sequences.

The model is a first-order Markov chain over each buyer's categories, ordered by first purchase.
Only consecutive transitions are counted, so the work is linear rather than quadratic in purchases.
Rankings are truncated to the depth needed by the buyer with the most categories, so array sizes
do not grow with the catalog.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup
from orderloom.plans.buyers.retention import BUYER
from orderloom.sources.folders import materialized


def recommend(purchases: DataFrame, top_k: int = 3) -> DataFrame:
    """Return `top_k` ranked recommendations for each buyer in `cross_sell.category_purchases`.

    Categories that most often follow the buyer's most purchased category rank first, with the
    most popular categories by buyer count as a fallback. Already purchased ones are excluded.
    """
    first_purchases = materialized(_first_category_purchases(purchases))
    buyers = first_purchases.groupBy(BUYER).agg(
        F.collect_list("category").alias("known"),
        F.min_by("category", F.struct(-F.col("items"), "moment")).alias("previous"),
    )
    # Only already purchased categories are filtered out, so this ranking depth is sufficient.
    depth = F.size("known") + top_k
    max_depth = buyers.agg(F.max(depth)).first()[0] or top_k
    sort_order = (F.desc("count"), "category")
    rank = F.row_number().over(Window.partitionBy("previous").orderBy(*sort_order))
    transitions = (
        first_purchases.filter(F.isnotnull("previous"))
        .groupBy("previous", "category")
        .count()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= max_depth)
        .groupBy("previous")
        .agg(_ranked_categories().alias("followers"))
    )
    top_categories = (
        first_purchases.groupBy("category")
        .count()
        .orderBy(*sort_order)
        .limit(max_depth)
    )
    best_sellers = top_categories.agg(_ranked_categories()).scalar()
    candidates = F.concat(
        F.slice(F.coalesce("followers", F.array()), 1, depth),
        F.slice(best_sellers, 1, depth),
    )
    recommendations = F.slice(F.array_except(candidates, "known"), 1, top_k)
    return (
        lookup(buyers, transitions, ["previous"])
        .withColumn("offers", recommendations)
        .select(BUYER, F.posexplode("offers").alias("place", "product_category"))
        .withColumn("place", F.col("place") + 1)
    )


def _first_category_purchases(purchases: DataFrame) -> DataFrame:
    """Return one row per buyer and category, with the `previous` category by first purchase."""
    first_purchase = F.min(F.struct("purchase_ts", "order_id", "order_item_id"))
    return (
        purchases.groupBy(BUYER, "category")
        .agg(first_purchase.alias("moment"), F.count("*").alias("items"))
        .withColumn(
            "previous",
            F.lag("category").over(Window.partitionBy(BUYER).orderBy("moment")),
        )
    )


def _ranked_categories() -> Column:
    """Collect a group's categories into an array sorted by descending `count`, then by name."""
    return F.array_sort(F.collect_list(F.struct(-F.col("count"), "category")))[
        "category"
    ]
