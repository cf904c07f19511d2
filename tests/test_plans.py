"""Test the scalability of physical plans: skew handling, scans, shuffles and pruning."""

import re

import pytest
from pyspark.sql import functions as F

from orderloom.model.clean import ORDER_ITEMS
from orderloom.model.raw import GEOLOCATION, REVIEWS
from orderloom.operators.constraints import count_orphans, with_foreign_key_rules
from orderloom.operators.joins import lookup, salted_join
from orderloom.operators.merge import get_rows_to_insert
from orderloom.plans.bi import queries as bi
from orderloom.plans.bi.payments import payment_mix
from orderloom.plans.clean import queries as clean
from orderloom.plans.quality import queries as quality
from orderloom.plans.quality.views import filter_by_orders
from orderloom.plans.staging import queries as staging
from orderloom.sources.folders import materialized
from orderloom.sources.inputs import RawTables
from orderloom.sources.tables import Table
from tests.support import assert_same_rows, physical_plan


@pytest.fixture
def cluster(spark):
    """Return a session that simulates cluster scale: low skew thresholds and no auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def make_skewed_df(session, *columns):
    """Build 90,000 rows in which each given column has a hot key on a third of the rows."""
    key_exprs = {
        name: F.when(F.col("id") % 3 == i, -1).otherwise(F.col("id") % 1000)
        for i, name in enumerate(columns)
    }
    return session.range(0, 90_000, numPartitions=16).withColumns(key_exprs)


def largest_task_share(df, *required_cols):
    """Return the fraction of rows in the largest output partition of the last join."""
    stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash("id", *required_cols))
    )
    sizes = [size for _, size, _ in stats_df.collect()]
    return max(sizes) / sum(sizes)


def test_lookup_mitigates_skew_unlike_plain_join(cluster):
    skewed_df = make_skewed_df(cluster, "key")
    counts_df = skewed_df.groupBy("key").count()
    assert largest_task_share(skewed_df.join(counts_df, "key", "left"), "count") > 1 / 3
    assert largest_task_share(lookup(skewed_df, counts_df, ["key"]), "count") < 0.1


def test_foreign_key_checks_mitigate_skew(cluster):
    items_df = make_skewed_df(
        cluster, *[key.column for key in ORDER_ITEMS.foreign_keys]
    )
    items_df = items_df.withColumn("order_item_id", F.col("id"))
    ids_df = cluster.range(-1, 900)
    parents = {key.parent: ids_df.toDF(key.column) for key in ORDER_ITEMS.foreign_keys}
    joined_df, rules = with_foreign_key_rules(items_df, ORDER_ITEMS, parents)
    assert largest_task_share(joined_df, *rules.values()) < 0.1


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_mitigates_skew_below_aqe_threshold(cluster, how):
    cluster.conf.unset("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")
    child_df = make_skewed_df(cluster, "key")
    parent_df = cluster.range(500 if how == "left_anti" else -1, 900).toDF("key")
    unsalted_df = child_df.join(parent_df, "key", how)
    salted_df = salted_join(child_df, parent_df, "key", how, ["id"])
    assert (
        largest_task_share(unsalted_df) > 1 / 3 and largest_task_share(salted_df) < 0.1
    )
    assert sorted(salted_df.collect()) == sorted(unsalted_df.collect())


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_salted_join_distributes_null_keys(cluster, how):
    cluster.conf.unset("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")
    child_df = make_skewed_df(cluster, "key").withColumn(
        "key", F.nullif("key", F.lit(-1))
    )
    parent_df = cluster.range(500).toDF("key")
    salted_df = salted_join(child_df, parent_df, "key", how, ["id"])
    assert largest_task_share(salted_df) < 0.1
    assert_same_rows(
        salted_df.collect(), child_df.join(parent_df, "key", how).collect()
    )


@pytest.mark.parametrize(
    "query",
    [
        bi.category_sales_monthly,
        clean.foreign_key_violations,
        clean.clean_layer_quarantine_rebuild,
    ],
)
def test_salted_and_broadcast_joins_return_same_rows(spark, cluster, sample_dir, query):
    assert_same_rows(
        query(cluster, sample_dir).collect(), query(spark, sample_dir).collect()
    )


def count_shuffled_rows(df):
    """Execute the DataFrame and return the number of rows written by each shuffle."""
    df.collect()
    counts = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return counts


def test_count_orphans_avoids_shuffling_individual_hot_key_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    items_df = make_skewed_df(
        session, *[key.column for key in ORDER_ITEMS.foreign_keys]
    )
    ids_df = session.range(-1, 900)
    parents = {key.parent: ids_df.toDF(key.column) for key in ORDER_ITEMS.foreign_keys}
    counts_df = count_orphans(items_df, ORDER_ITEMS, parents)
    assert max(count_shuffled_rows(counts_df)) <= 3000 * 16
    assert counts_df.collect() == [(90_000, 9_000)]


def test_small_batch_filters_target_table_before_shuffle(spark, sample_dir, tmp_path):
    raw = RawTables(spark, sample_dir)
    batch_df = materialized(raw["geolocation"].limit(3))
    assert (
        max(
            count_shuffled_rows(
                get_rows_to_insert(batch_df, raw["geolocation"], GEOLOCATION, [])
            )
        )
        < 50
    )
    reviews = Table(spark, str(tmp_path), REVIEWS.schema, REVIEWS.key)
    for tag in ("first", "second"):
        reviews.upsert(raw["reviews"], tag)
    assert (
        max(
            count_shuffled_rows(
                reviews.read(keys=materialized(raw["reviews"].limit(3)))
            )
        )
        <= 6
    )


def test_payment_mix_uses_single_skew_join(cluster):
    payments_df = make_skewed_df(cluster, "order_id").selectExpr(
        "order_id",
        "'boleto' as payment_type",
        "cast(id as decimal(12,2)) as payment_value",
    )
    mix_df = payment_mix(
        filter_by_orders(payments_df, cluster.range(-1, 1000).toDF("order_id"))
    )
    assert mix_df.collect()[0].txn_count == 90_000
    final_plan = physical_plan(mix_df).rpartition("== Initial Plan ==")[0]
    assert re.findall(r"Join(\(skew=true\))? ", final_plan) == ["(skew=true)"]


def test_materialized_df_is_broadcast_only_below_threshold(cluster):
    cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    skewed_df = make_skewed_df(cluster, "key")
    for num_rows, is_broadcast in ((100, True), (100_000, False)):
        lookup_df = materialized(
            cluster.range(num_rows).select(F.xxhash64("id").alias("key"))
        )
        plan = physical_plan(lookup(skewed_df, lookup_df, ["key"]))
        assert ("BroadcastHashJoin" in plan) is is_broadcast


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (quality.invalid_orders_time_logic, 1, 0),
        (quality.valid_orders, 1, 0),
        (quality.orders_repaired, 1, 0),
        (quality.economic_consistency, 2, 1),
        (quality.quality_deep_audit, 7, 2),
        (staging.not_null_violations, 1, 0),
        (staging.key_violations, 1, 2),
        (staging.reviews_keep_latest, 1, 1),
        (bi.late_orders, 1, 0),
        (bi.orders_core, 2, 2),
        (bi.payments_per_order, 2, 2),
        (bi.daily_sales, 2, 3),
    ],
)
def test_scan_and_shuffle_counts(cluster, sample_dir, query, scans, shuffles):
    plan = physical_plan(query(cluster, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (scans, shuffles)


@pytest.mark.parametrize(
    ("query", "scans"),
    [(quality.layer_reconciliation, 13), (quality.quality_sanity_audit, 31)],
)
def test_cross_layer_audits_validate_orders_once(cluster, sample_dir, query, scans):
    assert physical_plan(query(cluster, sample_dir)).count("FileScan") == scans


def test_daily_sales_prunes_order_item_columns(spark, sample_dir):
    plan = physical_plan(bi.daily_sales(spark, sample_dir))
    projections = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert "order_id,price,freight_value" in [
        re.sub(r"#\d+", "", columns) for columns in projections
    ]


def test_month_filter_prunes_fact_table_partitions(spark, sample_dir):
    march_df = bi.order_fact_mart(spark, sample_dir).filter(
        "purchase_month = '2024-03-01'"
    )
    assert re.search(r"PartitionFilters: \[[^\]]*2024-03-01", physical_plan(march_df))
    assert march_df.select(F.input_file_name()).distinct().count() == 1
