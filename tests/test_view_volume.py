"""Views over a validated layer return the same rows with fewer shuffles. All data is synthetic."""

from orderloom.operators.joins import mark_unique_key
from orderloom.plans.quality.views import build_quality_views
from orderloom.session import session_settings
from tests.support import physical_plan, rows
from tests.test_plans import count_shuffled_rows
from tests.test_rebuild_volume import ITEMS_SQL, ORDERS_SQL


def test_session_views_shuffle_only_potentially_invalid_rows(spark):
    items = spark.sql(ITEMS_SQL)
    clean_tables = {
        "orders": spark.sql(ORDERS_SQL),
        "order_items": items,
        "payments": items,
    }
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        valid_items = build_quality_views(clean_tables, validated=True)[
            "order_items_valid"
        ]
        assert max(count_shuffled_rows(valid_items)) < 100
    assert rows(valid_items) == rows(
        build_quality_views(clean_tables)["order_items_valid"]
    )


def test_left_join_on_unique_key_is_eliminated_when_right_side_is_unused(spark):
    items = spark.sql(ITEMS_SQL)
    orders = spark.sql(ORDERS_SQL)
    joined_df = items.join(mark_unique_key(orders, "order_id"), "order_id", "left")
    assert "Join" not in physical_plan(joined_df.select("price"))
    assert rows(joined_df) == rows(items.join(orders, "order_id", "left"))
