"""Test on synthetic data that rebuilds and permanent views shuffle only IDs and suspect rows."""

import pyarrow.parquet as pq
import pytest

from orderloom.model.clean import CLEAN, ORDER_ITEMS
from orderloom.operators.layer_checks import count_layer_violations
from orderloom.plans.clean.gate import with_quarantine_reason
from orderloom.plans.quality.time_rules import (
    APPROVAL,
    DELIVERY,
    HANDOVER,
    PURCHASE,
    TIME_RULES,
)
from orderloom.plans.warehouse.live_views import build_quality_view_sql
from orderloom.sources.tables import Table
from orderloom.sources.views import create_permanent_views
from tests.support import rows
from tests.test_plans import count_shuffled_rows

# Every hundredth order was approved before its purchase.
ORDERS_SQL = f"""
    SELECT string(id) AS order_id, 'c1' AS customer_id, 1 AS {PURCHASE},
        if(id % 100 = 0, 0, 2) AS {APPROVAL}, 3 AS {HANDOVER}, 4 AS {DELIVERY}
    FROM range(0, 2000, 1, 2)"""
# Three items per order, plus one with a null order_id.
ITEMS_SQL = """
    SELECT string(nullif(id div 3, 2000)) AS order_id, id % 3 + 1 AS order_item_id,
        string(id % 500) AS product_id, string(nullif(id % 300, 7)) AS seller_id,
        id - 1 AS price, 0 AS freight_value
    FROM range(0, 6001, 1, 2)"""


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_quarantine_check_shuffles_only_orphan_candidates(spark, session):
    def validate_items(spark):
        parent_counts = {"orders": 1995, "products": 499, "sellers": 299}
        parents = {
            key.parent: spark.range(parent_counts[key.parent]).selectExpr(
                f"string(id) as {key.column}"
            )
            for key in ORDER_ITEMS.foreign_keys
        }
        return with_quarantine_reason(spark.sql(ITEMS_SQL), ORDER_ITEMS, parents)

    items_df = validate_items(session)
    assert max(count_shuffled_rows(items_df)) < 100
    assert rows(items_df) == rows(validate_items(spark))
    assert sum(item[-1] is not None for item in rows(items_df)) == 43


def test_layer_checks_pack_low_item_ids_for_shuffle_and_detect_duplicates(session):
    items_df = session.sql(ITEMS_SQL).select(
        "order_id", "order_item_id", "product_id", "seller_id"
    )
    extra_items_df = session.sql("""
        SELECT order_id, explode(array(-1, 0, 0, 1, 4, 4, 4, 5, 5, NULL, NULL)), '1', '1'
        FROM VALUES ('9'), ('absent') AS named(order_id)""")
    tables = {
        "orders": session.sql(ORDERS_SQL),
        "order_items": items_df.union(extra_items_df),
        "payments": session.sql(
            "SELECT '9' order_id, explode(array(1, 2, 2)) payment_sequential"
        ),
        "customers": session.sql("SELECT 'c1' AS customer_id"),
        "products": session.sql("SELECT string(id) AS product_id FROM range(500)"),
        "sellers": session.sql("SELECT string(id) AS seller_id FROM range(300)"),
    }
    report_df = count_layer_violations(tables, map(CLEAN.get, tables), {})
    violations = {name: count for name, count in rows(report_df) if count}
    assert violations == {
        "PK_order_items": 9,
        "PK_payments": 1,
        "PK_all": 22,
        "FK_items_order": 11,
    }
    assert max(count_shuffled_rows(report_df)) < 7000


def test_permanent_views_shuffle_only_potentially_invalid_rows(session, tmp_path):
    tables = {"orders": ORDERS_SQL, "order_items": ITEMS_SQL, "payments": ITEMS_SQL}
    create_permanent_views(session, "volume_clean", f"{tmp_path}/clean", tables)
    views = build_quality_view_sql("volume_clean", "volume_quality", TIME_RULES)
    create_permanent_views(session, "volume_quality", f"{tmp_path}/quality", views)
    valid_df = session.table("volume_quality.order_items_valid")
    assert rows(valid_df) == rows(
        session.sql(ITEMS_SQL).filter("int(order_id) % 100 != 0")
    )
    assert max(count_shuffled_rows(valid_df)) < 100


def test_tables_are_written_with_zstd_compression(spark, tmp_path):
    Table(spark, str(tmp_path), "id bigint").append(spark.range(0, 10, 1, 1), "first")
    (file,) = tmp_path.glob("*/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
