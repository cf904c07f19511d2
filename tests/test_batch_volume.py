"""Test that a batch too large to broadcast does not cause a full shuffle of the stored table."""

from orderloom.model.raw import SELLERS
from orderloom.operators.joins import prefilter_by_batch_keys
from orderloom.operators.merge import get_rows_to_insert
from orderloom.session import session_settings
from tests.support import rows
from tests.test_plans import count_shuffled_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_shuffled_row_count_is_bounded_by_batch_size(spark):
    target_df = spark.range(20_000).selectExpr("string(id) as seller_id")
    batch_df = spark.range(19_900, 20_002).selectExpr("string(id) as seller_id", "id")
    with session_settings(spark, NO_BROADCAST_CONF):
        inserts_df = get_rows_to_insert(batch_df, target_df, SELLERS, ["id"])
        assert max(count_shuffled_rows(inserts_df)) <= 102
    assert rows(inserts_df) == [("20000", 20_000), ("20001", 20_001)]


def test_prefilter_is_exact_with_nulls_mixed_types_and_saturated_filter(
    spark, monkeypatch
):
    monkeypatch.setattr("orderloom.operators.key_filters._ADDRESS_BITS", 1)
    target_df = spark.range(2000).selectExpr("nullif(id, 0) as key")
    expected = [(None,), *((n,) for n in range(1, 40))]
    with session_settings(spark, NO_BROADCAST_CONF):
        for dtype in ("bigint", "int"):
            batch_df = spark.range(80).selectExpr(f"{dtype}(nullif(id % 40, 0)) as key")
            assert (
                rows(prefilter_by_batch_keys(target_df, batch_df, ["key"])) == expected
            )
