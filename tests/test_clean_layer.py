"""Test the clean layer rebuild, its constraint validation and its data quality audits."""

import pytest

from orderloom.model.clean import CLEAN
from orderloom.plans.clean import gate
from orderloom.plans.clean.layer import CleanLayer, ConstraintError
from orderloom.plans.clean.queries import clean_geolocation
from orderloom.plans.quality import audits
from tests.shop import make_stored_tables
from tests.support import rows, stopping_at, write_data_folder

INVALID_ROWS = {
    "customers": [("c2", "u2", 1001, "rio", "RJX")],
    "orders": [("o2", "c2", "delivered", "2024-01-01", None, None, None, "2024-01-10")],
    "order_items": [
        ("o2", 1, "p1", "s1", None, "1", "1"),
        ("o1", 2, "p9", "s1", None, "-1", "0"),
    ],
    "geolocation": [(1001, 9.0, 9.0, None, "RJ")],
}


@pytest.fixture(scope="module")
def layer(spark, tmp_path_factory):
    """Return a clean layer initialized by a strict rebuild with no constraint violations."""
    layer = CleanLayer(spark, f"{tmp_path_factory.mktemp('warehouse')}/clean")
    report_df = layer.rebuild_strict(make_stored_tables(spark), "first")
    assert set(rows(report_df, "violations", "published")) == {(0, True)}
    return layer


def test_valid_rows_are_published_with_declared_schemas_and_row_counts(spark, layer):
    layer.rebuild_strict(make_stored_tables(spark), "sound")
    build = layer.current()
    for name, spec in CLEAN.items():
        written_df = spark.read.parquet(f"{build.folder(name)}/verdict=admitted")
        assert written_df.dtypes == [(field.name, field.dtype) for field in spec.fields]
    assert rows(build.row_counts()) == [(name, 1) for name in sorted(CLEAN)]
    assert rows(build.table("geolocation")) == [(1001, "Río", "RJ", 2.0, None)]
    assert rows(build.table("products"), "product_category_name_english") == [("bed",)]
    assert rows(build.table("orders"))[0][-3:] == (4, 9, 1)


def test_strict_rebuild_keeps_previous_version_on_violation(spark, layer):
    published_changes = layer.current().changes
    raw_tables = make_stored_tables(
        spark,
        sellers=[("s1",)],
        products=[("p2", "x" * 101)],
        reviews=[("r2", None, 6)],
    )
    report_df = layer.rebuild_strict(raw_tables, "dirty")
    assert rows(report_df.filter("violations > 0 or published")) == [
        ("CK_review_score", 1, False),
        ("LEN_other", 1, False),
        ("NN_other", 1, False),
        ("PK_all", 2, False),
    ]
    assert layer.current().changes == published_changes


def test_quarantine_cascades_and_interrupted_rebuild_publishes_nothing(spark, layer):
    published_changes = layer.current().changes
    raw_tables = make_stored_tables(spark, **INVALID_ROWS)
    with stopping_at("clean"):
        layer.rebuild_with_quarantine(raw_tables, "second")
    assert layer.current().changes == published_changes

    build = layer.rebuild_with_quarantine(raw_tables, "second")
    reasons = {
        name: rows(build.quarantined(name), "quarantine_reason")
        for name in INVALID_ROWS
    }
    assert reasons == {
        "customers": [("LEN_customers",)],
        "orders": [("FK_orders_customer",)],
        "order_items": [("CK_items_nonneg,FK_items_product",), ("FK_items_order",)],
        "geolocation": [("NN_geolocation",)],
    }
    assert rows(build.row_counts()) == [(name, 1) for name in sorted(CLEAN)]
    assert layer.current().changes == build.changes
    assert layer.rebuild_with_quarantine(raw_tables, "second").changes == build.changes
    audit_df = audits.post_rebuild_sanity_audit(
        raw_tables, build, audits.deep_audit(build.tables())
    )
    assert rows(audit_df) == rows(audits.sanity_audit(raw_tables, build.tables()))


def test_catch_up_with_duplicate_primary_key_is_not_published(spark, layer):
    published_changes = layer.current().changes
    raw_tables = make_stored_tables(spark)
    increments = {
        name: df if name == "payments" else df.limit(0)
        for name, df in raw_tables.items()
    }
    with pytest.raises(ConstraintError, match="breaks PK_payments$"):
        layer.catch_up(raw_tables, increments, "again")
    assert layer.current().changes == published_changes


def test_rejected_geolocation_rows_are_written_with_reasons(spark, tmp_path):
    points = [
        (1, 0.0, 0.0, "rio", "RJ  "),
        (2, 0.0, 0.0, None, "RJ"),
        (3, 0.0, 0.0, None, "RJX"),
    ]
    folder = write_data_folder(tmp_path / "data", {"raw_geolocation": points})
    assert rows(clean_geolocation(spark, folder, f"{tmp_path}/out")) == [
        (1, "rio", "RJ  ", 0, 0)
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/out").drop("change")) == [
        (*points[1], "NN_geolocation"),
        (*points[2], "NN_geolocation,LEN_geolocation"),
    ]


def test_rebuild_with_quarantine_fails_on_duplicate_primary_key(spark, tmp_path):
    layer = CleanLayer(spark, str(tmp_path))
    with pytest.raises(ConstraintError, match="PK_reviews"):
        layer.rebuild_with_quarantine(
            make_stored_tables(spark, reviews=[("r1", "o1", 1)]), "first"
        )
    with pytest.raises(FileNotFoundError):
        layer.current()


def test_parent_tables_are_built_before_child_tables():
    assert gate.tables_in_dependency_order() == [
        ["customers", "geolocation", "products", "sellers"],
        ["orders"],
        ["order_items", "payments", "reviews"],
    ]


def test_sanity_audit_detects_row_count_mismatch_and_orphans(spark):
    raw_tables = make_stored_tables(spark)
    report_df = audits.sanity_audit(
        raw_tables, raw_tables | {"orders": raw_tables["orders"].limit(0)}
    )
    assert rows(report_df.filter("diff + raw_orphans + clean_orphans > 0")) == [
        ("order_items", 1, 1, 0, 0, 1),
        ("orders", 1, 0, 1, 0, 0),
        ("payments", 1, 1, 0, 0, 1),
        ("reviews", 1, 1, 0, 0, 1),
    ]


def test_deep_audit_detects_invalid_keys_and_accepts_custom_statuses(spark):
    tables = make_stored_tables(
        spark, sellers=[("s1",), (None,)], payments=[("o1", None, "x", 1, "-1")]
    )
    report_df = audits.deep_audit(tables, statuses=["shipped"])
    assert rows(report_df.filter("not passed").drop("passed")) == [
        ("domain", "order_status", 1),
        ("domain", "payment_value", 1),
        ("duplicate_keys", "sellers", 1),
        ("economic", "orders", 1),
        ("null_keys", "payments", 1),
        ("null_keys", "sellers", 1),
    ]
    assert rows(audits.null_key_counts(tables).filter("nulls > 0")) == [
        ("payments", "payment_sequential", 1),
        ("sellers", "seller_id", 1),
    ]
