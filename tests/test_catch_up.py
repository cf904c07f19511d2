"""Test incremental updates of the clean layer, one delivery at a time. All records are synthetic."""

from datetime import datetime

from orderloom.cli import main
from orderloom.model.clean import CLEAN
from orderloom.model.raw import RAW
from orderloom.plans.clean.layer import CleanLayer
from orderloom.plans.raw.load import load_tables
from orderloom.plans.warehouse.queries import clean_layer_catch_up
from orderloom.plans.warehouse.run import Warehouse
from orderloom.sources.csv_files import PlainDeliveries
from orderloom.sources.tables import APPEND, REPLACE
from tests.shop import STORED_ROWS, make_stored_tables
from tests.support import (
    assert_same_rows,
    row,
    rows,
    stopping_at,
    write_data_folder,
    write_files,
)

FIRST = datetime(2025, 1, 6)
SECOND = datetime(2025, 1, 13)
RECORDS = [
    (FIRST, "orders", "o2,c2,delivered,2024-01-02,,,,2024-01-10"),
    (FIRST, "order_items", "o2,1,p1,s1,,5,0"),
    (FIRST, "order_items", "o2,2,p1,s1,,-5,0"),
    (FIRST, "order_items", "o1,2,p2,s1,,5,0"),
    (FIRST, "products", "p2,pet,,,,,,,"),
    (FIRST, "geolocation", "1001,8,,RIO,RJ"),
    (FIRST, "geolocation", "1001,8,,RIO,RJ"),
    (FIRST, "geolocation", "2002,1,1,,RJ"),
    (SECOND, "customers", "c2,u2,1001,rio,RJ"),
    (SECOND, "orders", "o2,c9,canceled,2024-01-02,,,,2024-01-10"),
    (SECOND, "category_translation", "PET,pets"),
    (SECOND, "geolocation", "1001,8,,rio,RJ"),
]


def test_late_parents_release_quarantined_rows_and_crash_preserves_counts(
    spark, tmp_path
):
    tables = {
        f"raw_{name}": [row(RAW[name], *record) for record in STORED_ROWS[name]]
        for name in RAW
    }
    tables["csv_records"] = [
        (n, name, "a.csv", delivered_at, text)
        for n, (delivered_at, name, text) in enumerate(RECORDS)
    ]
    data_dir = write_data_folder(tmp_path / "data", tables)
    root = f"{tmp_path}/shop"
    layer = Warehouse(spark, root).clean_layer
    with stopping_at("/clean"):
        clean_layer_catch_up(spark, data_dir, root)
    assert layer.current().table("order_items").count() == 1

    report = rows(clean_layer_catch_up(spark, data_dir, root))
    assert len(report) == 16
    assert [entry for entry in report if entry[2:] != (0, 0, 0, 0, 1)] == [
        (FIRST, "geolocation", 2, 1, 0, 1, 1),
        (FIRST, "order_items", 1, 2, 0, 2, 2),
        (FIRST, "orders", 0, 1, 0, 1, 1),
        (FIRST, "products", 1, 0, 0, 0, 2),
        (SECOND, "customers", 1, 0, 0, 0, 2),
        (SECOND, "geolocation", 0, 0, 0, 1, 1),
        (SECOND, "order_items", 0, 0, 1, 1, 3),
        (SECOND, "orders", 0, 0, 1, 0, 2),
        (SECOND, "products", 0, 0, 0, 0, 2),
    ]
    assert rows(clean_layer_catch_up(spark, data_dir, root)) == report
    build = layer.current()
    assert rows(build.quarantined("order_items"), "quarantine_reason") == [
        ("CK_items_nonneg",)
    ]
    assert rows(build.written("order_items"), "order_id", "order_item_id") == [
        ("o2", 1)
    ]
    assert rows(build.table("products"), "product_category_name_english") == [
        ("bed",),
        ("pets",),
    ]
    assert rows(build.table("geolocation")) == [(1001, "RIO", "RJ", 5.0, None)]


def test_incremental_catch_up_matches_full_rebuild(spark, sample_dir, tmp_path):
    report_df = clean_layer_catch_up(spark, sample_dir, f"{tmp_path}/shop")
    assert report_df.filter("released > 0").count() > 0
    warehouse = Warehouse(spark, f"{tmp_path}/shop")
    incremental_build = warehouse.clean_layer.current()
    assert [change.kind for change in incremental_build.changes] == [
        REPLACE,
        APPEND,
        APPEND,
        APPEND,
    ]
    raw_tables = warehouse.raw_tables()
    full_build = CleanLayer(spark, f"{tmp_path}/full").rebuild_with_quarantine(
        raw_tables, "all"
    )
    for name in CLEAN:
        assert_same_rows(
            incremental_build.table(name).collect(), full_build.table(name).collect()
        )
        assert_same_rows(
            incremental_build.quarantined(name).collect(),
            full_build.quarantined(name).collect(),
        )


def test_catch_up_includes_raw_rows_loaded_by_other_runs(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/shop")
    landing_dir = tmp_path / "inbox"
    warehouse.seed(make_stored_tables(spark))
    deliveries = PlainDeliveries(
        spark, write_files(landing_dir, {"sellers/a.csv": "s2,,,\n"})
    )
    load_tables(deliveries, warehouse.raw_root, "abandoned")
    write_files(landing_dir, {"sellers/b.csv": "s3,,,\n"})
    path_args = ["--warehouse", warehouse.root, "--deliveries", str(landing_dir)]
    main(["catch-up", *path_args, "--run-id", "next", "--output", f"{tmp_path}/report"])
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert rows(report_df.filter("tbl = 'sellers'"), "clean_rows") == [(3,)]
