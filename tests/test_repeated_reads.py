"""Test on synthetic data that a run reuses computed results instead of rescanning tables."""

import re
from collections import Counter, defaultdict
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from orderloom.model.clean import CLEAN
from orderloom.model.raw import PRODUCTS, RAW
from orderloom.operators import constraints
from orderloom.operators.tally import count_grid, row_counts
from orderloom.plans.clean import gate
from orderloom.plans.clean.layer import CleanLayer
from orderloom.plans.quality import audits
from orderloom.plans.raw.layer import RawTable
from orderloom.plans.raw.load import load_raw_layer, load_tables
from orderloom.plans.warehouse.run import WarehousePolicy, Warehouse
from orderloom.sources.csv_files import PlainDeliveries
from tests.shop import DELIVERY_FILES, make_stored_tables
from tests.support import physical_plan, rows, stopping_at, table, write_files

# Null keys, unusual item IDs, orphans, children of quarantined parents and invalid timestamps.
EDGE_CASE_ROWS = {
    "customers": [(None, "u0"), ("c3", None, 1001, None, "RJX")],
    "sellers": [(None,), ("s3", 1001, "rio", "RJX")],
    "products": [(None, " "), ("p2",)],
    "orders": [
        (None, "c1", "delivered", "2024-01-01"),
        ("o5", None, "lost", "2024-01-03", "2024-01-02"),
        ("o6", "c3", None, "2024-01-01"),
        ("o7", "c9", "delivered", "2024-01-01"),
    ],
    "order_items": [
        *[("o1", item_id, "p2", None, None, "1", "0") for item_id in (None, 0, 4, 5)],
        (None, 1, None, "s1", None, "1", "0"),
        (None, 2, "p1", "s3", None, "1", "0"),
        ("o1", 2, "p1", "s1", None, "-1", "0"),
        ("o5", 1, "p1", "s1", None, "1", None),
        ("o6", 1, "p1", "s1", None, "1", "0"),
        *[("o6", 2, "p9", "s9", None, "1", "0")] * 2,
    ],
    "payments": [
        (None, 1, None, 1, "1"),
        ("o7", 1, "pix", 1, "1"),
        ("o8", 1, "pix", 1, "1"),
    ],
    "reviews": [(None, "o5", 3), ("r5", None, 9), ("r6", "o9", 1)],
    "geolocation": [(1001, 9.0, 9.0, None, "RJ")],
}


@contextmanager
def watching_scans():
    """Count the scans of each source table for every table written inside the block."""
    scans = defaultdict(Counter)
    original_write = DataFrameWriter.parquet

    def parse_table_name(path):
        match = re.search(r"/((?:raw|clean|reports)/\w+)/change=", path)
        return match[1] if match else "scratch"

    def count_scans_and_write(writer, path, *args, **kwargs):
        leaves = writer._df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in (leaves.apply(i) for i in range(leaves.size())):
            if leaf.nodeName().startswith("Scan parquet"):
                name = parse_table_name(
                    leaf.relation().location().rootPaths().head().toString()
                )
                if "quarantined" in f"{leaf.partitionFilters()} {leaf.dataFilters()}":
                    name = name.replace("clean/", "quarantine/")
                scans[parse_table_name(path)][name] += 1
        original_write(writer, path, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", count_scans_and_write):
        yield scans


@pytest.fixture(scope="module", params=["odd", "empty"])
def finished(request, spark, tmp_path_factory):
    """Return a warehouse after its first run, along with that run's scan counts."""
    session = spark.newSession()
    warehouse_dir = tmp_path_factory.mktemp("shop")
    stored, landing_dir = make_stored_tables(
        session, **EDGE_CASE_ROWS
    ), tmp_path_factory.mktemp("inbox")
    if request.param == "empty":
        stored = {name: df.limit(0) for name, df in stored.items()}
    else:
        write_files(landing_dir, DELIVERY_FILES)
    warehouse = Warehouse(session, str(warehouse_dir))
    with watching_scans() as scans:
        warehouse.run(PlainDeliveries(session, str(landing_dir)), "week1", stored)
    return warehouse, scans


def assert_audits_match_tables(warehouse):
    raw = warehouse.raw_tables()
    clean = warehouse.clean_layer.current().tables()
    deep_audit_df = audits.deep_audit(clean, warehouse.policy.statuses)
    assert rows(warehouse.report("deep_audit", "week1")) == rows(deep_audit_df)
    assert rows(warehouse.report("sanity_audit", "week1")) == rows(
        audits.sanity_audit(raw, clean)
    )


def assert_row_counts_match_tables(warehouse):
    raw = warehouse.raw_tables()
    clean = warehouse.clean_layer.current().tables()
    report_df = warehouse.report("row_counts", "week1")

    def get_recorded_counts(*layers):
        return rows(report_df.filter(report_df.layer.isin(*layers)), "tbl", "row_count")

    assert get_recorded_counts("raw") == rows(row_counts(raw))
    assert get_recorded_counts("clean") == rows(row_counts(clean))
    assert get_recorded_counts("quality", "bi") == rows(
        row_counts(warehouse.publish_views())
    )


def test_rebuilt_layer_is_validated_audited_and_counted_in_one_pass(finished):
    _, scans = finished
    reports = ["clean/findings", "clean/validation", "clean/row_counts"]
    reports += ["reports/deep_audit", "reports/sanity_audit"]
    report_scans = sum((scans[report] for report in reports), Counter())
    assert {report_scans[f"clean/{name}"] for name in CLEAN} == {1}
    assert [name for name in report_scans if name.startswith("raw/")] == [
        "raw/geolocation"
    ]


def test_single_pass_results_match_separate_passes(finished):
    warehouse, _ = finished
    raw = warehouse.raw_tables()
    build = warehouse.clean_layer.current()
    assert_audits_match_tables(warehouse)
    assert rows(build.validation()) == rows(gate.integrity_report(build.tables()))
    dfs_by_table = {
        n: dict(raw=raw[n], held=build.quarantined(n), clean=build.table(n))
        for n in CLEAN
    }
    reported_df = build.movements().selectExpr(
        "tbl", "admitted + held", "held", "clean_rows"
    )
    assert rows(reported_df) == rows(count_grid(dfs_by_table, "tbl"))


def test_reports_reuse_existing_counts(finished):
    _, scans = finished
    # One scan for the existing rows and one for the inserted rows.
    assert scans["reports/raw_load"]["raw/order_items"] == 2
    report_scans = scans["reports/row_counts"] + scans["reports/kpis"]
    assert set(report_scans) == {"reports/raw_load", "clean/row_counts", "scratch"}
    assert scans["scratch"]["clean/order_items"] == 4
    assert scans["scratch"]["clean/customers"] == 2


def test_recorded_row_counts_match_all_tables_and_views(finished):
    warehouse, _ = finished
    assert_row_counts_match_tables(warehouse)


def test_load_recounts_reset_or_modified_tables(spark, tmp_path):
    root = f"{tmp_path}/raw"
    landing_dir = tmp_path / "inbox"
    deliveries = PlainDeliveries(
        spark, write_files(landing_dir, {"sellers/a.csv": "s2,,,\n"})
    )
    load_tables(deliveries, root, "week1", make_stored_tables(spark), reset=["reviews"])
    products = RawTable(spark, root, PRODUCTS)
    products.table.append(table(spark, PRODUCTS, ("p2",), ("p3",)), "week2")
    counts = dict(
        rows(load_raw_layer(deliveries, root, "week1"), "dataset", "rows_after")
    )
    assert [counts[name] for name in ("reviews", "orders", "sellers", "products")] == [
        0,
        1,
        2,
        3,
    ]


def test_resumed_run_does_not_reuse_stale_results(spark, tmp_path):
    session = spark.newSession()
    root = f"{tmp_path}/shop"
    deliveries = PlainDeliveries(
        session, write_files(tmp_path / "inbox", DELIVERY_FILES)
    )
    with stopping_at("/clean", after_publishing=True):
        Warehouse(session, root).run(
            deliveries, "week1", make_stored_tables(session, **EDGE_CASE_ROWS)
        )
    warehouse = Warehouse(session, root, policy=WarehousePolicy(statuses=["lost"]))
    write_files(tmp_path / "inbox", {"customers/week2.csv": "c9,u9,1001,rio,RJ\n"})
    load_tables(deliveries, warehouse.raw_root, "week2")

    warehouse.run(deliveries, "week1")
    raw = warehouse.raw_tables()
    build = warehouse.clean_layer.current()
    deep_audit_df, sanity_audit_df = (
        warehouse.report(name, "week1") for name in ("deep_audit", "sanity_audit")
    )
    assert rows(deep_audit_df) == rows(audits.deep_audit(build.tables(), ["lost"]))
    assert rows(sanity_audit_df) == rows(
        audits.post_rebuild_sanity_audit(raw, build, deep_audit_df)
    )
    assert rows(sanity_audit_df.filter("tbl = 'orders'"), "raw_orphans") == [(0,)]
    assert_row_counts_match_tables(warehouse)


def test_incremental_update_counts_only_its_own_commit(spark, tmp_path):
    new_rows = {
        "customers": [("c9", None), ("c8", None, 1, None, "RJX")],
        "products": [("p9",)],
        "order_items": [*[("o8", 1, None, None)] * 2, (None, 3, "p9", None)],
        "geolocation": [(1001, 1.0, 1.0, "rio", "RJ"), (2, 1.0, 1.0, None, "RJ")],
    }
    layer = CleanLayer(spark, f"{tmp_path}/clean")
    stored = make_stored_tables(spark, **EDGE_CASE_ROWS)
    new_dfs = {
        name: table(spark, spec, *new_rows.get(name, [])) for name, spec in RAW.items()
    }
    first_commit = layer.rebuild_with_quarantine(stored, "first").changes[-1].name
    with patch("orderloom.plans.clean.layer.count_grid", wraps=count_grid) as count_spy:
        build = layer.catch_up(
            {n: stored[n].union(new_dfs[n]) for n in RAW}, new_dfs, "second"
        )

    counted_dfs = [
        df for dfs in count_spy.call_args.args[0].values() for df in dfs.values()
    ]
    assert not [
        path for df in counted_dfs for path in df.inputFiles() if first_commit in path
    ]
    assert rows(build.movements().drop("quarantined_rows", "clean_rows")) == [
        ("customers", 1, 1, 0),
        ("geolocation", 1, 1, 0),
        ("order_items", 1, 2, 0),
        ("orders", 0, 0, 1),
        ("payments", 0, 0, 1),
        ("products", 1, 0, 0),
        ("reviews", 0, 0, 0),
        ("sellers", 0, 0, 0),
    ]
    dfs_by_table = {
        name: dict(held=build.quarantined(name), clean=build.table(name))
        for name in CLEAN
    }
    reported_counts = rows(build.movements(), "tbl", "quarantined_rows", "clean_rows")
    assert reported_counts == rows(count_grid(dfs_by_table, "tbl"))


def test_orders_are_scanned_once_for_all_child_tables(spark, tmp_path):
    session = spark.newSession()
    child_names = ["order_items", "payments", "reviews"]
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    raw = make_stored_tables(session, **EDGE_CASE_ROWS)
    raw["orders"].write.parquet(f"{tmp_path}/orders")
    raw["orders"] = session.read.parquet(f"{tmp_path}/orders")
    with patch.object(
        constraints, "materialized", wraps=constraints.materialized
    ) as materialize_spy:
        orphan_ids = constraints.materialize_shared_orphan_ids(
            raw, map(CLEAN.get, child_names), raw
        )

    (orphans_df,) = materialize_spy.call_args.args
    assert rows(orphans_df) == [("o8",), ("o9",)]
    assert (
        physical_plan(orphans_df).rpartition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
    broadcast_raw = make_stored_tables(spark, **EDGE_CASE_ROWS)
    for name in child_names:
        validated_df = gate.with_quarantine_reason(
            raw[name], CLEAN[name], raw, orphan_ids
        )
        assert rows(validated_df) == rows(
            gate.with_quarantine_reason(broadcast_raw[name], CLEAN[name], broadcast_raw)
        )
