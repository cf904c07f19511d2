"""End-to-end warehouse tests, from plain CSV files to the published views."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.catalog import all_queries
from orderloom.cli import main
from orderloom.plans.bi import dashboards
from orderloom.plans.bi.order_facts import fact_table, write_order_facts
from orderloom.plans.bi.queries import bi_showcase_report, bi_views_publish
from orderloom.plans.clean.layer import ConstraintError
from orderloom.plans.quality.time_rules import HANDOVER, PURCHASE, TIME_RULES, TimeRule
from orderloom.plans.warehouse.run import WarehousePolicy, Warehouse
from orderloom.session import run_concurrently
from orderloom.sources.csv_files import PlainDeliveries
from orderloom.sources.inputs import RawTables
from tests.shop import DELIVERY_FILES, make_stored_tables
from tests.support import rows, stopping_at, write_files

EXPECTED_KPIS = (3, 2, 0, Decimal(0), 2, 1, Decimal(7), Decimal(50), Decimal("33.50"))


def test_layer_failure_skips_downstream_layers_and_run_resumes(spark, tmp_path, capsys):
    session = spark.newSession()
    deliveries = PlainDeliveries(
        session, write_files(tmp_path / "deliveries", DELIVERY_FILES)
    )
    warehouse = Warehouse(session, f"{tmp_path}/warehouse", view_prefix="shop_")

    with pytest.raises(ConstraintError, match="LEN_customers"):
        warehouse.run(deliveries, "week1", make_stored_tables(session), strict=True)
    with stopping_at("deep_audit"):
        warehouse.run(deliveries, "week1")
    assert not session.catalog.tableExists("shop_valid_orders")
    with pytest.raises(FileNotFoundError):
        warehouse.report("kpis", "week1")

    assert rows(warehouse.run(deliveries, "week1")) == [EXPECTED_KPIS]
    assert rows(session.sql("select order_id from shop_late_orders")) == [("o2",)]
    counts = warehouse.report("row_counts", "week1")
    assert dict(counts.groupBy("layer").count().collect()) == dict(
        raw=9, clean=8, quality=8, bi=11
    )
    item_counts = rows(counts.filter("tbl = 'order_items'"), "layer", "row_count")
    assert item_counts == [("clean", 2), ("raw", 3)]

    warehouse_args = ["--warehouse", warehouse.root]
    output_path = f"{tmp_path}/kpis"
    run_args = [
        "run",
        *warehouse_args,
        "--deliveries",
        deliveries.path,
        "--run-id",
        "week2",
    ]
    main(
        [
            *run_args,
            "--output",
            output_path,
            "--catalog",
            "shop",
            "--statuses",
            "shipped",
        ]
    )
    main(["compact", *warehouse_args])
    assert ("domain", "order_status", 2, False) in rows(
        warehouse.report("deep_audit", "week2")
    )
    assert rows(spark.read.parquet(output_path)) == [EXPECTED_KPIS]
    assert rows(spark.newSession().table("shop_bi.kpi_summary")) == [EXPECTED_KPIS[:-1]]
    main(["sql", *warehouse_args, "select sum(gross_sales) from daily_sales"])
    main(["report", *warehouse_args, "deep_audit", "--run-id", "week1", "--rows", "25"])
    stdout = capsys.readouterr().out
    assert "33.50" in stdout and "FK_items_seller" in stdout


def test_catalog_and_session_views_match_under_custom_policy(
    spark, awkward_dir, tmp_path
):
    custom_rule = TimeRule(
        "T5", PURCHASE, HANDOVER, "the seller's handover is not at once"
    )
    policy = WarehousePolicy(
        time_rules=(*TIME_RULES, custom_rule), blank_as_unknown=True
    )
    warehouse = Warehouse(spark.newSession(), f"{tmp_path}/it's a shop", policy=policy)
    warehouse.publish_catalog("strict")
    reader = spark.newSession()
    assert reader.table("strict_bi.orders_core").count() == 0

    warehouse.seed(RawTables(spark, awkward_dir))
    with stopping_at("clean"):
        warehouse.clean_layer.rebuild_with_quarantine(
            make_stored_tables(spark), "unfinished"
        )
    views = warehouse.publish_views()
    objects = warehouse.publish_catalog("strict")

    def assert_view_matches(name):
        catalog_df = reader.table(
            f"strict_{'bi' if name in objects['bi'] else 'quality'}.{name}"
        )
        assert (catalog_df.dtypes, rows(catalog_df)) == (
            views[name].dtypes,
            rows(views[name]),
        ), name

    run_concurrently(spark, assert_view_matches, views)
    kpis = views["kpi_summary"].first()
    core_df = views["orders_core"]
    assert kpis.total_orders_clean - kpis.invalid_orders == core_df.count()
    assert kpis.delivered_orders_valid == core_df.filter("is_delivered = 1").count() > 0
    assert ("T5",) in rows(views["invalid_orders_summary"], "violation_code")
    payment_types = {name for (name,) in rows(views["payment_mix"], "payment_type")}
    assert "unknown" in payment_types and "" not in payment_types


def test_showcase_report_does_not_replace_existing_temp_views(spark, awkward_dir):
    session = spark.newSession()
    session.range(1).createTempView("daily_sales")
    bi_showcase_report(session, awkward_dir)
    assert session.table("daily_sales").columns == ["id"]


def test_null_category_is_reported_and_blocks_publishing(
    spark, awkward_dir, monkeypatch
):
    session = spark.newSession()
    monkeypatch.setattr(
        "orderloom.plans.bi.sales.or_unknown", lambda name, *_: F.col(name)
    )
    enriched_df = all_queries()["order_items_enriched"](session, awkward_dir)
    null_count = dashboards.items_without_category(enriched_df).count()
    assert (
        dashboards.category_coverage(enriched_df).first().null_category
        == null_count
        > 0
    )
    with pytest.raises(ValueError, match="no category"):
        bi_views_publish(session, awkward_dir)
    assert not session.catalog.tableExists("daily_sales")


def test_republishing_replaces_views(spark, empty_dir, awkward_dir):
    session = spark.newSession()
    for data_dir, has_rows in ((empty_dir, False), (awkward_dir, True)):
        bi_views_publish(session, data_dir)
        for view in ("valid_orders", "late_orders"):
            assert (
                session.sql(f"select count(*) > 0 from {view}").first()[0] is has_rows
            )


def test_cli_lists_and_runs_queries(awkward_dir, capsys):
    main(["list"])
    assert (
        "Delivered orders, revenue and freight per purchase date."
        in capsys.readouterr().out
    )
    main(["query", "invalid_orders_summary", "--data", awkward_dir])
    assert "approved before purchase" in capsys.readouterr().out


def test_rerun_overwrites_fact_table(spark, tmp_path):
    facts = fact_table(spark, str(tmp_path))
    february_order = (
        "o2",
        "c9",
        "created",
        "2024-02-29",
        None,
        None,
        None,
        "2024-03-10",
    )
    write_order_facts(
        facts, make_stored_tables(spark, orders=[february_order]), "first"
    )
    assert rows(facts.read(), "order_id", "item_count") == [("o1", 1), ("o2", 0)]
    write_order_facts(facts, make_stored_tables(spark), "second")
    assert rows(facts.read(), "order_id", "item_count") == [("o1", 1)]
