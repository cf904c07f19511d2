"""Orchestrate a warehouse run across the raw, clean, quality and BI layers."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.decimals import total
from orderloom.model.clean import CLEAN
from orderloom.model.raw import RAW
from orderloom.model.spec import Layer
from orderloom.operators.tally import row_counts, combine_single_rows, union_by_name
from orderloom.plans.bi.dashboards import publish_dashboards
from orderloom.plans.clean.layer import CleanBuild, CleanLayer, ConstraintError
from orderloom.plans.quality import audits, verification
from orderloom.plans.quality.time_rules import TIME_RULES, TimeRule
from orderloom.plans.quality.views import build_order_views, build_quality_views
from orderloom.plans.raw.layer import RawTable, read_raw_layer
from orderloom.plans.raw.load import load_raw_layer, load_tables
from orderloom.plans.warehouse.live_views import (
    build_dashboard_view_sql,
    build_quality_view_sql,
)
from orderloom.session import run_concurrently
from orderloom.sources.csv_files import Deliveries
from orderloom.sources.folders import materialized, scratch_space
from orderloom.sources.tables import APPEND, COMPACT, CREATED_MARKER, CommitLog, Table
from orderloom.sources.views import publish, create_permanent_views, published_rows_sql

LAYERS = ("raw", "clean", "quality", "bi")

# Maps a quality view to the dashboard view that only enriches it with lookup columns. Keys in a
# published clean layer are unique, so both views have the same row count.
_ENRICHED_VIEW_NAMES = {
    "valid_orders": "orders_core",
    "order_items_valid": "order_items_enriched",
}


@dataclass(frozen=True)
class WarehousePolicy:
    """Validation rules, and how dashboards display blank categories and payment types."""

    statuses: Sequence[str] = audits.ORDER_STATUSES
    time_rules: Sequence[TimeRule] = TIME_RULES
    blank_as_unknown: bool = False


DEFAULT_POLICY = WarehousePolicy()


class Warehouse:
    """Manages the `raw`, `clean` and `reports` folders under one root, and the views over them."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        view_prefix: str = "",
        policy: WarehousePolicy = DEFAULT_POLICY,
    ) -> None:
        self.spark = spark
        self.root = root
        self.view_prefix = view_prefix
        self.policy = policy
        self.raw_root = f"{root}/raw"
        self.clean_layer = CleanLayer(spark, f"{root}/clean")

    def raw_tables(self) -> dict[str, DataFrame]:
        return read_raw_layer(self.spark, self.raw_root)

    def seed(self, stored: Layer) -> None:
        """Initialize a new warehouse from stored raw tables and build its first clean layer."""
        run_concurrently(
            self.spark,
            lambda name: self._raw(name).create_if_missing(stored[name]),
            RAW,
        )
        self.clean_layer.rebuild_with_quarantine(self.raw_tables(), CREATED_MARKER)

    def catch_up(self, deliveries: Deliveries, run_id: str) -> DataFrame:
        """Load new files, update the clean layer and return the build's `movements`.

        If this load is the only unprocessed change, only its rows and the quarantined rows are
        validated. If a stream or an aborted run also changed the raw layer, a full rebuild runs
        instead, with the same result. Rerunning with the same ID resumes an interrupted catch-up.
        """
        loads = load_tables(deliveries, self.raw_root, run_id)
        if not all(map(partial(self._lacks_only, run_id), RAW)):
            return self.clean_layer.rebuild_with_quarantine(
                self.raw_tables(), run_id
            ).movements()
        new_rows = {
            name: load.written.select(RAW[name].columns) for name, load in loads.items()
        }
        return self.clean_layer.catch_up(
            self.raw_tables(), new_rows, run_id
        ).movements()

    def compact(self, run_id: str) -> None:
        """Compact each raw table into a single folder without changing its rows."""
        run_concurrently(
            self.spark, lambda name: self._raw(name).compact(f"compact-{run_id}"), RAW
        )

    def refresh(
        self,
        deliveries: Deliveries,
        run_id: str,
        stored: Layer | None = None,
        reset_all: bool = False,
        reset_reviews: bool = False,
        strict: bool = False,
    ) -> CleanBuild:
        """Load the deliveries, then rebuild and audit the clean layer.

        A failing layer raises and leaves downstream layers untouched. Every write is tagged with
        `run_id`, so rerunning with the same ID skips completed steps and finishes the rest. With
        `strict`, a raw row that violates a constraint fails the run instead of being quarantined.
        """
        load_report = load_raw_layer(
            deliveries, self.raw_root, run_id, stored, reset_all, reset_reviews
        )
        self._keep({"raw_load": load_report}, run_id)
        raw = self.raw_tables()
        # A build published by an earlier attempt may have been audited under a different policy.
        reuse_findings = not strict and not self.clean_layer.history.find(run_id)
        build = self._rebuild_clean(raw, run_id, strict)
        self._audit(raw, build, run_id, build.findings() if reuse_findings else None)
        return build

    def run(
        self,
        deliveries: Deliveries,
        run_id: str,
        stored: Layer | None = None,
        **flags: bool,
    ) -> DataFrame:
        """Run `refresh`, publish all views in this session and return the KPIs."""
        build = self.refresh(deliveries, run_id, stored, **flags)
        raw = self.raw_tables()
        quality, dashboards = self._publish(raw["orders"], build.tables())
        if not all(self._reports(name).find(run_id) for name in ("row_counts", "kpis")):
            self._summarize(raw, build, quality, dashboards, run_id)
        return self.report("kpis", run_id)

    def publish_views(self) -> dict[str, DataFrame]:
        """Register the latest run's quality and dashboard views in this session."""
        clean = self.clean_layer.current().tables()
        quality, dashboards = self._publish(self.raw_tables()["orders"], clean)
        return quality | dashboards

    def publish_catalog(self, name: str) -> dict[str, list[str]]:
        """Publish each layer as the namespace `<name>_<layer>` and return the view names by layer.

        Any session sharing the catalog can query the views. They store no data and automatically
        reflect later loads and builds, so republishing is only needed when the policy changes.
        """
        raw, clean, quality, bi = (f"{name}_{layer}" for layer in LAYERS)

        def build_raw_sql(table: str) -> str:
            history = self._raw(table).history
            return published_rows_sql(history, history.path, RAW[table].schema)

        def build_statements(
            build_sql: Callable[[str], str], tables: Collection[str]
        ) -> dict[str, str]:
            return dict(
                zip(
                    tables, run_concurrently(self.spark, build_sql, tables), strict=True
                )
            )

        statements = {
            "raw": build_statements(build_raw_sql, RAW),
            "clean": build_statements(self.clean_layer.live_sql, CLEAN),
            "quality": build_quality_view_sql(clean, quality, self.policy.time_rules),
            "bi": build_dashboard_view_sql(
                raw, clean, quality, bi, self.policy.blank_as_unknown
            ),
        }
        for layer, views in statements.items():
            location = f"{self.root}/catalog/{layer}"
            create_permanent_views(self.spark, f"{name}_{layer}", location, views)
        return {layer: list(views) for layer, views in statements.items()}

    def report(self, name: str, run_id: str) -> DataFrame:
        """Read a report saved by a run, such as 'raw_load', 'deep_audit' or 'row_counts'."""
        history = self._reports(name)
        commit = history.find(run_id)
        if commit is None:
            raise FileNotFoundError(f"run {run_id} kept no report named {name}")
        return self.spark.read.parquet(history.folder(commit))

    def _raw(self, name: str) -> Table:
        return RawTable(self.spark, self.raw_root, RAW[name]).table

    def _reports(self, name: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.root}/reports/{name}")

    def _lacks_only(self, run_id: str, table: str) -> bool:
        """Return whether this run's append is the table's only commit not yet in a clean build."""
        build_tags = {commit.tag for commit in self.clean_layer.history.changes()}
        *earlier, latest = (
            commit
            for commit in self._raw(table).history.changes()
            if commit.kind != COMPACT
        )
        was_current = bool(earlier) and earlier[-1].tag in build_tags
        return was_current and (latest.tag, latest.kind) == (run_id, APPEND)

    def _is_last_load(self, run_id: str) -> bool:
        """Return whether this run made the latest commit to every raw table."""
        return all(self._raw(name).history.changes()[-1].tag == run_id for name in RAW)

    def _raw_row_counts(self, raw: Layer, run_id: str) -> DataFrame:
        if not self._is_last_load(run_id):
            return row_counts(raw)
        load_report = self.report("raw_load", run_id)
        return load_report.selectExpr("dataset as tbl", "rows_after as row_count")

    def _rebuild_clean(self, raw: Layer, run_id: str, strict: bool) -> CleanBuild:
        if not strict:
            audit_checks = audits.deep_audit_checks(self.policy.statuses)
            return self.clean_layer.rebuild_with_quarantine(raw, run_id, audit_checks)
        if (
            violations := self.clean_layer.rebuild_strict(raw, run_id)
            .filter("violations > 0")
            .collect()
        ):
            raise ConstraintError(
                f"raw rows break {', '.join(row.rule_name for row in violations)}"
            )
        return self.clean_layer.current()

    def _audit(
        self, raw: Layer, build: CleanBuild, run_id: str, findings: DataFrame | None
    ) -> None:
        """Save the audit reports and raise if the quality views fail verification."""
        orders = build.table("orders")
        policy = self.policy
        reports = {
            "deep_audit": audits.deep_audit(build.tables(), policy.statuses, findings),
            "verification": verification.build_verification_summary(
                orders, build_order_views(orders, policy.time_rules)
            ),
        }
        deep_audit_df, verification_df = self._keep(reports, run_id).values()
        sanity_audit_df = audits.post_rebuild_sanity_audit(
            raw, build, deep_audit_df, self._is_last_load(run_id)
        )
        self._keep({"sanity_audit": sanity_audit_df}, run_id)
        summary = verification_df.first()
        if summary.diff_should_be_zero or summary.still_bad_after_fix:
            raise ConstraintError(
                f"the quality views do not verify: {summary.asDict()}"
            )

    def _publish(self, raw_orders: DataFrame, clean: Layer) -> tuple[Layer, Layer]:
        prefix, policy = self.view_prefix, self.policy
        quality = publish(
            build_quality_views(clean, policy.time_rules, validated=True), prefix
        )
        dashboards = publish_dashboards(
            raw_orders, clean, quality, prefix, policy.blank_as_unknown, validated=True
        )
        return quality, dashboards

    def _summarize(
        self,
        raw: Layer,
        build: CleanBuild,
        quality: Layer,
        dashboards: Layer,
        run_id: str,
    ) -> None:
        """Save the KPIs and the row counts of all four layers."""
        with scratch_space(self.spark):
            # Both reports use these two views, which are small: one row, and one row per day.
            summary = materialized(dashboards["kpi_summary"])
            daily_sales = materialized(dashboards["daily_sales"].select("gross_sales"))
            views = (
                quality
                | dashboards
                | {"kpi_summary": summary, "daily_sales": daily_sales}
            )
            view_layer = F.when(F.col("tbl").isin(*quality), "quality").otherwise("bi")
            layer_counts = [
                self._raw_row_counts(raw, run_id).withColumn("layer", F.lit("raw")),
                build.row_counts().withColumn("layer", F.lit("clean")),
                _count_view_rows(views).withColumn("layer", view_layer),
            ]
            kpis = combine_single_rows(
                summary, daily_sales.agg(total("gross_sales").alias("gross_sales"))
            )
            self._keep(
                {"row_counts": union_by_name(layer_counts), "kpis": kpis}, run_id
            )

    def _keep(
        self, reports: Mapping[str, DataFrame], run_id: str
    ) -> dict[str, DataFrame]:
        def save_report(name: str) -> DataFrame:
            table = Table(
                self.spark, f"{self.root}/reports/{name}", reports[name].schema
            )
            return table.append(reports[name], run_id)

        return dict(
            zip(
                reports, run_concurrently(self.spark, save_report, reports), strict=True
            )
        )


def _count_view_rows(views: Layer) -> DataFrame:
    """Return `row_counts` for the quality and dashboard views, reusing counts already known."""
    known_counts = views["kpi_summary"].selectExpr(
        "invalid_orders as invalid_orders_ids",
        "total_orders_clean - invalid_orders as valid_orders",
        "total_orders_clean as orders_repaired",
    )
    skipped_views = {*known_counts.columns, *_ENRICHED_VIEW_NAMES.values()}
    other_counts = row_counts(
        {name: df for name, df in views.items() if name not in skipped_views}
    )
    counts = materialized(
        union_by_name(
            [
                other_counts,
                known_counts.unpivot([], known_counts.columns, "tbl", "row_count"),
            ]
        )
    )
    return union_by_name(
        [
            counts,
            counts.filter(F.col("tbl").isin(*_ENRICHED_VIEW_NAMES)).replace(
                _ENRICHED_VIEW_NAMES
            ),
        ]
    )
