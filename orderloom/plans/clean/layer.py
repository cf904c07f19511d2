"""The persisted clean layer. All eight tables are updated together and published atomically."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.model.clean import CLEAN, ENTITIES, GEOLOCATION, PRODUCTS
from orderloom.model.raw import RAW
from orderloom.model.spec import Layer
from orderloom.operators.constraints import materialize_shared_orphan_ids
from orderloom.operators.joins import prefilter_by_batch_keys
from orderloom.operators.layer_checks import NO_CHECKS, AuditChecks, extract_row_counts
from orderloom.operators.tally import count_grid, union_by_name
from orderloom.plans.clean import gate
from orderloom.plans.clean.transforms import clean_table
from orderloom.session import run_concurrently
from orderloom.sources.folders import COMPRESSION, scratch_space
from orderloom.sources.tables import (
    APPEND,
    REPLACE,
    Change,
    CommitLog,
    changes_since_last_base,
)
from orderloom.sources.views import published_rows_sql

ADMITTED, QUARANTINED = "admitted", "quarantined"

# New translations and geolocation points affect existing rows, so every build overwrites these.
_OVERWRITTEN_TABLES = (PRODUCTS.name, GEOLOCATION.name)

_VIOLATIONS_SCHEMA = "rule_name string, violations bigint"
_COUNTS_SCHEMA = (
    "tbl string, row_count bigint, offered bigint, held bigint, quarantined_before bigint, "
    "quarantined_rows bigint"
)


class ConstraintError(RuntimeError):
    """Raised when built tables violate a constraint and are therefore not published."""


class CleanBuild:
    """A snapshot of the layer: its tables, quarantined rows, validation report and row counts.

    `changes` holds the last full rebuild and the incremental loads since. Each has a directory
    under every table, partitioned into accepted and quarantined rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, changes: Sequence[Change]
    ) -> None:
        self.spark = spark
        self.root = root
        self.changes = changes_since_last_base(changes)

    def table(self, name: str) -> DataFrame:
        changes = self.changes[-1:] if name in _OVERWRITTEN_TABLES else self.changes
        return self._judged(name, CLEAN[name].schema, ADMITTED, changes)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in CLEAN}

    def written(self, name: str) -> DataFrame:
        """Return the accepted rows that the latest change wrote to a table."""
        return self._judged(name, CLEAN[name].schema, ADMITTED, self.changes[-1:])

    def quarantined(self, name: str) -> DataFrame:
        """Return a table's quarantined raw rows with their current quarantine reasons."""
        schema = f"{RAW[name].schema}, quarantine_reason string"
        return self._judged(name, schema, QUARANTINED, self.changes[-1:])

    def newly_held(self, name: str) -> DataFrame:
        return self._judged(
            name, "is_new boolean", QUARANTINED, self.changes[-1:]
        ).filter("is_new")

    def validation(self) -> DataFrame:
        return self._report("validation", _VIOLATIONS_SCHEMA)

    def findings(self) -> DataFrame:
        """Return all results of a quarantine rebuild's single pass over the written tables."""
        return self._report("findings", _VIOLATIONS_SCHEMA)

    def row_counts(self) -> DataFrame:
        return self._report("row_counts", _COUNTS_SCHEMA).select("tbl", "row_count")

    def movements(self) -> DataFrame:
        """Return per-table load metrics for the latest rebuild or incremental load.

        `admitted` and `held` count the new rows that were accepted and quarantined, respectively.
        `released` counts previously quarantined rows that are now accepted.
        """
        return self._report("row_counts", _COUNTS_SCHEMA).selectExpr(
            "tbl",
            "offered - held as admitted",
            "held",
            "quarantined_before + held - quarantined_rows as released",
            "quarantined_rows",
            "row_count as clean_rows",
        )

    def broken_rules(self) -> list[str]:
        """Collect the violated rule names from the saved validation report (one row per rule)."""
        return sorted(
            row.rule_name
            for row in self.validation().filter("violations > 0").collect()
        )

    def folder(self, name: str, change: Change | None = None) -> str:
        return f"{self.root}/{name}/change={(change or self.changes[-1]).name}"

    def write_report(self, name: str, df: DataFrame) -> None:
        df.write.parquet(self.folder(name))

    def write_admitted(self, name: str, df: DataFrame) -> None:
        df = df.to(StructType.fromDDL(CLEAN[name].schema))
        df.write.parquet(
            f"{self.folder(name)}/verdict={ADMITTED}", compression=COMPRESSION
        )

    def write_judged(self, name: str, validated_df: DataFrame) -> None:
        """Write accepted and quarantined rows in one pass, so the upstream joins run only once."""
        status = F.when(F.isnull("quarantine_reason"), ADMITTED).otherwise(QUARANTINED)
        writer = validated_df.withColumn("verdict", status).write.partitionBy("verdict")
        writer.parquet(self.folder(name), mode="append", compression=COMPRESSION)

    def _judged(
        self, name: str, schema: str, status: str, changes: Sequence[Change]
    ) -> DataFrame:
        reader = self.spark.read.schema(f"{schema}, verdict string, change string")
        paths = map(partial(self.folder, name), changes)
        df = reader.option("basePath", f"{self.root}/{name}").parquet(*paths)
        return df.filter(f"verdict = '{status}'").drop("verdict", "change")

    def _report(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.folder(name))


class CleanLayer:
    """Builds and publishes the clean layer.

    Readers see the last published build, even if a later attempt fails. Rebuilds and incremental
    loads are idempotent: a run whose tag is already published is skipped.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.history = CommitLog(spark, root)

    def current(self) -> CleanBuild:
        changes = self.history.changes()
        if not changes:
            raise FileNotFoundError(
                f"no clean layer is published under {self.history.path}"
            )
        return self._build(changes[-1])

    def live_sql(self, name: str) -> str:
        """Return a SQL query for a table that always reads the latest published build."""
        return published_rows_sql(
            self.history,
            f"{self.history.path}/{name}",
            CLEAN[name].schema,
            partition=("verdict", ADMITTED),
            last_only=name in _OVERWRITTEN_TABLES,
        )

    def rebuild_strict(self, raw: Layer, tag: str) -> DataFrame:
        """Rebuild only if every raw row is valid. Return `violations` per rule and `published`."""
        if published_change := self.history.find(tag):
            return (
                self._build(published_change)
                .validation()
                .withColumn("published", F.lit(True))
            )
        change = self.history.begin(REPLACE, tag)
        build = self._build(change)
        build.write_report("validation", gate.raw_validation_report(raw))
        passed = not build.broken_rules()
        if passed:
            tables = {name: clean_table(name, raw[name], raw) for name in CLEAN}
            run_concurrently(
                self.spark, lambda name: build.write_admitted(name, tables[name]), CLEAN
            )
            build.write_report("row_counts", _compute_row_counts(build, raw, None))
            self.history.publish(change)
        return build.validation().withColumn("published", F.lit(passed))

    def rebuild_with_quarantine(
        self, raw: Layer, tag: str, audit: AuditChecks = NO_CHECKS
    ) -> CleanBuild:
        """Rebuild from the valid raw rows, quarantining invalid rows and their dependents.

        The `audit` checks run in the same pass as validation. Their results appear in the build's
        `findings` and never block publishing.
        """
        return self._take_in(raw, raw, None, tag, audit)

    def catch_up(self, raw: Layer, new_rows: Layer, tag: str) -> CleanBuild:
        """Incrementally load `new_rows`, the rows added to the raw layer since the last build.

        The result matches a full rebuild. Only new and quarantined rows are validated, so a row is
        released once its missing parents arrive. Fact tables are appended to, and mean coordinates
        are recomputed only for zip prefixes with new points.
        """
        return self._take_in(raw, new_rows, self.current(), tag)

    def _take_in(
        self,
        raw: Layer,
        new: Layer,
        before: CleanBuild | None,
        tag: str,
        audit: AuditChecks = NO_CHECKS,
    ) -> CleanBuild:
        if published_change := self.history.find(tag):
            return self._build(published_change)
        if before:
            change = self.history.begin(APPEND, tag, after=before.changes[-1].number)
        else:
            change = self.history.begin(REPLACE, tag)
        build = self._build(change)
        for group in gate.tables_in_dependency_order():
            _validate_and_write_group(build, before, raw, new, group)
        validation = _build_validation_report(build, audit)
        table_counts = None
        if not before:
            build.write_report("findings", validation)
            findings = build.findings()
            validation = gate.filter_constraint_results(findings)
            table_counts = extract_row_counts(findings)
        reports = {
            "validation": validation,
            "row_counts": _compute_row_counts(build, new, before, table_counts),
        }
        run_concurrently(
            self.spark, lambda name: build.write_report(name, reports[name]), reports
        )
        if violated_rules := build.broken_rules():
            raise ConstraintError(
                f"the rebuilt clean layer breaks {', '.join(violated_rules)}"
            )
        self.history.publish(change)
        return build

    def _build(self, last_change: Change) -> CleanBuild:
        previous_changes = self.history.changes()[: last_change.number - 1]
        return CleanBuild(
            self.spark, self.history.path, [*previous_changes, last_change]
        )


class _ValidationBatch(NamedTuple):
    """Rows to validate for a group of tables, their parent tables, and the missing parent IDs."""

    rows: Layer
    parents: Layer
    unknown: Layer


def _validate_and_write_group(
    build: CleanBuild,
    before: CleanBuild | None,
    raw: Layer,
    new: Layer,
    group: Sequence[str],
) -> None:
    """Validate and write a group of tables.

    Rows are checked against the already written parent tables, so quarantines and releases cascade.
    An incremental load reads a shared parent only once. A rebuild keeps each table's orphan IDs
    separate: combined, they exceed the broadcast limit sooner, which forces full table rescans.
    """
    pending = {name: new[name] for name in group}
    parents = {
        fk.parent: build.table(fk.parent) for n in group for fk in CLEAN[n].foreign_keys
    }
    if before:
        for name in group:
            quarantined_df = before.quarantined(name).drop("quarantine_reason")
            pending[name] = union_by_name(
                [pending[name].withColumn("is_new", F.lit(True)), quarantined_df]
            )
        for name, parent_df in parents.items():
            key = CLEAN[name].key
            batch_keys = union_by_name(
                pending[child].select(*key)
                for child in _get_child_tables(name)
                if child in group
            )
            parents[name] = prefilter_by_batch_keys(parent_df, batch_keys, key)
    with scratch_space(build.spark):
        orphan_ids = (
            materialize_shared_orphan_ids(pending, map(CLEAN.get, group), parents)
            if before
            else {}
        )
        batch = _ValidationBatch(pending, parents, orphan_ids)
        run_concurrently(
            build.spark,
            partial(_validate_and_write_table, build, before, raw, new, batch),
            group,
        )


def _validate_and_write_table(
    build: CleanBuild,
    before: CleanBuild | None,
    raw: Layer,
    new: Layer,
    case: _ValidationBatch,
    name: str,
) -> None:
    """Validate one table in a group and write its accepted and quarantined rows."""
    pending, parents, orphan_ids = case
    with scratch_space(build.spark):
        validated_df = gate.with_quarantine_reason(
            pending[name], CLEAN[name], parents, orphan_ids
        )
        if name not in _OVERWRITTEN_TABLES:
            build.write_judged(name, clean_table(name, validated_df, raw))
            return
        if gate.clean_row_rules(CLEAN[name]):
            build.write_judged(name, gate.quarantined(validated_df))
    accepted_df = gate.get_accepted_rows(raw, name)
    if before and name == GEOLOCATION.name:
        prefixes = new[name].select(GEOLOCATION.key[0]).distinct()
        updated_df = clean_table(
            name, prefilter_by_batch_keys(accepted_df, prefixes, prefixes.columns), raw
        )
        unchanged_df = before.table(name).join(prefixes, prefixes.columns, "left_anti")
        build.write_admitted(name, updated_df.unionByName(unchanged_df))
    else:
        build.write_admitted(name, clean_table(name, accepted_df, raw))


def _get_child_tables(parent: str) -> list[str]:
    return [
        n for n in CLEAN if any(fk.parent == parent for fk in CLEAN[n].foreign_keys)
    ]


def _build_validation_report(build: CleanBuild, audit: AuditChecks) -> DataFrame:
    """Build the integrity report for the written tables.

    After an incremental load, only rows whose keys it wrote or referenced can violate a
    constraint, so the check is limited to those rows.
    """
    if len(build.changes) == 1:
        return gate.integrity_report(build.tables(), audit=audit, sizes=True)
    written = {name: build.written(name) for name in CLEAN}

    def get_affected_rows(name: str) -> DataFrame:
        key = CLEAN[name].key
        batch_keys = union_by_name(
            written[table].select(*key) for table in (name, *_get_child_tables(name))
        )
        return prefilter_by_batch_keys(build.table(name), batch_keys, key)

    affected = {
        name: get_affected_rows(name)
        for name in CLEAN
        if name not in _OVERWRITTEN_TABLES
    }
    return gate.integrity_report(written | affected, children=written)


def _compute_row_counts(
    build: CleanBuild,
    new: Layer,
    before: CleanBuild | None,
    table_counts: DataFrame | None = None,
) -> DataFrame:
    """Compute the row counts used by `movements`, reusing existing counts where possible.

    A rebuild may supply `table_counts`; an incremental load adds its rows to the previous counts.
    Where each validated row is simply written or quarantined, the input count (`offered`) is
    derived from the other counts.
    """
    overwritten = [
        name for name in _OVERWRITTEN_TABLES if before or name not in ENTITIES
    ]
    is_overwritten = F.col("tbl").isin(overwritten)

    def get_dfs_to_count(name: str) -> dict[str, DataFrame]:
        dfs = {"quarantined_rows": build.quarantined(name)}
        if table_counts is None:
            dfs["written"] = build.written(name)
        if before:
            dfs["held"] = build.newly_held(name)
        if name in overwritten:
            dfs["offered"] = new[name]
        return dfs

    dfs_by_table = {name: get_dfs_to_count(name) for name in CLEAN}
    if before:
        previous_counts = before.movements().select(
            "tbl",
            F.when(is_overwritten, 0).otherwise(F.col("clean_rows")).alias("kept"),
            F.col("quarantined_rows").alias("quarantined_before"),
        )
        counts = count_grid(dfs_by_table, "tbl", known=previous_counts)
    else:
        written_counts = (
            None
            if table_counts is None
            else table_counts.withColumnRenamed("row_count", "written")
        )
        counts = count_grid(dfs_by_table, "tbl", known=written_counts).selectExpr(
            "*", "quarantined_rows as held", "0L as kept", "0L as quarantined_before"
        )
    derived_input_count = F.expr("written + quarantined_rows - quarantined_before")
    return counts.select(
        "tbl",
        F.expr("kept + written as row_count"),
        F.when(is_overwritten, F.col("offered"))
        .otherwise(derived_input_count)
        .alias("offered"),
        "held",
        "quarantined_before",
        "quarantined_rows",
    )
