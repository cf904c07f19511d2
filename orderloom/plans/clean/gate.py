"""Validation rules between the raw and clean layers, with violation details and counts."""

from dataclasses import replace
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rules import violates_any, violated_rule_names
from orderloom.model.clean import CLEAN, ENTITIES, ORDERS
from orderloom.model.raw import RAW
from orderloom.model.spec import Field, Layer, TableSpec
from orderloom.operators import constraints
from orderloom.operators.joins import lookup
from orderloom.operators.layer_checks import (
    NO_CHECKS,
    AuditChecks,
    count_layer_violations,
)
from orderloom.operators.tally import union_by_name
from orderloom.sources.folders import materialized


def tables_in_dependency_order() -> list[list[str]]:
    """Group the tables topologically, so each table's parents are in an earlier group."""
    graph = TopologicalSorter(
        {n: [fk.parent for fk in CLEAN[n].foreign_keys] for n in CLEAN}
    )
    graph.prepare()
    groups = []
    while graph.is_active():
        groups.append(sorted(graph.get_ready()))
        graph.done(*groups[-1])
    return groups


def clean_row_rules(spec: TableSpec) -> dict[str, Column]:
    """Return the row-level rules that a clean table adds to those of its raw table."""
    raw_field = RAW[spec.name].field
    newly_required = [
        f
        for f in _fields_from_raw(spec)
        if f.required and not raw_field(f.name).required
    ]
    extra_rules = {
        f"NN_{spec.name}": constraints.required_rules(newly_required),
        f"LEN_{spec.name}": constraints.width_rules(_narrowed_fields(spec)),
    }
    return constraints.check_rules(spec) | {
        n: violates_any(r) for n, r in extra_rules.items() if r
    }


def with_quarantine_reason(
    df: DataFrame, spec: TableSpec, parents: Layer, orphan_ids: Layer | None = None
) -> DataFrame:
    """Add `quarantine_reason` to raw rows: the violated rule names, or null for a valid row."""
    joined_df, fk_rules = constraints.with_foreign_key_rules(
        df, spec, parents, orphan_ids
    )
    reason = violated_rule_names(clean_row_rules(spec) | fk_rules)
    return joined_df.select(*df.columns, reason.alias("quarantine_reason"))


def admitted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.isnull("quarantine_reason")).drop("quarantine_reason")


def quarantined(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.isnotnull("quarantine_reason"))


def is_quarantined_for(rule_name: str) -> Column:
    """Check whether a row's `quarantine_reason` includes the given rule."""
    return F.array_contains(F.split("quarantine_reason", ","), rule_name)


def get_accepted_rows(
    raw: Layer, name: str, prevalidated: Layer | None = None
) -> DataFrame:
    """Return a table's valid raw rows whose parent rows are also valid. Writes nothing.

    `prevalidated` holds the accepted rows of tables that do not need to be validated again.
    """
    if prevalidated and name in prevalidated:
        return prevalidated[name]
    valid_df = raw[name].filter(~violates_any(clean_row_rules(CLEAN[name])))
    for fk in CLEAN[name].foreign_keys:
        parent_ids = get_accepted_rows(raw, fk.parent, prevalidated).select(fk.column)
        valid_df = lookup(valid_df, parent_ids, [fk.column], "left_semi")
    return valid_df


def get_accepted_ids(raw: Layer) -> dict[str, DataFrame]:
    """Return each table's accepted rows for counting, with at least their ID columns.

    Three tables reference orders, so orders are validated once and their IDs materialized.
    """
    orders = materialized(
        get_accepted_rows(raw, ORDERS.name).select("order_id", "customer_id")
    )
    return {
        name: get_accepted_rows(raw, name, {ORDERS.name: orders}) for name in ENTITIES
    }


def count_accepted_rows(raw: Layer) -> DataFrame:
    """Count each table's `raw_rows` and accepted `clean_rows` in a single pass over it."""
    parents = get_accepted_ids(raw)

    def count_rows(spec: TableSpec) -> DataFrame:
        is_invalid = violates_any(clean_row_rules(spec))
        counts = constraints.count_orphans(
            raw[spec.name], spec, parents, also=is_invalid
        )
        return counts.selectExpr(f"'{spec.name}'", "rows", "rows - orphans")

    return union_by_name(
        count_rows(CLEAN[name]).toDF("tbl", "raw_rows", "clean_rows")
        for name in ENTITIES
    )


def raw_validation_report(raw: Layer) -> DataFrame:
    """Count `violations` per `rule_name` as if every raw row were loaded into the clean layer.

    Each rule is evaluated independently. Besides the clean-layer rules, this rechecks across all
    tables what the raw layer should already guarantee: the remaining length limits ('LEN_other'),
    non-null keys ('NN_other') and key uniqueness ('PK_all').
    """

    def build_rules(spec: TableSpec) -> dict[str, Column]:
        narrowed_fields = _narrowed_fields(spec)
        other_fields = [
            field for field in _fields_from_raw(spec) if field not in narrowed_fields
        ]
        key_cols = [
            *(RAW[spec.name].key or spec.key[:1]),
            *(fk.column for fk in spec.foreign_keys),
        ]
        return clean_row_rules(spec) | {
            "LEN_other": violates_any(constraints.width_rules(other_fields)),
            "NN_other": violates_any({name: F.isnull(name) for name in key_cols}),
        }

    specs_with_raw_keys = (
        replace(spec, key=RAW[name].key) for name, spec in CLEAN.items()
    )
    report = count_layer_violations(
        raw, specs_with_raw_keys, {name: build_rules(CLEAN[name]) for name in CLEAN}
    )
    return report.filter(~F.col("rule_name").isin([f"PK_{name}" for name in CLEAN]))


def integrity_report(
    clean: Layer,
    children: Layer | None = None,
    audit: AuditChecks = NO_CHECKS,
    sizes: bool = False,
) -> DataFrame:
    """Count `violations` per primary key, range check and foreign key in built clean tables.

    If `children` is given, only those rows' foreign keys are checked, so `clean` may be a subset.
    The same pass can also report `audit` results and, with `sizes`, table row counts.
    """
    checks = {
        n: {**constraints.check_rules(CLEAN[n]), **audit.row_rules.get(n, {})}
        for n in CLEAN
    }
    report = count_layer_violations(
        clean, CLEAN.values(), checks, audit.balance, children, sizes
    )
    return report.filter("rule_name != 'PK_all'")


def filter_constraint_results(report: DataFrame) -> DataFrame:
    """Drop the audit results and table row counts from an `integrity_report`."""
    rule_names = [
        rule.name
        for spec in CLEAN.values()
        for rule in (*spec.checks, *spec.foreign_keys)
    ]
    return report.filter(
        F.col("rule_name").isin(*rule_names, *(f"PK_{name}" for name in CLEAN))
    )


def find_orphan_rows(tables: Layer) -> DataFrame:
    """Return each orphan row once per violated foreign key, with the missing parent ID."""
    return union_by_name(
        constraints.orphans(tables[name], tables[fk.parent], fk, spec.key).select(
            F.lit(fk.name).alias("fk_name"),
            constraints.row_key(spec.key).alias("row_key"),
            F.col(fk.column).alias("missing_id"),
        )
        for name, spec in CLEAN.items()
        for fk in spec.foreign_keys
    )


def find_overlong_values(raw: Layer) -> DataFrame:
    """Return the raw string values that exceed their clean column's length limit."""
    return union_by_name(
        constraints.find_length_violations(
            raw[name], RAW[name].key or RAW[name].columns[:1], _fields_from_raw(spec)
        ).select(F.lit(name).alias("tbl"), "*")
        for name, spec in CLEAN.items()
    )


def find_out_of_range_rows(tables: Layer) -> DataFrame:
    """Return the items, payments and reviews that fail a range check, with the failing columns."""
    return union_by_name(
        constraints.find_check_violations(tables[name], spec).select(
            "rule_name", "row_key", "order_id", "bad_columns"
        )
        for name, spec in CLEAN.items()
        if spec.checks
    )


def _narrowed_fields(spec: TableSpec) -> list[Field]:
    raw_field = RAW[spec.name].field
    return [
        f
        for f in _fields_from_raw(spec)
        if f.width and f.width < raw_field(f.name).width
    ]


def _fields_from_raw(spec: TableSpec) -> list[Field]:
    return [field for field in spec.fields if field.name in RAW[spec.name].columns]
