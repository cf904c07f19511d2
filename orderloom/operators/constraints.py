"""Constraint checks. Parquet enforces nothing, so each constraint is a job that finds offenders."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rules import Rules, violates_any, violated_rule_names
from orderloom.model.spec import Field, ForeignKey, Layer, RangeCheck, TableSpec
from orderloom.operators.joins import fits_broadcast, lookup, salted_join
from orderloom.operators.key_filters import build_bloom_filter, apply_bloom_filter
from orderloom.operators.merge import normalize_for_comparison
from orderloom.operators.tally import union_by_name
from orderloom.sources.folders import materialized


def row_key(key: Sequence[Column | str]) -> Column:
    """A single or composite key as text, its parts joined by '|'."""
    return F.concat_ws("|", *key)


def text_length(column: str) -> Column:
    """Code points, trailing spaces aside."""
    return F.length(F.rtrim(column))


def required_rules(fields: Iterable[Field]) -> dict[str, Column]:
    """For each required column, whether it is null."""
    return {field.name: F.isnull(field.name) for field in fields if field.required}


def width_rules(fields: Iterable[Field]) -> dict[str, Column]:
    """For each column with a width, whether its text is longer."""
    return {
        field.name: text_length(field.name) > field.width
        for field in fields
        if field.width
    }


def range_rules(check: RangeCheck) -> dict[str, Column]:
    """For each column of the check, whether it is out of range."""
    if check.high is None:
        return {name: F.col(name) < check.low for name in check.columns}
    return {name: ~F.col(name).between(check.low, check.high) for name in check.columns}


def check_rules(spec: TableSpec) -> dict[str, Column]:
    """For each range check of the table, whether the row breaks it."""
    return {check.name: violates_any(range_rules(check)) for check in spec.checks}


def null_and_length_rules(fields: Sequence[Field]) -> Rules:
    """What keeps a row out of a table by itself: a missing value or over-long text."""
    missing = {f"missing:{name}": rule for name, rule in required_rules(fields).items()}
    too_long = {f"too_long:{name}": rule for name, rule in width_rules(fields).items()}
    return missing | too_long


def count_key_violations(
    tables: Layer, spec: TableSpec, children: Iterable[TableSpec] = ()
) -> DataFrame:
    """`violations` per `rule_name` for a table's key and the children's foreign keys to it.

    'PK_<table>' counts the keys that occur more than once, and a foreign key counts its orphans.
    One aggregation over all mentions of the key answers both: nothing is joined or sorted, and
    the children of a popular parent are added up before the shuffle.
    """
    links = [
        (child, key)
        for child in children
        for key in child.foreign_keys
        if key.parent == spec.name
    ]
    own = tables[spec.name].select(
        [normalize_for_comparison(spec.field(name)).alias(name) for name in spec.key]
    )
    mentions = [
        own,
        *(tables[child.name].select(key.column).dropna() for child, key in links),
    ]
    counts = (
        union_by_name(
            rows.withColumn("source", F.lit(n)) for n, rows in enumerate(mentions)
        )
        .groupBy(*spec.key)
        .agg(
            *[
                F.count_if(F.col("source") == n).alias(f"n{n}")
                for n in range(len(mentions))
            ]
        )
    )
    findings = counts.agg(
        F.count_if(F.col("n0") > 1).alias(f"PK_{spec.name}"),
        *[
            F.coalesce(F.sum(F.when(F.col("n0") == 0, F.col(f"n{n}"))), F.lit(0)).alias(
                key.name
            )
            for n, (_, key) in enumerate(links, 1)
        ],
    )
    return findings.unpivot([], findings.columns, "rule_name", "violations")


def count_orphans(
    children: DataFrame, spec: TableSpec, parents: Layer, also: Column | bool = False
) -> DataFrame:
    """One row: all `rows`, and the `orphans` that lack a parent or for which `also` holds.

    The children are counted per combination of ids before each join, which flattens hot ids.
    """
    ids = [key.column for key in spec.foreign_keys]
    rows = children.select(*ids, F.lit(also).alias("is_orphan"), F.lit(1).alias("rows"))
    for done, key in enumerate(spec.foreign_keys):
        counted = rows.groupBy(*ids[done:], "is_orphan").agg(
            F.sum("rows").alias("rows")
        )
        known = parents[key.parent].select(key.column, F.lit(True).alias("is_known"))
        is_orphan = F.col("is_orphan") | (
            F.isnotnull(key.column) & F.isnull("is_known")
        )
        rows = lookup(counted, known, [key.column]).withColumn("is_orphan", is_orphan)
    return rows.selectExpr(
        "zeroifnull(sum(rows)) as rows",
        "zeroifnull(sum(if(is_orphan, rows, 0))) as orphans",
    )


def find_length_violations(
    rows: DataFrame, key: Sequence[str], fields: Iterable[Field]
) -> DataFrame:
    """One row per value that is over its field's width."""
    limited = [field for field in fields if field.width]
    measured = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            text_length(field.name).alias("value_length"),
            F.lit(field.width).alias("allowed_length"),
        )
        for field in limited
    ]
    return (
        rows.filter(violates_any(width_rules(limited)))
        .select(row_key(key).alias("row_key"), F.inline(F.array(*measured)))
        .filter("value_length > allowed_length")
    )


def find_check_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """The offending rows, once per broken check, with `rule_name`, `row_key` and `bad_columns`."""
    return union_by_name(
        rows.filter(violates_any(range_rules(check))).select(
            F.lit(check.name).alias("rule_name"),
            row_key(spec.key).alias("row_key"),
            violated_rule_names(range_rules(check)).alias("bad_columns"),
            "*",
        )
        for check in spec.checks
    )


def orphans(
    children: DataFrame,
    parents: DataFrame,
    foreign_key: ForeignKey,
    row_id: Sequence[str],
) -> DataFrame:
    """The child rows, told apart by `row_id`, that name a parent which does not exist."""
    column = foreign_key.column
    naming = children.filter(F.isnotnull(column))
    return salted_join(naming, parents.select(column), column, "left_anti", row_id)


def materialize_shared_orphan_ids(
    children: Layer, specs: Iterable[TableSpec], parents: Layer
) -> Layer:
    """For each large parent of several tables, the ids that they name and it lacks, set down.

    That parent is thus read and shuffled once, not once per child table.
    """
    links = {key: children[spec.name] for spec in specs for key in spec.foreign_keys}
    unknown = {}
    for name, parent in parents.items():
        ids = [
            rows.select(key.column) for key, rows in links.items() if key.parent == name
        ]
        if len(ids) > 1 and not fits_broadcast(parent.select(ids[0].columns)):
            unknown[name] = materialized(
                _find_orphan_ids(union_by_name(ids), parent, *ids[0].columns)
            )
    return unknown


def with_foreign_key_rules(
    children: DataFrame, spec: TableSpec, parents: Layer, unknown: Layer | None = None
) -> tuple[DataFrame, dict[str, Column]]:
    """The children looked up in their parents, and for each foreign key whether it is broken.

    Parent keys must be unique. A large parent is compared with the children's distinct ids, and the
    ids that it lacks are set down. If even those are too many to broadcast, only the children that
    pass their filter are shuffled, with a very frequent id spread over many tasks. `unknown`
    has the ids that `shared_unknown_ids` has set down already.
    """
    rules, looked_up, lacking = {}, children, {}
    for foreign_key in spec.foreign_keys:
        column = foreign_key.column
        matched = f"_{foreign_key.name}"
        ids = parents[foreign_key.parent].select(column, F.lit(True).alias(matched))
        if fits_broadcast(ids):
            rules[foreign_key.name] = F.isnotnull(column) & F.isnull(matched)
        else:
            if unknown and foreign_key.parent in unknown:
                ids = unknown[foreign_key.parent]
            else:
                ids = materialized(_find_orphan_ids(children, ids, column))
            ids = ids.withColumn(matched, F.lit(True))
            rules[foreign_key.name] = F.isnotnull(matched)
        if fits_broadcast(ids):
            looked_up = looked_up.join(ids, column, "left")
        else:
            lacking[column] = ids
    parts = []
    for column, ids in lacking.items():
        words = build_bloom_filter(ids, [column])
        parts.append(apply_bloom_filter(looked_up, words, [column]))
        looked_up = apply_bloom_filter(looked_up, words, [column], "anti")
    if not parts:
        return looked_up, rules
    suspects = union_by_name(parts)
    for column, ids in lacking.items():
        suspects = salted_join(suspects, ids, column, "left", spec.key, source=children)
    return union_by_name([looked_up, suspects]), rules


def _find_orphan_ids(children: DataFrame, parents: DataFrame, column: str) -> DataFrame:
    named = children.select(column).dropna().distinct()
    return named.join(parents.select(column), column, "left_anti")
