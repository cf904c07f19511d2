"""Check all constraints of a layer with one scan of each table and one shuffle.

Each row emits an occurrence for its primary key, each non-null foreign key, and each row rule it
violates. Occurrences are counted per subject (a table or row rule) and key. Partial aggregation
before the shuffle prevents skew from heavily referenced parents, and no join or sort is needed.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rules import Rules
from orderloom.model.spec import STRING, Field, ForeignKey, Layer, TableSpec
from orderloom.operators.merge import normalize_for_comparison
from orderloom.operators.tally import union_by_name

# A composite key of a parent id and one of these sequence numbers is counted under the parent id,
# in a dedicated counter. The first items or payments of an order thus share one shuffled row.
_LOW_SEQUENCE_NUMBERS = range(1, 5)


class BalanceCheck(NamedTuple):
    """Amounts in child tables that must sum to zero for each id of `parent`."""

    parent: str
    amounts: Mapping[str, Column]


class AuditChecks(NamedTuple):
    """Checks to run on a layer in addition to its primary and foreign key constraints."""

    row_rules: Mapping[str, Rules]
    balance: BalanceCheck | None = None


NO_CHECKS = AuditChecks({})


def count_layer_violations(
    tables: Layer,
    specs: Iterable[TableSpec],
    row_rules: Mapping[str, Rules],
    balance: BalanceCheck | None = None,
    child_tables: Layer | None = None,
    include_row_counts: bool = False,
) -> DataFrame:
    """Count `violations` per `rule_name`, including rules with no violations.

    - 'PK_<table>' counts duplicated keys, and 'PK_all' counts all rows with a duplicated key.
    - A foreign key counts its orphan rows, taken from `child_tables` if provided.
    - A row rule counts its violating rows across all tables that have a rule of that name.
    - With `balance`, 'unbalanced' counts the parent ids whose amounts do not sum to zero.
    - With `include_row_counts`, 'ROWS_<table>' counts all rows of each keyed table; see
      `extract_row_counts`.
    """
    specs = {spec.name: spec for spec in specs}
    rule_names = dict.fromkeys(name for rules in row_rules.values() for name in rules)
    subject_index = [*specs, *rule_names].index
    foreign_keys = [fk for spec in specs.values() for fk in spec.foreign_keys]
    fks_by_parent = {
        name: [fk for fk in foreign_keys if fk.parent == name] for name in specs
    }
    num_counters = max(map(len, fks_by_parent.values())) + 1
    sequence_counters: dict[str, tuple[str, range]] = {}
    for spec in specs.values():
        if parent := _get_sequence_parent(spec):
            sequence_counters[spec.name] = parent, range(
                num_counters, num_counters + len(_LOW_SEQUENCE_NUMBERS)
            )
            num_counters += len(_LOW_SEQUENCE_NUMBERS)

    def build_pk_occurrence(spec: TableSpec) -> Column:
        key_fields = [*map(spec.field, spec.key)]
        by_full_key = _key_occurrence_struct(subject_index(spec.name), key_fields)
        if spec.name not in sequence_counters:
            return by_full_key
        (parent, counters), sequence_col = sequence_counters[spec.name], spec.key[1]
        counter_index = (
            f"int({sequence_col} + {counters.start - _LOW_SEQUENCE_NUMBERS.start})"
        )
        by_parent_key = _key_occurrence_struct(
            subject_index(parent), key_fields[:1], counter_index
        )
        return F.when(
            F.col(sequence_col).isin(*_LOW_SEQUENCE_NUMBERS), by_parent_key
        ).otherwise(by_full_key)

    def build_fk_occurrence(spec: TableSpec, fk: ForeignKey) -> Column:
        has_balance_check = balance and balance.parent == fk.parent
        amount = balance.amounts.get(spec.name) if has_balance_check else None
        counter_index = fks_by_parent[fk.parent].index(fk) + 1
        occurrence = _key_occurrence_struct(
            subject_index(fk.parent), [spec.field(fk.column)], counter_index, amount
        )
        return F.when(F.isnotnull(fk.column), occurrence)

    def explode_occurrences(spec: TableSpec) -> DataFrame:
        row_structs = [build_pk_occurrence(spec)] if spec.key else []
        for name, is_violated in row_rules.get(spec.name, {}).items():
            row_structs.append(
                F.when(is_violated, _key_occurrence_struct(subject_index(name)))
            )
        fk_structs = [build_fk_occurrence(spec, fk) for fk in spec.foreign_keys]
        scans = (
            [(tables, row_structs), (child_tables, fk_structs)]
            if child_tables
            else [(tables, row_structs + fk_structs)]
        )
        dfs = (
            layer[spec.name].select(F.inline(F.array(*structs)))
            for layer, structs in scans
            if structs
        )
        return union_by_name(dfs).filter("subject is not null")

    def build_sum_sql(name: str, expr: str) -> str:
        return f"sum(if(subject = {subject_index(name)}, bigint({expr}), 0))"

    agg_exprs = [f"count_if(source = {n}) as n{n}" for n in range(num_counters)]
    rule_exprs = {name: build_sum_sql(name, "n0") for name in rule_names}
    rule_exprs["PK_all"] = f"sum(if(subject < {len(specs)} and n0 > 1, n0, 0))"
    for name, fks in fks_by_parent.items():
        rule_exprs[f"PK_{name}"] = build_sum_sql(name, "n0 > 1")
        rule_exprs |= {
            fk.name: build_sum_sql(name, f"if(n0 = 0, n{n}, 0)")
            for n, fk in enumerate(fks, 1)
        }
    for name, (parent, counters) in sequence_counters.items():
        rule_exprs[f"PK_{name}"] += "".join(
            f" + {build_sum_sql(parent, f'n{n} > 1')}" for n in counters
        )
        rule_exprs["PK_all"] += "".join(
            f" + sum(if(n{n} > 1, n{n}, 0))" for n in counters
        )
    if include_row_counts:
        rule_exprs |= {
            f"ROWS_{name}": build_sum_sql(name, "n0")
            for name in specs
            if specs[name].key
        }
        for name, (parent, counters) in sequence_counters.items():
            rule_exprs[f"ROWS_{name}"] += "".join(
                f" + {build_sum_sql(parent, f'n{n}')}" for n in counters
            )
    if balance:
        agg_exprs.append("sum(cents) as cents")
        rule_exprs["unbalanced"] = build_sum_sql(balance.parent, "cents != 0")
    map_args = ", ".join(
        f"'{name}', zeroifnull({expr})" for name, expr in rule_exprs.items()
    )
    return (
        union_by_name(map(explode_occurrences, specs.values()))
        .groupBy("subject", "text", "number")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(f"explode(map({map_args})) as (rule_name, violations)")
    )


def extract_row_counts(violations: DataFrame) -> DataFrame:
    """Extract `row_count` per `tbl` from `count_layer_violations` run with `include_row_counts`."""
    counts = violations.filter(F.col("rule_name").startswith("ROWS_"))
    return counts.selectExpr(
        "replace(rule_name, 'ROWS_') as tbl", "violations as row_count"
    )


def _get_sequence_parent(spec: TableSpec) -> str | None:
    """Return the parent table name if the primary key is a parent id and a sequence number."""
    if len(spec.key) != 2 or spec.field(spec.key[1]).dtype == STRING:
        return None
    return next(
        (fk.parent for fk in spec.foreign_keys if fk.column == spec.key[0]), None
    )


def _key_occurrence_struct(
    subject: int,
    key_fields: Sequence[Field] = (),
    counter_index: int | str = 0,
    amount: Column | None = None,
) -> Column:
    """Encode a key occurrence as a struct with the same schema for every table.

    The key may have several string fields but at most one numeric field. `counter_index` is 0 for
    a row's primary key. Higher indexes identify the foreign keys that reference the table,
    followed by the counters for `_LOW_SEQUENCE_NUMBERS`.
    """
    string_cols = [
        normalize_for_comparison(field) for field in key_fields if field.dtype == STRING
    ]
    first, *rest = string_cols or [F.expr("string(null)")]
    (numeric_col,) = [field.name for field in key_fields if field.dtype != STRING] or [
        "null"
    ]
    return F.struct(
        F.expr(f"{subject} as subject"),
        (F.to_json(F.array(*string_cols)) if rest else first).alias("text"),
        F.expr(f"bigint({numeric_col}) as number"),
        F.expr(f"{counter_index} as source"),
        (F.lit(amount) * 100).cast("bigint").alias("cents"),
    )
