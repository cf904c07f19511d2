"""Data quality audits. They report violations without failing the job or modifying data."""

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.calendar import week_start
from orderloom.functions.decimals import TOTAL_TYPE, fraction, zero_if_null
from orderloom.functions.labels import matches_label
from orderloom.functions.rules import Rules, violates_any
from orderloom.model.clean import CLEAN, ENTITIES, REVIEW_SCORE
from orderloom.model.spec import Layer
from orderloom.operators import constraints
from orderloom.operators.joins import prefilter_by_batch_keys
from orderloom.operators.layer_checks import (
    BalanceCheck,
    AuditChecks,
    count_layer_violations,
)
from orderloom.operators.tally import count_violations, union_by_name
from orderloom.plans.clean.gate import is_quarantined_for
from orderloom.plans.clean.layer import CleanBuild
from orderloom.plans.quality.time_rules import (
    APPROVAL,
    DELIVERY,
    HANDOVER,
    PURCHASE,
    time_rule_violations,
    is_invalid,
)

# The order lifecycle stages, followed by the two early termination statuses.
ORDER_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)

MAX_WEEKLY_INVALID_RATIO = Decimal("0.02")


def sanity_audit(raw: Layer, clean: Layer) -> DataFrame:
    """Count rows and orphans per table, checking foreign keys within each layer."""

    def count_rows_and_orphans(layer: Layer, layer_name: str, name: str) -> DataFrame:
        counts = constraints.count_orphans(layer[name], CLEAN[name], layer)
        return counts.select(F.lit(name), "*").toDF(
            "tbl", f"{layer_name}_rows", f"{layer_name}_orphans"
        )

    layers = {"raw": raw, "clean": clean}
    return _reconcile_row_counts(
        count_rows_and_orphans(layer, layer_name, n)
        for layer_name, layer in layers.items()
        for n in ENTITIES
    )


def post_rebuild_sanity_audit(
    raw: Layer,
    build: CleanBuild,
    deep_audit_df: DataFrame,
    raw_is_unchanged: bool = False,
) -> DataFrame:
    """Build the `sanity_audit` report from a fresh rebuild and its `deep_audit` results.

    Every raw orphan is quarantined, so only quarantined rows are checked. Clean orphan counts
    come from the deep audit, which counts a row once per violated foreign key.

    If `raw_is_unchanged` since the build, the raw layer is not read: a row's quarantine reasons
    identify the parents missing from clean, and each is either quarantined or missing from raw.
    """

    def count_raw_orphans(name: str) -> DataFrame:
        quarantined_df, foreign_keys = build.quarantined(name), CLEAN[name].foreign_keys
        if raw_is_unchanged:
            violated_keys = {
                key.column: F.when(is_quarantined_for(key.name), F.col(key.column))
                for key in foreign_keys
            }
            quarantined_df = quarantined_df.withColumns(violated_keys)
            parents = {
                key.parent: build.quarantined(key.parent) for key in foreign_keys
            }
        else:
            parents = {
                key.parent: prefilter_by_batch_keys(
                    raw[key.parent], quarantined_df, [key.column]
                )
                for key in foreign_keys
            }
        counts = constraints.count_orphans(quarantined_df, CLEAN[name], parents)
        return counts.select(
            F.lit(name).alias("tbl"), F.col("orphans").alias("raw_orphans")
        )

    def get_clean_orphan_counts(name: str) -> DataFrame:
        fk_findings = deep_audit_df.filter(
            F.col("subject").isin([key.name for key in CLEAN[name].foreign_keys])
        )
        return fk_findings.select(
            F.lit(name).alias("tbl"), F.col("findings").alias("clean_orphans")
        )

    row_counts = build.movements().selectExpr(
        "tbl", "admitted + held as raw_rows", "clean_rows"
    )
    child_tables = [name for name in ENTITIES if CLEAN[name].foreign_keys]
    count_dfs = [
        row_counts,
        *map(count_raw_orphans, child_tables),
        *map(get_clean_orphan_counts, child_tables),
    ]
    return _reconcile_row_counts(count_dfs).filter(F.col("tbl").isin(*ENTITIES))


def _reconcile_row_counts(count_dfs: Iterable[DataFrame]) -> DataFrame:
    columns = ("raw_rows", "clean_rows", "raw_orphans", "clean_orphans")
    totals = (
        union_by_name(count_dfs)
        .groupBy("tbl")
        .agg(*(F.zeroifnull(F.sum(c)).alias(c) for c in columns))
    )
    return totals.selectExpr(
        "tbl", *columns[:2], "raw_rows - clean_rows as diff", *columns[2:]
    )


def duplicate_key_counts(tables: Layer) -> DataFrame:
    """Count the keys that occur more than once in each table."""
    return union_by_name(
        constraints.count_key_violations(tables, CLEAN[name]).select(
            F.lit(name).alias("tbl"), F.col("violations").alias("duplicate_keys")
        )
        for name in ENTITIES
    )


def orphan_counts(tables: Layer) -> DataFrame:
    """Count orphaned child rows per foreign key."""
    parents = sorted(
        {key.parent for spec in CLEAN.values() for key in spec.foreign_keys}
    )
    findings = union_by_name(
        constraints.count_key_violations(tables, CLEAN[n], CLEAN.values())
        for n in parents
    )
    return findings.filter(~F.col("rule_name").startswith("PK_")).toDF(
        "relation", "orphans"
    )


def null_key_counts(tables: Layer) -> DataFrame:
    """Count nulls in each primary and foreign key column."""

    def count_null_keys(name: str) -> DataFrame:
        columns = [*CLEAN[name].key, *(key.column for key in CLEAN[name].foreign_keys)]
        null_counts = count_violations(
            tables[name], {column: F.isnull(column) for column in columns}
        )
        return null_counts.select(F.lit(name), "*").toDF("tbl", "column_name", "nulls")

    return union_by_name(map(count_null_keys, ENTITIES))


def domain_violation_counts(
    tables: Layer, statuses: Sequence[str] = ORDER_STATUSES
) -> DataFrame:
    """Count rows with an unknown status, a review score outside 1 to 5 or a negative payment."""
    return union_by_name(
        count_violations(tables[n], rules)
        for n, rules in _domain_rules(statuses).items()
    )


def _domain_rules(statuses: Sequence[str]) -> dict[str, Rules]:
    return {
        "orders": {"order_status": ~matches_label(F.col("order_status"), *statuses)},
        "reviews": constraints.range_rules(REVIEW_SCORE),
        "payments": {"payment_value": F.col("payment_value") < 0},
    }


def _early_event_rules() -> Rules:
    events = {"approvals": APPROVAL, "handovers": HANDOVER, "deliveries": DELIVERY}
    return {
        f"early_{name}": F.col(event) < F.col(PURCHASE)
        for name, event in events.items()
    }


def foreign_key_status(tables: Layer) -> DataFrame:
    """Return the orphan count per foreign key, flagging keys with orphans as not trusted."""
    counts = orphan_counts(tables).withColumnRenamed("relation", "fk_name")
    return counts.withColumn("is_not_trusted", (F.col("orphans") > 0).cast("int"))


def earlier_than_purchase(orders: DataFrame) -> DataFrame:
    """Count orders with an event before purchase; the time rules can miss an early handover."""
    rules = _early_event_rules()
    return orders.agg(
        F.count_if(violates_any(rules)).alias("flagged_orders"),
        *[F.count_if(condition).alias(name) for name, condition in rules.items()],
        F.count_if(violates_any(rules) & ~is_invalid()).alias("flagged_but_valid"),
    )


def order_balances(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile charges against payments for every order in either input.

    Uses a union and one aggregation instead of a full outer join, so both inputs can be streams.
    """
    charges_df = items.select(
        "order_id", (F.col("price") + F.col("freight_value")).alias("charged")
    )
    paid_df = payments.select("order_id", F.col("payment_value").alias("paid"))
    totals = (
        union_by_name([charges_df, paid_df])
        .groupBy("order_id")
        .agg(F.sum("charged").alias("charged"), F.sum("paid").alias("paid"))
    )
    diff = (zero_if_null("paid") - zero_if_null("charged")).cast(TOTAL_TYPE)
    balance_status = (
        F.when(F.isnull("charged"), "no_items")
        .when(F.isnull("paid"), "no_payments")
        .when(diff > 0, "overpaid")
        .when(diff < 0, "underpaid")
        .otherwise("matched")
    )
    return totals.select(
        "order_id",
        zero_if_null("charged").alias("items_total"),
        zero_if_null("paid").alias("payments_total"),
        diff.alias("diff"),
        balance_status.alias("balance"),
    )


def economic_consistency(
    items: DataFrame, payments: DataFrame, tolerance: Decimal = Decimal(0)
) -> DataFrame:
    """Return orders whose payments differ from items plus freight by more than `tolerance`."""
    return (
        order_balances(items, payments)
        .filter(F.abs("diff") > tolerance)
        .drop("balance")
    )


def deep_audit_checks(statuses: Sequence[str] = ORDER_STATUSES) -> AuditChecks:
    """Build the checks that `deep_audit` runs in addition to duplicate key and orphan checks."""
    domain_rules, rules = _domain_rules(statuses), {}
    for name in ENTITIES:
        has_null_key = violates_any(
            {column: F.isnull(column) for column in CLEAN[name].key}
        )
        rules[name] = {f"NN_{name}": has_null_key, **domain_rules.get(name, {})}
    rules["orders"]["early"] = violates_any(_early_event_rules())
    signed_amounts = {
        "order_items": F.expr("price + freight_value"),
        "payments": -F.col("payment_value"),
    }
    return AuditChecks(rules, BalanceCheck("orders", signed_amounts))


def deep_audit(
    tables: Layer,
    statuses: Sequence[str] = ORDER_STATUSES,
    findings: DataFrame | None = None,
) -> DataFrame:
    """Check uniqueness, null keys, domains, event order, payments and foreign keys in one pass.

    Supply `findings` from a pass that included `deep_audit_checks` to avoid rescanning the tables.
    """
    domain_rules, checks = _domain_rules(statuses), {}
    for name in ENTITIES:
        checks |= {
            f"PK_{name}": ("duplicate_keys", name),
            f"NN_{name}": ("null_keys", name),
        }
        checks |= {column: ("domain", column) for column in domain_rules.get(name, {})}
        checks |= {
            key.name: ("foreign_key", key.name) for key in CLEAN[name].foreign_keys
        }
    checks |= {"early": ("time_logic", "orders"), "unbalanced": ("economic", "orders")}

    if findings is None:
        findings = count_layer_violations(
            tables, map(CLEAN.get, ENTITIES), *deep_audit_checks(statuses)
        )
    map_entries = ", ".join(f"'{rule}', array{check}" for rule, check in checks.items())
    return (
        findings.selectExpr(f"map({map_entries})[rule_name] as names", "violations")
        .filter("names is not null")
        .selectExpr("names[0]", "names[1]", "violations", "violations = 0")
        .toDF("check_name", "subject", "findings", "passed")
    )


def weekly_invalid_guardrail(
    orders: DataFrame, max_ratio: Decimal = MAX_WEEKLY_INVALID_RATIO
) -> DataFrame:
    """Count time rule violations per purchase week; flag invalid ratios above `max_ratio`."""
    total_count = F.count("*")
    invalid_count = F.count_if(is_invalid())
    return orders.groupBy(week_start(PURCHASE).alias("week_start")).agg(
        total_count.alias("total_orders"),
        invalid_count.alias("invalid_orders"),
        fraction(invalid_count, total_count).alias("invalid_ratio"),
        *[
            F.count_if(is_violated).alias(code.lower())
            for code, is_violated in time_rule_violations().items()
        ],
        (invalid_count > total_count * F.lit(max_ratio)).alias("alert"),
    )
