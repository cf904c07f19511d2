"""Sequence rules for order event timestamps, and the logic to repair violations."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.rules import violates_any

PURCHASE = "order_purchase_timestamp"
APPROVAL = "order_approved_at"
HANDOVER = "order_delivered_carrier_date"
DELIVERY = "order_delivered_customer_date"
ESTIMATE = "order_estimated_delivery_date"

# Maps each event column to its repaired timestamp column, in chronological order.
REPAIRED = {
    APPROVAL: "approved_fixed",
    HANDOVER: "carrier_fixed",
    DELIVERY: "customer_fixed",
}


class TimeRule(NamedTuple):
    """A rule that `event` must not precede `prerequisite`. Equal or null timestamps pass."""

    code: str
    event: str
    prerequisite: str
    description: str


TIME_RULES = (
    TimeRule("T1", APPROVAL, PURCHASE, "approved before purchase"),
    TimeRule("T2", HANDOVER, APPROVAL, "handed to the carrier before approval"),
    TimeRule("T3", DELIVERY, HANDOVER, "delivered before handover to the carrier"),
    TimeRule("T4", DELIVERY, PURCHASE, "delivered before purchase"),
)


def time_rule_violations(rules: Sequence[TimeRule] = TIME_RULES) -> dict[str, Column]:
    """Return each rule's violation condition, keyed by rule code."""
    return {rule.code: F.col(rule.event) < F.col(rule.prerequisite) for rule in rules}


def is_invalid(rules: Sequence[TimeRule] = TIME_RULES) -> Column:
    return violates_any(time_rule_violations(rules))


def repaired_times() -> dict[str, Column]:
    """Return expressions that advance each early timestamp to its latest repaired prerequisite.

    Null timestamps stay null and do not constrain later events.
    """
    repaired_columns = {PURCHASE: F.col(PURCHASE)}
    for event in REPAIRED:
        lower_bounds = [
            repaired_columns[rule.prerequisite]
            for rule in TIME_RULES
            if rule.event == event
        ]
        repaired_columns[event] = F.when(
            F.isnotnull(event), F.greatest(event, *lower_bounds)
        )
    return {name: repaired_columns[event] for event, name in REPAIRED.items()}
