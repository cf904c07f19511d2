"""Named row-level validation rules. A rule evaluates to true on a violation; null passes."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

type Rules = Mapping[str, Column]


def violates_any(rules: Rules) -> Column:
    """Check whether the row violates any rule. The result is never null, so is safe to negate."""
    return F.coalesce(reduce(or_, rules.values(), F.lit(False)), F.lit(False))


def violated_rule_names(rules: Rules) -> Column:
    """Return the comma-separated names of violated rules in order, or null if there are none."""
    names = [F.when(is_violated, name) for name, is_violated in rules.items()]
    return F.when(violates_any(rules), F.concat_ws(",", *names))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)
