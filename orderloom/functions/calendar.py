"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from `start` to `end`: 23:59 to 00:01 is one day."""
    return F.datediff(F.to_date(end), F.to_date(start))


def seconds_between(start: str, end: str) -> Column:
    return (F.col(end) - F.col(start)).cast("bigint")


def week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(F.to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    return F.trunc(F.to_date(timestamp), "month")


def is_late_delivery(delivered_at_col: str, estimated_date_col: str) -> Column:
    """Check whether a delivery missed its estimated date. Return null if undelivered.

    The deadline is midnight at the end of the estimated date, inclusive.
    """
    return F.col(delivered_at_col) > F.date_add(estimated_date_col, 1).cast(
        "timestamp_ntz"
    )
