"""Safe casts for ingested strings: values in an unsupported format become null.

Spark's built-in casts are too permissive for ingestion ('1e3', 'NaN', '2024', zone offsets), so the
format is validated first. Surrounding spaces are trimmed for every target type except string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.model.spec import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    MONEY,
    SMALLINT,
    STRING,
    TIME,
)

_INTEGER_PATTERN = r"^[+-]?\d++\z"
_NUMBER_PATTERN = r"^[+-]?\d++(?:[.,]\d++)?\z"
_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d++)?)?\z"
)

_DATE_LENGTH = len("yyyy-MM-dd")
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_TIMESTAMP_OVERFLOW_PATTERN = r"9999-12-31.23:59:59\.[5-9]"


def to_integer(text: Column, dtype: str = BIGINT) -> Column:
    """Parse digits with an optional sign: '01037' becomes 1037 and '3.0' becomes null."""
    text = F.trim(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(dtype))


def to_number(text: Column, dtype: str = MONEY) -> Column:
    """Parse a number with at most one decimal point or comma.

    With the default type, '12,345' becomes 12.35 and '1.234,56' becomes null.
    """
    text = F.trim(text)
    number = F.replace(text, F.lit(","), F.lit(".")).try_cast(dtype)
    if dtype == DOUBLE:
        number = F.when(F.abs(number) < float("inf"), number)
    return F.when(text.rlike(_NUMBER_PATTERN), number)


def to_timestamp(text: Column) -> Column:
    """Parse a date and optional time as a timezone-naive timestamp, rounded to the second."""
    text = F.trim(text)
    truncated = F.substring(text, 1, _TIMESTAMP_LENGTH).try_cast(TIME)
    should_round_up = F.substring(text, _TIMESTAMP_LENGTH + 2, 1) >= "5"
    rounded = F.when(
        should_round_up, truncated + F.expr("INTERVAL 1 SECOND")
    ).otherwise(truncated)
    return F.when(
        text.rlike(f"^(?!{_TIMESTAMP_OVERFLOW_PATTERN}){_TIMESTAMP_PATTERN}"), rounded
    )


def to_date(text: Column) -> Column:
    """Parse the date part of any format that `to_timestamp` accepts, without rounding."""
    text = F.trim(text)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.substring(text, 1, _DATE_LENGTH).try_cast(DATE),
    )


def convert(text: Column, dtype: str) -> Column:
    """Cast text to `dtype`. Empty text becomes null; casting to string makes no other change."""
    if dtype == STRING:
        return F.when(text != "", text)
    if dtype in (SMALLINT, INT, BIGINT):
        return to_integer(text, dtype)
    if dtype in (MONEY, DOUBLE):
        return to_number(text, dtype)
    if dtype == TIME:
        return to_timestamp(text)
    if dtype == DATE:
        return to_date(text)
    raise ValueError(f"no text form is defined for type {dtype}")
