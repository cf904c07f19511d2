"""Exact decimal totals and ratios, computed without floating-point arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"

_OPERAND_TYPE = "decimal(28,2)"


def total(amount: Column | str) -> Column:
    """Sum a monetary column and cast it to the decimal type used in reports."""
    return F.sum(amount).cast(TOTAL_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null total, such as a sum over no rows, with 0.00."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def ratio(dividend: Column, divisor: Column, precision: int, scale: int) -> Column:
    """Divide counts or monetary amounts, rounding half away from zero.

    Return null on division by zero or overflow. Decimal division followed by the final cast would
    cause double rounding, so the last digit is computed with integer division instead.
    """
    dividend = dividend.cast(_OPERAND_TYPE)
    divisor = divisor.cast(_OPERAND_TYPE)
    scaled_quotient = F.call_function(
        "div", dividend * 10 ** (scale + 1), F.when(divisor != 0, divisor)
    )
    return (scaled_quotient * F.lit(Decimal(10) ** -(scale + 1))).try_cast(
        f"decimal({precision},{scale})"
    )


def ratio_sql(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Build the Spark SQL expression equivalent to `ratio`."""
    scaled_dividend = f"({dividend})::{_OPERAND_TYPE} * {10 ** (scale + 1)}"
    scaled_quotient = f"({scaled_dividend}) div nullif(({divisor})::{_OPERAND_TYPE}, 0)"
    return f"try_cast(({scaled_quotient}) * {Decimal(10) ** -(scale + 1):f} AS decimal({precision},{scale}))"


def percent(numerator: Column, denominator: Column) -> Column:
    return ratio(numerator.cast(_OPERAND_TYPE) * 100, denominator, 6, 2)


def fraction(numerator: Column, denominator: Column) -> Column:
    return ratio(numerator, denominator, 6, 4)


def mean(value: Column | str, precision: int = 10) -> Column:
    """Average an integer column to two decimal places, ignoring nulls."""
    return ratio(F.sum(value), F.count(value), precision, 2)
