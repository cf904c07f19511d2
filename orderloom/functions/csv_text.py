"""Strict RFC 4180 validation and parsing of CSV records stored as one string per row.

All regex quantifiers are possessive, so matching takes linear time and cannot overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Default name that import tools give the first column when they fail to detect a header.
PLACEHOLDER_HEADER = "column1"

_UNCLOSED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:{_UNCLOSED_FIELD_PATTERN}"|[^",\n]*+)'


def is_well_quoted(record: Column) -> Column:
    """Check that quotes enclose only whole fields and newlines occur only in quoted fields."""
    is_plain = ~(record.contains('"') | record.contains("\n"))
    return is_plain | record.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def ends_inside_quotes(text: Column) -> Column:
    """Check whether the text is a valid record prefix that ends in an unclosed quoted field."""
    return text.rlike(rf"^(?:{_FIELD_PATTERN},)*+{_UNCLOSED_FIELD_PATTERN}\z")


def separator_count(text: Column) -> Column:
    """Count the commas outside quoted fields."""
    return F.length(F.regexp_replace(text, r'"[^"]*+"?|[^",]++', ""))


def split_record(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    fields = F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))
    return F.when(is_well_quoted(record), fields)


def quote(text: Column) -> Column:
    """Quote text as a single CSV field, escaping embedded quotes."""
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def unquote(field: Column) -> Column:
    """Unquote and unescape a well-formed field. Empty fields, quoted or not, become null."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def is_header(record: Column, first_column: Column) -> Column:
    """Check whether the first field is `first_column` or `PLACEHOLDER_HEADER`, ignoring a BOM."""
    first_field = F.substring_index(record, ",", 1)
    without_bom = F.when(
        first_field.startswith(BYTE_ORDER_MARK), F.substr(first_field, F.lit(2))
    )
    header_names = [first_column, F.lit(PLACEHOLDER_HEADER)]
    return without_bom.otherwise(first_field).isin(
        *header_names, *map(quote, header_names)
    )
