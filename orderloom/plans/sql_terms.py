"""Business definitions as DuckDB SQL fragments, shared by each package's `sql` module.

The queries read the data directory's tables through views of the same names. They share
declarations but no logic with the Spark jobs, so tests can use them as an independent reference.
"""

from orderloom.model.spec import DATE, DOUBLE, MONEY, STRING, TIME, TableSpec

TIME_RULES = {
    "T1": "order_approved_at < order_purchase_timestamp",
    "T2": "order_delivered_carrier_date < order_approved_at",
    "T3": "order_delivered_customer_date < order_delivered_carrier_date",
    "T4": "order_delivered_customer_date < order_purchase_timestamp",
}

INVALID_ORDER_CONDITION = f"coalesce({' OR '.join(TIME_RULES.values())}, false)"

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\n]*)'
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?"


def label(expr: str) -> str:
    return f"strip_accents(lower(rtrim({expr}, ' ')))"


def width(expr: str) -> str:
    return f"length(rtrim({expr}, ' '))"


def rounded_division_sql(
    dividend: str, divisor: str, precision: int, scale: int
) -> str:
    """Build a division that rounds half away from zero. DuckDB's `/` would cast to double."""
    a = f"(({dividend}) * 100)::HUGEINT"
    b = f"nullif((({divisor}) * 100)::HUGEINT, 0)"
    unscaled_value = f"sign({a}) * sign({b}) * ((2 * abs({a}) * {10**scale} + abs({b})) // (2 * abs({b})))"
    return f"try_cast(({unscaled_value})::BIGINT * {10**-scale:.{scale}f} AS DECIMAL({precision},{scale}))"


def percent(numerator: str, denominator: str) -> str:
    return rounded_division_sql(f"100 * ({numerator})", denominator, 6, 2)


def mean(expr: str, precision: int = 10) -> str:
    return rounded_division_sql(f"sum({expr})", f"count({expr})", precision, 2)


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def union_all(*queries: str) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def spellings(table: str, column: str) -> str:
    """Add `spelled`, the canonical (minimum) spelling among rows with the same normalized label."""
    return f"(SELECT *, min({column}) OVER (PARTITION BY {label(column)}) AS spelled FROM {table})"


def converted(expr: str, dtype: str) -> str:
    if dtype == STRING:
        return f"nullif({expr}, '')"
    expr = f"trim({expr}, ' ')"
    if dtype in (TIME, DATE):
        is_timestamp = f"regexp_full_match({expr}, '{_TIMESTAMP_PATTERN}') AND {expr} NOT LIKE '0000%'"
        if dtype == DATE:
            return (
                f"CASE WHEN {is_timestamp} THEN try_cast(left({expr}, 10) AS DATE) END"
            )
        truncated_ts = f"try_cast(left({expr}, 21) AS TIMESTAMP)"
        rounded_ts = f"date_trunc('second', {truncated_ts} + to_milliseconds(500))"
        return f"CASE WHEN {is_timestamp} AND year({rounded_ts}) <= 9999 THEN {rounded_ts} END"
    number_pattern = r"[+-]?\d+([.,]\d+)?" if dtype in (MONEY, DOUBLE) else r"[+-]?\d+"
    parsed_number = f"try_cast(replace({expr}, ',', '.') AS {dtype})"
    return f"CASE WHEN regexp_full_match({expr}, '{number_pattern}') THEN {parsed_number} END"


def records(spec: TableSpec) -> str:
    """Build a subquery parsing a dataset's CSV records into `kind` and a text column per field."""
    text_without_bom = "regexp_replace(record_text, '^' || chr(65279), '')"
    header_pattern = f"{spec.columns[0]}|column1"
    field_exprs = ", ".join(
        f"""nullif(CASE WHEN f[{n}] LIKE '"%' THEN replace(f[{n}][2:-2], '""', '"')
                   ELSE f[{n}] END, '') AS {name}"""
        for n, name in enumerate(spec.columns, 1)
    )
    return f"""(
        SELECT record_id, record_id AS arrival, arrived_at, file_name, {field_exprs},
            CASE WHEN regexp_matches({text_without_bom}, '^({header_pattern}|"({header_pattern})")(,|$)') THEN 'header'
                 WHEN regexp_full_match(record_text, '{",".join([_CSV_FIELD_PATTERN] * len(spec.fields))}')
                 THEN 'data' ELSE 'malformed' END AS kind
        FROM (SELECT *, regexp_extract_all(record_text || ',', '({_CSV_FIELD_PATTERN}),', 1) AS f
              FROM csv_records WHERE dataset = '{spec.name}'))"""


def data_records_sql(spec: TableSpec) -> str:
    return f"(SELECT * FROM {records(spec)} WHERE kind = 'data')"


def staged_exports_sql(spec: TableSpec) -> str:
    return f"(SELECT *, row_id AS arrival FROM staging_{spec.name})"


def typed_rows_sql(source: str, spec: TableSpec) -> str:
    """Build a subquery that casts text columns to the table schema and adds a `loadable` flag."""
    cast_exprs = ", ".join(
        f"{converted(f.name, f.dtype)} AS {f.name}" for f in spec.fields
    )
    constraints = [f"{f.name} IS NOT NULL" for f in spec.fields if f.required]
    constraints += [
        f"coalesce({width(f.name)}, 0) <= {f.width}" for f in spec.fields if f.width
    ]
    return f"""(SELECT *, {" AND ".join(constraints)} AS loadable
                FROM (SELECT * REPLACE ({cast_exprs}) FROM {source}))"""


def accepted(source: str, spec: TableSpec) -> str:
    return f"(SELECT * FROM {typed_rows_sql(source, spec)} WHERE loadable)"


def valid(orders_table: str = "raw_orders") -> str:
    """Build a subquery of valid orders with the aliases and derived columns used by reports."""
    return f"""(
        SELECT *, order_purchase_timestamp AS purchase, order_delivered_customer_date AS delivery,
            purchase::DATE AS purchase_date,
            date_trunc('week', purchase)::DATE AS week_start,
            date_trunc('month', purchase)::DATE AS month_start,
            ({label("order_status")} = 'delivered')::INT AS is_delivered,
            (delivery::DATE - purchase::DATE)::INT AS lead_time_days,
            coalesce(delivery > order_estimated_delivery_date + INTERVAL 1 DAY, false)::INT
                AS late_flag
        FROM {orders_table} WHERE NOT {INVALID_ORDER_CONDITION})"""


def delivered(orders_table: str = "raw_orders") -> str:
    return f"(SELECT * FROM {valid(orders_table)} WHERE is_delivered = 1)"


VALID_ORDERS_SUBQUERY = valid()

DELIVERED = delivered()

ORDERS_WITH_DELIVERY_DATE = f"(SELECT * FROM {DELIVERED} WHERE delivery IS NOT NULL)"

DELIVERED_ORDERS_WITH_CUSTOMER = f"""(SELECT * FROM {DELIVERED} JOIN raw_customers USING (customer_id)
              WHERE customer_unique_id IS NOT NULL)"""

REPAIRED_ORDERS_SUBQUERY = """(
    SELECT *,
        CASE WHEN order_approved_at < order_purchase_timestamp THEN order_purchase_timestamp
             ELSE order_approved_at END AS approved_fixed,
        CASE WHEN order_delivered_carrier_date < approved_fixed THEN approved_fixed
             ELSE order_delivered_carrier_date END AS carrier_fixed,
        CASE WHEN order_delivered_customer_date IS NOT NULL
             THEN greatest(order_delivered_customer_date, carrier_fixed, order_purchase_timestamp)
             END AS customer_fixed
    FROM raw_orders)"""

SALES_AGGREGATES = """
    count(DISTINCT order_id) AS delivered_orders, sum(price) AS revenue_without_freight,
    sum(freight_value) AS freight_total, sum(price + freight_value) AS gross_sales"""
