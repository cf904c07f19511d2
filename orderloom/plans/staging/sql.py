"""DuckDB reference queries for the staging layer."""

from orderloom.model.raw import CATEGORY_TRANSLATION, ORDER_ITEMS, ORDERS, RAW, REVIEWS
from orderloom.model.spec import STRING, Field, TableSpec
from orderloom.plans.sql_terms import (
    accepted,
    converted,
    count_where,
    data_records_sql,
    staged_exports_sql,
    label,
    records,
    typed_rows_sql,
    union_all,
)

_WITH_DATA_CTES = "WITH " + ", ".join(
    f"data_{name} AS {data_records_sql(s)}" for name, s in RAW.items()
)


def _import_metrics_sql(spec: TableSpec) -> str:
    null_count = " + ".join(f"({name} IS NULL)::INT" for name in spec.columns)
    char_count = " + ".join(f"coalesce(length({name}), 0)" for name in spec.columns)
    return f"""
        SELECT '{spec.name}' AS dataset, count(DISTINCT file_name) AS files,
            {count_where("kind = 'header'")} AS header_records,
            {count_where("kind = 'malformed'")} AS malformed_records,
            {count_where("kind = 'data'")} AS staged_rows,
            coalesce(sum({null_count}) FILTER (kind = 'data'), 0)::BIGINT AS null_fields,
            coalesce(sum({char_count}) FILTER (kind = 'data'), 0)::BIGINT AS characters
        FROM {records(spec)}"""


def _conversion_losses_sql(spec: TableSpec, field: Field) -> str:
    return f"""
        SELECT '{spec.name}' AS dataset, '{field.name}' AS column_name,
            count(*) - count(written) AS empty_values, count(parsed) AS converted_values,
            count(written) - count(parsed) AS lost_values,
            count(parsed) FILTER (written LIKE '%,%') AS comma_values,
            min(written) FILTER (parsed IS NULL) AS smallest_lost
        FROM (SELECT {field.name} AS written, {converted(field.name, field.dtype)} AS parsed
              FROM data_{spec.name})"""


def _duplicate_keys_sql(spec: TableSpec) -> str:
    key_fields = [spec.field(name) for name in spec.key]
    key_expr = " || '|' || ".join(
        converted(field.name, field.dtype) for field in key_fields
    )
    return f"""
        SELECT '{spec.name}' AS dataset, min(k) AS key_value, count(*) AS occurrences,
            min(record_id) AS first_record_id
        FROM (SELECT record_id, {key_expr} AS k FROM data_{spec.name})
        WHERE k IS NOT NULL GROUP BY {label("k") if key_fields[0].label else "k"} HAVING count(*) > 1"""


def _missing_values_sql(spec: TableSpec, field: Field) -> str:
    return f"""
        SELECT record_id, '{spec.name}' AS dataset, '{field.name}' AS column_name,
            CASE WHEN {field.name} IS NULL THEN 'empty' ELSE 'unconvertible' END AS cause
        FROM data_{spec.name} WHERE {converted(field.name, field.dtype)} IS NULL"""


STAGING_CSV_IMPORT = union_all(*map(_import_metrics_sql, RAW.values()))

REVIEWS_CSV_READ = (
    f"SELECT {', '.join(REVIEWS.columns)} FROM {data_records_sql(REVIEWS)}"
)

TRANSLATION_HEADER_REPAIR = f"""
    SELECT product_category_name, product_category_name_english
    FROM {data_records_sql(CATEGORY_TRANSLATION)}"""

STAGED_ORDERS_TYPED = f"""
    SELECT row_id, {", ".join(ORDERS.columns)}, loadable FROM {typed_rows_sql("staging_orders", ORDERS)}"""

ORDER_ITEMS_CSV_TYPED = f"""
    SELECT record_id, {", ".join(ORDER_ITEMS.columns)}
    FROM {typed_rows_sql(data_records_sql(ORDER_ITEMS), ORDER_ITEMS)}"""

REVIEWS_KEEP_LATEST = f"""
    SELECT {", ".join(REVIEWS.columns)}, count(*) OVER (PARTITION BY review_id) AS versions
    FROM {accepted(staged_exports_sql(REVIEWS), REVIEWS)}
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY
        review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
        row_id DESC) = 1"""

CONVERSION_LOSS_REPORT = _WITH_DATA_CTES + union_all(
    *[
        _conversion_losses_sql(s, field)
        for s in RAW.values()
        for field in s.fields
        if field.dtype != STRING
    ]
)

KEY_VIOLATIONS = _WITH_DATA_CTES + union_all(
    *[_duplicate_keys_sql(s) for s in RAW.values() if s.key]
)

NOT_NULL_VIOLATIONS = _WITH_DATA_CTES + union_all(
    *[
        _missing_values_sql(s, field)
        for s in RAW.values()
        for field in s.fields
        if field.required
    ]
)
