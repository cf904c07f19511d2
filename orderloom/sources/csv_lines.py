"""Parse plain CSV lines into records, regardless of how the files are split across tasks.

The result matches a sequential RFC 4180 parser that, on a record with invalid quoting or the wrong
field count, rejects only the first line and resumes at the next. A stray quote therefore
invalidates one line and never the valid records after it.

No sequential pass is needed. A multiline record runs from one line with an odd number of quotes to
the next such line. Each segment between two of them (the `stretch` column) is validated separately.
Consecutive valid segments share a boundary line, so every other one is a record.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.csv_text import (
    ends_inside_quotes,
    is_header,
    is_well_quoted,
    separator_count,
    split_record,
    unquote,
)
from orderloom.functions.evaluation import with_pushdown_barrier
from orderloom.model.spec import TableSpec
from orderloom.operators.joins import lookup
from orderloom.sources.csv_records import DATA, HEADER, MALFORMED, to_parsed_schema
from orderloom.sources.folders import materialized

_SPLIT_KEY_COLUMNS = ["arrived_at", "file_name", "split_start"]


def records_from_lines(
    lines: DataFrame, spec: TableSpec, multi_line: bool
) -> DataFrame:
    """Parse lines into the `csv_records` schema, numbered by arrival, file name and first line.

    `lines` must come directly from a scan, with `text`, `arrived_at`, `file_name` and `split_start`.
    """
    records = _add_line_numbers(lines)
    if multi_line:
        records = _merge_multiline_records(records, spec)
    text = _strip_carriage_return(F.col("text"))
    kind = (
        F.when(F.isnull("fields"), MALFORMED)
        .when(is_header(text, F.lit(spec.columns[0])), HEADER)
        .when(F.size("fields") == len(spec.columns), DATA)
        .otherwise(MALFORMED)
    )
    field_columns = {
        name: unquote(F.get("fields", i)) for i, name in enumerate(spec.columns)
    }
    tokenized_df = records.withColumn(
        "fields", with_pushdown_barrier(split_record(text))
    )
    return to_parsed_schema(
        tokenized_df.withColumns({"kind": kind, "record_text": text, **field_columns}),
        spec,
    )


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add `line_number`, `record_id` and `odd_before` without shuffling the lines.

    `odd_before` counts the lines with an odd number of quotes in the file's earlier splits. Lines
    are materialized to keep their positions within a task stable. Windows process one row per split.
    """
    quote_count = F.octet_length("text") - F.octet_length(F.replace("text", F.lit('"')))
    lines = materialized(
        lines.withColumns(
            {"place": F.monotonically_increasing_id(), "is_odd": quote_count % 2 == 1}
        )
    )

    def sum_preceding(column: str, *partition_columns: str) -> Column:
        return F.sum(column).over(
            Window.partitionBy(*partition_columns).orderBy(*_SPLIT_KEY_COLUMNS)
        ) - F.col(column)

    split_offsets = (
        lines.groupBy(_SPLIT_KEY_COLUMNS)
        .agg(
            *map(
                F.expr,
                ("min(place) as first", "count(*) as n", "count_if(is_odd) as odd"),
            )
        )
        .select(
            *_SPLIT_KEY_COLUMNS,
            (sum_preceding("n") - F.col("first") + 1).alias("to_record_id"),
            (sum_preceding("n", "file_name") - F.col("first") + 1).alias(
                "to_line_number"
            ),
            sum_preceding("odd", "file_name").alias("odd_before"),
        )
    )
    index_columns = {
        name: F.col("place") + F.col(f"to_{name}")
        for name in ("record_id", "line_number")
    }
    return lookup(
        lines, materialized(split_offsets), _SPLIT_KEY_COLUMNS, "inner"
    ).withColumns(index_columns)


def _merge_multiline_records(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge each valid multiline record into its first line, keeping other lines as they are."""
    running_odd_count = F.count_if("is_odd").over(
        Window.partitionBy(_SPLIT_KEY_COLUMNS).orderBy("place")
    )
    lines = lines.withColumn("stretch", F.col("odd_before") + running_odd_count)
    lines_with_starts = lookup(
        lines, _find_record_starts(lines, spec), ["file_name", "stretch"]
    )
    start_line = F.coalesce(
        "opened_at", F.when(F.col("is_odd"), F.col("closing")), "line_number"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_number", "text")))
    return lines_with_starts.groupBy(
        "arrived_at", "file_name", start_line.alias("start")
    ).agg(
        F.min("line_number").alias("line_number"),
        F.min("record_id").alias("record_id"),
        F.array_join(sorted_lines["text"], "\n").alias("text"),
    )


def _find_record_starts(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """For each segment, return the start line of the record that its first line opens or closes."""
    text = F.col("text")
    is_segment_start = F.col("is_odd")
    continuation_text = F.concat(F.lit('"'), _strip_carriage_return(text))
    text_to_parse = F.when(is_segment_start, text).otherwise(continuation_text)
    closes_record = is_segment_start & is_well_quoted(continuation_text)
    segments = (
        lines.filter("stretch > 0")
        .groupBy("file_name", "stretch")
        .agg(
            F.min("line_number").alias("line_number"),
            F.every(ends_inside_quotes(text_to_parse)).alias("stays_open"),
            F.sum(separator_count(text_to_parse)).alias("separators"),
            F.some(is_segment_start & is_header(text, F.lit(spec.columns[0]))).alias(
                "is_header"
            ),
            F.max(F.when(closes_record, separator_count(continuation_text))).alias(
                "closing_separators"
            ),
        )
    )
    file_window = Window.partitionBy("file_name").orderBy("stretch")
    field_count = (
        F.col("separators") + F.lead("closing_separators").over(file_window) + 1
    )
    has_valid_field_count = (field_count == len(spec.columns)) | (
        F.col("is_header") & field_count.isNotNull()
    )
    last_invalid_segment = F.max(F.when(~F.col("is_sound"), F.col("stretch"))).over(
        file_window
    )
    is_record = (F.col("stretch") - F.coalesce(last_invalid_segment, F.lit(0))) % 2 == 1
    return (
        segments.withColumn(
            "is_sound",
            F.coalesce(F.col("stays_open") & has_valid_field_count, F.lit(False)),
        )
        .select(
            "file_name",
            "stretch",
            F.when(is_record, F.col("line_number")).alias("opened_at"),
        )
        .withColumn("closing", F.lag("opened_at").over(file_window))
    )
