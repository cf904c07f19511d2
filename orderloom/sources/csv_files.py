"""Batch and streaming readers for delivered CSV files, with one folder per dataset.

Headers are detected by content, not position, so a file may have the expected header, no header,
or 'column1,column2' above the expected one. The output schema is described in `csv_records`.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from orderloom.functions.csv_text import (
    BYTE_ORDER_MARK,
    PLACEHOLDER_HEADER,
    is_header,
    is_well_quoted,
    quote,
    split_record,
)
from orderloom.model.raw import REVIEWS
from orderloom.model.spec import TableSpec
from orderloom.sources.csv_lines import records_from_lines
from orderloom.sources.csv_records import DATA, HEADER, MALFORMED, to_parsed_schema
from orderloom.sources.folders import (
    create_file_stream_reader,
    is_folder,
    make_folder,
    qualify_path,
)
from orderloom.sources.tables import create_empty_df

# A multiline CSV file is read by a single task, so cap the size of landed files. They are not
# splittable anyway, so compressing them costs no parallelism.
MAX_RECORDS_PER_FILE = 500_000

# The CSV reader fails the whole file if one record has significantly more fields than this.
_MAX_FIELDS = 20_000

_LANDED_FIELDS = ("record_id", "arrived_at", "file_name", "unreadable")
_RECORD = (
    "record_id bigint, arrived_at timestamp_ntz, file_name string, line_number bigint, "
    "kind string, malformed_text string"
)
# Matches a URI's scheme, host and a given number of path segments.
_URI_PREFIX_PATTERN = r"^[^/]*(?://[^/]*)?(?:/[^/]+){%d}/"

# RFC 4180 parsing. By default, the reader treats a backslash or NUL inside a quoted field as an
# escape character, and normalizes CRLF inside quoted fields.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_unparsed",
    "columnPruning": "false",
}


def placeholder_names(spec: TableSpec) -> list[str]:
    return [f"column{position}" for position in range(1, len(spec.fields) + 1)]


def repair_headers(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Give columns named column1, column2, ... their proper names, and flag `is_header` rows.

    Columns that have their proper names already are left alone.
    """
    renamed_df = df.withColumnsRenamed(
        dict(zip(placeholder_names(spec), spec.columns, strict=True))
    )
    first_column = spec.columns[0]
    # The reader does not treat a quote after a byte-order mark as an opening quote.
    templates = ("{}", BYTE_ORDER_MARK + "{}", BYTE_ORDER_MARK + '"{}"')
    headers = [
        template.format(name)
        for name in (first_column, PLACEHOLDER_HEADER)
        for template in templates
    ]
    return renamed_df.withColumn(
        "is_header", F.coalesce(F.col(first_column).isin(headers), F.lit(False))
    )


class Deliveries(ABC):
    """Base class for reading a folder of CSV deliveries."""

    # True if a file name and arrival time always identify the same records, so one load is enough.
    files_are_final = False

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @abstractmethod
    def folder(self, spec: TableSpec) -> str:
        """Return the folder containing a dataset's files."""

    @abstractmethod
    def records(self, scanned_df: DataFrame, spec: TableSpec) -> DataFrame:
        """Parse scanned rows, such as a micro-batch from `stream`, into records."""

    @abstractmethod
    def _scan(
        self, reader: DataFrameReader | DataStreamReader, spec: TableSpec
    ) -> DataFrame:
        """Read the file contents, including at least the `arrived_at` and `file_name` columns."""

    def read(self, spec: TableSpec, except_files: DataFrame | None = None) -> DataFrame:
        """Read all records of a dataset, or return an empty DataFrame if it has no deliveries.

        `except_files` lists the `arrived_at` and `file_name` of files to skip.
        """
        if not is_folder(self.spark, self.folder(spec)):
            self._require_root()
            return create_empty_df(
                self.spark, StructType.fromDDL(f"{_RECORD}, {spec.text_schema}")
            )
        scanned_df = self._scan(self.spark.read, spec)
        if except_files is not None:
            scanned_df = scanned_df.filter(~_is_from_files(except_files))
        return self.records(scanned_df, spec)

    def stream(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """Stream a dataset's files as they arrive, oldest first, creating its folder if needed."""
        self._require_root()
        make_folder(self.spark, self.folder(spec))
        return self._scan(create_file_stream_reader(self.spark, files_per_batch), spec)

    def _require_root(self) -> None:
        if not is_folder(self.spark, self.path):
            raise FileNotFoundError(f"no folder of deliveries at {self.path}")


def _is_from_files(files: DataFrame) -> Column:
    """Return a predicate matching rows that come from the given files.

    The collected list has one short entry per file, like Spark's own file listing. Passing it as
    a literal lets Spark prune plain files without opening them, which a join would not.
    """
    file_hash = F.md5(F.concat_ws(" ", "arrived_at", "file_name"))
    file_hashes = files.agg(F.array_join(F.collect_set(file_hash), " ")).first()[0]
    return F.array_contains(F.split(F.lit(file_hashes), " "), file_hash)


class PlainDeliveries(Deliveries):
    """Unmodified supplier files at any depth under `<path>/<dataset>/`, with LF or CRLF endings.

    `arrived_at` is the file's modification time (UTC) and `file_name` is its path relative to the
    dataset folder. Files of any size can be split across tasks. Only `multi_line` datasets may have
    quoted line breaks. Only the first line of a malformed record is rejected; see `csv_lines`.
    """

    files_are_final = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        multi_line: Collection[str] = (REVIEWS.name,),
    ) -> None:
        super().__init__(spark, path)
        self.multi_line = multi_line

    def folder(self, spec: TableSpec) -> str:
        return f"{self.path}/{spec.name}"

    def records(self, scanned_df: DataFrame, spec: TableSpec) -> DataFrame:
        return records_from_lines(scanned_df, spec, spec.name in self.multi_line)

    def _scan(
        self, reader: DataFrameReader | DataStreamReader, spec: TableSpec
    ) -> DataFrame:
        depth = urlsplit(qualify_path(self.spark, self.folder(spec))).path.count("/")
        relative_path = F.regexp_replace(
            "_metadata.file_path", _URI_PREFIX_PATTERN % depth, ""
        )
        mtime_seconds = F.unix_seconds("_metadata.file_modification_time")
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        return reader.text(
            self.folder(spec), lineSep="\n", recursiveFileLookup=True
        ).select(
            F.col("value").alias("text"),
            F.timestamp_add("second", mtime_seconds, epoch).alias("arrived_at"),
            F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
                "file_name"
            ),
            F.col("_metadata.file_block_start").alias("split_start"),
        )


class LandedDeliveries(Deliveries):
    """Files written by `land` from an archive of records.

    Each line contains the lineage fields followed by the original record text. A record with
    invalid quoting would corrupt adjacent records, and one with too many fields would fail the
    reader, so both are stored in the quoted `unreadable` field instead.
    """

    def folder(self, spec: TableSpec) -> str:
        return f"{self.path}/dataset={spec.name}"

    def land(
        self, records: DataFrame, specs: Iterable[TableSpec]
    ) -> "LandedDeliveries":
        """Append the records of the given datasets as new files, without a shuffle."""
        text = F.col("record_text")
        within_field_limit = (F.octet_length(text) < _MAX_FIELDS) | (
            F.size(split_record(text)) < _MAX_FIELDS
        )
        is_readable = is_well_quoted(text) & within_field_limit
        body = F.when(is_readable, F.concat(F.lit(","), text)).otherwise(quote(text))
        line = F.concat_ws(
            ",", "record_id", "arrived_at", quote(F.col("file_name")), body
        )
        (
            records.filter(F.col("dataset").isin([spec.name for spec in specs]))
            .select("dataset", line.alias("line"))
            .write.mode("append")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy("dataset")
            .text(self.path, compression="gzip")
        )
        return self

    def records(self, scanned_df: DataFrame, spec: TableSpec) -> DataFrame:
        unreadable = F.col("unreadable")
        kind = (
            F.when(
                F.col("is_header") | is_header(unreadable, F.lit(spec.columns[0])),
                HEADER,
            )
            .when(F.isnotnull("_unparsed"), MALFORMED)
            .otherwise(DATA)
        )
        original_text = F.regexp_replace("_unparsed", r'^[^"]*+(?:"[^"]*+")++,,', "")
        derived_columns = {
            "kind": kind,
            "record_text": F.coalesce(unreadable, original_text),
        }
        return to_parsed_schema(
            repair_headers(scanned_df, spec).withColumns(derived_columns), spec
        )

    def _scan(
        self, reader: DataFrameReader | DataStreamReader, spec: TableSpec
    ) -> DataFrame:
        names = [*_LANDED_FIELDS, *placeholder_names(spec), "_unparsed"]
        schema = ", ".join(f"{name} string" for name in names)
        df = reader.load(
            self.folder(spec), "csv", schema, multiLine=True, **_CSV_OPTIONS
        )
        return df.withColumns(
            {
                "record_id": F.col("record_id").cast("bigint"),
                "arrived_at": F.col("arrived_at").cast("timestamp_ntz"),
            }
        )
