"""Parquet tables with atomic writes.

Plain Parquet has no transactions, and an overwrite deletes before it writes. Each change is
therefore written to a new folder and then published to a commit log. Readers ignore uncommitted
folders left by interrupted writes. If two writers run concurrently, the second to commit fails.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, takewhile

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.operators.joins import prefilter_by_batch_keys
from orderloom.operators.merge import deduplicate_by_rank
from orderloom.sources.folders import (
    COMPRESSION,
    MARKER_NAME_PATTERN,
    create_marker,
    list_markers,
    read_small_file,
    write_small_file,
)

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"
COMPACT = "compact"

# Change types that hold a full table snapshot, so readers skip all earlier changes.
BASE_CHANGE_TYPES = (REPLACE, COMPACT)

# Tag for a table's initial write.
CREATED_MARKER = "_created"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. This write was not committed, so the job is safe to rerun."""


@dataclass(frozen=True)
class Change:
    """A single table write, stored in its own folder. `tag` identifies the run or batch."""

    number: int
    kind: str
    attempt: str
    tag: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.attempt}-{self.tag}"

    @classmethod
    def from_name(cls, name: str) -> "Change":
        version, change_type, attempt_id, tag = name.split("-", 3)
        return cls(int(version), change_type, attempt_id, tag)


def changes_since_last_base(changes: Sequence[Change]) -> list[Change]:
    """Return the changes from the latest full snapshot onward, or all if there is no snapshot."""
    base_index = max(
        (i for i, change in enumerate(changes) if change.kind in BASE_CHANGE_TYPES),
        default=0,
    )
    return list(changes[base_index:])


@dataclass(frozen=True)
class CommitLog:
    """Log of the committed changes under a folder.

    A change is committed by writing its name to a claim file named after its version, which only
    one writer can create. An empty marker file is also named after the change, so the log can be
    read with a single directory listing.
    """

    spark: SparkSession
    path: str

    @property
    def claims(self) -> str:
        return f"{self.path}/_claims"

    def changes(self) -> list[Change]:
        marker_names = list_markers(self.spark, f"{self.path}/_published")
        changes_by_version = {
            change.number: change for change in map(Change.from_name, marker_names)
        }
        return list(
            takewhile(
                bool, (changes_by_version.get(n) or self._claimed(n) for n in count(1))
            )
        )

    def version(self) -> int:
        return len(self.changes())

    def find(self, tag: str) -> Change | None:
        return next((change for change in self.changes() if change.tag == tag), None)

    def begin(self, change_type: str, tag: str, after: int | None = None) -> Change:
        """Create an uncommitted change following version `after` (default: the current version)."""
        if not re.fullmatch(MARKER_NAME_PATTERN, tag):
            raise ValueError(
                f"a tag names a folder; use letters, digits, '.', '_' or '-': {tag!r}"
            )
        previous_version = self.version() if after is None else after
        return Change(previous_version + 1, change_type, uuid.uuid4().hex[:8], tag)

    def folder(self, change: Change) -> str:
        return f"{self.path}/change={change.name}"

    def publish(self, change: Change) -> None:
        claim_path = f"{self.claims}/{change.number}"
        try:
            write_small_file(self.spark, claim_path, change.name.encode())
        except Py4JJavaError as error:
            if read_small_file(self.spark, claim_path) is None:
                raise
            raise ConcurrentWriteError(
                f"another writer has created {claim_path}"
            ) from error
        create_marker(self.spark, f"{self.path}/_published/{change.name}")

    def _claimed(self, version: int) -> Change | None:
        name = read_small_file(self.spark, f"{self.claims}/{version}")
        return Change.from_name(name.decode()) if name else None


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


class Table:
    """A Parquet table with an explicit schema.

    Writes are idempotent: each has a tag and is skipped if that tag is already committed, which
    makes reruns and replayed micro-batches safe. Each write returns the rows committed under its
    tag, read back from storage. For optimistic concurrency control, a write derived from the table
    passes the version it read as `after`, and fails if a newer version has been committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.partition_by = partition_by
        self.history = CommitLog(spark, path)

    def exists(self) -> bool:
        return bool(self.history.changes())

    def read(
        self, before: str | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state just before the change tagged `before`.

        If `keys` is given, only rows matching those keys are read and merged.
        """

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows if keys is None else prefilter_by_batch_keys(rows, keys, self.key)
            )

        changes = changes_since_last_base(
            [*takewhile(lambda c: c.tag != before, self.history.changes())]
        )
        base_df = filter_by_keys(
            self.rows_of([change for change in changes if change.kind != UPSERT])
        )
        upserts = [change for change in changes if change.kind == UPSERT]
        if not upserts:
            return base_df
        updates_df = filter_by_keys(self._scan(upserts))
        unchanged_df = base_df.join(updates_df.select(self.key), self.key, "left_anti")
        if len(upserts) > 1:
            updates_df = deduplicate_by_rank(updates_df, self.key, ["change"])
        return updates_df.select(self.schema.names).unionByName(unchanged_df)

    def rows_of(self, changes: Sequence[Change]) -> DataFrame:
        """Return the rows written by the given changes."""
        if not changes:
            return create_empty_df(self.spark, self.schema)
        return self._scan(changes).select(self.schema.names)

    def create_if_missing(self, rows: DataFrame) -> None:
        if not self.exists():
            self.replace(rows, CREATED_MARKER)

    def replace(self, rows: DataFrame, tag: str, after: int | None = None) -> DataFrame:
        return self._write(rows, REPLACE, tag, after)

    def append(self, rows: DataFrame, tag: str, after: int | None = None) -> DataFrame:
        """Append rows. In a keyed table, their keys must not already exist."""
        return self._write(rows, APPEND, tag, after)

    def upsert(self, rows: DataFrame, tag: str, after: int | None = None) -> DataFrame:
        """Insert or update rows by key. Expects one row per key and writes only these rows."""
        if not self.key:
            raise ValueError("an upsert needs a table with a key")
        return self._write(rows, UPSERT, tag, after)

    def compact(self, tag: str) -> DataFrame:
        """Rewrite the table into a single folder. Other writes never trigger compaction."""
        version = self.history.version()
        return self._write(self.read(), COMPACT, tag, version)

    def _scan(self, changes: Sequence[Change]) -> DataFrame:
        """Read the changes in a single scan, with their names in the `change` partition column."""
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.history.path
        )
        return reader.parquet(*map(self.history.folder, changes))

    def _write(
        self, rows: DataFrame, change_type: str, tag: str, after: int | None
    ) -> DataFrame:
        change = self.history.find(tag)
        if change is None:
            change = self.history.begin(change_type, tag, after)
            folder = self.history.folder(change)
            writer = rows.to(self.schema).write
            writer.parquet(
                folder, partitionBy=self.partition_by, compression=COMPRESSION
            )
            self.history.publish(change)
        return self.rows_of([change])
