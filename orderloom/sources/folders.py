"""Shared file system utilities. Only `scratch_space` deletes data, and only its own folders."""

import hashlib
import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Cap the micro-batch size so that an interruption during a large backlog loses little work.
MAX_BYTES_PER_BATCH = 512 * 1024**3

MARKER_NAME_PATTERN = r"[\w.-]+"

# IDs make up most of a table, and Snappy (Spark's default for Parquet) does not compress them.
COMPRESSION = "zstd"

_scratch_folders: ContextVar[list[str] | None] = ContextVar("scratch", default=None)
_log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="orderloom-"))
    return configured_dir or sc.getCheckpointDir()


def get_job_folder(spark: SparkSession, job_name: str) -> str:
    """Return a job's output root within the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/orderloom/{job_name}"


def new_run_id() -> str:
    """Generate a unique run ID that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:12]}"


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path for the tables of one job run."""
    folder = f"{get_job_folder(spark, job_name)}/{new_run_id()}"
    _log.info("%s is written to %s", job_name, folder)
    return folder


def materialized(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared folder and read them back, so they survive executor loss.

    Unlike a checkpoint, Parquet allows column pruning downstream and gives the planner accurate
    size statistics, so a join broadcasts these rows if they are small and shuffles otherwise.
    """
    spark = rows.sparkSession
    folder = new_run_folder(spark, "step")
    rows.write.parquet(folder, compression=COMPRESSION)
    if (created_folders := _scratch_folders.get()) is not None:
        created_folders.append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that `materialized` created inside the block on this thread."""
    created_folders: list[str] = []
    token = _scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in created_folders:
            file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
            file_system.delete(hadoop_path, True)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a streaming reader that processes new files, oldest first.

    By default, Spark silently skips files more than a week older than the newest one, so
    `maxFileAge` is raised.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str, encoded: bool = True) -> str:
    """Return the fully qualified URI. Other libraries expect percent-encoding; Spark does not."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    qualified_path = file_system.makeQualified(hadoop_path)
    return (
        qualified_path.toUri().toASCIIString() if encoded else qualified_path.toString()
    )


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. This is atomic, even on object stores."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def write_small_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a new file and return its fully qualified URI. Fail if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as file:
        file.write(content)
    return qualify_path(spark, path)


def read_small_file(spark: SparkSession, path: str) -> bytes | None:
    """Return a file's content, or None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as file:
        return bytes(file.readAllBytes())


def compute_folder_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of a folder's entries, or of a single file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    array_to_string = _get_java_class(
        spark, "org.apache.commons.lang3.ArrayUtils"
    ).toString
    entries = re.findall(
        r"path=(.*?); isDirectory=\w+;(?: length=(\d+))?.*? modification_time=(\d+)",
        array_to_string(file_system.listStatus(hadoop_path)),
    )
    return hashlib.sha256(repr(sorted(entries)).encode()).hexdigest()[:16]


def list_markers(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted marker names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    statuses = file_system.listStatus(hadoop_path)
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    # Fetch one "{path,path}" string: a Py4J call per entry takes seconds after many micro-batches.
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return sorted(
        re.findall(
            rf"/{re.escape(hadoop_path.getName())}/({MARKER_NAME_PATTERN})[,}}]",
            listing,
        )
    )
