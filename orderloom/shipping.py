"""Distribute this package so that a session's Python workers can import it."""

import io
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from orderloom.sources.folders import new_run_folder, write_small_file

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to the executors, once per application.

    Skipped if the package was imported from an archive, as `--py-files` already distributed it.
    """
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    if context in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    context.addPyFile(
        write_small_file(
            spark, f"{new_run_folder(spark, 'code')}.zip", buffer.getvalue()
        )
    )
    _shipped_contexts.add(context)
