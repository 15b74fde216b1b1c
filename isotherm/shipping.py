"""Distribute this library's code to the Python workers on the executors."""

import io
import threading
import weakref
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from isotherm.sources import files
from isotherm.sources.scratch import create_scratch_folder

# Spark defaults to 64 MB, and the JVM and each worker buffer several times that amount.
ARROW_BATCH_BYTES_SETTING = ("spark.sql.execution.arrow.maxBytesPerBatch", "3m")

_shipped_contexts = weakref.WeakSet()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's source files to all current and future executors, once per application.

    Also sets the maximum Arrow batch size if it is not already configured.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_SETTING[0], None) is None:
        spark.conf.set(*ARROW_BATCH_BYTES_SETTING)
    with _lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, resources.files(__package__), __package__)
        path = f"{create_scratch_folder(spark, 'code')}/{__package__}-sources.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_contexts.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
