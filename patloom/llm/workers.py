"""Session setup for the Python workers that run the corpus operators."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import patloom
from patloom.storage import files
from patloom.storage.scratch import new_folder

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_lock = threading.Lock()
_initialized_app_ids: set[str] = set()


def _ship_library(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, unless it was already supplied via ``--py-files``."""
    package_dir = Path(patloom.__file__).parent
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _initialized_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        path = new_folder(spark, package_dir.name) + ".zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _initialized_app_ids.add(sc.applicationId)


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on the executors, and limit the Arrow batch size unless it is already configured.

    Tasks process a few megabytes at a time, so larger batches would only waste JVM and Python memory.
    """
    _ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
