"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. Unlike cached blocks they outlive any executor, and their true
size is known to the optimizer when it picks a join strategy. Each application works in a folder of its own, which
goes away when the application ends.
"""

import tempfile
import threading
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patloom.session import run_concurrently
from patloom.storage import files
from patloom.storage.parquet import write_table

_lock = threading.Lock()
_application_folders: dict[str, str] = {}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the system temp folder only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return "file://" + tempfile.gettempdir()


def _application_folder(spark: SparkSession) -> str:
    prefix = files.join(
        get_checkpoint_folder(spark), f"patloom-{spark.sparkContext.applicationId}"
    )
    with _lock:
        if prefix not in _application_folders:
            folder = f"{prefix}-{uuid.uuid4().hex}"
            file_system, hadoop_path = files.resolve_path(spark, folder)
            file_system.mkdirs(hadoop_path)
            file_system.deleteOnExit(hadoop_path)
            _application_folders[prefix] = folder
        return _application_folders[prefix]


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path that all executors can access until the application exits."""
    return files.join(_application_folder(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(rows: DataFrame, label: str = "table") -> DataFrame:
    """Write ``rows`` to scratch space and read them back, computing them once and truncating their lineage."""
    return write_table(rows, new_folder(rows.sparkSession, label))


def materialize_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize independent tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, {name: partial(materialize, df, name) for name, df in tables.items()}
    )


class Scratch:
    """Context manager that allocates temporary scratch folders and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.free()

    def new_folder(self, label: str) -> str:
        """Return a unique path that all executors can access until ``free`` is called."""
        folder = new_folder(self._spark, label)
        self._folders.append(folder)
        return folder

    def materialize(self, rows: DataFrame, label: str = "table") -> DataFrame:
        """Write ``rows`` to scratch space and read them back. The result must not be used after ``free``."""
        return write_table(rows, self.new_folder(label))

    def free(self) -> None:
        """Delete all folders allocated so far."""
        while self._folders:
            file_system, hadoop_path = files.resolve_path(
                self._spark, self._folders.pop()
            )
            file_system.delete(hadoop_path, True)


class IterationCheckpointer:
    """Checkpoints each iteration of a loop and deletes the previous iteration's checkpoint."""

    def __init__(self, label: str):
        self._label = label
        self._step: Scratch | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next iteration. This invalidates the DataFrame returned by the previous call."""
        previous_step, self._step = self._step, Scratch(rows.sparkSession)
        checkpointed_df = self._step.materialize(rows, self._label)
        if previous_step:
            previous_step.free()
        return checkpointed_df
