"""Hadoop file system utilities and scratch space management on shared storage."""

import tempfile
import time
from collections.abc import Sequence
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import defaults

# Shuffle files are never reused once a table is written, so Spark can clean them up immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_managed_folders: set[str] = set()
_scratch_roots: dict[tuple[str, str], str] = {}
_active_scope: ContextVar["ScratchScope | None"] = ContextVar(
    "open_scope", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def full_uri(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with its scheme and host, so it resolves identically on every node."""
    file_system, path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(path).toUri().toASCIIString()


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under ``path`` and their total size in bytes."""
    file_system, path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(path):
        raise FileNotFoundError(f"{path} does not exist")
    summary = file_system.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a folder."""
    file_system, path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(path).isFile()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(path)


def make_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(path)


def set_ascending_mtimes(spark: SparkSession, files: Sequence[str]) -> None:
    """Set ascending modification times so a file stream source reads ``files`` in order."""
    for mtime_seconds, file in enumerate(files, start=int(time.time()) - len(files)):
        file_system, path = _resolve_hadoop_path(spark, file)
        file_system.setTimes(path, 1000 * mtime_seconds, -1)


def allocate_folder_path(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent``, registered so ``delete_managed_folder`` can delete it."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    _managed_folders.add(folder)
    return folder


def is_own(folder: str) -> bool:
    """Return whether this process allocated ``folder`` with ``allocate_folder_path``."""
    return folder in _managed_folders


def delete_managed_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder allocated by this process. Raise ``ValueError`` for any other path."""
    if not is_own(folder):
        raise ValueError(f"{folder} was not made by this run and is left alone")
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)
    _managed_folders.remove(folder)


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the driver's disk."""
    return spark.sparkContext.master.startswith("local")


def _get_scratch_base_dir(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not runs_on_one_machine(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def allocate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir`` that lasts until the application ends."""
    base_dir = _get_scratch_base_dir(spark)
    key = (spark.sparkContext.applicationId, base_dir)
    if key not in _scratch_roots:
        root = allocate_folder_path(base_dir, "tillstream")
        file_system, path = _resolve_hadoop_path(spark, root)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _scratch_roots[key] = root
    return allocate_folder_path(_scratch_roots[key], prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics. The table is deleted when the innermost active ``ScratchScope`` exits, or on
    application exit if there is none.
    """
    return _write_table(df, _active_scope.get())


def _write_table(df: DataFrame, scope: "ScratchScope | None") -> DataFrame:
    spark = df.sparkSession
    folder = allocate_scratch_path(spark, "rows")
    with defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(folder)
    table = spark.read.schema(df.schema).parquet(folder)
    if scope:
        scope.folders[table] = folder
    return table


class ScratchScope:
    """Context manager that deletes the tables written by ``materialize`` within it on exit."""

    def __init__(self) -> None:
        self.folders: dict[DataFrame, str] = {}
        self._outer = _active_scope.get()

    def __enter__(self) -> "ScratchScope":
        _active_scope.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _active_scope.set(self._outer)
        self.release(*self.folders)

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables from this scope without waiting for it to exit."""
        for table in tables:
            delete_managed_folder(table.sparkSession, self.folders.pop(table))

    def export(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the enclosing scope so it outlives this one."""
        return _write_table(df, self._outer)
