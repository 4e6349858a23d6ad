"""File and directory operations using the Hadoop FileSystem API, supporting any URI that Spark can read."""

import uuid
from functools import cache
from urllib.parse import quote

from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import SparkSession


@cache
def _get_hadoop_handles(context: SparkContext):
    """Return the Hadoop ``Path`` class and configuration. Cached because the lookup takes several JVM calls."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_task_file_system(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Return a PyArrow file system for use in Python tasks, and the path of ``folder`` within it."""
    scheme, _, path = qualify_path(spark, folder).rstrip("/").partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. ``target`` must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"{source} could not be moved to {target}.")


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory or resume a partial move, since renames may not be atomic on object stores."""
    if not exists(spark, target):
        move(spark, source, target)
        return
    for name in set(list_child_names(spark, source)) - set(
        list_child_names(spark, target)
    ):
        move(spark, f"{source}/{name}", f"{target}/{name}")


class ManagedDirectory:
    """A new, uniquely named directory under ``parent``. The library only ever deletes these directories."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/waitlake-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent``. Only that directory is deleted on application exit."""
    temp_dir = ManagedDirectory(spark, parent)
    temp_dir.remove_at_exit()
    return temp_dir.path
