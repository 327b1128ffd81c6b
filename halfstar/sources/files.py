"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """File metadata used to detect whether a file has changed."""

    path: str
    size: int
    modified_ms: int


class OwnedFolder:
    """A uniquely named directory, created under ``parent`` on construction and removed only through this object."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid.uuid4().hex}"
        self._file_system, self._location = _create_folder(spark, self.path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories matching ``pattern``."""
    return [status.getPath().toString() for status in _glob_statuses(spark, pattern)]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file, as opposed to a directory or a glob."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_file_info(spark: SparkSession, pattern: str) -> list[FileInfo]:
    """Return the size and modification time of each path matching ``pattern``. Directory sizes are recursive."""
    file_system, _ = _get_file_system_and_path(spark, pattern)
    return [
        FileInfo(
            status.getPath().toString(),
            file_system.getContentSummary(status.getPath()).getLength(),
            status.getModificationTime(),
        )
        for status in _glob_statuses(spark, pattern)
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, using the default file system's scheme if it has none."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    create_file(spark, path, b"")


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it exists."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit, failing if it exists."""
    file_system, hadoop_path = _create_folder(spark, path)
    file_system.deleteOnExit(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it when the context exits."""
    temp_dir = OwnedFolder(spark, parent)
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


def _create_folder(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    return file_system, hadoop_path


def _glob_statuses(spark: SparkSession, pattern: str) -> list[JavaObject]:
    file_system, hadoop_path = _get_file_system_and_path(spark, pattern)
    return list(file_system.globStatus(hadoop_path) or [])


def _get_file_system_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
