"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import json
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from wearwatch.errors import MissingInputError


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Create a ``_SUCCESS`` marker in a directory populated by multiple writes."""
    fs, marker_path = _get_fs_and_path(spark, f"{path}/_SUCCESS")
    fs.create(marker_path).close()


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, such as a manifest."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    content = json.dumps(document, indent=2, ensure_ascii=False).encode()
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a small JSON document. Return None if it is missing or malformed, e.g. after an interrupted write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()


def read_schema(spark: SparkSession, path: str) -> StructType:
    """Read a schema from a JSON file."""
    schema_json = read_json(spark, path)
    if schema_json is None:
        raise MissingInputError(f"No table layout found at {path}.")
    return StructType.fromJson(schema_json)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file or directory to a path that does not exist yet."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        hadoop_conf,
    )


class OwnFolders:
    """Tracks the directories created by this run so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._created: list[str] = []

    def claim(self, path: str) -> str:
        """Register a directory for cleanup before writing to it. Existing directories are never registered."""
        if not exists(self._spark, path):
            self._created.append(path)
        return path

    def clear(self) -> None:
        """Delete the directories registered since the last cleanup."""
        while self._created:
            fs, hadoop_path = _get_fs_and_path(self._spark, self._created.pop())
            fs.delete(hadoop_path, True)

    def __enter__(self) -> "OwnFolders":
        return self

    def __exit__(self, *_) -> None:
        self.clear()
