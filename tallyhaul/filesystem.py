"""File utilities for jobs, supporting any file system that Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its file system scheme."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a URI, with illegal characters percent-encoded."""
    return _open(spark, path)[1].toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a directory."""
    fs, hadoop_path = _open(spark, path)
    return fs.isFile(hadoop_path)


def names(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the entry names in `path`, or nothing if it is not a directory."""
    fs, hadoop_path = _open(spark, path)
    if fs.isDirectory(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of `path`, if any."""
    fs, hadoop_path = _open(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.isDirectory(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob `pattern`."""
    fs, hadoop_path = _open(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match the glob `pattern`."""
    fs, hadoop_path = _open(spark, pattern)
    matches = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(hadoop_path)
    )
    if not matches:
        return []
    # Fetching one joined string from the JVM is much faster than a Py4J call per path.
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(matches)
    return paths.mkString("\0").split("\0")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not already exist."""
    fs, hadoop_path = _open(spark, path)
    fs.mkdirs(hadoop_path)


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step has completed."""
    fs, hadoop_path = _open(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically."""
    fs, hadoop_path = _open(spark, path)
    staging_path = hadoop_path.suffix(".draft")
    with closing(fs.create(staging_path)) as stream:
        stream.write(text.encode())
    publish(spark, f"{path}.draft", path)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or directory to its final path so readers never see partial output."""
    fs, hadoop_path = _open(spark, path)
    if not fs.rename(_open(spark, draft)[1], hadoop_path):
        raise OSError(f"Could not create {path}.")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in `parent` that is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _open(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Immediately delete a directory created by `make_temporary_folder`. Ignore other paths."""
    fs, hadoop_path = _open(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory in `parent` that is deleted when the context exits."""
    path = make_temporary_folder(spark, parent, prefix)
    try:
        yield path
    finally:
        remove_temporary_folder(spark, path)
