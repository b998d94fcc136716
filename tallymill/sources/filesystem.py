"""Lightweight metadata operations on Spark's configured Hadoop file system."""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def get_file_sizes(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, int]:
    """Return the size in bytes of each named file under ``folder``, skipping missing files."""
    fs, _ = _locate(spark, folder)
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    sizes = {}
    for name in names:
        hadoop_path = path_class(f"{folder}/{name}")
        try:
            sizes[name] = fs.getFileStatus(hadoop_path).getLen()
        except Py4JJavaError:
            if fs.exists(hadoop_path):
                raise
    return sizes


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` in the fully qualified form used in Spark's file listings."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an absolute URI that is portable across libraries and machines."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_read_from(rows: DataFrame, path: str) -> bool:
    """Return whether any input file of ``rows`` is at or under ``path``."""

    def normalize_uri(uri: str) -> str:
        parts = urlsplit(uri)
        return f"{parts.scheme}://{parts.netloc}{unquote(parts.path).rstrip('/')}/"

    if not exists(rows.sparkSession, path):
        return False
    prefix = normalize_uri(to_uri(rows.sparkSession, path))
    return any(
        normalize_uri(file_uri).startswith(prefix) for file_uri in rows.inputFiles()
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class TempFolder:
    """A randomly named temporary directory, the only kind of path this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._location = _locate(spark, self.path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
