"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillwright.operators.lineage import get_checkpoint_dir


class FileInfo(NamedTuple):
    path: str
    size: int
    modified_millis: int


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_files_recursive(spark: SparkSession, path: str) -> Iterator[FileInfo]:
    """Yield every file under a directory, including the empty and hidden files that Spark's readers skip."""
    fs, hadoop_path = _resolve_path(spark, path)
    statuses = fs.listFiles(hadoop_path, True)
    while statuses.hasNext():
        status = statuses.next()
        yield FileInfo(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )


def count_files(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def get_total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str, errors: str = "strict") -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode(errors=errors)
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    return create_file_atomically(spark, path, text.encode())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> bool:
    """Create a file atomically by renaming a temp file. If it already exists, leave it unchanged and return False."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
        return True
    fs.delete(temp_path, False)
    if not fs.exists(hadoop_path):
        raise OSError(f"Could not create {path}")
    return False


def create_temp_directory(spark: SparkSession) -> str:
    """Create a temporary directory in the cluster's shared storage that is deleted when the application exits."""
    path = f"{get_checkpoint_dir(spark)}/tillwright-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory in the cluster's shared storage and delete it when the block exits."""
    path = create_temp_directory(spark)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_path(spark, path)
        fs.delete(hadoop_path, True)


def fingerprint_paths(spark: SparkSession, paths: list[str]) -> str:
    """Return a fingerprint that changes when a file under the paths is added, removed or modified.

    Only file metadata is read.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{digest[0]} files {digest[1]}"
