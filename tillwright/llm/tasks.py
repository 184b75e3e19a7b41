"""Helpers for running this package's Python code in Spark tasks."""

import io
import re
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

import tillwright
from tillwright.sources.files import create_file_atomically, create_temp_directory

Batches = Iterator[pa.RecordBatch]

_contexts_with_library = weakref.WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow record batches."""
    _ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as one Arrow table. The caller must ensure that group sizes are bounded.

    The partition count is explicit so that Spark does not coalesce partitions: these groups are far more expensive to
    process than their size in bytes suggests.
    """
    _ship_library(df.sparkSession)
    repartitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return repartitioned_df.groupBy(*keys).applyInArrow(
        lambda group: func(group), schema
    )


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of many small groups, sorted by ``keys`` and ``order_by``, never splitting a group.

    The keys must be numeric, and the caller must ensure that group sizes are bounded.
    """

    def apply_to_complete_groups(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            in_last_group = np.all(
                [batch[key].to_numpy() == batch[key][-1].as_py() for key in keys],
                axis=0,
            )
            last_group_start = int(in_last_group.argmax())
            pending = [batch[last_group_start:]]
            if last_group_start:
                yield func(batch[:last_group_start])
        yield from map(func, pending)

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        apply_to_complete_groups,
        schema,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def open_for_reading(path: str) -> pa.NativeFile:
    """Open a file in shared storage. Files on a mounted file system are memory-mapped for zero-copy reads."""
    filesystem, fs_path = _resolve_filesystem(path)
    return (
        pa.memory_map(fs_path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(fs_path)
    )


def open_for_writing(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_output_stream(fs_path, compression=None)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path, which is a URI without percent-encoding, to an Arrow file system and a path within it."""
    if not urlsplit(path).scheme:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext.

    Skipped if the package was loaded from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(tillwright.__file__).parent
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = f"{create_temp_directory(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    create_file_atomically(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_library.add(sc)
