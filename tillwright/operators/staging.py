"""Materialize intermediate results as Parquet tables in shared storage.

Like a checkpoint, a staged table truncates the lineage and survives executor loss. Unlike a checkpoint, it is
compressed, supports column pruning and has accurate size statistics, so a join broadcasts it only if it is small.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwright.sources import files

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to temporary Parquet files, kept until the application ends, and read it back."""
    return _write_and_reload(df, files.create_temp_directory(df.sparkSession))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with files.temporary_folder(spark) as temp_dir:
        yield lambda df: _write_and_reload(df, temp_dir)


def _write_and_reload(df: DataFrame, base_dir: str) -> DataFrame:
    spark = df.sparkSession
    path = f"{base_dir}/{uuid.uuid4().hex}"
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup to free disk space as soon as a table is written.

    The shuffle files are not needed after the write. Only the thread that enabled the setting disables it again.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
