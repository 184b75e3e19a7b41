"""A common interface for reading input tables from any source.

Every job takes a ``source``: a directory path, a mapping from table names to DataFrames, or any
``TableSource``, such as a ``Warehouse`` or a ``SqlDatabase``.
"""

import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillwright.errors import MissingInput
from tillwright.operators.audit import require_columns
from tillwright.sources import csv_files, dropped_files, files
from tillwright.sources.datasets import UPLOADS, Dataset


class TableSource(Protocol):
    """The interface that a data source must implement for jobs to read from it."""

    def input_table(self, dataset: Dataset) -> DataFrame:
        """Return the dataset as a DataFrame with exactly its declared columns."""

    def input_version(self, dataset: Dataset) -> str | None:
        """Return a version string that changes whenever the dataset does, or None if changes cannot be detected."""


Source = str | os.PathLike | Mapping[str, DataFrame] | TableSource


@dataclass(frozen=True)
class Folder:
    """A directory that stores each dataset as ``<table>.parquet`` or else ``<export>.csv``, in one or more files.

    Uploads may instead be stored as raw files at ``uploads/<dataset>/<file name>``. A stream cannot inspect
    its files in advance, so set ``multiline_csv`` if quoted fields may contain line breaks.
    """

    spark: SparkSession
    path: str
    multiline_csv: bool = False

    def locate(self, dataset: Dataset) -> str:
        fallback_name = (
            UPLOADS.table
            if dataset is UPLOADS
            else dataset.export and f"{dataset.export}.csv"
        )
        candidates = [
            name for name in (f"{dataset.table}.parquet", fallback_name) if name
        ]
        for name in candidates:
            if files.exists(self.spark, f"{self.path}/{name}"):
                return f"{self.path}/{name}"
        raise MissingInput(f"{self.path} has no {' or '.join(candidates)}")

    def csv_export(self, dataset: Dataset) -> csv_files.Export | None:
        """Inspect and return the dataset's CSV export, or None if the dataset is not stored as CSV."""
        path = self.locate(dataset)
        return (
            csv_files.Export.inspect(self.spark, path, dataset)
            if path.endswith(".csv")
            else None
        )

    def overlooked_uploads(self) -> DataFrame | None:
        """Return the uploaded files that Spark's file source skips, or None if there are none."""
        path = self.locate(UPLOADS)
        return (
            None
            if path.endswith(".parquet")
            else dropped_files.overlooked_uploads(self.spark, path)
        )

    def input_table(self, dataset: Dataset) -> DataFrame:
        path = self.locate(dataset)
        if path.endswith(".parquet"):
            return conform_to_schema(self.spark.read.parquet(path), dataset)
        if dataset is UPLOADS:
            uploads_df = dropped_files.read_uploads(self.spark.read, path)
            skipped_df = self.overlooked_uploads()
            return uploads_df.union(skipped_df) if skipped_df else uploads_df
        return self.csv_export(dataset).rows()

    def input_stream(self, dataset: Dataset, files_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame over the dataset's existing and new files, regardless of file age."""
        path = self.locate(dataset)
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        # The file stream source requires a directory or a glob, so express a single file as a glob.
        pattern = (
            path if files.is_directory(self.spark, path) else f"{path[:-1]}[{path[-1]}]"
        )
        if path.endswith(".parquet"):
            return reader.schema(dataset.schema).parquet(pattern)
        if dataset is UPLOADS:
            return dropped_files.read_uploads(reader, path)
        return csv_files.stream_export(reader, pattern, dataset, self.multiline_csv)

    def input_version(self, dataset: Dataset) -> str:
        return files.fingerprint_paths(self.spark, [self.locate(dataset)])


@dataclass(frozen=True)
class DataFrameSource:
    """A source backed by caller-provided DataFrames, keyed by table name."""

    frames: Mapping[str, DataFrame]

    def input_table(self, dataset: Dataset) -> DataFrame:
        if dataset.table not in self.frames:
            raise MissingInput(f"No DataFrame was given for {dataset.table}")
        return conform_to_schema(self.frames[dataset.table], dataset)

    def input_version(self, dataset: Dataset) -> None:
        return None


def conform_to_schema(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Select the dataset's columns in schema order and cast them to their declared types."""
    require_columns(dataset.table, df.columns, dataset.columns)
    return df.selectExpr(
        *[
            f"CAST({field.name} AS {field.kind}) AS {field.name}"
            for field in dataset.fields
        ]
    )


def open_source(spark: SparkSession, source: Source) -> TableSource:
    if isinstance(source, str | os.PathLike):
        return Folder(spark, os.fspath(source).rstrip("/"))
    return DataFrameSource(source) if isinstance(source, Mapping) else source


def read_table(spark: SparkSession, source: Source, dataset: Dataset) -> DataFrame:
    return open_source(spark, source).input_table(dataset)


def read_tables(
    spark: SparkSession, source: Source, datasets: Iterable[Dataset]
) -> dict[str, DataFrame]:
    """Read datasets into a dict keyed by table name, which can be reused as a source to avoid reopening them."""
    return {dataset.table: read_table(spark, source, dataset) for dataset in datasets}


def read_stream(
    spark: SparkSession, source: Source, dataset: Dataset, files_per_batch: int
) -> DataFrame:
    """Return a streaming DataFrame over the dataset's files. The source must be a directory."""
    table_source = open_source(spark, source)
    if not isinstance(table_source, Folder):
        raise MissingInput("A stream needs a folder in which files arrive")
    return table_source.input_stream(dataset, files_per_batch)
