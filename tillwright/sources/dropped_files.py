"""Read uploads from a landing directory with one subdirectory per dataset, such as ``uploads/sales/monday.csv``.

The upload id is a hash of the dataset, file name and content, so a file that is only touched or copied in again is
not applied twice. A stream reads each path only once, so a corrected file needs a new name when streaming.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillwright.operators.audit import require
from tillwright.sources import files

# Spark tasks cannot read hidden files, so the driver reads them, up to this many bytes in total.
MAX_HIDDEN_BYTES = 32 << 20


def read_uploads(
    reader: DataFrameReader | DataStreamReader, directory: str
) -> DataFrame:
    """Return one row in the uploads schema for each file visible to Spark."""
    path_parts = F.split("_metadata.file_path", "/")
    # The path is a URI, where a plus sign is literal. Escape it so that url_decode does not turn it into a space.
    dataset, name = (
        F.url_decode(
            F.replace(F.element_at(path_parts, index), F.lit("+"), F.lit("%2B"))
        )
        for index in (-2, -1)
    )
    text_df = reader.text(directory, wholetext=True, recursiveFileLookup=True)
    return _to_upload_rows(
        text_df, dataset, name, F.col("_metadata.file_modification_time")
    )


def overlooked_uploads(spark: SparkSession, directory: str) -> DataFrame | None:
    """Return upload rows for the CSV files Spark skips (empty, or prefixed with _ or a dot), or None if there are none."""
    visible_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    if visible_files.count() == files.count_files(spark, directory):
        return None
    skipped_files = [
        (file, *file.path.split("/")[-2:])
        for file in files.list_files_recursive(spark, directory)
        if _is_skipped_by_spark(file)
    ]
    hidden_files = [file for file, _, _ in skipped_files if file.size]
    require(
        sum(file.size for file in hidden_files) <= MAX_HIDDEN_BYTES,
        f"Rename the {len(hidden_files)} uploads whose names begin with _ or a dot: {[file.path for file in hidden_files[:10]]}",
    )
    rows = [
        (
            *path_parts,
            file.modified_millis,
            files.read_text(spark, file.path, "replace"),
        )
        for file, *path_parts in skipped_files
    ]
    text_df = spark.createDataFrame(
        rows, "dataset string, name string, millis bigint, value string"
    )
    return (
        _to_upload_rows(
            text_df, F.col("dataset"), F.col("name"), F.timestamp_millis("millis")
        )
        if rows
        else None
    )


def _is_skipped_by_spark(file: files.FileInfo) -> bool:
    name = file.path.rpartition("/")[2]
    return name.lower().endswith(".csv") and (
        file.size == 0 or name.startswith(("_", "."))
    )


def _to_upload_rows(
    text_df: DataFrame, dataset: Column, name: Column, modified_at: Column
) -> DataFrame:
    return text_df.select(
        F.xxhash64(dataset, name, "value").alias("upload_id"),
        modified_at.cast("timestamp_ntz").alias("uploaded_at"),
        dataset.alias("dataset"),
        name.alias("file_name"),
        F.col("value").alias("csv_text"),
    )
