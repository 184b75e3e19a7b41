"""Validate uploaded files and parse their lines into typed rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.columns import first_match, explode_records
from tillwright.functions.csv_text import (
    cell_value,
    split_csv_cells,
    split_csv_lines,
    well_quoted,
)
from tillwright.functions.parsing import parse_strictly
from tillwright.functions.text import empty_as_null
from tillwright.plans.loads.rules import SALES_RULES
from tillwright.sources.datasets import EXPORTS, SALES, UPLOADS, Dataset
from tillwright.sources.tables import Source, read_table

# Files are parsed in blocks of this many lines, so that a single large file is distributed across tasks.
LINES_PER_BLOCK = 500


def upload_validate_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return each upload's status: its first failed check among dataset, file name, readability, columns and content."""
    files = validate_files(read_table(spark, source, UPLOADS))
    return files.select("upload_id", "status", "missing_columns", "data_rows")


def upload_prepare_sales(
    spark: SparkSession, source: Source, business_id: int = 1
) -> DataFrame:
    """Parse all valid sales files into typed sales rows. ``row_valid`` is true if no required value is null."""
    uploads = read_table(spark, source, UPLOADS).filter(is_sales_upload())
    lines = sales_lines(uploads, business_id).filter(F.isnotnull("row_no"))
    return lines.select(
        "upload_id", "row_no", "business_id", *SALES.columns, "row_valid"
    )


def upload_coercion_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count the missing and unparsable cells in valid files, per dataset and required column."""
    lines = _parse_data_lines(
        validate_files(read_table(spark, source, UPLOADS)), F.lit(True)
    ).filter(F.isnotnull("row_no"))
    cells = lines.select(
        "dataset", "cells", F.posexplode("positions").alias("field", "position")
    ).select(
        "dataset",
        _array_for_dataset(lambda dataset: dataset.headers)[F.col("field")].alias(
            "column_name"
        ),
        _array_for_dataset(
            lambda dataset: [field.kind for field in dataset.csv_fields]
        )[F.col("field")].alias("kind"),
        cell_value(F.get("cells", "position")).alias("cell"),
    )
    dtypes = sorted(
        {field.kind for dataset in EXPORTS for field in dataset.csv_fields} - {"string"}
    )
    is_unparsable = first_match(
        (F.col("kind") == dtype, parse_strictly(F.col("cell"), dtype).isNull())
        for dtype in dtypes
    )
    return cells.groupBy("dataset", "column_name").agg(
        F.count("*").alias("cells"),
        F.count_if(F.isnull("cell")).alias("missing_cells"),
        F.count_if(F.isnotnull("cell") & is_unparsable).alias("unparsable_cells"),
    )


def is_sales_upload() -> Column:
    return F.col("dataset") == SALES.export


def validate_files(uploads: DataFrame) -> DataFrame:
    """Add each file's ``lines``, ``header``, ``status``, ``missing_columns`` and ``data_rows`` without a shuffle."""
    # Spark never inlines a generator's output, so the text is split only once however often ``lines`` is referenced.
    files = uploads.select(
        "*", explode_records([{"lines": split_csv_lines(F.col("csv_text"))}])
    )
    files = files.withColumn(
        "header", F.transform(split_csv_cells(F.get("lines", 0)), cell_value)
    )
    files = files.withColumn(
        "missing",
        F.array_except(_array_for_dataset(lambda dataset: dataset.headers), "header"),
    )

    max_cells = F.array_max(
        F.transform("lines", lambda line: F.size(split_csv_cells(line)))
    )
    is_readable = F.forall("lines", well_quoted) & (max_cells <= F.size("header"))
    reject_rules = [
        (empty_as_null("dataset").isNull(), "no_dataset"),
        (
            ~F.col("dataset").isin([dataset.export for dataset in EXPORTS]),
            "bad_dataset",
        ),
        (empty_as_null("file_name").isNull(), "no_file"),
        (~F.col("file_name").rlike(r"(?i)\.csv\z"), "not_csv"),
        (~F.coalesce(is_readable, F.lit(False)), "unreadable"),
        (F.size("missing") > 0, "missing_columns"),
        (F.size("lines") == 1, "no_rows"),
    ]
    status = F.col("status")
    return files.withColumn("status", first_match(reject_rules, "valid")).withColumns(
        {
            "missing_columns": F.when(
                status == "missing_columns", F.array_join("missing", ",")
            ),
            "data_rows": F.when(status == "valid", F.size("lines") - 1).cast("bigint"),
        }
    )


def sales_lines(uploads: DataFrame, business_id: int) -> DataFrame:
    """Return a typed row per data line of each valid sales file, and one row with null ``row_no`` per other file."""
    lines = _parse_data_lines(validate_files(uploads), is_sales_upload())
    metadata_columns = ["upload_id", "uploaded_at", "dataset", "status", "row_no"]
    raw_columns = [
        cell_value(F.get("cells", F.col("positions")[index])).alias(field.name)
        for index, field in enumerate(SALES.csv_fields)
    ]
    typed_columns = {
        field.name: parse_strictly(F.col(field.name), field.kind)
        for field in SALES.csv_fields
    }
    # Preserve the inventory id exactly as uploaded.
    del typed_columns["inventory_id"]
    rows = lines.select(
        *metadata_columns, F.lit(business_id).alias("business_id"), *raw_columns
    ).withColumns(typed_columns)
    return rows.withColumn("row_valid", ~SALES_RULES.lacks_required())


def _parse_data_lines(files: DataFrame, condition: Column) -> DataFrame:
    """Explode valid files matching ``condition`` into per-line ``cells``, with the required columns' ``positions``."""
    block_starts = F.sequence(F.lit(2), F.size("lines"), F.lit(LINES_PER_BLOCK))
    all_blocks = F.transform(
        block_starts, lambda start: F.slice("lines", start, LINES_PER_BLOCK)
    )
    required_headers = _array_for_dataset(lambda dataset: dataset.headers)
    metadata_columns = ["upload_id", "uploaded_at", "dataset", "status"]
    blocks = files.select(
        *metadata_columns,
        F.transform(
            required_headers,
            lambda name: F.array_position("header", name).cast("int") - 1,
        ).alias("positions"),
        F.posexplode_outer(
            F.when(condition & (F.col("status") == "valid"), all_blocks)
        ).alias("block_no", "block"),
    ).repartition("upload_id", "block_no")
    return blocks.select(
        "*", F.posexplode_outer("block").alias("line_no", "line")
    ).select(
        *metadata_columns,
        "positions",
        (
            F.col("block_no").cast("bigint") * LINES_PER_BLOCK + F.col("line_no") + 1
        ).alias("row_no"),
        split_csv_cells(F.col("line")).alias("cells"),
    )


def _array_for_dataset(get_values: Callable[[Dataset], list[str]]) -> Column:
    """Return an array column holding the result of ``get_values`` for each row's dataset."""
    return first_match(
        (F.col("dataset") == dataset.export, F.lit(get_values(dataset)))
        for dataset in EXPORTS
    )
