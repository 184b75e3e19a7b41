"""Read and write CSV with headers. An empty cell is null and a quoted one is an empty string, so values round-trip."""

import csv
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from tillwright.errors import CheckFailed
from tillwright.functions.parsing import parse_exported
from tillwright.operators.ranking import with_position
from tillwright.sources.csv_structure import CsvStructure, scan_structure
from tillwright.sources.datasets import Dataset

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Spark also reads "" as null unless nullValue is set to a sentinel that never occurs in real data.
_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\x00null\x00"}


def write_csv(df: DataFrame, directory: str, **options: str | int) -> None:
    """Write part files to a new directory. Reading them in file name order preserves the sort order of ``df``."""
    df.write.options(**_CSV_OPTIONS, **options).csv(directory)


def read_csv(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(paths)
    )


@dataclass(frozen=True)
class Export:
    """A dataset's CSV export (one file, or a directory of parts with the same header) and its scanned structure."""

    spark: SparkSession
    path: str
    dataset: Dataset
    header: list[str]
    structure: CsvStructure

    @classmethod
    def inspect(cls, spark: SparkSession, path: str, dataset: Dataset) -> "Export":
        first_line = spark.read.text(path).filter(F.trim("value") != "").first()
        header = next(csv.reader([first_line.value])) if first_line else []
        return cls(
            spark, path, dataset, header, scan_structure(spark, path, len(header))
        )

    def fault(self) -> tuple[str, str] | None:
        """Return the first validation error as ``(code, message)``, or None if the export is readable."""
        missing = [name for name in self.dataset.headers if name not in self._names()]
        malformed_count = self.structure.broken_records
        long_count = self.structure.long_records
        checks = [
            (
                malformed_count,
                "broken_quoting",
                "has quotes that do not pair up around whole cells, or a stray carriage return",
            ),
            (
                missing,
                "missing_columns",
                f"lacks required columns: {', '.join(missing)}",
            ),
            (
                long_count,
                "extra_cells",
                f"has {long_count} records with more cells than its header",
            ),
        ]
        return next(
            (
                (code, f"{self.path} {message}")
                for failed, code, message in checks
                if failed
            ),
            None,
        )

    def rows(self) -> DataFrame:
        """Read one row per record using the dataset's schema. Raises ``CheckFailed`` if the export is invalid.

        Required columns may appear in any order, and extra columns are ignored. Unparsable numbers and dates become
        null; strings are not trimmed. Files are split across tasks unless a quoted cell contains a line break.
        """
        if error := self.fault():
            raise CheckFailed(error[1])
        multiline = bool(
            self.structure.multiline_records or self.structure.records_with_returns
        )
        required_by_index = {
            self._names().index(name): name for name in self.dataset.headers
        }
        sanitized_header = _sanitize_header(self.header, required_by_index)
        reader = self.spark.read.schema(_string_schema(sanitized_header)).options(
            **_READ_OPTIONS, multiLine=multiline
        )
        # With enforceSchema disabled, Spark fails on any part file whose header differs from the schema.
        raw_df = reader.option("enforceSchema", sanitized_header != self.header).csv(
            self.path
        )
        names = [
            required_by_index.get(index, f"_unused_{index}")
            for index in range(len(sanitized_header))
        ]
        sort_key = F.struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        )
        raw_df = raw_df.withColumn("_place", sort_key).toDF(*names, "_place")
        if multiline and self.structure.blank_lines:
            raw_df = raw_df.filter(
                F.col(names[0]).rlike(r"[^\x00-\x20]")
                | F.coalesce(*names[1:]).isNotNull()
            )
        if "line_no" not in self.dataset.columns:
            return _apply_schema(raw_df, self.dataset)
        numbered_df = with_position(
            _apply_schema(raw_df, self.dataset, "_place"), ["_place"], "line_no"
        )
        return numbered_df.select(*self.dataset.columns)

    def _names(self) -> list[str]:
        return (
            [name.strip() for name in self.header]
            if self.dataset.has_padded_header
            else self.header
        )


def stream_export(
    reader: DataStreamReader, path: str, dataset: Dataset, multiline: bool = False
) -> DataFrame:
    """Stream an export's part files as typed columns. Each file's header must match the dataset's exactly.

    A stream cannot validate its files up front. It fails on a record with too many or too few cells, which also
    catches an unclosed quote before the last column.
    """
    reader = reader.schema(_string_schema(dataset.headers)).options(
        **_READ_OPTIONS, multiLine=multiline
    )
    return _apply_schema(
        reader.options(enforceSchema=False, mode="FAILFAST", columnPruning=False).csv(
            path
        ),
        dataset,
    )


def _string_schema(names: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _apply_schema(
    raw_df: DataFrame, dataset: Dataset, *passthrough_columns: str
) -> DataFrame:
    """Rename and cast raw CSV string columns to the dataset's schema."""
    typed_columns = [
        parse_exported(F.col(field.header), field.kind).alias(field.name)
        for field in dataset.csv_fields
    ]
    return raw_df.select(*passthrough_columns, *typed_columns)


def _sanitize_header(header: list[str], required_indices: Collection[int]) -> list[str]:
    """Replace empty and duplicate column names with placeholders, except at ``required_indices``."""
    lowercase_names = [name.lower() for name in header]
    return [
        (
            name
            if index in required_indices
            or (name and lowercase_names.count(name.lower()) == 1)
            else f"_unused_{index}"
        )
        for index, name in enumerate(header)
    ]
