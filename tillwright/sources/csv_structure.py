"""Count the records in CSV files and detect malformed ones without a CSV parser.

Spark's parser is permissive: an unclosed quote consumes the records after it, and extra cells are dropped.
This scan reads the files as plain text lines, in splits, so it is an independent check on the parser's output.

A line with an odd number of quotes opens or closes a multiline quoted cell. Usually there are none, and a single pass
without a shuffle is enough. Otherwise, a running count of such lines per file determines whether each line starts
inside a cell and which record it belongs to. This shuffles a few numbers per line, but never the line text.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import total
from tillwright.functions.csv_text import well_quoted


class CsvStructure(NamedTuple):
    """Counts across all files of an export. The other counts are only meaningful when ``broken_records`` is 0."""

    broken_records: int
    # Data record counts: total, with a line feed inside a cell, with a carriage return inside one, with too many cells.
    records: int
    multiline_records: int
    records_with_returns: int
    long_records: int
    # Lines containing only spaces and control characters. These are not counted as records.
    blank_lines: int


def scan_structure(spark: SparkSession, path: str, header_cells: int) -> CsvStructure:
    """Scan one file, or a directory of part files that each start with a header. Lines must end in LF or CRLF."""
    value = F.col("value")
    line = F.col("line")
    text = spark.read.text(path, lineSep="\n")
    lines = text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.when(value.endswith("\r"), F.left(value, F.length(value) - 1))
        .otherwise(value)
        .alias("line"),
    )
    line_flags = {
        "has_return": line.contains("\r"),
        "is_blank": (line < "!") & line.rlike(r"^[\x00-\x20]*+\z"),
    }
    lines = lines.filter(line != "").withColumns(line_flags)
    single_line_columns = {
        "commas": _count_delimiters(line),
        "runs_on": F.lit(False),
        "copies": F.lit(1),
    }
    single_line_counts = _count(lines.withColumns(single_line_columns), header_cells)
    if not single_line_counts.broken_records:
        return single_line_counts
    return _count(
        _merge_multiline_records(_profile_lines(lines, text.rdd.getNumPartitions())),
        header_cells,
    )


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def _count_delimiters(record: Column) -> Column:
    """Return the number of commas separating a record's cells, or null if the record is malformed."""
    unquoted = F.when(
        record.contains('"'), F.regexp_replace(record, '"[^"]*+"', "")
    ).otherwise(record)
    return F.when(
        well_quoted(record) & ~unquoted.contains("\r"),
        _count_occurrences(unquoted, ","),
    )


def _profile_lines(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Replace line text with ``commas``, quote parity (``odd``) and the count of ``earlier`` odd lines in the file.

    Whether a line starts inside a quoted cell is only known after the shuffle, so both cases are computed up front.
    ``num_partitions`` is explicit to stop Spark coalescing partitions: these rows are far larger in a sort than on disk.
    """
    line, odd = F.col("line"), F.col("odd")
    lines = lines.withColumn("odd", _count_occurrences(line, '"') % 2)
    file_window = Window.partitionBy("file").orderBy("split")
    splits = lines.groupBy("file", "split").agg(
        F.sum("odd").alias("odd"), F.min("place").alias("place")
    )
    file_number = F.first("place").over(file_window)
    odd_before_split = F.sum("odd").over(file_window) - odd
    splits = splits.select(
        "file",
        "split",
        file_number.alias("file_number"),
        odd_before_split.alias("earlier"),
    )

    balanced_from_outside = F.concat_ws("", line, F.when(odd == 1, '"'))
    balanced_from_inside = F.concat_ws("", F.lit('"'), line, F.when(odd == 0, '"'))
    compact_columns = {
        "file": F.col("file_number"),
        "from_outside": _count_delimiters(balanced_from_outside),
        "from_inside": F.when(
            line.contains('"'), _count_delimiters(balanced_from_inside)
        ).otherwise(0),
    }
    odd_within_split = (
        F.sum("odd").over(Window.partitionBy("file", "split").orderBy("place")) - odd
    )
    return (
        lines.join(F.broadcast(splits), ["file", "split"])
        .withColumns(compact_columns)
        .drop("line", "file_number")
        .repartition(num_partitions, "file", "split")
        .withColumn("earlier", F.col("earlier") + odd_within_split)
        .withColumn(
            "commas",
            F.when(F.col("earlier") % 2 == 1, F.col("from_inside")).otherwise(
                F.col("from_outside")
            ),
        )
    )


def _merge_multiline_records(line_profiles: DataFrame) -> DataFrame:
    """Group lines into records. Single-line records with the same profile collapse into one row, counted in ``copies``."""
    line_profiles = line_profiles.withColumn(
        "runs_on", (F.col("earlier") % 2 == 1) | (F.col("odd") == 1)
    )
    is_multiline = F.col("runs_on")
    line_count = F.count("*")
    # A multiline record spans a pair of lines with odd quote counts. Every other line is a complete record.
    record_id = F.when(is_multiline, F.expr("earlier div 2"))
    single_line_keys = [
        F.when(~is_multiline, F.col(name))
        for name in ("commas", "has_return", "is_blank")
    ]
    is_well_formed = (F.count("commas") == line_count) & (F.sum("odd") % 2 == 0)
    return line_profiles.groupBy("file", "runs_on", record_id, *single_line_keys).agg(
        F.when(
            is_well_formed,
            F.when(is_multiline, F.sum("commas")).otherwise(F.max("commas")),
        ).alias("commas"),
        F.bool_or("has_return").alias("has_return"),
        F.bool_and("is_blank").alias("is_blank"),
        F.when(is_multiline, 1).otherwise(line_count).alias("copies"),
    )


def _count(records: DataFrame, header_cells: int) -> CsvStructure:
    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    per_file = records.groupBy("file").agg(
        count_where(F.isnull("commas")).alias("broken_records"),
        F.greatest(count_where(~F.col("is_blank")) - 1, F.lit(0)).alias("records"),
        count_where(F.col("runs_on")).alias("multiline_records"),
        count_where(F.col("has_return")).alias("records_with_returns"),
        count_where(F.col("commas") >= header_cells).alias("long_records"),
        count_where(F.col("is_blank")).alias("blank_lines"),
    )
    return CsvStructure(*per_file.agg(*map(total, CsvStructure._fields)).first())
