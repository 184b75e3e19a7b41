"""Per-document token counts for flat token files without an index.

Each file contains only little-endian token ids, with an end-of-document (EOD) id after each document. Files are split
into blocks, and each block is scanned for the EOD id with one vectorised comparison. A document can span many blocks.
A prefix sum over the per-block document counts numbers the documents and provides the join key that links each block
to the earlier block holding the start offset of its first document.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.errors import CheckFailed
from tillwright.llm.arrays import to_list_array
from tillwright.llm.tasks import (
    Batches,
    map_batches,
    open_for_reading,
    get_shuffle_partitions,
)
from tillwright.operators.ranking import with_running_total
from tillwright.operators.staging import materialize

BLOCK_TOKENS = 8 << 20


def count_tokens(
    spark: SparkSession,
    directory: str,
    end_id: int,
    dtype: str | np.dtype = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the ``*.bin`` files under ``directory``, taking the files in path order.

    The columns are ``position`` (1-based across all files), ``file``, ``start`` (token offset across all files),
    ``n_tokens`` (including the EOD id) and ``terminated``. Two consecutive EOD ids yield an empty document of one
    token. Documents never span files: tokens after a file's last EOD id form a document with ``terminated`` false.
    Empty files and directories produce no rows. Raises ``CheckFailed`` if a file is truncated within a token id.
    """
    dtype = np.dtype(dtype)
    blocks_df = _plan_blocks(
        spark, directory, dtype.itemsize, block_tokens
    ).repartition(get_shuffle_partitions(spark))
    schema = "file string, block long, ends array<long>, n_ends long, last_end long, open_ended boolean"
    scanned_df = materialize(
        map_batches(
            blocks_df, lambda batches: _scan_blocks(batches, end_id, dtype), schema
        )
    )

    cumulative_df = with_running_total(
        scanned_df.select("block", "n_ends", "last_end"), ["block"], "n_ends", "through"
    )
    boundaries_df = cumulative_df.select(
        F.col("through").alias("before"), F.col("last_end").alias("first_start")
    )
    offsets_df = cumulative_df.select(
        "block", (F.col("through") - F.col("n_ends")).alias("before")
    )
    joined_df = scanned_df.join(
        materialize(
            offsets_df.join(boundaries_df, "before", "left").fillna(0, "first_start")
        ),
        "block",
    )

    starts = F.concat(F.array("first_start"), F.slice("ends", 1, F.size("ends") - 1))
    spans = F.posexplode(
        F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))
    ).alias("place", "span")
    return joined_df.select("file", "before", "n_ends", "open_ended", spans).select(
        (F.col("before") + F.col("place") + 1).alias("position"),
        "file",
        F.col("span.start").alias("start"),
        (F.col("span.end") - F.col("span.start")).alias("n_tokens"),
        (~F.col("open_ended") | (F.col("place") < F.col("n_ends") - 1)).alias(
            "terminated"
        ),
    )


def _plan_blocks(
    spark: SparkSession, directory: str, bytes_per_token: int, block_tokens: int
) -> DataFrame:
    """Compute each block's token range within its file, using only the file sizes."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.bin"
    )
    files_df = reader.load(directory).select(F.col("path").alias("file"), "length")
    if truncated := files_df.filter(F.col("length") % bytes_per_token != 0).first():
        raise CheckFailed(
            f"{truncated.file} ends in the middle of a {bytes_per_token}-byte id"
        )
    sizes_df = files_df.filter(F.col("length") > 0).select(
        "file", F.expr(f"length div {bytes_per_token}").alias("size")
    )
    block_starts = F.explode(
        F.sequence(
            F.lit(0).cast("long"), F.col("size") - 1, F.lit(block_tokens).cast("long")
        )
    )
    return (
        with_running_total(sizes_df, ["file"], "size", "through")
        .select(
            "file",
            "size",
            (F.col("through") - F.col("size")).alias("offset"),
            block_starts.alias("low"),
        )
        .withColumn("high", F.least(F.col("low") + block_tokens, F.col("size")))
    )


def _scan_blocks(batches: Batches, end_id: int, dtype: np.dtype) -> Batches:
    """Yield one row of document end offsets for each block in which at least one document ends."""
    for batch in batches:
        for file, size, offset, low, high in zip(*batch.to_pydict().values()):
            with open_for_reading(file) as source:
                ids = np.frombuffer(
                    source.read_at((high - low) * dtype.itemsize, low * dtype.itemsize),
                    dtype,
                )
            is_end = ids == end_id
            is_unterminated = bool(high == size and not is_end[-1])
            is_end[-1] |= is_unterminated
            ends = np.flatnonzero(is_end) + (offset + low + 1)
            if len(ends):
                yield pa.record_batch(
                    {
                        "file": [file],
                        "block": [offset + low],
                        "ends": to_list_array(ends, [len(ends)]),
                        "n_ends": [len(ends)],
                        "last_end": ends[-1:],
                        "open_ended": [is_unterminated],
                    }
                )
