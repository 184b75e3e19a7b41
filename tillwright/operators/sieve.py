"""A Bloom-style prefilter that drops most rows whose hash is absent from another table before any shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit rows in the bitmap, regardless of the hash count, so it can always be broadcast.
BITMAP_ROWS = 1 << 21


def prefilter_by_hash(
    df: DataFrame, lookup_df: DataFrame, hash_column: str
) -> DataFrame:
    """Return all rows whose 64-bit hash occurs in ``lookup_df``, plus false positives that the caller must handle.

    With a million lookup hashes, the false positive rate is under 1%.
    """
    word_index = (
        F.shiftrightunsigned(hash_column, 6).bitwiseAND(BITMAP_ROWS - 1).alias("_word")
    )
    bit_mask = F.expr(f"shiftleft(1L, cast({hash_column} & 63 AS int))")
    bitmap_df = lookup_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined_df = df.select("*", word_index).join(F.broadcast(bitmap_df), "_word")
    return joined_df.filter(F.col("_bits").bitwiseAND(bit_mask) != 0).drop(
        "_word", "_bits"
    )
