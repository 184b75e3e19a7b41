"""Convert texts to sorted arrays of hashed word shingles, rarest first."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillwright.llm.arrays import (
    rechunk_batches,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
    split_words,
)
from tillwright.llm.tasks import Batches, map_batches

# A shingle is a signed 64-bit integer: the high 4 bits hold its frequency level and the low 60 bits its hash.
HASH_BITS = 60
LEVELS = 16
# The frequency level table has a fixed size of one byte per slot, regardless of corpus size.
SLOTS = 1 << 22
MIN_REPEATS = 3


@dataclass(frozen=True)
class Shingler:
    """Builds shingle sets sorted in a single global order, with frequent shingles last."""

    words: int
    levels: Broadcast

    @classmethod
    def fit(cls, texts: DataFrame, shingle_size: int) -> "Shingler":
        """Estimate shingle frequencies over all texts by summing the counts of shingles that repeat within a chunk.

        The join result is the same for any global order. Ordering by frequency keeps boilerplate out of the prefixes
        used for prefix filtering.
        """

        def count_frequent_shingles(batches: Batches) -> Batches:
            for chunk in rechunk_batches(batches):
                shingle_sets = _deduplicate_shingles(
                    *_hash_shingles(chunk["text"].unique(), shingle_size)
                )
                shingles, counts = np.unique(
                    np.concatenate(shingle_sets), return_counts=True
                )
                is_frequent = counts >= MIN_REPEATS
                yield pa.record_batch(
                    {"shingle": shingles[is_frequent], "texts": counts[is_frequent]}
                )

        chunk_counts = map_batches(
            texts.select("text"), count_frequent_shingles, "shingle long, texts long"
        )
        total_counts = chunk_counts.groupBy("shingle").agg(
            F.sum("texts").alias("texts")
        )
        level = (
            F.least(F.log(3.0, F.max("texts")), F.lit(LEVELS - 1))
            .cast("byte")
            .alias("level")
        )
        slot_levels = (
            total_counts.groupBy((F.col("shingle") % SLOTS).cast("int").alias("slot"))
            .agg(level)
            .toArrow()
        )
        levels = np.zeros(SLOTS, np.int8)
        levels[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
        return cls(
            shingle_size,
            texts.sparkSession.sparkContext.broadcast(levels - LEVELS // 2),
        )

    def sets_of(self, texts: pa.Array) -> list[np.ndarray]:
        hashes, counts = _hash_shingles(texts, self.words)
        return _deduplicate_shingles(
            hashes
            | self.levels.value[hashes & (SLOTS - 1)].astype(np.int64) << HASH_BITS,
            counts,
        )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and the shingle count of each text."""
    vocabulary, word_ids, lengths = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero-pad each text so that a non-empty text shorter than the shingle size still produces one shingle.
    offsets = lengths_to_offsets(lengths + shingle_size)
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(offsets[:-1], lengths)] = word_hashes[word_ids]
    hashes = np.zeros(offsets[-1], np.uint64)
    for position in range(shingle_size):
        hashes = mix64(hashes + padded[position : position + len(hashes)])
    counts = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    return (hashes[concat_ranges(offsets[:-1], counts)] >> 64 - HASH_BITS).view(
        np.int64
    ), counts


def _deduplicate_shingles(shingles: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    sorted_shingles = map(np.sort, np.split(shingles, np.cumsum(counts)[:-1]))
    return [values[run_starts(values)] for values in sorted_shingles]
