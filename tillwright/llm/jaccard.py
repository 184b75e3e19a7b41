"""Exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Documents with identical shingle sets are deduplicated to a single representative.
2. Sets are grouped into size bands, one per power of two. A pair belongs to the band of its smaller set, so each set
   is also replicated to the lower bands that could contain a match.
3. Two similar sets share one of their rarest few shingles (the prefix filter of Xiao et al., 2008). Sets in a band
   that share such a shingle form a bucket, and buckets with the same minimum key are merged. Sets that fall in no
   bucket are never compared, which keeps the join from being quadratic.
4. Each bucket is split into blocks of bounded size. Each pair of blocks forms a tile, which is one unit of work.
5. Each set is hashed into a bitmap of one or two bits per shingle, and the first pass shuffles only these to the tiles.
   The Hamming distance between two bitmaps gives an upper bound on the overlap (Sandes et al., 2020).
6. Sets with at least one remaining candidate are shuffled to their tiles in full and verified by intersecting the
   sorted arrays.

Each step prunes only pairs that cannot reach the threshold. Shingles are compared by their 60-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.llm.arrays import (
    to_list_array,
    flatten_lists,
    rechunk_batches,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    run_starts,
    run_sums,
)
from tillwright.llm.documents import select_texts_with_id
from tillwright.llm.linking import LINK_STATS_SCHEMA, LinkAccumulator, with_components
from tillwright.llm.shingles import Shingler
from tillwright.llm.tasks import (
    Batches,
    map_batches,
    map_sorted_groups,
    get_shuffle_partitions,
)
from tillwright.operators.lookups import join_null_safe
from tillwright.operators.staging import Store, materialize, working_tables

SETS_PER_BLOCK = 64
SHINGLES_PER_BLOCK = 1 << 21
BITMAP_WORDS_PER_BATCH = 1 << 20

_BUCKET_KEYS = ["band", "leader"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]
_SUMMARY_SCHEMA = (
    "doc_id long, digest binary, n_shingles long, bitmap array<long>, band int, lowest_band int, "
    "prefix array<long>, short_prefix int"
)


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity for a link, evaluated in integer arithmetic."""

    value: Fraction

    def is_met(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return (
            overlap * self.value.denominator
            >= (size_sums - overlap) * self.value.numerator
        )

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with any matching set, which is also the minimum size of a matching set."""
        return -(-size * self.value.numerator // self.value.denominator)

    def least_overlap_with_larger(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with a matching set of equal or greater size."""
        return -(
            -2
            * size
            * self.value.numerator
            // (self.value.numerator + self.value.denominator)
        )


def find_similar_documents(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``n_links`` (number of directly linked rows),
    ``component_id`` (minimum id in the connected component) and ``kept`` (whether the document has that id).

    Text is tokenized on ASCII whitespace, and A-Z are lowercased. A text shorter than ``words`` words yields one
    shingle. Null or blank texts have no shingles and no links. Texts are never truncated. Duplicate rows link to
    each other, and rows with the same id share their links. Rows with a null id are dropped, other columns are
    ignored, and empty input produces empty output.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    min_similarity = JaccardThreshold(Fraction(threshold).limit_denominator(1_000_000))
    texts = select_texts_with_id(documents)
    shingler = Shingler.fit(texts, words)
    with working_tables(documents.sparkSession) as store:
        summaries = store(
            map_batches(
                texts,
                lambda batches: _summarize(batches, shingler, min_similarity),
                _SUMMARY_SCHEMA,
            )
        )
        non_empty = summaries.filter(F.col("n_shingles") > 0).withColumn(
            "key", F.xxhash64("digest")
        )
        by_digest = non_empty.groupBy("digest", "key", "n_shingles", "bitmap")
        unique_sets = store(
            by_digest.agg(
                F.min("doc_id").alias("representative"), F.count("*").alias("copies")
            )
        )
        assignments = store(
            _filter_by_bitmap(
                _assign_buckets(non_empty, store),
                unique_sets,
                min_similarity,
                block_sets,
            )
        )
        link_stats = store(
            _verify_candidates(
                texts,
                _assign_blocks(assignments, block_sets),
                unique_sets,
                shingler,
                min_similarity,
            )
        )
        unique_sets = unique_sets.select("digest", "representative", "copies")
        members = (
            summaries.select("doc_id", "n_shingles", "digest")
            .join(unique_sets, "digest", "left")
            .drop("digest")
        )
        return materialize(with_components(members, "doc_id", link_stats))


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each component found by ``find_similar_documents``.

    All columns are preserved. If several rows share that id, the one whose text sorts first is kept.
    """
    kept_ids = (
        find_similar_documents(documents, words, threshold)
        .filter("kept")
        .select("doc_id")
    )
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("document.text"))
    deduplicated = (
        documents.select("doc_id", F.struct("*").alias("document"))
        .withColumn("rank", rank)
        .filter("rank = 1")
    )
    return deduplicated.join(kept_ids, "doc_id", "left_semi").select("document.*")


def _hash_sets(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([sha256(shingles).digest()[:16] for shingles in sets], pa.binary())


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, where band b covers the range [2**(b - 1), 2**b)."""
    return np.frexp(sizes)[1]


def _bitmap_word_count(band: np.ndarray) -> np.ndarray:
    return 1 << np.maximum(band.astype(np.int64) - 6, 0)


def _summarize(
    batches: Batches, shingler: Shingler, min_similarity: JaccardThreshold
) -> Batches:
    for chunk in rechunk_batches(batches):
        sets = shingler.sets_of(chunk["text"])
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        prefixes = [
            shingles[:length]
            for shingles, length in zip(
                sets, sizes - min_similarity.least_overlap(sizes) + 1
            )
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "digest": _hash_sets(sets),
                "n_shingles": sizes,
                "bitmap": build_bitmaps(np.concatenate(sets), sizes),
                "band": _size_band(sizes),
                "lowest_band": _size_band(min_similarity.least_overlap(sizes)),
                "prefix": to_list_array(
                    np.concatenate(prefixes), [len(prefix) for prefix in prefixes]
                ),
                "short_prefix": (
                    sizes - min_similarity.least_overlap_with_larger(sizes) + 1
                ).astype(np.int32),
            }
        )


def _assign_buckets(summaries: DataFrame, store: Store) -> DataFrame:
    """Return one row per set ``key`` and bucket, with the shingles that map the set to that bucket in ``through``.

    The first shingle shared by two similar sets is in the prefix of both, and in the short prefix of the smaller set.
    """
    candidate_band = F.explode(F.sequence("lowest_band", "home"))
    banded = summaries.withColumnRenamed("band", "home").withColumn(
        "band", candidate_band
    )
    postings = banded.select(
        "key",
        "band",
        "home",
        "short_prefix",
        F.posexplode("prefix").alias("place", "shingle"),
    )
    may_be_smaller = (F.col("band") == F.col("home")) & (
        F.col("place") < F.col("short_prefix")
    )
    is_shared = (F.min("key") != F.max("key")) & F.bool_or(may_be_smaller)
    shingles = postings.groupBy("shingle", "band").agg(
        F.min("key").alias("leader"), is_shared.alias("is_shared")
    )
    shared_postings = postings.join(
        store(shingles.filter("is_shared").drop("is_shared")), ["shingle", "band"]
    )
    return store(
        shared_postings.groupBy("key", *_BUCKET_KEYS).agg(
            F.collect_set("shingle").alias("through")
        )
    )


def _assign_blocks(assignments: DataFrame, block_sets: int) -> DataFrame:
    """Hash-partition each bucket into ``n_blocks`` blocks of about ``block_sets`` sets.

    Each set is shuffled once per block, so a bucket that already has enough tiles to fill every partition gets larger
    blocks rather than more of them, up to ``SHINGLES_PER_BLOCK``.
    """
    blocks_for_parallelism = F.least(
        F.count("*") / block_sets,
        F.lit((2 * get_shuffle_partitions(assignments.sparkSession)) ** 0.5),
    )
    blocks_for_size_limit = F.count("*") * F.least(
        F.pow(F.lit(2), "band") / SHINGLES_PER_BLOCK, F.lit(1)
    )
    block_counts = assignments.groupBy(*_BUCKET_KEYS).agg(
        F.ceil(F.greatest(blocks_for_parallelism, blocks_for_size_limit)).alias(
            "n_blocks"
        )
    )
    return join_null_safe(assignments, block_counts, _BUCKET_KEYS).withColumn(
        "block", F.pmod("key", "n_blocks")
    )


def _replicate_to_tiles(assignments: DataFrame) -> DataFrame:
    """Replicate each row to every tile that includes its block."""
    paired = assignments.withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))
    )
    return paired.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )


def _filter_by_bitmap(
    assignments: DataFrame,
    unique_sets: DataFrame,
    min_similarity: JaccardThreshold,
    block_sets: int,
) -> DataFrame:
    """Keep the bucket assignments whose set passes the bitmap filter with at least one other set in that bucket."""

    def select_candidates(tiles: pa.RecordBatch) -> pa.RecordBatch:
        is_candidate = np.zeros(len(tiles), bool)
        for left, right in _find_candidate_pairs(tiles, min_similarity):
            is_candidate[left] = is_candidate[right] = True
        return tiles.select(["key", *_BUCKET_KEYS]).filter(is_candidate)

    with_bitmaps = _assign_blocks(assignments.drop("through"), block_sets).join(
        unique_sets.select("key", "n_shingles", "bitmap"), "key"
    )
    candidates = map_sorted_groups(
        _replicate_to_tiles(with_bitmaps),
        _TILE_KEYS,
        ["block"],
        select_candidates,
        "key long, band int, leader long",
    )
    return assignments.join(candidates, ["key", *_BUCKET_KEYS], "left_semi")


def _verify_candidates(
    texts: DataFrame,
    assignments: DataFrame,
    unique_sets: DataFrame,
    shingler: Shingler,
    min_similarity: JaccardThreshold,
) -> DataFrame:
    """Recompute the candidates' shingle sets, which is cheaper than storing all sets, and verify each tile's pairs."""

    def add_shingles(batches: Batches) -> Batches:
        for chunk in rechunk_batches(batches):
            sets = shingler.sets_of(chunk["text"])
            shingles = to_list_array(
                np.concatenate(sets), [len(values) for values in sets]
            )
            digest_matches = pc.equal(chunk["digest"], _hash_sets(sets))
            yield chunk.drop_columns("text").append_column("shingles", shingles).filter(
                digest_matches
            )

    assignments_by_key = assignments.groupBy("key").agg(
        F.collect_list(F.struct(*_BUCKET_KEYS, "through", "n_blocks", "block")).alias(
            "seats"
        )
    )
    candidates = unique_sets.join(assignments_by_key, "key").join(
        texts.withColumnRenamed("doc_id", "representative"), "representative"
    )
    sets = map_batches(
        candidates,
        add_shingles,
        f"{candidates.drop('text').schema.toDDL()}, shingles array<long>",
    )
    tiles = _replicate_to_tiles(
        sets.select("*", F.inline("seats")).drop("seats", "digest")
    )
    return map_sorted_groups(
        tiles,
        _TILE_KEYS,
        ["block", "key"],
        lambda batch: _link_tiles(batch, min_similarity),
        LINK_STATS_SCHEMA,
    )


def _find_candidate_pairs(
    tiles: pa.RecordBatch, min_similarity: JaccardThreshold
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs that pass the size and bitmap filters, across a tile's two blocks or within its single block."""
    bands, blocks, sizes = (
        tiles[name].to_numpy() for name in ("band", "block", "n_shingles")
    )
    tile_ids = np.cumsum(
        np.any([run_starts(tiles[name].to_numpy()) for name in _TILE_KEYS], axis=0)
    )
    # Pair each row of the low block with the subsequent rows of the high block.
    side_ids = 2 * tile_ids + (blocks == tiles["high"].to_numpy())
    right_starts = np.maximum(
        np.searchsorted(side_ids, 2 * tile_ids + 1), np.arange(1, len(tiles) + 1)
    )
    pair_counts = (np.searchsorted(tile_ids, tile_ids, "right") - right_starts) * (
        blocks == tiles["low"].to_numpy()
    )
    for band in np.unique(bands):
        start, end = np.searchsorted(bands, [band, band + 1])
        signatures = fold_bitmaps(tiles["bitmap"][start:end], _bitmap_word_count(band))
        for row_slice in slice_by_size(
            pair_counts[start:end] * signatures.shape[1], BITMAP_WORDS_PER_BATCH
        ):
            rows = np.arange(start, end)[row_slice]
            left = np.repeat(rows, pair_counts[rows])
            right = concat_ranges(right_starts[rows], pair_counts[rows])
            min_sizes = np.minimum(sizes[left], sizes[right])
            size_sums = sizes[left] + sizes[right]
            max_overlap = np.minimum(
                min_sizes,
                overlap_upper_bound(
                    signatures[left - start], signatures[right - start], size_sums
                ),
            )
            is_candidate = (_size_band(min_sizes) == band) & min_similarity.is_met(
                max_overlap, size_sums
            )
            yield left[is_candidate], right[is_candidate]


def _link_tiles(
    tiles: pa.RecordBatch, min_similarity: JaccardThreshold
) -> pa.RecordBatch:
    """Verify the candidate pairs in each tile and return their link statistics.

    A pair can appear in several buckets, so its link is counted only in the bucket of its first common shingle.
    """
    tiles = tiles.filter(
        np.any(
            [run_starts(tiles[name].to_numpy()) for name in (*_TILE_KEYS, "key")],
            axis=0,
        )
    )
    shingles, offsets = flatten_lists(tiles["shingles"])
    bucket_shingles, bucket_offsets = flatten_lists(tiles["through"])
    sizes = np.diff(offsets)
    accumulator = LinkAccumulator(
        tiles["representative"].to_numpy(), tiles["copies"].to_numpy()
    )
    for left, right in _find_candidate_pairs(tiles, min_similarity):
        is_link = np.zeros(len(left), bool)
        for row, start, count in zip(
            *np.unique(left, return_index=True, return_counts=True)
        ):
            right_rows = right[start : start + count]
            left_set = shingles[offsets[row] : offsets[row + 1]]
            right_sets = shingles[concat_ranges(offsets[right_rows], sizes[right_rows])]
            overlap, first_common = _intersect(left_set, right_sets, sizes[right_rows])
            belongs_to_bucket = np.isin(
                first_common,
                bucket_shingles[bucket_offsets[row] : bucket_offsets[row + 1]],
                kind="sort",
            )
            is_link[start : start + count] = belongs_to_bucket & min_similarity.is_met(
                overlap, sizes[row] + sizes[right_rows]
            )
        accumulator.add(left[is_link], right[is_link])
    return accumulator.findings()


def build_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build an XOR bitmap for each concatenated set. Each shingle flips one bit; the band sets the 64-bit word count."""
    lengths = _bitmap_word_count(_size_band(sizes))
    offsets = lengths_to_offsets(lengths)
    bit_positions = np.repeat(offsets[:-1] * 64, sizes) + (
        shingles & np.repeat(lengths * 64 - 1, sizes)
    )
    words = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(words, bit_positions >> 6, 1 << (bit_positions & 63))
    return to_list_array(words, lengths)


def fold_bitmaps(bitmaps: pa.ListArray, width: int) -> np.ndarray:
    """Return bitmaps as rows of ``width`` words. Wider ones are XOR-folded, equivalent to hashing to that width."""
    words, offsets = flatten_lists(bitmaps)
    return np.bitwise_xor.reduceat(
        words.view(np.uint64).reshape(-1, width), offsets[:-1] // width
    )


def overlap_upper_bound(
    left: np.ndarray, right: np.ndarray, size_sums: np.ndarray
) -> np.ndarray:
    """Return an upper bound on set overlap from the Hamming distance between bitmaps.

    Common shingles flip the same bits, so each differing bit implies a shingle that is in only one of the two sets.
    """
    return (size_sums - np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)) // 2


def _intersect(
    left_set: np.ndarray, right_sets: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlap and first common shingle between one sorted set and each of several concatenated sets."""
    is_common = (
        left_set.take(np.searchsorted(left_set, right_sets), mode="clip") == right_sets
    )
    first_common = np.minimum.reduceat(
        np.where(is_common, right_sets, left_set[-1]), lengths_to_offsets(sizes)[:-1]
    )
    return run_sums(is_common, sizes), first_common
