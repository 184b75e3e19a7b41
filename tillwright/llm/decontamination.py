"""Detect benchmark contamination in training text with spaced seeds, using only built-in Spark functions.

A seed is the hash of the words at a mask's 1 positions; words at its 0 positions are ignored (Ma et al., 2002). The
masks are chosen so that at least one avoids every allowed combination of substitutions in a window. Joining documents
to the benchmark on seed therefore has no false negatives, and verifying each hit's context removes false positives.

Documents are scanned once and are not shuffled. Their seeds are prefiltered against a bitmap of the benchmark's seeds,
which is broadcast because its size is fixed. Only the hits, with a few words of context, enter the join.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.documents import (
    text_hash,
    select_texts,
    text_or_empty,
    exclude_documents,
)
from tillwright.operators.lookups import join_null_safe
from tillwright.operators.sieve import prefilter_by_hash
from tillwright.operators.staging import materialize, working_tables

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_TEXT_KEYS = ["doc_id", "text_hash"]


def _mask_avoids_substitutions(
    mask: str, length: int, substituted_positions: set[int]
) -> bool:
    starts = range(length - len(mask) + 1)
    return any(
        substituted_positions.isdisjoint(
            start + offset for offset in _mask_positions(mask)
        )
        for start in starts
    )


def _mask_positions(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Defines contamination as ``window`` consecutive words of an item, with at most ``substitutions`` replaced.

    Shorter items must match over their full length, with proportionally fewer substitutions allowed. Items with fewer
    than ``shortest_item`` words are ignored, since such short phrases are too common to indicate contamination.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 8
    masks: tuple[str, ...] = ("1011111", "1110111", "11111001")

    def __post_init__(self):
        for length in range(self.shortest_item, self.window + 1):
            for positions in combinations(
                range(length), self.substitutions * length // self.window
            ):
                if not any(
                    _mask_avoids_substitutions(mask, length, set(positions))
                    for mask in self.masks
                ):
                    raise ValueError(
                        f"No mask fits into {length} words when those at {positions} are replaced"
                    )


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find every occurrence of a benchmark window in the documents. ``benchmark`` needs ``item_id`` and ``text``.

    Returns ``doc_id``, ``text_hash``, ``item_id``, ``start`` (0-based word offset), ``n_words`` and ``n_substituted``.
    Words are lowercased runs of letters and digits, so case, punctuation and whitespace are ignored. A window shared
    by several items is attributed to the smallest ``item_id``. Null texts have no words, and long texts are never
    truncated. Duplicate rows are reported once, and a null id is reported as null. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    with working_tables(documents.sparkSession) as store:
        benchmark_seeds = store(_benchmark_seeds(benchmark, config))
        tokenized = select_texts(documents).select(
            "doc_id", text_hash().alias("text_hash"), _extract_words().alias("words")
        )
        hits = prefilter_by_hash(
            _with_seeds(tokenized, config), benchmark_seeds, "seed"
        )
        context_start = F.greatest(F.col("place") - config.window, F.lit(0))
        context = F.slice("words", context_start + 1, 2 * config.window)
        hits = hits.select(
            *_TEXT_KEYS,
            "seed",
            F.col("place").alias("hit"),
            context_start.alias("first"),
            context.alias("around"),
        )
        # Materializing the hits keeps verification out of the scan's generated code, which must stay small to be fast.
        return materialize(
            _verify_candidates(store(hits).join(benchmark_seeds, "seed"), config)
        )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Summarize ``find_overlaps`` per input row as ``doc_id``, ``contaminated``, ``n_windows`` and ``n_items``."""
    count_exprs = [
        F.count_distinct("start").alias("n_windows"),
        F.count_distinct("item_id").alias("n_items"),
    ]
    overlap_counts = (
        find_overlaps(documents, benchmark, config)
        .groupBy(*_TEXT_KEYS)
        .agg(*count_exprs)
    )
    df = select_texts(documents).select("doc_id", text_hash().alias("text_hash"))
    df = join_null_safe(df, overlap_counts, _TEXT_KEYS, "left").fillna(
        0, ["n_windows", "n_items"]
    )
    return df.select(
        "doc_id", (F.col("n_windows") > 0).alias("contaminated"), "n_windows", "n_items"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents that ``find_overlaps`` reports, preserving all columns."""
    return exclude_documents(
        documents,
        materialize(
            find_overlaps(documents, benchmark, config).select(*_TEXT_KEYS).distinct()
        ),
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0)


def _with_seeds(tokenized: DataFrame, config: OverlapConfig) -> DataFrame:
    """Explode ``words`` into one row per position (``place``) and mask that fits there, with its ``seed`` hash."""

    def hash_masked_words(mask_idx: int, mask: str) -> Column:
        words = [
            F.get("words", F.col("place") + offset) for offset in _mask_positions(mask)
        ]
        return F.when(
            F.col("place") + len(mask) <= F.size("words"),
            F.xxhash64(F.lit(mask_idx), *words),
        )

    # With a non-outer explode, Spark adds an empty-array filter to the scan, which would tokenize every text twice.
    exploded = tokenized.select(
        "*", F.posexplode_outer("words").alias("place", "word")
    ).drop("word")
    seeds = F.array(
        *[
            hash_masked_words(mask_idx, mask)
            for mask_idx, mask in enumerate(config.masks)
        ]
    )
    return exploded.withColumn("seed", F.explode(seeds)).filter(
        F.col("seed").isNotNull()
    )


def _benchmark_seeds(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Compute seeds over deduplicated windows, so that a template shared by many items does not fan out the join."""
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), _extract_words().alias("words")
    )
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - config.window + 1, F.lit(1)))
    )
    exploded = items.filter(F.size("words") >= config.shortest_item).withColumn(
        "start", starts
    )
    windows = exploded.groupBy(
        F.slice("words", "start", F.lit(config.window)).alias("words")
    )
    return _with_seeds(windows.agg(F.min("item_id").alias("item_id")), config)


def _verify_candidates(candidates: DataFrame, config: OverlapConfig) -> DataFrame:
    """Align each benchmark window with the hit's context (``around``) and keep those within the substitution limit."""
    start = F.col("hit") - F.col("place")
    length = F.size("words")
    offset = start - F.col("first")
    n_substituted = F.size(
        F.filter("words", lambda word, i: word != F.get("around", offset + i))
    )
    return (
        candidates.filter((start >= 0) & (offset + length <= F.size("around")))
        .select(
            *_TEXT_KEYS,
            "item_id",
            start.alias("start"),
            length.alias("n_words"),
            n_substituted.alias("n_substituted"),
        )
        .filter(
            F.col("n_substituted") * config.window
            <= F.col("n_words") * config.substitutions
        )
        .distinct()
    )
