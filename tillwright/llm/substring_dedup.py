"""Exact substring deduplication: remove long strings that occur earlier in the corpus, using a sparse suffix array.

A window is a substring of the minimum length that counts as a duplicate. Sorting every suffix in the corpus would
shuffle each byte a hundred times, so only the suffixes at anchors are sorted:

1. A window's anchor is its minimizer (Roberts et al., 2004): the position of the short substring with the smallest
   hash. It depends only on the window, so equal windows have equal anchors at equal offsets. Adjacent windows usually
   share an anchor and form a run. Periodic text would produce one run per period, so a run that equals the bytes one
   period earlier is marked as a periodic repeat: a known duplicate that needs no further comparison.
2. A run whose anchor occurs only once in the corpus has no duplicates. Only the bytes of the other runs are shuffled.
3. For each anchor, tasks sort the suffixes that start there and the reversed prefixes that end there. Two windows are
   equal if their common prefix is long enough in both directions. This identifies each window's first occurrence.
4. A hot anchor, such as one in common boilerplate, has too many runs for one task. To avoid skew, its identical runs
   are merged, and then its windows are distributed across all tasks and grouped by value to find first occurrences.

Hashes only select candidates for comparison. Bytes are removed only after an exact comparison, except that whole
texts with the same SHA-256 are treated as duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.arrays import (
    to_list_array,
    flatten_bytes,
    rechunk_batches,
    lengths_to_offsets,
    run_starts,
    mix64,
)
from tillwright.llm.documents import select_texts_with_id
from tillwright.llm.suffix_sort import sort_suffixes
from tillwright.llm.tasks import Batches, map_batches, map_sorted_groups
from tillwright.operators.staging import materialize, working_tables

HOT_ANCHOR_THRESHOLD = 4096
WINDOWS_PER_BATCH = 1 << 15

# ``variant`` distinguishes different texts that share a ``doc_id``.
_TEXT_KEYS = ["doc_id", "variant"]
# A run covers ``windows`` consecutive windows from byte offset ``start``. Its anchor is at ``start + lead``.
_RUNS_TYPE = "array<struct<anchor: long, start: int, windows: int, lead: int>>"
# Sentinel ``lead`` value that marks a run as a periodic repeat.
PERIODIC_REPEAT = -1
_FIRST_OCCURRENCES_SCHEMA = "doc_id long, variant int, start int, windows int"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"

_MULTIPLIERS = mix64(np.arange(1, 33, dtype=np.uint64)) | np.uint64(1)
_POSITION_MASK = np.uint64((1 << 24) - 1)


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 100,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document; the two occurrences may
    overlap. Substrings never span documents and are matched against the original input. Returns one row per document:
    ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, end exclusive) and ``kept``, which is binary because
    a span boundary may fall inside a multi-byte character.

    A null text is treated as empty, and a text shorter than ``min_bytes`` is left unchanged. Duplicate rows count as
    one document and get the same result. Different texts that share an id are ordered by hash. Rows with a null id are
    dropped, other columns are ignored, and empty input returns no rows.

    ``hot_anchor_threshold`` is the maximum number of runs per anchor that a task sorts; it does not affect the result.
    """
    if not 2 <= min_bytes <= 1 << 20:
        raise ValueError("min_bytes must be from 2 to 2**20")
    texts = (
        select_texts_with_id(documents)
        .withColumn("text", F.col("text").cast("binary"))
        .withColumn("variant", F.hash("text"))
    )
    with working_tables(documents.sparkSession) as store:
        unique_texts = store(_deduplicate_texts(texts, min_bytes))
        runs = unique_texts.select(*_TEXT_KEYS, F.inline("runs"))
        runs, periodic_runs = runs.filter(
            F.col("lead") != PERIODIC_REPEAT
        ), runs.filter(F.col("lead") == PERIODIC_REPEAT)
        repeated_anchors = runs.groupBy("anchor").count().filter(F.col("count") > 1)
        candidate_runs = runs.join(
            store(
                repeated_anchors.select(
                    "anchor",
                    (F.col("count") > hot_anchor_threshold).alias("is_crowded"),
                )
            ),
            "anchor",
        )
        candidate_runs = candidate_runs.unionByName(
            periodic_runs.withColumn("is_crowded", F.lit(False))
        )
        run_struct = F.struct("anchor", "start", "windows", "lead", "is_crowded")
        candidates = store(
            candidate_runs.groupBy(*_TEXT_KEYS).agg(
                F.collect_list(run_struct).alias("suspects")
            )
        )

        segment_text = F.col("text").substr(
            F.col("start") + 1, F.col("windows") + (min_bytes - 1)
        )
        segments = texts.join(candidates, _TEXT_KEYS).select(
            *_TEXT_KEYS, "text", F.inline("suspects")
        )
        segments = segments.filter(F.col("lead") != PERIODIC_REPEAT).withColumn(
            "text", segment_text
        )
        first_occurrences = _first_occurrences_by_sorting(
            segments.filter(~F.col("is_crowded")).drop("is_crowded"), min_bytes
        )
        first_occurrences = first_occurrences.unionByName(
            _first_occurrences_by_value(segments.filter("is_crowded"), min_bytes)
        )
        first_occurrences = first_occurrences.groupBy(*_TEXT_KEYS).agg(
            F.collect_list(F.struct("start", "windows")).alias("firsts")
        )

        candidate_ranges = F.transform(
            "suspects",
            lambda run: F.struct(
                run.start.alias("start"), run.windows.alias("windows")
            ),
        )
        removal_plan = candidates.withColumn("suspects", candidate_ranges).join(
            store(first_occurrences), _TEXT_KEYS, "left"
        )
        removal_plan = materialize(
            unique_texts.select(*_TEXT_KEYS, F.lit(True).alias("is_original")).join(
                removal_plan, _TEXT_KEYS, "left"
            )
        )
    return map_batches(
        texts.join(removal_plan, _TEXT_KEYS, "left"),
        lambda batches: _remove_duplicate_spans(batches, min_bytes),
        _RESULT_SCHEMA,
    )


def find_anchor_runs(text: np.ndarray, window_size: int) -> Iterator[np.ndarray]:
    """Yield a text's runs as arrays with four rows: anchor hash, start, window count and lead (the anchor's offset)."""
    n_doublings = max(1, window_size // 3).bit_length() - 1
    hashes_per_window = window_size - (1 << n_doublings) + 1
    for offset in range(0, len(text) - window_size + 1, WINDOWS_PER_BATCH):
        chunk = text[offset : offset + WINDOWS_PER_BATCH + window_size - 1]
        hashes = chunk.astype(np.uint64)
        for step in range(n_doublings):
            hashes = hashes[: -(1 << step)] * _MULTIPLIERS[step] + hashes[1 << step :]
        hashes *= _MULTIPLIERS[-1]
        # Pack the position into the low bits so that ties between equal hashes resolve to the leftmost one.
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        starts = np.flatnonzero(run_starts(minimizers))
        positions = (minimizers[starts] & _POSITION_MASK).view(np.int64)
        anchors = hashes[positions].view(np.int64)
        leads = positions - starts
        if len(repeat_idx := np.flatnonzero(~run_starts(anchors))):
            ends = np.append(starts[1:], len(minimizers)) + (window_size - 1)
            leads[
                repeat_idx[
                    _are_periodic_repeats(
                        chunk,
                        starts[repeat_idx],
                        ends[repeat_idx],
                        positions[repeat_idx] - positions[repeat_idx - 1],
                    )
                ]
            ] = PERIODIC_REPEAT
            keep_mask = (leads != PERIODIC_REPEAT) | run_starts(leads)
            anchors = anchors[keep_mask]
            starts = starts[keep_mask]
            leads = leads[keep_mask]
        yield np.array(
            [
                anchors,
                starts + offset,
                np.append(starts[1:], len(minimizers)) - starts,
                leads,
            ]
        )


def _are_periodic_repeats(
    text: np.ndarray, starts: np.ndarray, ends: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return whether each range of the text equals the range one period earlier."""
    is_repeat = np.zeros(len(starts), bool)
    for period in set(periods.tolist()):
        cumulative_mismatches = lengths_to_offsets(text[period:] != text[:-period])
        mask = (periods == period) & (starts >= period)
        is_repeat[mask] = (
            cumulative_mismatches[starts[mask] - period]
            == cumulative_mismatches[ends[mask] - period]
        )
    return is_repeat


def _deduplicate_texts(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the first document and the runs of each distinct text. Later copies cannot contain a first occurrence."""

    def with_runs(batches: Batches) -> Batches:
        for chunk in rechunk_batches(batches):
            data, offsets = flatten_bytes(chunk["text"])
            runs_per_text = [
                list(find_anchor_runs(text, window_size))
                for text in np.split(data, offsets[1:-1])
            ]
            anchors, *range_fields = np.hstack(
                [
                    np.empty((4, 0), np.int64),
                    *(part for parts in runs_per_text for part in parts),
                ]
            )
            fields = [anchors, *(values.astype(np.int32) for values in range_fields)]
            runs = pa.StructArray.from_arrays(
                fields, ["anchor", "start", "windows", "lead"]
            )
            counts = [sum(part.shape[1] for part in parts) for parts in runs_per_text]
            yield chunk.drop_columns("text").append_column(
                "runs", to_list_array(runs, counts)
            )

    hashed_texts = texts.select(
        *_TEXT_KEYS, F.unhex(F.sha2("text", 256)).alias("digest"), "text"
    )
    text_runs = map_batches(
        hashed_texts,
        with_runs,
        f"doc_id long, variant int, digest binary, runs {_RUNS_TYPE}",
    )
    by_digest = text_runs.groupBy("digest", "variant")
    return by_digest.agg(
        F.min("doc_id").alias("doc_id"), F.any_value("runs").alias("runs")
    ).drop("digest")


def _first_occurrences_by_sorting(segments: DataFrame, window_size: int) -> DataFrame:
    return map_sorted_groups(
        segments,
        ["anchor"],
        [*_TEXT_KEYS, "start"],
        lambda batch: _find_first_windows(batch, window_size),
        _FIRST_OCCURRENCES_SCHEMA,
    )


def _first_occurrences_by_value(segments: DataFrame, window_size: int) -> DataFrame:
    def keep_first_occurrence(substrings: DataFrame) -> DataFrame:
        return (
            substrings.groupBy("text")
            .agg(F.min(F.struct(*_TEXT_KEYS, "start")).alias("place"))
            .select("text", "place.*")
        )

    exploded = keep_first_occurrence(segments).withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.length("text") - window_size))
    )
    window_text = F.col("text").substr(F.col("step") + 1, F.lit(window_size))
    windows = exploded.select(
        *_TEXT_KEYS,
        (F.col("start") + F.col("step")).alias("start"),
        window_text.alias("text"),
    )
    return keep_first_occurrence(windows).select(
        *_TEXT_KEYS, "start", F.lit(1).alias("windows")
    )


def _find_first_windows(segments: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return the ranges of windows found in no earlier segment. Input must be sorted by anchor, then corpus order."""
    data, offsets = flatten_bytes(segments["text"])
    group_keys, window_counts, leads = (
        segments[name].to_numpy() for name in ("anchor", "windows", "lead")
    )
    anchor_positions = offsets[:-1] + leads
    forward = sort_suffixes(data, anchor_positions, offsets[1:], group_keys)
    backward = sort_suffixes(
        data[::-1], len(data) - anchor_positions, len(data) - offsets[:-1], group_keys
    )

    is_first = np.zeros(len(data), bool)
    for anchor_offset in range(leads.max() + 1):
        eligible = np.flatnonzero(
            (anchor_offset <= leads) & (leads - anchor_offset < window_counts)
        )
        left_classes = _prefix_classes(*backward, anchor_offset)[eligible]
        right_classes = _prefix_classes(*forward, window_size - anchor_offset)[eligible]
        first_idx = np.unique(
            right_classes * (len(anchor_positions) + 1) + left_classes,
            return_index=True,
        )[1]
        is_first[anchor_positions[eligible[first_idx]] - anchor_offset] = True

    starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    segment_idx = np.searchsorted(offsets, starts, "right") - 1
    doc_offsets = (
        segments["start"].to_numpy()[segment_idx] + starts - offsets[segment_idx]
    )
    result = (
        segments.select(_TEXT_KEYS)
        .take(segment_idx)
        .append_column("start", pa.array(doc_offsets, pa.int32()))
    )
    return result.append_column("windows", pa.array(ends - starts, pa.int32()))


def _prefix_classes(
    order: np.ndarray, lcp: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return an equivalence class id for each suffix, shared by those with the same first ``prefix_length`` bytes."""
    classes = np.empty(len(order), np.int64)
    classes[order] = np.cumsum(lcp < prefix_length)
    return classes


def _remove_duplicate_spans(batches: Batches, window_size: int) -> Batches:
    for chunk in rechunk_batches(batches):
        texts = chunk["text"].to_pylist()
        spans = []
        kept_texts = []
        for text, is_original, candidates, first_occurrences in zip(
            texts, chunk["is_original"], chunk["suspects"], chunk["firsts"]
        ):
            if candidates.is_valid:
                bounds = _removed_bounds(
                    candidates.values, first_occurrences.values, window_size
                )
            else:
                bounds = (
                    []
                    if is_original.is_valid or len(text) < window_size
                    else [0, len(text)]
                )
            spans.append(
                [
                    {"start": start, "end": end}
                    for start, end in zip(bounds[::2], bounds[1::2])
                ]
            )
            kept_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(
                    spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
                ),
                "kept": pa.array(kept_texts, pa.binary()),
            }
        )


def _removed_bounds(
    candidates: pa.StructArray,
    first_occurrences: pa.StructArray | None,
    window_size: int,
) -> list[int]:
    """Return alternating start and end byte offsets covering the candidate windows that are not first occurrences."""
    boundaries = []
    for runs in (candidates, first_occurrences):
        if runs is not None:
            starts, window_counts = (field.to_numpy() for field in runs.flatten())
            boundaries += [starts, starts + window_counts]
    # First occurrences lie within the candidates, so the sorted boundaries alternately open and close duplicate ranges.
    starts, ends = np.sort(np.concatenate(boundaries)).reshape(-1, 2).T
    starts, ends = starts[starts < ends], ends[starts < ends] + (window_size - 1)
    is_gap = starts[1:] > ends[:-1]
    return np.sort(
        np.concatenate([starts[:1], starts[1:][is_gap], ends[:-1][is_gap], ends[-1:]])
    ).tolist()
