"""NumPy and Arrow helpers for the work that tasks do on one batch of rows."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20


class EncodedWords(NamedTuple):
    """The words of several texts, as places in their common vocabulary."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    counts: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several adjacent runs starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    indexes = np.repeat(starts - offsets[:-1], lengths)
    indexes += np.arange(offsets[-1])
    return indexes


def run_starts(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def run_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each of several adjacent runs, which is 0 for an empty one."""
    sums = np.zeros(len(lengths), dtype)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][filled], dtype=dtype
    )
    return sums


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into slices whose sizes add up to less than ``limit``, apart from each slice's last item."""
    cuts = np.flatnonzero(run_starts(lengths_to_offsets(sizes)[:-1] // limit)).tolist()
    return (slice(start, end) for start, end in pairwise([*cuts, len(sizes)]))


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``limit`` bytes of ``text``, which bounds a task's working memory."""
    for batch in batches:
        for part in slice_by_size(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[part]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, not copied, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of lists without nulls, and the offsets of the lists in them."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts without nulls at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False))
    encoded = pieces.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # White space at either end of a text leaves an empty piece.
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    return EncodedWords(
        encoded.dictionary,
        codes[is_word],
        run_sums(is_word, pc.list_value_length(pieces).to_numpy()),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit integers: the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
