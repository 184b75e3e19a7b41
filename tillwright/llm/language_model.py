"""Per-language text likelihoods from a naive Bayes model over hashed byte trigrams, trained on all labelled documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.arrays import flatten_bytes, rechunk_batches, run_sums
from tillwright.llm.documents import text_or_empty
from tillwright.llm.tasks import Batches, map_batches

# ISO 639 code for "undetermined".
UNKNOWN = "und"
BUCKET_BITS = 16
NUM_BUCKETS = 1 << BUCKET_BITS
MAX_LANGUAGES = 200
# Fraction of each language's trigrams modelled as uniform noise, to allow for names, codes and quotations.
NOISE = 0.1

# Byte lookup table: lowercases ASCII letters, maps other ASCII bytes to 0 and leaves non-ASCII bytes unchanged.
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalpha()
        for byte in range(256)
    ],
    np.uint32,
)


def language_code(tag: Column) -> Column:
    """Extract the lowercase language code from a tag such as ``en-US``, or null if there is none."""
    return F.nullif(
        F.regexp_extract(F.lower(tag.cast("string")), r"^\s*([a-z]+)", 1), F.lit("")
    )


@dataclass(frozen=True)
class LanguageModel:
    """Trigram model where ``log_odds[l, b]`` is the log-likelihood ratio of bucket b in language l to uniform noise.

    The last language is ``UNKNOWN``, the uniform baseline. It scores highest for scripts not seen in training.
    """

    languages: tuple[str, ...]
    log_odds: np.ndarray

    @classmethod
    def train(
        cls, documents: DataFrame, max_languages: int = MAX_LANGUAGES
    ) -> "LanguageModel":
        """Train a model by counting the trigrams of every ``text`` that has a ``lang`` label.

        The model stores ``NUM_BUCKETS`` weights for each of the ``max_languages`` most frequent labels, regardless of
        corpus size. If there are no labels, it contains only ``UNKNOWN``.
        """
        labelled = documents.select(
            language_code(F.col("lang")).alias("lang"), text_or_empty().alias("text")
        )
        label_counts = labelled.filter(F.col("lang") != UNKNOWN).groupBy("lang").count()
        languages = sorted(
            row.lang
            for row in label_counts.orderBy(F.desc("count"), "lang").take(max_languages)
        )

        def count_trigrams(batches: Batches) -> Batches:
            counts = np.zeros(len(languages) * NUM_BUCKETS, np.int64)
            for chunk in rechunk_batches(batches):
                buckets, lengths = _hash_trigrams(chunk["text"])
                language_indices = pc.index_in(
                    chunk["lang"], pa.array(languages)
                ).to_numpy()
                counts += np.bincount(
                    np.repeat(language_indices * NUM_BUCKETS, lengths) + buckets,
                    minlength=len(counts),
                )
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        partial_counts = map_batches(
            labelled.filter(F.col("lang").isin(languages)),
            count_trigrams,
            "cell long, n long",
        )
        totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros((len(languages), NUM_BUCKETS))
        counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
        odds = (1 - NOISE) * NUM_BUCKETS * counts / np.maximum(
            counts.sum(axis=1, keepdims=True), 1
        ) + NOISE
        return cls(
            (*languages, UNKNOWN),
            np.log(np.vstack([odds, np.ones(NUM_BUCKETS)]), dtype=np.float32),
        )

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a (texts, languages) matrix of log-likelihoods and the trigram count of each text.

        Each byte appears in three overlapping trigrams, so the scores are divided by three.
        """
        buckets, lengths = _hash_trigrams(texts)
        return (
            np.column_stack(
                [
                    run_sums(weights[buckets], lengths, np.float64)
                    for weights in self.log_odds
                ]
            )
            / 3,
            lengths,
        )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centered on each letter byte, and the trigram count of each text."""
    data, offsets = flatten_bytes(texts)
    letters = _CASE_FOLD_TABLE[np.insert(data, offsets, 0)]
    letter_positions = np.flatnonzero(letters[1:-1])
    trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[letter_positions]
    lengths = np.diff(
        np.searchsorted(letter_positions, offsets + np.arange(len(offsets)))
    )
    return (trigrams * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS).astype(
        np.intp
    ), lengths
