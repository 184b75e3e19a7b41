"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwright.llm.arrays import (
    rechunk_batches,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    split_words,
)
from tillwright.llm.documents import select_texts_with_id
from tillwright.llm.tasks import Batches
from tillwright.sources.files import read_text

# Normalizers and pre-tokenizers of lowercasing BPE with an end-of-word suffix, where no token or rule spans whitespace.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# The steps above split a word matching this pattern into its lowercased letters and its trailing punctuation.
PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"

REMEMBERED_WORDS = 1_000_000
LONGEST_REMEMBERED_WORD = 48
CHUNK_BYTES = 8 << 20


class EncodedDocuments(NamedTuple):
    """A chunk of consecutive documents, with their concatenated token ids and per-document token counts."""

    doc_ids: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray


class DocumentEncoder:
    """A serializable tokenizer for Spark tasks that appends ``end_id`` to every document.

    With ``special_as_text``, special token strings inside a text are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str,
        end_id: int,
        special_as_text: bool = False,
    ):
        tokenizer_json = read_text(spark, tokenizer_file)
        max_token_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        self.end_id = end_id
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._definition = spark.sparkContext.broadcast(tokenizer_json)
        self._special_as_text = special_as_text

    def encode(self, batches: Batches) -> Iterator[EncodedDocuments]:
        """Encode one partition of the output of ``sort_by_doc_id``, without truncation."""
        encoder = _get_text_encoder(
            self._definition.value, self._special_as_text, self.dtype
        )
        for chunk in rechunk_batches(
            batches, CHUNK_BYTES if encoder.is_wordwise else CHUNK_BYTES // 8
        ):
            ids, lengths = encoder.encode(chunk["text"])
            yield EncodedDocuments(
                chunk["doc_id"].to_numpy(),
                np.insert(ids, np.cumsum(lengths), self.end_id),
                lengths + 1,
            )


def sort_by_doc_id(
    documents_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the texts as valid UTF-8, globally sorted by ``doc_id`` with ties broken by text."""
    texts_df = select_texts_with_id(documents_df).withColumn(
        "text", F.make_valid_utf8("text")
    )
    partitioned_df = (
        texts_df.repartitionByRange(num_partitions, "doc_id")
        if num_partitions
        else texts_df.repartitionByRange("doc_id")
    )
    return partitioned_df.sortWithinPartitions("doc_id", "text")


class TextEncoder:
    """Produces the same ids as the underlying tokenizer, caching them per word when its configuration allows."""

    def __init__(self, tokenizer_json: str, special_as_text: bool, dtype: np.dtype):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._dtype = dtype
        self._known: dict[str, bytes] = {}
        self.is_wordwise = _supports_word_cache(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self.is_wordwise:
            return self._tokenize(texts.to_pylist())
        vocabulary, word_indices, word_counts = split_words(texts)
        is_plain = pc.match_substring_regex(vocabulary, PLAIN_WORD)
        stripped = pc.ascii_rtrim(vocabulary, ".,")
        has_punctuation = pc.and_(
            is_plain, pc.less(pc.binary_length(stripped), pc.binary_length(vocabulary))
        )
        encoded_stems = self._look_up(
            pc.if_else(is_plain, pc.utf8_lower(stripped), vocabulary)
        )
        encoded_punctuation = self._look_up(
            pc.if_else(has_punctuation, pc.utf8_slice_codeunits(vocabulary, -1), "")
        )
        encoded_words = list(map(add, encoded_stems, encoded_punctuation))
        tokens_per_word = (
            np.fromiter(map(len, encoded_words), np.int64, len(encoded_words))
            // self._dtype.itemsize
        )
        lengths = tokens_per_word[word_indices]
        ids = np.frombuffer(b"".join(encoded_words), self._dtype)[
            concat_ranges(lengths_to_offsets(tokens_per_word)[word_indices], lengths)
        ]
        return ids, run_sums(lengths, word_counts)

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        ids = np.array(
            [token_id for text_ids in ids_per_text for token_id in text_ids],
            self._dtype,
        )
        return ids, np.array([len(text_ids) for text_ids in ids_per_text], np.int64)

    def _look_up(self, words: pa.Array) -> list[bytes]:
        if len(self._known) > REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._known = dict(islice(self._known.items(), REMEMBERED_WORDS // 2))
        words = words.to_numpy(zero_copy_only=False).tolist()
        cached_ids = list(map(self._known.get, words))
        cache_misses = list(
            {word for word, ids in zip(words, cached_ids) if ids is None}
        )
        new_entries = {}
        for start in range(0, len(cache_misses), 4096):
            batch = cache_misses[start : start + 4096]
            ids, lengths = self._tokenize(batch)
            buffer, offsets = (
                ids.tobytes(),
                (lengths_to_offsets(lengths) * ids.itemsize).tolist(),
            )
            new_entries.update(
                (word, buffer[low:high])
                for word, low, high in zip(batch, offsets, offsets[1:])
            )
        self._known.update(
            entry
            for entry in new_entries.items()
            if len(entry[0]) <= LONGEST_REMEMBERED_WORD
        )
        return [
            new_entries[word] if ids is None else ids
            for word, ids in zip(words, cached_ids)
        ]


# Python workers are reused, so caching the encoder shares its word cache across tasks.
_get_text_encoder = lru_cache(maxsize=1)(TextEncoder)


def _supports_word_cache(config: dict) -> bool:
    def is_control_token(token: dict) -> bool:
        return (
            token["content"].startswith("<")
            and len(token["content"].split()) == 1
            and not token["normalized"]
        )

    return (
        (config["normalizer"] or {}).get("normalizers") == WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == WORDWISE_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(map(is_control_token, config["added_tokens"]))
    )
