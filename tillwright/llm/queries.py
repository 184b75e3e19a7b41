"""Queries that run each operator with its production settings on the full tables in a folder.

The folder holds ``documents``, ``pages``, ``benchmark`` and ``embeddings`` as ``<table>.parquet``. Results are flat
audit tables: any texts, spans or files that an operator produces are summarized as counts and digests.
"""

import os
from collections.abc import Iterable
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.chat_format import (
    format_conversations,
    parse_turns,
    unescape_control_strings,
)
from tillwright.llm.decontamination import flag_contaminated
from tillwright.llm.embedding_dedup import find_similar_vectors
from tillwright.llm.jaccard import find_similar_documents
from tillwright.llm.language_id import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from tillwright.llm.language_model import LanguageModel
from tillwright.llm.mixing import MixPlan, plan_mix, cyclic_weights
from tillwright.llm.reply_trees import to_reply_chains
from tillwright.llm.substring_dedup import remove_duplicate_substrings
from tillwright.llm.tasks import Batches, map_batches
from tillwright.llm.token_files import read_documents, write_sequences
from tillwright.llm.tokenizing import DocumentEncoder
from tillwright.sources.files import create_temp_directory

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)

_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def default_tokenizer_path() -> str:
    """Return the URI of the production tokenizer in the local directory set by the ``TOKENIZER_DIR`` env variable."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{TOKENIZER_FILENAME}"


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as training sequences, then read the files back and summarize each document."""
    return round_trip_tokens(read_corpus_table(spark, folder, "documents"))


def round_trip_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write sequences and read them back as ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    If ``output_dir`` is not set, the files go to a shared temporary directory that lasts until the application exits.
    """
    spark = documents.sparkSession
    output_dir = output_dir or create_temp_directory(spark)
    write_sequences(
        documents,
        output_dir,
        DocumentEncoder(
            spark, tokenizer_path or default_tokenizer_path(), EOS_TOKEN_ID
        ),
    )
    return read_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of 4-word shingles have a Jaccard similarity of at least 0.85."""
    groups = find_similar_documents(
        read_corpus_table(spark, folder, "documents"), words=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def compute_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format linear conversations and compute counts and digests from each formatted text and its loss mask.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text selected by the loss mask.
    """
    parts = format_conversations(to_reply_chains(conversations))
    parts = parts.select(
        F.col("tree_id").cast("long").alias("conv_id"),
        "part",
        "n_parts",
        "text",
        "loss_spans",
    )
    single_part = parts.filter(F.col("n_parts") == 1)
    multi_part = (
        parts.filter(F.col("n_parts") > 1)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_batches(single_part, _digest_batches, _DIGEST_SCHEMA).union(
        map_batches(multi_part, _digest_batches, _DIGEST_SCHEMA)
    )


def similar_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9, regardless of label."""
    return find_similar_vectors(
        read_corpus_table(spark, folder, "embeddings"), threshold=0.9
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark 13-gram with at most 2 word substitutions."""
    return flag_contaminated(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every page and document, using a text model trained on the labelled documents.

    Each row has either a ``doc_id`` or a ``page_id``.
    """
    documents = read_corpus_table(spark, folder, "documents")
    pages = read_corpus_table(spark, folder, "pages")
    evidence = extract_document_evidence(documents).unionByName(
        extract_page_evidence(pages), allowMissingColumns=True
    )
    return identify_languages(
        evidence, ["doc_id", "page_id"], LanguageModel.train(documents)
    )


def plan_production_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix with cyclic source weights 5, 2, 1, a corpus-sized word budget and at most 3 epochs per source."""
    return plan_mix(
        documents, cyclic_weights(*SOURCE_WEIGHTS), shares=[1.0], max_epochs=3
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that the production mix takes from each document."""
    return plan_production_mix(
        read_corpus_table(spark, folder, "documents")
    ).allocation()


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier in the corpus and summarize each document's removed and kept bytes."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, folder, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _digest_batches(batches: Batches) -> Batches:
    """Hash each conversation by streaming its parts in order, since partial digests cannot be merged."""
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(conv_id, conv_parts)
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, 4096)):
        batch = pa.RecordBatch.from_pylist(rows)
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape_control_strings(
                part["text"][span["start"] : span["end"]]
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
