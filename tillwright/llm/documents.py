"""Helpers for document tables, which must have ``doc_id`` and ``text`` and may have any other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return ``text`` as a string, replacing null with the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other columns are pruned and cannot collide with an operator's own."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and drop rows with a null id, which cannot be ordered or linked to."""
    return select_texts(documents).filter(F.col("doc_id").isNotNull())


def text_hash() -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return F.xxhash64(text_or_empty())


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join the documents against ``rejected`` on ``doc_id`` and ``text_hash``, preserving all columns."""
    keyed = documents.select(
        "doc_id", text_hash().alias("text_hash"), F.struct("*").alias("document")
    )
    rejected_keys = rejected.select(
        F.col("doc_id").alias("rejected_id"), F.col("text_hash").alias("rejected_hash")
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("rejected_id")) & (
        F.col("text_hash") == F.col("rejected_hash")
    )
    return keyed.join(rejected_keys, join_condition, "left_anti").select("document.*")
