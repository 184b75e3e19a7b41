"""Five-stage pipeline that turns raw documents into training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables, and
processes the full output of the previous stage. All stages but the last return rows of ``docs`` with the schema
unchanged, including any extra columns. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwright.llm.decontamination import drop_contaminated
from tillwright.llm.jaccard import drop_near_duplicates
from tillwright.llm.language_id import filter_by_language
from tillwright.llm.language_model import UNKNOWN, LanguageModel
from tillwright.llm.queries import (
    read_corpus_table,
    plan_production_mix,
    round_trip_tokens,
)
from tillwright.operators.staging import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified with high confidence as one of the corpus's labelled languages.

    Drops texts that are null, empty, contain no letters or use an unknown script. Labels are optional per document.
    If no document is labelled, the model is trained on the ``documents`` table in ``sf_dir`` instead.
    """
    model = LanguageModel.train(docs)
    if model.languages == (UNKNOWN,):
        model = LanguageModel.train(read_corpus_table(spark, sf_dir, "documents"))
    return filter_by_language(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles).

    Texts with no words are always kept. Duplicate ids are reduced to one row, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times so that every source, including null, is close to its target size."""
    return plan_production_mix(docs).apply(docs)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, as training sequences, then read them back and summarize each row."""
    return round_trip_tokens(docs, output)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet on shared storage.

    Sequence files are written to ``output``. If it is omitted, they only last for the lifetime of the application.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *selection_stages, (_, write_stage) = STAGES
    for _, stage in selection_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(write_stage(spark, docs, sf_dir, output))
