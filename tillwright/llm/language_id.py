"""Language identification by Bayesian fusion of a document's text and metadata.

    P(language | all evidence)  ~  P(text | language) * P(declared language | language) * P(language | host)

Each row first contributes its text-only posterior as a soft vote. Aggregating these votes gives the other two factors:

- The host prior is smoothed hierarchically: host towards domain, domain towards top-level domain (TLD), and TLD towards
  the corpus. A country-code TLD starts with a prior that favors the country's language. Each level excludes the votes
  of the level below it, and the host excludes the row's own vote, so no row reinforces its own prediction.
- A confusion matrix of declared versus detected languages is also learned, which down-weights templates that declare
  "en" on every page.

The text likelihood dominates for long texts. The metadata resolves short and ambiguous ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import total
from tillwright.llm.arrays import to_list_array, flatten_lists, rechunk_batches
from tillwright.llm.documents import text_hash, text_or_empty, exclude_documents
from tillwright.llm.language_model import UNKNOWN, LanguageModel, language_code
from tillwright.llm.tasks import Batches, map_batches
from tillwright.operators.lookups import join_null_safe
from tillwright.operators.staging import materialize

# Primary language for selected country-code TLDs.
COUNTRY_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)
_LANG_ATTRIBUTE_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]+)"""
_LANGUAGE_META_PATTERN = (
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]+)"""
)
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
)
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]*(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]*)?)$"
)


@dataclass(frozen=True)
class LanguageIdConfig:
    """Prior probabilities and the confidence threshold for accepting a prediction.

    ``smoothing`` is the pseudo-count, in votes, given to an initial prior or to the parent level's prior.
    """

    declared_is_right: float = 0.9
    country_is_right: float = 0.7
    smoothing: float = 10.0
    min_confidence: float = 0.65


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Extract visible ``text``, ``declared`` language and ``host`` from pages with ``page_id``, ``url`` and ``html``."""
    tags = [
        language_code(F.regexp_extract("html", pattern, 1))
        for pattern in (_LANG_ATTRIBUTE_PATTERN, _LANGUAGE_META_PATTERN)
    ]
    return pages.select(
        "page_id",
        F.regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
        F.coalesce(*tags).alias("declared"),
        F.nullif(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit("")).alias(
            "host"
        ),
    )


def extract_document_evidence(documents: DataFrame) -> DataFrame:
    """Build evidence for plain documents, with a null ``declared`` and ``source`` as the host. Labels are ignored."""
    declared = F.lit(None).cast("string").alias("declared")
    host = F.col("source").cast("string").alias("host")
    return documents.select(
        "doc_id", text_hash().alias("text_hash"), "text", declared, host
    )


def identify_languages(
    evidence: DataFrame,
    keys: Sequence[str],
    model: LanguageModel,
    config: LanguageIdConfig = LanguageIdConfig(),
) -> DataFrame:
    """Predict the language of each row of a DataFrame with ``text``, ``declared`` and ``host`` columns.

    Returns the ``keys`` with ``language``, its posterior as ``confidence``, ``text_language`` (the text-only
    prediction) and ``accepted`` (whether the language is known and meets ``min_confidence``).

    Texts are never truncated. A text that is null or has no letters is labelled "und" with confidence 0. A null host
    and a null or unknown declared language contribute no evidence. Ties are broken by language code order. Every row
    votes and is returned, including duplicates and rows with null keys. Other columns are ignored, and empty input
    produces empty output.
    """
    languages = model.languages
    broadcast_model = evidence.sparkSession.sparkContext.broadcast(model)
    declared = language_code(F.col("declared")).alias("declared")
    rows = evidence.select(
        F.struct(*keys).alias("key"), declared, "host", text_or_empty().alias("text")
    )
    key_ddl = f"key {rows.schema['key'].dataType.simpleString()}"
    schema = f"{key_ddl}, declared string, host string, log_likelihoods array<double>, votes array<double>"
    scored = materialize(
        map_batches(
            rows, lambda batches: _score_batches(batches, broadcast_model.value), schema
        )
    )

    vote_sums = F.array(
        *[total(F.col("votes")[index]) for index in range(len(languages))]
    )
    declared_or_unknown = F.when(
        F.col("declared").isin(list(languages[:-1])), F.col("declared")
    ).otherwise(UNKNOWN)
    votes_by_declared = dict(
        scored.groupBy(declared_or_unknown).agg(vote_sums).collect()
    )
    confusion_matrix = np.array(
        [
            votes_by_declared.get(language, [0.0] * len(languages))
            for language in languages
        ]
    )
    combiner = _EvidenceCombiner(languages, confusion_matrix, config)

    hosts = (
        scored.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(vote_sums.alias("votes"))
    )
    levels = {
        "domain": F.regexp_extract("host", _DOMAIN_PATTERN, 1),
        "suffix": F.substring_index("host", ".", -1),
    }
    priors = hosts = materialize(hosts.withColumns(levels))
    for level in levels:
        priors = join_null_safe(
            priors, hosts.groupBy(level).agg(vote_sums.alias(f"{level}_votes")), [level]
        )
    with_priors = scored.join(
        materialize(priors.withColumnRenamed("votes", "host_votes")), "host", "left"
    )
    schema = f"{key_ddl}, language string, confidence double, text_language string, accepted boolean"
    predictions = map_batches(
        with_priors, lambda batches: map(combiner.judge, batches), schema
    )
    return predictions.select(
        "key.*", "language", "confidence", "text_language", "accepted"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    allowed_languages: Sequence[str] | None = None,
    config: LanguageIdConfig = LanguageIdConfig(),
) -> DataFrame:
    """Keep documents, with all columns, whose prediction is accepted and in ``allowed_languages`` (any if None)."""
    predictions = identify_languages(
        extract_document_evidence(documents), ["doc_id", "text_hash"], model, config
    )
    is_allowed = F.col("accepted") & F.col("language").isin(
        list(model.languages if allowed_languages is None else allowed_languages)
    )
    return exclude_documents(
        documents,
        materialize(
            predictions.filter(~is_allowed).select("doc_id", "text_hash").distinct()
        ),
    )


def _posteriors(log_weights: np.ndarray) -> np.ndarray:
    weights = np.exp(log_weights - log_weights.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _score_batches(batches: Batches, model: LanguageModel) -> Batches:
    for chunk in rechunk_batches(batches):
        log_likelihoods, n_trigrams = model.log_likelihoods(chunk["text"])
        votes = _posteriors(log_likelihoods) * (n_trigrams > 0)[:, None]
        chunk, lengths = chunk.drop_columns("text"), np.full(
            len(chunk), len(model.languages)
        )
        chunk = chunk.append_column(
            "log_likelihoods", to_list_array(log_likelihoods.ravel(), lengths)
        )
        yield chunk.append_column("votes", to_list_array(votes.ravel(), lengths))


class _EvidenceCombiner:
    """Combines text, declared-language and host evidence into a prediction.

    ``confusion_matrix[d, l]`` is the sum of the votes for language l over the rows that declare language d.
    """

    def __init__(
        self,
        languages: tuple[str, ...],
        confusion_matrix: np.ndarray,
        config: LanguageIdConfig,
    ):
        self._languages = pa.array(languages)
        self._beliefs = config
        n_known = len(languages) - 1
        self._corpus_prior = self._smoothed(
            confusion_matrix.sum(axis=0), np.full(len(languages), 1 / len(languages))
        )
        is_correct = np.eye(len(languages), n_known)
        declared_prior = np.where(
            is_correct,
            config.declared_is_right,
            (1 - config.declared_is_right) / max(1, n_known - 1),
        )
        # The last row applies when the declared language is null or unknown.
        self._log_declared = np.log(
            np.vstack(
                [
                    self._smoothed(confusion_matrix[:-1].T, declared_prior).T,
                    np.ones(len(languages)),
                ]
            )
        )

    def judge(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        text_scores = self._matrix(batch["log_likelihoods"])
        row_votes = self._matrix(batch["votes"])
        declared_scores = self._log_declared[self._places(batch["declared"])]
        posteriors = _posteriors(
            text_scores + declared_scores + np.log(self._host_priors(batch, row_votes))
        )
        has_letters = row_votes.any(axis=1)
        unknown_index = len(self._languages) - 1
        best_index = np.where(has_letters, posteriors.argmax(axis=1), unknown_index)
        confidence = posteriors.max(axis=1) * has_letters
        return pa.record_batch(
            {
                "key": batch["key"],
                "language": self._languages.take(best_index),
                "confidence": confidence,
                "text_language": self._languages.take(
                    np.where(has_letters, text_scores.argmax(axis=1), unknown_index)
                ),
                "accepted": (best_index != unknown_index)
                & (confidence >= self._beliefs.min_confidence),
            }
        )

    def _host_priors(self, batch: pa.RecordBatch, row_votes: np.ndarray) -> np.ndarray:
        country_indices = pc.index_in(
            batch["suffix"], pa.array(list(COUNTRY_LANGUAGES))
        )
        country_bias = np.eye(len(self._languages))[
            self._places(
                pa.array(list(COUNTRY_LANGUAGES.values())).take(country_indices)
            )
        ]
        country_bias[:, -1] = 0
        country_bias *= self._beliefs.country_is_right
        priors = (
            country_bias
            + (1 - country_bias.sum(axis=1, keepdims=True)) * self._corpus_prior
        )
        vote_columns = ("suffix_votes", "domain_votes", "host_votes")
        level_votes = [
            *(
                self._matrix(pc.coalesce(batch[name], batch["votes"]))
                for name in vote_columns
            ),
            row_votes,
        ]
        for parent_votes, child_votes in zip(level_votes, level_votes[1:]):
            priors = self._smoothed(np.maximum(parent_votes - child_votes, 0), priors)
        return priors

    def _smoothed(self, votes: np.ndarray, prior: np.ndarray) -> np.ndarray:
        return (votes + self._beliefs.smoothing * prior) / (
            votes.sum(axis=-1, keepdims=True) + self._beliefs.smoothing
        )

    def _places(self, codes: pa.Array) -> np.ndarray:
        """Return the index of each language code, mapping null and unknown codes to the last index."""
        return (
            pc.index_in(codes, self._languages)
            .fill_null(len(self._languages) - 1)
            .to_numpy()
        )

    def _matrix(self, list_array: pa.Array) -> np.ndarray:
        return flatten_lists(list_array)[0].reshape(-1, len(self._languages))
