import re

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import documents, read_table_rows
from tillwright.llm import queries
from tillwright.llm.language_id import (
    extract_document_evidence,
    identify_languages,
    filter_by_language,
    extract_page_evidence,
)
from tillwright.llm.language_model import LanguageModel

# Two synthetic languages; "mama" is equally likely in both.
ENGLISH = "abba dada baba"
GERMAN = "zuzu kuku uzku"
EITHER = "mama"


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.train(
        documents(
            spark, [f"{ENGLISH} {EITHER}", f"{GERMAN} {EITHER}"], langs=["en-US", "DE"]
        )
    )


def predict_languages(spark, model, rows):
    """Return predictions for (text, declared language, host) rows, in input order."""
    evidence_df = spark.createDataFrame(
        [(row_id, *row) for row_id, row in enumerate(rows)],
        "id long, text string, declared string, host string",
    )
    return identify_languages(evidence_df, ["id"], model).orderBy("id").collect()


def test_accuracy_on_held_out_documents(spark, corpus):
    docs_df = queries.read_corpus_table(spark, corpus, "documents").withColumn(
        "held_out", F.xxhash64("text") % 2 == 0
    )
    model = LanguageModel.train(docs_df.filter("not held_out"))
    predictions_df = identify_languages(
        extract_document_evidence(docs_df.filter("held_out")), ["doc_id"], model
    ).join(docs_df, "doc_id")
    is_correct = [
        row.accepted and row.language == row.lang for row in predictions_df.collect()
    ]
    assert len(is_correct) > 400 and sum(is_correct) >= 0.99 * len(is_correct)


def test_classifies_every_page_and_document_in_corpus(spark, corpus):
    predictions = queries.identified_languages(spark, corpus).collect()
    page_languages = {
        row["page_id"]: re.search('lang="(..)"', row["html"])[1]
        for row in read_table_rows(corpus, "pages")
    }
    assert len(predictions) == len(page_languages) + len(
        read_table_rows(corpus, "documents")
    )
    assert sum(
        row.language == page_languages[row.page_id]
        for row in predictions
        if row.doc_id is None
    ) >= 0.95 * len(page_languages)


def test_metadata_resolves_ambiguous_text_but_does_not_override_clear_text(
    spark, model
):
    cases = [
        ((EITHER, "de-AT", None), "de"),
        ((EITHER, "EN", None), "en"),
        ((EITHER, None, "unseen.de"), "de"),
        ((EITHER, None, "unseen.co.uk"), "en"),
        ((EITHER, None, "www.one.example"), "de"),
        ((EITHER, None, "new.one.example"), "de"),
        ((EITHER, None, "new.two.example"), "en"),
        ((EITHER, None, "english.one.example"), "en"),
        ((f"{ENGLISH} " * 5, "de", "www.one.example"), "en"),
    ]
    host_prior_rows = [(GERMAN, None, "www.one.example")] * 60 + [
        (ENGLISH, None, "english.one.example")
    ] * 20
    host_prior_rows += [(ENGLISH, None, "www.two.example")] * 39
    predictions = predict_languages(
        spark, model, [row for row, _ in cases] + host_prior_rows
    )
    assert [row.language for row in predictions[: len(cases)]] == [
        language for _, language in cases
    ]


def test_language_declared_by_all_pages_is_downweighted(spark, model):
    def get_confidence(declared_on_german_pages):
        rows = [(EITHER, "en", None)] + [
            (ENGLISH, "en", None),
            (GERMAN, declared_on_german_pages, None),
        ] * 100
        return predict_languages(spark, model, rows)[0].confidence

    assert get_confidence("en") < 0.6 and get_confidence("de") > 0.95


def test_extracts_text_declared_language_and_host_from_pages(spark):
    rows = [
        (
            0,
            "HTTPS://user@Blog.Example.ORG.:80/a?b",
            "<HTML xml:lang='fr-CA'><script>if (a<b)</script>un&nbsp;<b>mot",
        ),
        (
            1,
            "example.org:80/x",
            '<meta content="de" http-equiv="Content-Language"><!-- <p>no -->Wort<style>p{',
        ),
        (2, None, None),
        (3, "", "<html data-lang=es>"),
    ]
    actual = extract_page_evidence(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    ).collect()
    assert [((row.text or "").split(), row.declared, row.host) for row in actual] == [
        (["un", "mot"], "fr", "blog.example.org"),
        (["Wort"], "de", "example.org"),
        ([], None, None),
        ([], None, None),
    ]


def test_handles_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        "12 + 34",
        "совсем другой язык",
        EITHER,
        f"{ENGLISH} " * 10 + f"{GERMAN} " * 400_000,
        ENGLISH,
    ]
    predictions = predict_languages(
        spark, model, [(text, "xx", None) for text in texts]
    )
    assert [row.language for row in predictions[:4] + predictions[5:]] == [
        "und"
    ] * 4 + ["de", "en"]
    assert [row.accepted for row in predictions] == [False] * 5 + [True] * 2
    assert predictions[0].confidence == 0


def test_filter_preserves_schema_and_distinguishes_rows_with_duplicate_ids(
    spark, model
):
    docs_df = documents(
        spark,
        [ENGLISH, ENGLISH, "???", GERMAN, None, GERMAN],
        ids=[1, 1, 1, 2, None, None],
    )
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(row.text for row in filtered_df.collect()) == [
        ENGLISH,
        ENGLISH,
        GERMAN,
        GERMAN,
    ]
    assert [
        row.text for row in filter_by_language(docs_df, model, ["de"]).collect()
    ] == [GERMAN, GERMAN]


def test_handles_empty_input_and_unlabelled_training_data(spark, model):
    assert filter_by_language(documents(spark, []), model).collect() == []
    unlabelled_model = LanguageModel.train(documents(spark, [ENGLISH]))
    assert [
        row.language
        for row in predict_languages(
            spark, unlabelled_model, [(ENGLISH, "en", "example.de")]
        )
    ] == ["und"]
