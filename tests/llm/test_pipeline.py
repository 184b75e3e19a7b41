import random
from collections import Counter

import corpus_pipeline
from tests.llm.samples import documents, read_table_rows
from tillwright.llm.queries import read_corpus_table
from tillwright.operators.staging import materialize


def collect_ids_per_stage(spark, docs_df, sf_dir):
    """Run the stages in order and return the ``doc_id`` counts of each stage's output."""
    input_dtypes, ids_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, sf_dir))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )
    return ids_by_stage


def test_each_stage_drops_only_the_expected_documents(spark, data_dir):
    sf_dir = str(data_dir / "sf0.001")
    rng = random.Random(0)
    english_words = [
        word
        for row in read_table_rows(sf_dir, "documents")
        if row["lang"] == "en"
        for word in row["text"].split()
    ]
    clean_texts = [" ".join(rng.choices(english_words, k=300)) for _ in range(30)] + [
        " ".join(rng.choices(english_words, k=60_000))
    ]
    contaminated_text = f"{' '.join(rng.choices(english_words, k=200))} {read_table_rows(sf_dir, 'benchmark')[0]['text']}"
    bad_docs = {
        100: None,
        101: "",
        102: "совсем другой язык " * 9,
        103: clean_texts[0],
        104: f"{clean_texts[1]} more",
        105: contaminated_text,
    }
    ids = [*range(31), 2, None, *bad_docs]
    texts = [*clean_texts, clean_texts[2], clean_texts[3], *bad_docs.values()]
    sources = [rng.choice(["a", "b", None]) for _ in ids]
    ids_by_stage = collect_ids_per_stage(
        spark, documents(spark, texts, ids, sources, ["en"] * 20 + [None] * 19), sf_dir
    )

    assert ids_by_stage["language_id"] == Counter([*range(31), 2, None, 103, 104, 105])
    assert ids_by_stage["near_duplicates"] == Counter([*range(31), 105])
    assert ids_by_stage["decontamination"] == Counter(range(31))
    assert (
        ids_by_stage["source_mix"].keys() <= set(range(31))
        and max(ids_by_stage["source_mix"].values()) == 3
    )
    assert ids_by_stage["token_ids"] == ids_by_stage["source_mix"]


def test_handles_empty_corpus(spark, data_dir, tmp_path):
    for name in ("documents", "benchmark"):
        read_corpus_table(spark, str(data_dir / "sf0.001"), name).limit(
            0
        ).write.parquet(str(tmp_path / f"{name}.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path), output=f"{tmp_path}/tokens")
    assert (tmp_path / "tokens" / "index").exists()
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.collect() == []
    )


def test_language_id_falls_back_to_corpus_labels_for_unlabelled_input(spark, data_dir):
    sf_dir = str(data_dir / "sf0.001")
    texts = [
        row["text"]
        for row in read_table_rows(sf_dir, "documents")
        if len(row["text"]) > 500
    ]
    filtered_df = corpus_pipeline.identify_language(
        spark, documents(spark, [*texts, "1 2 3"]), sf_dir
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(texts))
    )
