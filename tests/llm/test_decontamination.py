from collections import defaultdict
from itertools import combinations

import pytest
import regex

from tests.llm.samples import (
    documents,
    random_text,
    random_words,
    read_table_rows,
    replace_words,
)
from tillwright.llm import queries
from tillwright.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)


def benchmark(spark, texts):
    rows = [(*item, "mine") for item in enumerate(texts)]
    return spark.createDataFrame(rows, "item_id long, text string, seed string")


def extract_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def collect_contamination_flags(df):
    return [row.contaminated for row in df.orderBy("doc_id").collect()]


def test_corpus_matches_reference_search(spark, corpus):
    # With at most two substitutions, at least one of three disjoint 4-grams must match exactly.
    windows_by_ngram = defaultdict(set)
    for item in read_table_rows(corpus, "benchmark"):
        words = extract_words(item["text"])
        for window in zip(*(words[offset:] for offset in range(13))):
            for offset in (0, 4, 8):
                windows_by_ngram[window[offset : offset + 4]].add((offset, window))
    expected = {}
    for row in read_table_rows(corpus, "documents"):
        words = extract_words(row["text"])
        match_starts = {
            position - offset
            for position in range(len(words))
            for offset, window in windows_by_ngram.get(
                tuple(words[position : position + 4]), ()
            )
            if 0 <= position - offset <= len(words) - 13
            and sum(map(str.__ne__, window, words[position - offset :])) <= 2
        }
        expected[row["doc_id"]] = (bool(match_starts), len(match_starts))
    actual = queries.contaminated_documents(spark, corpus).collect()
    assert {row.doc_id: (row.contaminated, row.n_windows) for row in actual} == expected
    assert 0 < sum(row.contaminated for row in actual) < len(actual) / 10


@pytest.mark.parametrize(("length", "allowed"), [(13, 2), (8, 1)])
def test_finds_exactly_the_overlaps_within_substitution_limit(spark, length, allowed):
    item_words = random_words(0, length)
    substitutions = [
        positions
        for count in range(allowed + 2)
        for positions in combinations(range(length), count)
    ]
    texts = [
        f"{random_text(1, doc_id % 20)} {replace_words(item_words, positions)}"
        for doc_id, positions in enumerate(substitutions)
    ]
    overlaps_df = find_overlaps(
        documents(spark, texts), benchmark(spark, [" ".join(item_words)])
    ).drop("text_hash")
    expected = [
        (doc_id, 0, doc_id % 20, length, len(positions))
        for doc_id, positions in enumerate(substitutions)
    ]
    assert sorted(map(tuple, overlaps_df.collect())) == [
        row for row in expected if row[-1] <= allowed
    ]


def test_handles_edge_case_texts_and_ids(spark):
    item_words = random_words(0, 20)
    benchmark_df = benchmark(
        spark,
        [None, "", "too short to count", " ".join(item_words), " ".join(item_words)],
    )
    texts = [
        None,
        "",
        "too short to count",
        " ".join(item_words[:12]),
        ",\n".join(item_words).upper(),
    ]
    texts += [
        f"{random_text(1, 200_000)} {' '.join(item_words[-13:])}",
        " ".join(item_words),
        *[" ".join(item_words), "clean"] * 2,
    ]
    docs_df = documents(spark, texts, ids=[0, 1, 2, 3, 4, 5, 6, 6, 6, None, None])
    actual = flag_contaminated(docs_df, benchmark_df).collect()
    assert len(actual) == len(texts)
    assert sorted(
        (row.doc_id or -1, row.n_items) for row in actual if row.contaminated
    ) == [(doc_id, 1) for doc_id in (-1, 4, 5, 6, 6)]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert sorted(row.text or "" for row in clean_df.collect()) == sorted(
        ["", "", "clean", "clean", *texts[2:4]]
    )


def test_handles_empty_inputs(spark):
    assert collect_contamination_flags(
        flag_contaminated(documents(spark, [random_text(0, 20)]), benchmark(spark, []))
    ) == [False]
    assert (
        collect_contamination_flags(
            flag_contaminated(
                documents(spark, []), benchmark(spark, [random_text(0, 20)])
            )
        )
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask fits"):
        OverlapConfig(masks=("111111",))
