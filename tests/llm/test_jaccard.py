import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_matches_sql
from tests.llm.samples import (
    expected_components,
    documents,
    random_text,
    random_words,
    read_table_rows,
    replace_words,
    split_ascii_words,
)
from tillwright.llm import queries, queries_sql
from tillwright.llm.jaccard import (
    build_bitmaps,
    drop_near_duplicates,
    fold_bitmaps,
    overlap_upper_bound,
    find_similar_documents,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_similarity(texts, shingle_size, threshold):
    def build_shingles(text):
        words = split_ascii_words((text or "").translate(ASCII_LOWER))
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(1, len(words) - shingle_size + 1))
            if words
        }

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and Fraction(
            overlap, len(left) + len(right) - overlap
        ) >= Fraction(str(threshold))

    shingles = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    components = expected_components(
        shingles,
        [
            pair
            for pair in combinations(shingles, 2)
            if is_similar(shingles[pair[0]], shingles[pair[1]])
        ],
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), *components[doc_id]) for doc_id in shingles
    )


def outcome(df):
    return sorted(
        map(
            tuple,
            df.select("doc_id", "n_shingles", "n_links", "component_id").collect(),
        )
    )


def test_corpus_matches_brute_force_and_reference_sql(spark, corpus):
    expected = brute_force_similarity(
        {row["doc_id"]: row["text"] for row in read_table_rows(corpus, "documents")},
        4,
        0.85,
    )
    groups_df = queries.similar_document_groups(spark, corpus)
    assert outcome(groups_df) == expected
    assert_matches_sql(groups_df, queries_sql.SIMILAR_DOCUMENT_GROUPS, corpus)


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (1, 0.3)])
def test_clusters_near_band_boundaries_across_many_tiles(spark, width, threshold):
    rng, texts = random.Random(1), []
    for cluster_id, length in enumerate([20, 36, 68, 132]):
        for variant in range(40):
            words = random_words(cluster_id, length + 8)[
                : length + rng.randrange(-6, 7)
            ]
            positions = rng.sample(range(length), rng.randrange(3))
            texts.append(replace_words(words, positions, mark=f"m{variant % 5}"))
    groups_df = find_similar_documents(
        documents(spark, texts), width, threshold, block_sets=7
    )
    assert outcome(groups_df) == brute_force_similarity(
        dict(enumerate(texts)), width, threshold
    )


def test_handles_edge_case_texts_and_inclusive_threshold(spark):
    base_words = random_words(0, 23)
    long_doc_words = random_words(1, 150_000)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "One two",
        " one\x0bTWO\r",
        "one two three",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += [
        " ".join(base_words),
        " ".join(base_words[:20]),
        " ".join(base_words[4:]),
        " ".join(long_doc_words),
        replace_words(long_doc_words, {149_990}),
    ]
    actual = outcome(find_similar_documents(documents(spark, texts), 4, 0.85))
    assert actual == brute_force_similarity(dict(enumerate(texts)), 4, 0.85)
    # Sharing 17 of 20 shingles exactly meets the 0.85 threshold; 16 of 20 falls below it.
    assert [row[3] for row in actual] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
        11,
        13,
        14,
        14,
    ]


def test_duplicate_rows_are_linked_and_deduplicated(spark):
    docs_df = documents(
        spark,
        [random_text(0, 30)] * 3 + [random_text(1, 30), None, random_text(2, 30)],
        ids=[5, 5, 7, 8, 9, None],
    )
    actual = outcome(find_similar_documents(docs_df))
    assert actual == [
        (5, 26, 2, 5),
        (5, 26, 2, 5),
        (7, 26, 2, 5),
        (8, 26, 0, 8),
        (9, 0, 0, 9),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted((row.doc_id, row.kept) for row in deduplicated_df.collect()) == [
        (5, "mine"),
        (8, "mine"),
        (9, "mine"),
    ]


def test_handles_empty_input(spark):
    assert find_similar_documents(documents(spark, [])).collect() == []


def test_bitmap_bound_never_underestimates_overlap_and_prunes_disjoint_sets():
    rng = np.random.default_rng(0)
    hashes = rng.integers(-(2**63), 2**63 - 1, 400)
    hash_sets = [
        hashes[:100],
        hashes[:100],
        hashes[200:300],
        *(rng.choice(hashes[:120], 100, replace=False) for _ in range(50)),
    ]
    signatures = fold_bitmaps(
        build_bitmaps(np.concatenate(hash_sets), np.full(len(hash_sets), 100)), 2
    )
    bounds = overlap_upper_bound(
        signatures[0], signatures, np.full(len(hash_sets), 200)
    )
    assert (
        bounds >= [len(np.intersect1d(hash_sets[0], other)) for other in hash_sets]
    ).all()
    assert bounds[1] == 100 and bounds[2] < 80
