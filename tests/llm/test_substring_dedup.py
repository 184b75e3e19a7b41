import random
import re
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import documents, random_text, read_table_rows
from tillwright.llm import queries
from tillwright.llm.substring_dedup import find_anchor_runs, remove_duplicate_substrings
from tillwright.llm.suffix_sort import sort_suffixes


def brute_force_dedup(texts, length):
    """Yield the byte length, removed spans and retained bytes of each text, given in corpus order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        yield len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )


def outcome(result_df):
    return [
        (row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in result_df.orderBy("doc_id").collect()
    ]


def full_suffix_array(text, bases=None):
    data = np.frombuffer(text, np.uint8)
    return sort_suffixes(
        data,
        np.arange(len(data)),
        np.full(len(data), len(data)),
        np.zeros(len(data)),
        bases,
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=70).map(bytes))
def test_suffix_array_and_lcp_match_naive_sort(text):
    order, lcp = full_suffix_array(text)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    assert lcp[1:].tolist() == [
        len(commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])
    ]


def test_suffix_sort_retries_on_hash_collision():
    # With hash base 1, any two strings that are permutations of the same bytes collide.
    text = b"abbabaabbaababba" * 3
    with pytest.raises(ArithmeticError):
        full_suffix_array(text, iter([1]))
    order, _ = full_suffix_array(text, iter([1, 1_000_003]))
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])


def test_corpus_dedup_matches_brute_force(spark, corpus):
    rows = sorted(read_table_rows(corpus, "documents"), key=lambda row: row["doc_id"])
    expected = [
        (
            row["doc_id"],
            size,
            size - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        for row, (size, spans, retained) in zip(
            rows, brute_force_dedup([row["text"] for row in rows], 100)
        )
    ]
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, corpus).collect()))
        == expected
    )


@pytest.mark.parametrize(
    ("length", "crowd"), [(2, 50), (13, 1_000_000), (13, 20), (24, 3)]
)
def test_overlapping_duplicates_match_brute_force(spark, length, crowd):
    rng = random.Random(length)
    parts = ["".join(rng.choices("abé", k=rng.randrange(1, 12))) for _ in range(6)]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(120)]
    assert outcome(
        remove_duplicate_substrings(documents(spark, texts), length, crowd)
    ) == list(brute_force_dedup(texts, length))


def test_handles_edge_case_and_very_long_texts(spark):
    passage = random_text(0, 40)[:100]
    long_text = random_text(1, 60_000)
    texts = [
        None,
        "",
        "short",
        "short",
        passage[:60],
        passage[60:],
        passage,
        passage[:99],
        f"<{passage}>",
        passage,
    ]
    texts += [
        "a" * 99,
        "a" * 9000,
        "ab" * 300,
        long_text,
        f"{long_text[5:]}!",
        f"ü{long_text[32_700:32_900]}ü",
    ]
    actual = outcome(remove_duplicate_substrings(documents(spark, texts)))
    assert actual == list(brute_force_dedup(texts, 100))
    assert [retained.decode() for _, _, retained in actual[6:12]] == [
        passage,
        passage[:99],
        "<>",
        "",
        "a" * 99,
        "a",
    ]


def test_periodic_text_is_deduplicated_with_few_anchor_runs(spark):
    rng = random.Random(0)
    patterns = ["a", "ab", "word ", "-=-"]
    texts = [
        "".join(rng.choice(patterns) * rng.randrange(150) for _ in range(6))
        for _ in range(80)
    ]
    assert outcome(remove_duplicate_substrings(documents(spark, texts))) == list(
        brute_force_dedup(texts, 100)
    )

    large_texts = ["a" * 3_000_000, "word " * 1_000_000]
    assert [
        retained
        for _, _, retained in outcome(
            remove_duplicate_substrings(documents(spark, large_texts))
        )
    ] == [b"a", b"word "]
    assert (
        sum(
            runs.shape[1]
            for runs in find_anchor_runs(
                np.frombuffer(large_texts[0].encode(), np.uint8), 100
            )
        )
        < 1000
    )


def test_duplicate_rows_are_treated_as_one_document(spark):
    text = random_text(0, 40)
    result_df = remove_duplicate_substrings(
        documents(spark, [text] * 4, ids=[3, 3, 4, None])
    )
    assert sorted((row.doc_id, row.kept) for row in result_df.collect()) == [
        (3, text.encode())
    ] * 2 + [(4, b"")]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
