from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import documents, read_table_rows, split_ascii_words
from tillwright.llm import queries
from tillwright.llm.mixing import named_weights, plan_mix, cyclic_weights


def group_by_source(allocation_df):
    groups = defaultdict(list)
    for row in allocation_df.collect():
        groups[row.source].append(row)
    return groups


def assert_near_targets(groups):
    for rows in groups.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2 + 0.5
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3 for row in rows
        )


def test_corpus_mix_meets_weighted_targets(spark, corpus):
    groups = group_by_source(queries.source_mix(spark, corpus))
    sizes = {
        row["doc_id"]: len(split_ascii_words(row["text"]))
        for row in read_table_rows(corpus, "documents")
    }
    assert {row.doc_id: row.size for rows in groups.values() for row in rows} == sizes
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(groups))
    }
    for source, rows in groups.items():
        assert rows[0].target == pytest.approx(
            sum(sizes.values()) * weights[source] / sum(weights.values())
        )
    assert_near_targets(groups)


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    # Sources get weights 5, 2, 1, 5, 2 in code point order. Of the 1,000-word budget, "B" is capped at 30 and "é" at 0;
    # "a" reaches its cap only after their excess is redistributed. The other two split the remaining 790 in a 1:2 ratio.
    sizes = {"B": 10, "a": 60, "z": 430, "é": 0, None: 500}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    texts = ["w\tw\nw\x0bw\x0cw\rw w  w w w\xa0w"] * len(sources) + [None, " "]
    docs_df = documents(spark, texts, sources=[*sources, "é", "B"])
    groups = group_by_source(plan_mix(docs_df, cyclic_weights(5, 2, 1)).allocation())
    targets = {source: rows[0].target for source, rows in groups.items()}
    assert targets == pytest.approx(
        {"B": 30, "a": 180, "z": 790 / 3, "é": 0, None: 1580 / 3}
    )
    assert_near_targets(groups)


def test_thresholds_match_full_sort_and_smaller_mix_is_subset_of_larger(spark):
    source = F.when(F.col("id") % 10 > 0, "hot").otherwise("rare").alias("source")
    docs_df = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.lit("").alias("text"), source
    )
    mix = plan_mix(
        docs_df,
        named_weights({"hot": 3, "rare": 1}),
        shares=[0.1, 0.7],
        size=F.col("doc_id") % 7 + 1,
    )
    small_mix, large_mix = (
        {row.doc_id: row.copies for row in mix.allocation(share).collect()}
        for share in (0.1, 0.7)
    )
    assert all(small_mix[doc_id] <= large_mix[doc_id] for doc_id in small_mix)

    remaining_budget = round(0.7 * 0.75 * sum(doc_id % 7 + 1 for doc_id in large_mix))
    expected = set()
    for row in mix.sizes.filter("source = 'hot'").orderBy("draw").collect():
        if 2 * remaining_budget < row.size:
            break
        remaining_budget -= row.size
        expected.add(row.doc_id)
    assert {
        doc_id for doc_id, copies in large_mix.items() if copies and doc_id % 10
    } == expected


def test_applied_mix_matches_plan_regardless_of_partitioning(spark):
    texts = ["one two three"] * 40 + [None, "word " * 100_000, "again", "again"]
    docs_df = documents(
        spark,
        texts,
        ids=[*range(40), 40, None, 41, 41],
        sources=["a", "b"] * 20 + ["a", "c", "b", "b"],
    )
    weights = named_weights({"a": 1, "b": 2})
    planned_copies = Counter()
    for row in plan_mix(docs_df, weights, [0.002]).allocation(0.002).collect():
        planned_copies[row.doc_id] += row.copies
    mixed_df = plan_mix(docs_df.repartition(5), weights, [0.002]).apply(docs_df, 0.002)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies
    assert planned_copies[None] == 0 and planned_copies[41] in (4, 6)


def test_handles_empty_input_and_null_text(spark):
    assert (
        queries.plan_production_mix(documents(spark, [])).allocation().collect() == []
    )
    (row,) = (
        queries.plan_production_mix(documents(spark, [None])).allocation().collect()
    )
    assert tuple(row) == (0, 0, 0, 0.0, 0, 0, None)
