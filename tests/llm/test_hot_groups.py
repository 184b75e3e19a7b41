"""Data skew tests: a third of all rows share one hot key, at a scale where pairwise processing would not finish."""

import pytest
from pyspark.sql import functions as F

from tillwright.llm.decontamination import flag_contaminated
from tillwright.llm.embedding_dedup import find_similar_vectors
from tillwright.llm.jaccard import find_similar_documents
from tillwright.llm.reply_trees import select_best_branches
from tillwright.llm.substring_dedup import remove_duplicate_substrings

ROWS, HOT = 30_000, 10_000


def synthetic_text_column(seed_column, n_words):
    return F.concat_ws(
        " ",
        *[
            F.left(F.md5(F.concat(seed_column, F.lit(f"/{position}"))), F.lit(9))
            for position in range(n_words)
        ],
    )


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which every third row has ``seed`` 0 and the rest have unique seeds."""
    return spark.range(ROWS).withColumn(
        "seed", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )


def counts(df, *columns):
    return {row[:-1]: row[-1] for row in df.groupBy(*columns).count().collect()}


def test_heavily_duplicated_text_with_shared_boilerplate(rows):
    text = F.concat(
        synthetic_text_column("seed", 12),
        F.lit(" all rights reserved by the makers of this page"),
    )
    groups_df = find_similar_documents(
        rows.select(F.col("id").alias("doc_id"), text.alias("text"))
    )
    assert counts(groups_df, "n_links", "kept") == {
        (0, True): ROWS - HOT,
        (HOT - 1, True): 1,
        (HOT - 1, False): HOT - 1,
    }


def test_heavily_duplicated_substring_in_distinct_documents(rows):
    text = F.concat(
        synthetic_text_column("seed", 12), F.lit("|"), F.md5(F.col("id").cast("string"))
    )
    deduplicated_df = remove_duplicate_substrings(
        rows.select(F.col("id").alias("doc_id"), text.alias("text"))
    )
    assert counts(deduplicated_df, F.size("spans"), F.length("kept") <= 32) == {
        (0, False): ROWS - HOT + 1,
        (1, True): HOT - 1,
    }


def test_item_heavily_duplicated_in_both_benchmark_and_corpus(rows):
    texts_df = rows.withColumns(
        {
            "doc_id": F.col("id"),
            "item_id": F.col("id"),
            "text": synthetic_text_column("seed", 13),
        }
    )
    flagged_df = flag_contaminated(texts_df, texts_df.filter("item_id % 3 = 0"))
    assert counts(flagged_df, "n_items") == {(0,): ROWS - HOT, (1,): HOT}


def test_heavily_duplicated_vector(rows):
    vector = F.array(*[F.hash("seed", F.lit(dimension)) for dimension in range(32)])
    groups_df = find_similar_vectors(
        rows.filter("seed < 3000").select(
            F.col("id").alias("vec_id"), vector.alias("embedding")
        )
    )
    assert counts(groups_df.filter("component_id = 0"), "n_links") == {(HOT - 1,): HOT}


def test_message_with_high_reply_fan_out(rows):
    columns = [
        "seed AS tree_id",
        "id AS message_id",
        "nullif(seed, id) AS parent_id",
        "id AS score",
        "id AS text",
    ]
    turns_df = select_best_branches(rows.selectExpr(*columns, "'user' AS role"))
    assert sorted(row.text for row in turns_df.filter("tree_id = 0").collect()) == [
        "0",
        str(ROWS - 3),
    ]
