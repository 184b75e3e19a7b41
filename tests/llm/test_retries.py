"""Idempotency tests: retrying a task that fails after producing its output must not change the result."""

import pytest
from pyspark import TaskContext

from tillwright.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.token_sequences,
        queries.similar_document_groups,
        queries.similar_vector_groups,
        queries.repeated_passages,
    ],
)
def test_result_is_unchanged_when_every_first_attempt_fails(
    spark, data_dir, monkeypatch, query
):
    sf_dir = str(data_dir / "sf0.001")
    dataframe_cls = type(spark.range(0))
    expected = sorted(query(spark, sf_dir).collect())
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost on purpose")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    assert sorted(query(spark, sf_dir).collect()) == expected
