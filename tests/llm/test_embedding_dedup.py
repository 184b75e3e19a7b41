import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql
from tests.llm.samples import expected_components
from tillwright.llm import queries, queries_sql
from tillwright.llm.embedding_dedup import (
    tune_beam_width,
    make_probe_queries,
    find_similar_vectors,
)
from tillwright.llm.small_world import MAX_BEAM_WIDTH, SmallWorld, l2_normalize


def embeddings(spark, vectors, ids=None):
    rows = list(zip(range(len(vectors)) if ids is None else ids, vectors))
    conflicting_columns = {
        name: F.lit("mine") for name in ("vector", "kept", "n_links", "shard", "copies")
    }
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).withColumns(conflicting_columns)


def rotate_vectors(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def outcome(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def planted():
    """Return random vectors, neighbours just above and below the threshold, and one tight and one loose cluster."""
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.standard_normal((4000, 48)))
    clusters = [
        rotate_vectors(np.tile(base[index], (400, 1)), cosine, rng)
        for index, cosine in [(-1, 0.99), (-2, 0.945)]
    ]
    return np.vstack(
        [
            base,
            rotate_vectors(base[:400], 0.9001, rng),
            rotate_vectors(base[400:800], 0.8999, rng),
            *clusters,
        ]
    )


def test_corpus_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.similar_vector_groups(spark, corpus),
        queries_sql.SIMILAR_VECTOR_GROUPS,
        corpus,
    )


def test_high_recall_and_no_false_positives_against_brute_force(spark, planted):
    expected = expected_components(
        range(len(planted)),
        np.argwhere(np.triu(planted @ planted.T >= 0.9, 1)).tolist(),
    )
    scaled = planted * np.random.default_rng(1).uniform(0.1, 50, (len(planted), 1))
    actual = outcome(
        find_similar_vectors(embeddings(spark, scaled.tolist()), shard_bytes=400_000)
    )
    assert [row[0] for row in actual] == list(range(len(planted)))
    for vec_id, n_links, component_id, is_kept in actual:
        assert (
            n_links <= expected[vec_id][0]
            and expected[component_id][1] == expected[vec_id][1]
        )
        assert is_kept == (vec_id == component_id)
    assert sum(row[1] for row in actual) >= 0.98 * sum(
        n_links for n_links, _ in expected.values()
    )
    assert sum(row[1] for row in actual[4000:4400]) >= 0.98 * 400


def test_tuning_increases_beam_width_when_recall_is_low(planted):
    graph = SmallWorld.build(planted[:4000], 0.9)
    assert [len(layer) for layer in graph.layers] == [16, 256, 4000]

    def measure_recall(beam_width):
        return (
            sum(
                len(query_indices)
                for query_indices, _ in graph.neighbours(planted[4000:4400], beam_width)
            )
            / 400
        )

    for probe_queries in (make_probe_queries(graph), planted[4000:4400]):
        beam_width = tune_beam_width(graph, probe_queries, recall=0.97, beam=2)
        assert 2 < beam_width <= MAX_BEAM_WIDTH
        assert measure_recall(2) < 0.95 <= measure_recall(beam_width)


def test_transitive_matches_form_one_component(spark):
    vectors = [
        [float(np.cos(0.4 * step)), float(np.sin(0.4 * step))] for step in range(10)
    ]
    actual = outcome(
        find_similar_vectors(embeddings(spark, vectors, ids=range(9, -1, -1)))
    )
    assert actual == [
        (0, 1, 0, True),
        *[(vec_id, 2, 0, False) for vec_id in range(1, 9)],
        (9, 1, 0, False),
    ]


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    valid_vectors = [
        [1.0, 0.0],
        [1.0, 0.0],
        [1.0, 0.0],
        [1e300, 1e299],
        [1e-300, 0.0],
        [1.0, 0.0, 0.0],
        [2.0],
        [3.0],
        [-1.0],
    ]
    ids = [*range(12), 20, 20, 21, 22, 23, 24, 25, 26, 27, None]
    actual = outcome(
        find_similar_vectors(
            embeddings(spark, [*invalid_vectors, *valid_vectors, [1.0, 0.0]], ids)
        )
    )
    assert actual[:12] == [(vec_id, 0, vec_id, True) for vec_id in range(12)]
    assert actual[12:17] == [
        (vec_id, 4, 20, vec_id == 20) for vec_id in (20, 20, 21, 22, 23)
    ]
    assert actual[17:] == [
        (24, 0, 24, True),
        (25, 1, 25, True),
        (26, 1, 25, False),
        (27, 0, 27, True),
    ]


def test_single_precision_input_is_compared_in_double_precision(spark):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.standard_normal((200, 64)))
    vectors = (
        np.vstack([base, rotate_vectors(base, 0.9, rng)])
        .astype(np.float32)
        .astype(np.float64)
    )
    is_match = (
        np.einsum("ij,ij->i", l2_normalize(vectors[:200]), l2_normalize(vectors[200:]))
        >= 0.9
    )
    assert 50 < is_match.sum() < 150
    float32_df = embeddings(spark, vectors.tolist()).withColumn(
        "embedding", F.col("embedding").cast("array<float>")
    )
    assert [
        row[1] for row in outcome(find_similar_vectors(float32_df, recall=1.0))
    ] == np.tile(is_match, 2).tolist()


def test_vectors_differing_only_by_signed_zero_are_duplicates(spark):
    actual = outcome(
        find_similar_vectors(embeddings(spark, [[1.0, -0.0], [1.0, 0.0], [1.0, -0.0]]))
    )
    assert actual == [(0, 2, 0, True), (1, 2, 0, False), (2, 2, 0, False)]


def test_handles_empty_input(spark):
    assert find_similar_vectors(embeddings(spark, [])).collect() == []
