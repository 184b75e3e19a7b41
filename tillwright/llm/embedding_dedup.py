"""Find near-duplicate vectors using one small-world graph index per shard.

Identical vectors are deduplicated to one representative, and representatives are hash-partitioned into shards of
bounded size. Each shard's graph is built once and written to a file in shared storage. Every vector then queries every
shard: a task reads two files and searches each graph with the other's vectors. Before searching, it measures recall
against brute force and doubles the beam width until the target recall is met.

Search cost grows with the number of vectors times the number of shards. The search shuffles only file paths, so each
vector is stored once regardless of how many shards it queries.
"""

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    slice_by_size,
)
from tillwright.llm.linking import LINK_STATS_SCHEMA, LinkAccumulator, with_components
from tillwright.llm.small_world import (
    MAX_MATRIX_CELLS,
    MAX_DEGREE,
    ROUNDING_TOLERANCE,
    MAX_BEAM_WIDTH,
    SmallWorld,
    layer_sizes,
    l2_normalize,
)
from tillwright.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    open_for_reading,
    open_for_writing,
    get_shuffle_partitions,
)
from tillwright.operators.sieve import prefilter_by_hash
from tillwright.operators.staging import Store, materialize, working_tables
from tillwright.sources.files import temporary_folder

# A task loads two shards and needs about ten times the size of one shard in memory.
SHARD_BYTES = 32 << 20
MIN_SHARDS = 4
INITIAL_BEAM_WIDTH = 16
RECALL_SAMPLE_SIZE = 256

_SHARD_KEYS = ["width", "shard"]
_INDEX_SCHEMA = "width int, shard long, index struct<file: string, beam: long>"


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.97,
    shard_bytes: int = SHARD_BYTES,
    min_shards: int = MIN_SHARDS,
) -> DataFrame:
    """Link rows whose ``embedding`` values have a cosine similarity of at least ``threshold``, in double precision.

    Returns one row per vector: ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id`` (the
    smallest id in the connected component) and ``kept`` (whether the row has that id). Every row is indexed and there
    are no false positives. A link can be missed only by a search that met the ``recall`` target on a sample.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked, nor are vectors of
    different dimensions linked to each other. Duplicate rows link to each other, and rows that share an id share their
    links. Rows with a null id are dropped, other columns are ignored, and an empty input gives an empty result.
    """
    if not 0 < threshold < 1 or not 0 < recall <= 1:
        raise ValueError(
            "The threshold must lie between 0 and 1, and recall must be above 0 and at most 1"
        )
    spark = embeddings.sparkSession
    vectors = _prepare_vectors(embeddings)

    def search_shard_pairs(batches: Batches) -> Batches:
        for batch in batches:
            for shard_pair in batch.to_pylist():
                yield _link_shards(
                    shard_pair["low"], shard_pair["high"], threshold, recall
                )

    with working_tables(spark) as store:
        grouped = vectors.dropna().groupBy("vector", "key")
        distinct_vectors = store(
            grouped.agg(
                F.min("vec_id").alias("representative"), F.count("*").alias("copies")
            )
        )
        with_width = distinct_vectors.withColumn("width", F.size("vector"))
        n_shards = F.greatest(
            F.ceil(F.count("*") * F.col("width") * 8 / shard_bytes), F.lit(min_shards)
        )
        sharded = with_width.join(
            store(with_width.groupBy("width").agg(n_shards.alias("n_shards"))), "width"
        )
        sharded = sharded.withColumn("shard", F.pmod("key", "n_shards")).drop(
            "n_shards"
        )
        with temporary_folder(spark) as index_dir:
            indexes = map_groups(
                sharded,
                _SHARD_KEYS,
                lambda shard: _build_shard_index(shard, index_dir, threshold, recall),
                _INDEX_SCHEMA,
            )
            link_stats = store(
                map_batches(
                    _pair_shards(store(indexes)), search_shard_pairs, LINK_STATS_SCHEMA
                )
            )
        return materialize(
            with_components(
                _assign_representatives(vectors, distinct_vectors, store),
                "vec_id",
                link_stats,
            )
        )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` (null if invalid) and the vector's hash as ``key``.

    Single-precision input is not upcast until a task computes with it, which halves shuffle and storage size.
    """
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(is_valid, vector).alias("vector"),
    )
    return vectors.filter(F.col("vec_id").isNotNull()).withColumn(
        "key", F.xxhash64("vector")
    )


def _assign_representatives(
    vectors: DataFrame, distinct_vectors: DataFrame, store: Store
) -> DataFrame:
    """Return each row's ``representative`` and ``copies``. Only potential duplicates go through the join."""
    columns = ["vec_id", "representative", "copies"]
    unique_rows = distinct_vectors.filter(F.col("copies") == 1).withColumn(
        "vec_id", F.col("representative")
    )
    duplicate_groups = store(distinct_vectors.filter(F.col("copies") > 1))
    duplicate_rows = prefilter_by_hash(vectors, duplicate_groups, "key").join(
        duplicate_groups, ["key", "vector"]
    )
    invalid_rows = vectors.filter(F.col("vector").isNull()).select("vec_id")
    return (
        unique_rows.select(columns)
        .union(duplicate_rows.select(columns))
        .unionByName(invalid_rows, allowMissingColumns=True)
    )


def _pair_shards(indexes: DataFrame) -> DataFrame:
    """Pair each shard's index (``high``) with itself and with every earlier one of the same ``width`` (``low``)."""
    low_shard = F.explode(F.sequence(F.lit(0).cast("long"), "shard")).alias("shard")
    shard_pairs = indexes.select("width", F.col("index").alias("high"), low_shard).join(
        indexes, _SHARD_KEYS
    )
    return shard_pairs.select(F.col("index").alias("low"), "high").repartition(
        get_shuffle_partitions(indexes.sparkSession)
    )


def make_probe_queries(graph: SmallWorld) -> np.ndarray:
    """Generate worst-case queries by rotating a sample of the indexed vectors by the threshold angle.

    Links may be too rare to estimate recall from a sample of real queries, so every graph is tuned on these first.
    """
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(
        graph.vectors[rng.permutation(len(graph.vectors))[:RECALL_SAMPLE_SIZE]]
    )
    orthogonal = rng.standard_normal(base_vectors.shape)
    orthogonal -= (
        base_vectors * np.einsum("ij,ij->i", orthogonal, base_vectors)[:, None]
    )
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), ROUNDING_TOLERANCE
    )
    cosine = min(1.0, graph.threshold + ROUNDING_TOLERANCE)
    return cosine * base_vectors + np.sqrt(1 - cosine**2) * orthogonal


def tune_beam_width(
    graph: SmallWorld,
    queries: np.ndarray,
    recall: float,
    beam: int = INITIAL_BEAM_WIDTH,
) -> int:
    """Double ``beam`` until sampled queries reach ``recall`` against brute force, or it exceeds ``MAX_BEAM_WIDTH``."""
    sample = queries[
        np.random.default_rng(0).permutation(len(queries))[:RECALL_SAMPLE_SIZE]
    ]
    expected_counts = _count_by_brute_force(graph, sample)
    while (
        beam <= MAX_BEAM_WIDTH
        and _measure_recall(graph, sample, expected_counts, beam) < recall
    ):
        beam *= 2
    return beam


def _count_by_brute_force(graph: SmallWorld, queries: np.ndarray) -> np.ndarray:
    chunks = slice_by_size(np.full(len(graph.vectors), len(queries)), MAX_MATRIX_CELLS)
    similarities = (
        l2_normalize(queries) @ l2_normalize(graph.vectors[chunk]).T for chunk in chunks
    )
    return sum((block >= graph.threshold).sum(axis=1) for block in similarities)


def _measure_recall(
    graph: SmallWorld, queries: np.ndarray, expected_counts: np.ndarray, beam: int
) -> float:
    """Macro-average recall over queries that have neighbours, so one dense cluster cannot mask misses elsewhere."""
    queries = queries[expected_counts > 0]
    expected_counts = expected_counts[expected_counts > 0]
    found_counts = np.zeros(len(queries))
    for query_idx, _ in graph.neighbours(queries, beam):
        np.add.at(found_counts, query_idx, 1)
    return float(np.mean(found_counts / expected_counts)) if len(queries) else 1.0


def _matrix(shard: pa.Table) -> np.ndarray:
    """Return a shard's vectors, each scaled by a power of two to preserve cosines and avoid overflow when squaring."""
    vectors = (
        flatten_lists(shard["vector"])[0]
        .reshape(len(shard), -1)
        .astype(np.float64, copy=False)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _link_layout(n_rows: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each row's list length and each layer's flat indices. A row stores all its layers' links in one list."""
    sizes = layer_sizes(n_rows)[::-1]
    lengths = MAX_DEGREE * sum(np.arange(n_rows) < size for size in sizes)
    base_indices = lengths_to_offsets(lengths)[:-1, None] + np.arange(MAX_DEGREE)
    return (
        lengths,
        [base_indices[:size] + level * MAX_DEGREE for level, size in enumerate(sizes)][
            ::-1
        ],
    )


def _build_shard_index(
    shard: pa.Table, index_dir: str, threshold: float, recall: float
) -> pa.Table:
    """Build and write a shard's graph, and return its file path with the beam width tuned on probe queries.

    Each task attempt writes to a unique path, so a file left by a lost executor is never read.
    """
    # Sorting by hash gives the random order that graph construction requires.
    shard = shard.sort_by([("key", "ascending"), ("representative", "ascending")])
    graph = SmallWorld.build(_matrix(shard), threshold)
    lengths, layer_indices = _link_layout(len(shard))
    links = np.empty(lengths.sum(), np.int32)
    for layer, indices in zip(graph.layers, layer_indices):
        links[indices] = layer
    table = shard.select(["representative", "copies", "vector"])
    table = table.append_column("host", pa.array(graph.hosts)).append_column(
        "links", to_list_array(links, lengths)
    )
    path = f"{index_dir}/{uuid.uuid4().hex}.arrow"
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with open_for_writing(path) as sink, pa.ipc.new_file(
        sink, table.schema, options=options
    ) as writer:
        writer.write_table(table)
    index = pa.record_batch(
        {
            "file": [path],
            "beam": [tune_beam_width(graph, make_probe_queries(graph), recall)],
        }
    )
    return shard.select(_SHARD_KEYS)[:1].append_column("index", index.to_struct_array())


def _load_shard_index(index: dict, threshold: float) -> tuple[SmallWorld, np.ndarray]:
    """Load the graph written by ``_build_shard_index``, with a two-row array of representative ids and copy counts."""
    with open_for_reading(index["file"]) as source:
        shard = pa.ipc.open_file(
            source, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_all()
    links = flatten_lists(shard["links"])[0]
    layers = [links[indices] for indices in _link_layout(len(shard))[1]]
    items = np.array([shard["representative"].to_numpy(), shard["copies"].to_numpy()])
    return (
        SmallWorld(_matrix(shard), threshold, layers, shard["host"].to_numpy()),
        items,
    )


def _link_shards(
    low_index: dict, high_index: dict, threshold: float, recall: float
) -> pa.RecordBatch:
    """Find the links between two indexed shards, or within one shard if both are the same."""

    def search(graph: SmallWorld, index: dict, queries: np.ndarray):
        return graph.neighbours(
            queries, tune_beam_width(graph, queries, recall, index["beam"])
        )

    low_graph, low_items = _load_shard_index(low_index, threshold)
    if low_index == high_index:
        accumulator = LinkAccumulator(*low_items)
        for query_idx, match_idx in search(low_graph, low_index, low_graph.vectors):
            accumulator.add(
                query_idx[query_idx < match_idx], match_idx[query_idx < match_idx]
            )
        return accumulator.findings()

    high_graph, high_items = _load_shard_index(high_index, threshold)
    accumulator = LinkAccumulator(*np.hstack([low_items, high_items]))
    high_offset = len(low_graph.vectors)
    for query_idx, match_idx in search(high_graph, high_index, low_graph.vectors):
        accumulator.add(query_idx, match_idx + high_offset)
    # The reverse search only adds links to vectors that found no match above, so no link is counted twice.
    is_unmatched = accumulator.n_links == 0
    for query_idx, match_idx in search(low_graph, low_index, high_graph.vectors):
        accumulator.add(
            query_idx[is_unmatched[match_idx]] + high_offset,
            match_idx[is_unmatched[match_idx]],
        )
    return accumulator.findings()
