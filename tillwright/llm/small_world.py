"""Hierarchical navigable small world (HNSW) index for one shard of vectors (Malkov and Yashunin, 2018).

Rows arrive in random order, so the first 16, the first 256 and so on are random samples and serve as the upper layers.
Queries traverse the graph in batches so that NumPy can vectorize each step.

A large cluster of near-duplicates would saturate the beam of any nearby search. To avoid this, a row that meets the
similarity threshold with an existing node is stored as a member of that node instead of becoming a new node, and a
search checks the members of every node it finds.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from tillwright.llm.arrays import (
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    run_starts,
)

LAYER_RATIO = 16
LINKS_PER_INSERT = 16
MAX_DEGREE = 32
BUILD_BEAM_WIDTH = 48
INSERT_BATCH_SIZE = 512
# Above this beam width, a brute-force scan of all nodes is cheaper and is used instead.
MAX_BEAM_WIDTH = 512
# Margin for single-precision rounding in the graph search. Matches are then verified in double precision.
ROUNDING_TOLERANCE = 1e-4
# Maximum number of elements in an intermediate array.
MAX_MATRIX_CELLS = 1 << 22

_NO_ENTRY = np.iinfo(np.int64).max


def layer_sizes(n_rows: int) -> list[int]:
    """Return the number of leading rows in each layer, from the top layer down."""
    sizes, size = [], LAYER_RATIO
    while size < n_rows:
        sizes, size = [*sizes, size], size * LAYER_RATIO
    return [*sizes, n_rows]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class SmallWorld:
    """HNSW index that finds the rows whose cosine similarity to a query is at least ``threshold``.

    ``layers`` holds each layer's adjacency lists, top layer first and padded with -1. ``hosts`` maps each row to the
    node that represents it.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        threshold: float,
        layers: list[np.ndarray],
        hosts: np.ndarray,
    ):
        self.vectors = vectors
        self.threshold = threshold
        self.layers = layers
        self.hosts = hosts
        self._units = l2_normalize(vectors).astype(np.float32)

    @classmethod
    def build(cls, vectors: np.ndarray, threshold: float) -> "SmallWorld":
        links = np.full((len(vectors), MAX_DEGREE), -1, np.int32)
        graph = cls(
            vectors, threshold, [links], np.arange(len(vectors), dtype=np.int32)
        )
        n_inserted = 0
        for size in layer_sizes(len(vectors)):
            while n_inserted < size:
                rows = np.arange(
                    n_inserted,
                    min(
                        size,
                        n_inserted
                        + min(max(n_inserted, LAYER_RATIO), INSERT_BATCH_SIZE),
                    ),
                )
                graph._insert(rows)
                n_inserted += len(rows)
            if size < len(vectors):
                graph.layers.insert(-1, links[:size].copy())
        return graph

    def neighbours(
        self, queries: np.ndarray, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query indices and matching row indices. Each pair is verified and yielded only once.

        A query whose entire beam meets the threshold may have more neighbours, so it is retried with a wider beam.
        """
        unit_queries = l2_normalize(queries).astype(np.float32)
        query_norms = np.linalg.norm(queries, axis=1)
        members = np.argsort(self.hosts, kind="stable")
        offsets = lengths_to_offsets(np.bincount(self.hosts))
        pending = np.arange(len(queries))
        while len(pending):
            is_saturated = np.zeros(len(pending), bool)
            for batch in self._lockstep_parts(len(pending), beam_width):
                nodes, cosines = self._nearest(unit_queries[pending[batch]], beam_width)
                if beam_width <= MAX_BEAM_WIDTH:
                    is_saturated[batch] = (
                        cosines[:, -1] >= self.threshold - ROUNDING_TOLERANCE
                    )
                hit_queries, hit_positions = np.nonzero(
                    (cosines >= self._reach[nodes]) & ~is_saturated[batch, None]
                )
                hit_queries, nodes = (
                    pending[batch][hit_queries],
                    nodes[hit_queries, hit_positions],
                )
                sizes = offsets[nodes + 1] - offsets[nodes]
                for chunk in slice_by_size(
                    sizes * queries.shape[1], MAX_MATRIX_CELLS // 4
                ):
                    query_idx = np.repeat(hit_queries[chunk], sizes[chunk])
                    row_idx = members[
                        concat_ranges(offsets[nodes[chunk]], sizes[chunk])
                    ]
                    dot_products = np.einsum(
                        "ij,ij->i", queries[query_idx], self.vectors[row_idx]
                    )
                    is_match = (
                        dot_products / (query_norms[query_idx] * self._norms[row_idx])
                        >= self.threshold
                    )
                    yield query_idx[is_match], row_idx[is_match]
            pending = pending[is_saturated]
            beam_width = 2 * beam_width

    @cached_property
    def _norms(self) -> np.ndarray:
        return np.linalg.norm(self.vectors, axis=1)

    @cached_property
    def _reach(self) -> np.ndarray:
        """The minimum cosine similarity to each node at which a query can still match one of its members."""
        dot_products = np.einsum("ij,ij->i", self.vectors, self.vectors[self.hosts])
        radius = np.zeros(len(self.hosts))
        np.maximum.at(
            radius,
            self.hosts,
            np.arccos(
                np.clip(dot_products / self._norms / self._norms[self.hosts], -1, 1)
            ),
        )
        return (
            np.cos(np.minimum(np.arccos(self.threshold) + radius, np.pi))
            - ROUNDING_TOLERANCE
        )

    def _lockstep_parts(self, n_queries: int, beam_width: int) -> Iterator[slice]:
        n_rows, dim = self._units.shape
        return slice_by_size(
            np.full(
                n_queries,
                (
                    n_rows
                    if beam_width > MAX_BEAM_WIDTH
                    else max(n_rows // 8, 2 * MAX_DEGREE * dim)
                ),
            ),
            MAX_MATRIX_CELLS,
        )

    def _nearest(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's nearest nodes and their cosines, by greedy descent then bottom-layer beam search."""
        if beam_width > MAX_BEAM_WIDTH:
            nodes = np.flatnonzero(self.hosts == np.arange(len(self.hosts)))
            return (
                np.broadcast_to(nodes, (len(queries), len(nodes))),
                queries @ self._units[nodes].T,
            )
        nodes = np.zeros((len(queries), 1), np.int64)
        for links in self.layers[:-1]:
            nodes, _ = self._walk(links, queries, nodes, 1)
        return self._walk(self.layers[-1], queries, nodes, beam_width)

    def _walk(
        self, links: np.ndarray, queries: np.ndarray, nodes: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search from the given nodes. Returns each query's beam, nearest first and padded with -1.

        Each beam entry packs the distance, the node and an expanded flag into one integer, so a plain sort orders it.
        """
        beams = np.full((len(queries), beam_width), _NO_ENTRY)
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, -1] = True
        active = np.arange(len(queries))
        while len(active):
            distances = 2 - self._cosines(queries[active], nodes)
            entries = distances.view(np.int32).astype(np.int64) << 32 | nodes << 1
            entries[visited[active[:, None], nodes]] = _NO_ENTRY
            visited[active[:, None], nodes] = True
            best = np.sort(np.hstack([beams[active], entries]), axis=1)[:, :beam_width]
            next_idx = np.arange(len(best)), np.argmin(best & 1, axis=1)
            next_entries = best[next_idx]
            best[next_idx] |= 1
            beams[active] = best
            has_unexpanded = next_entries & 1 == 0
            active = active[has_unexpanded]
            nodes = links[(next_entries[has_unexpanded] & 0xFFFFFFFF) >> 1]
        is_valid = beams != _NO_ENTRY
        cosines = 2 - (beams >> 32).astype(np.int32).view(np.float32)
        return np.where(is_valid, (beams & 0xFFFFFFFF) >> 1, -1), np.where(
            is_valid, cosines, -np.inf
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.matmul(self._units.take(nodes, axis=0), queries[:, :, None])[:, :, 0]

    def _insert(self, rows: np.ndarray) -> None:
        """Insert a batch of rows, linking them to their nearest existing nodes and to each other."""
        unit_vectors = self._units[rows]
        nodes = np.full((len(rows), BUILD_BEAM_WIDTH), -1)
        cosines = np.full((len(rows), BUILD_BEAM_WIDTH), -np.inf)
        for batch in (
            self._lockstep_parts(len(rows), BUILD_BEAM_WIDTH) if rows[0] else ()
        ):
            nodes[batch], cosines[batch] = self._nearest(
                unit_vectors[batch], BUILD_BEAM_WIDTH
            )
        is_node = cosines[:, 0] < self.threshold
        self.hosts[rows[~is_node]] = nodes[~is_node, 0]
        pairwise_cosines = np.where(
            np.tri(len(rows), k=-1, dtype=bool), unit_vectors @ unit_vectors.T, -np.inf
        )
        for i in np.flatnonzero(
            is_node & (pairwise_cosines.max(axis=1) >= self.threshold)
        ):
            if len(
                matches := np.flatnonzero(
                    is_node & (pairwise_cosines[i] >= self.threshold)
                )
            ):
                is_node[i], self.hosts[rows[i]] = False, rows[matches[0]]

        nodes = np.hstack([nodes, np.broadcast_to(rows, pairwise_cosines.shape)])[
            is_node
        ]
        cosines = np.hstack([cosines, np.where(is_node, pairwise_cosines, -np.inf)])[
            is_node
        ]
        nearest = np.argpartition(-cosines, BUILD_BEAM_WIDTH, axis=1)[
            :, :BUILD_BEAM_WIDTH
        ]
        candidates = np.take_along_axis(
            np.where(np.isfinite(cosines), nodes, -1), nearest, axis=1
        )
        selected = self._diverse(rows[is_node], candidates, LINKS_PER_INSERT)
        self.layers[-1][rows[is_node], :LINKS_PER_INSERT] = selected
        self._link_back(
            selected[selected >= 0], rows[is_node][np.nonzero(selected >= 0)[0]]
        )

    def _link_back(self, nodes: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add a reverse link from each node to its new neighbour, pruning the links of nodes above ``MAX_DEGREE``."""
        links = self.layers[-1]
        order = np.argsort(nodes, kind="stable")
        nodes, new_nodes = nodes[order], new_nodes[order]
        while len(nodes):
            is_first = run_starts(nodes)
            targets = nodes[is_first]
            target_idx = np.cumsum(is_first) - 1
            rank = np.arange(len(nodes)) - np.flatnonzero(is_first)[target_idx]
            in_batch = rank < LINKS_PER_INSERT
            extended_links = np.pad(
                links[targets], ((0, 0), (0, LINKS_PER_INSERT)), constant_values=-1
            )
            extended_links[
                target_idx[in_batch],
                (extended_links >= 0).sum(axis=1)[target_idx[in_batch]]
                + rank[in_batch],
            ] = new_nodes[in_batch]
            overflows = extended_links[:, MAX_DEGREE] >= 0
            links[targets] = extended_links[:, :MAX_DEGREE]
            links[targets[overflows]] = self._diverse(
                targets[overflows], extended_links[overflows], MAX_DEGREE
            )
            nodes = nodes[~in_batch]
            new_nodes = new_nodes[~in_batch]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_links: int
    ) -> np.ndarray:
        """Select each node's nearest candidates, pruning any that are closer to a selected one than to the node."""
        selected = np.empty((len(nodes), max_links), np.int32)
        for batch in slice_by_size(
            np.full(len(nodes), candidates.shape[1] * self._units.shape[1]),
            MAX_MATRIX_CELLS,
        ):
            batch_candidates = candidates[batch]
            cosines = np.where(
                batch_candidates >= 0,
                self._cosines(self._units[nodes[batch]], batch_candidates),
                -np.inf,
            )
            order = np.argsort(-cosines, axis=1)
            batch_candidates = np.take_along_axis(batch_candidates, order, axis=1)
            cosines = np.take_along_axis(cosines, order, axis=1)
            unit_vectors = self._units[batch_candidates]
            dominates = (
                unit_vectors @ unit_vectors.transpose(0, 2, 1) > cosines[:, None, :]
            )
            is_pruned = batch_candidates < 0
            for rank in range(batch_candidates.shape[1] - 1):
                is_pruned[:, rank + 1 :] |= (
                    dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
                )
            order = np.argsort(is_pruned, axis=1, kind="stable")[:, :max_links]
            selected[batch] = np.take_along_axis(
                np.where(is_pruned, -1, batch_candidates), order, axis=1
            )
        return selected
