"""Aggregate per-task links into one row per item with its link count and connected component.

A group of n near-duplicates has up to n squared links, so individual links are never shuffled. Each task instead emits
per-item link counts and a spanning forest, which takes one row per item and preserves connectivity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.components import find_component_roots
from tillwright.operators.lookups import join_null_safe

LINK_STATS_SCHEMA = "representative long, linked_to long, n_links long"


class LinkAccumulator:
    """Tracks link counts and components within one task. Item i has id ``ids[i]`` and represents ``copies[i]`` rows."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self._ids, self._copies = ids, copies
        self._roots = np.arange(len(ids))
        self.n_links = np.zeros(len(ids), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between pairs of distinct items. Each link must be added only once."""
        np.add.at(self.n_links, left, self._copies[right])
        np.add.at(self.n_links, right, self._copies[left])
        roots = self._roots
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots[:] = grandparents

    def findings(self) -> pa.RecordBatch:
        """Return ``LINK_STATS_SCHEMA`` rows that map each linked item to the minimum id in its component."""
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, self._roots, self._ids)
        has_links = self.n_links > 0
        columns = [
            self._ids[has_links],
            min_ids[self._roots[has_links]],
            self.n_links[has_links],
        ]
        return pa.record_batch(
            columns, names=["representative", "linked_to", "n_links"]
        )


def with_components(
    members: DataFrame, id_column: str, link_stats: DataFrame
) -> DataFrame:
    """Replace the ``representative`` and ``copies`` columns with ``n_links``, ``component_id`` and ``kept``.

    In ``members``, these columns hold the minimum id and size of each row's exact-duplicate group, or null for a row
    that cannot be linked. ``link_stats`` is a materialized table of per-task link statistics for those representatives.
    """
    roots = find_component_roots(link_stats.select("representative", "linked_to")).toDF(
        "representative", "root"
    )
    link_counts = link_stats.groupBy("representative").agg(
        F.sum("n_links").alias("found")
    )
    joined = join_null_safe(
        members,
        link_counts.join(roots, "representative", "left"),
        ["representative"],
        "left",
    )
    component_id = F.coalesce("root", "representative", id_column)
    return joined.select(
        *[name for name in members.columns if name not in ("representative", "copies")],
        (
            F.coalesce("found", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
        ).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col(id_column)).alias("kept"),
    )
