"""Synthetic documents and shared test helpers."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names the operators use internally. Extra input columns with these names must not cause conflicts.
CONFLICTING_COLUMNS = (
    "size digest key rank copies start words seed text_hash document kept host".split()
)


def documents(spark, texts, ids=None, sources=None, langs=None):
    """Build a multi-partition DataFrame with one row per text, including ``CONFLICTING_COLUMNS``."""
    count = len(texts)
    rows = zip(
        range(count) if ids is None else ids,
        texts,
        langs or [None] * count,
        sources or [None] * count,
    )
    df = spark.createDataFrame(list(rows), DOCUMENT_SCHEMA)
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def read_table_rows(table_dir, table_name):
    return pq.read_table(f"{table_dir}/{table_name}.parquet").to_pylist()


def split_ascii_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed, count):
    rng = random.Random(seed)
    return [f"w{rng.randrange(1_000_000)}" for _ in range(count)]


def random_text(seed, count):
    return " ".join(random_words(seed, count))


def replace_words(words, positions, mark="other"):
    return " ".join(
        f"{mark}{position}" if position in positions else word
        for position, word in enumerate(words)
    )


def expected_components(ids, edges):
    """Map each id to its degree and the smallest id in its connected component."""
    neighbours = {node: set() for node in ids}
    for node, neighbour in edges:
        neighbours[node].add(neighbour)
        neighbours[neighbour].add(node)
    roots = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return {node: (len(neighbours[node]), roots[node]) for node in ids}
