"""Test the distributed operators against brute-force reference implementations in plain Python."""

import itertools
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.comparing import LARGE_DATA_CONF, executed_plan
from tillwright.errors import CheckFailed
from tillwright.operators.audit import (
    audit_table,
    control_totals,
    distinct_ids,
    have_same_rows,
)
from tillwright.operators.components import find_component_roots
from tillwright.operators.concurrency import run_concurrently
from tillwright.operators.leaderboards import (
    bottom,
    top_n_rows_per_group,
    build_leaderboards,
    top,
)
from tillwright.operators.lineage import checkpoint_reliably
from tillwright.operators.lookups import join_null_safe, repeated_keys
from tillwright.operators.quantiles import exact_quantiles
from tillwright.operators.ranking import with_position, with_ranks, with_running_total

PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.99, 1]


@pytest.fixture(autouse=True)
def many_partitions(with_settings):
    with_settings(LARGE_DATA_CONF)


def random_cents(shape, count):
    rng = random.Random(count)
    generators = {
        "spread": lambda: int(rng.lognormvariate(8, 3)) * rng.choice([1, 1, -1]),
        "hot_value": lambda: rng.choice([0, rng.randrange(-50, 5000)]),
        "huge_and_close": lambda: 10**30 + rng.randrange(10**6),
        "constant": lambda: 7,
    }
    return [generators[shape]() for _ in range(count)]


def reference_quantile(values, probability):
    values, position = sorted(values), Fraction(str(probability)) * (len(values) - 1)
    lower = values[math.floor(position)]
    upper = values[math.ceil(position)]
    return lower + (upper - lower) * (position % 1)


@pytest.mark.parametrize("resolution", [3, 4096])
@pytest.mark.parametrize(
    ("shape", "count"),
    [
        ("spread", 1),
        ("spread", 2),
        ("spread", 3001),
        ("hot_value", 1000),
        ("huge_and_close", 500),
        ("constant", 9),
    ],
)
def test_quantiles_are_exact(spark, shape, count, resolution):
    values = random_cents(shape, count)
    df = checkpoint_reliably(
        spark.createDataFrame(
            [(Decimal(f"{value}e-2"),) for value in values] + [(None,)],
            "x decimal(38,2)",
        )
    )
    actual = exact_quantiles(df, {"x": "x"}, PROBABILITIES, resolution=resolution)["x"]
    assert [Fraction(value) * 100 for value in actual] == [
        reference_quantile(values, p) for p in PROBABILITIES
    ]


def test_quantiles_handle_weights_and_all_null_columns(spark):
    counts = [(value, value % 7 + 1) for value in range(-20, 200)]
    df = spark.createDataFrame(counts, "x bigint, times bigint")
    actual = exact_quantiles(
        df, {"x": "x", "none": F.lit(None)}, PROBABILITIES, weight="times", resolution=2
    )
    values = [value for value, weight in counts for _ in range(weight)]
    assert actual == {
        "x": [reference_quantile(values, p) for p in PROBABILITIES],
        "none": [None] * len(PROBABILITIES),
    }


def test_positions_and_running_totals(spark):
    values = list(enumerate(random_cents("hot_value", 3000)))
    df = spark.createDataFrame(values, "id bigint, x bigint")
    order_by = [F.desc("x"), "id"]
    sorted_rows = sorted(values, key=lambda row: (-row[1], row[0]))

    positions = {row.id: row.n for row in with_position(df, order_by, "n").collect()}
    assert [positions[key] for key, _ in sorted_rows] == list(range(1, 3001))
    running_totals = {
        row.id: row.n for row in with_running_total(df, order_by, "x", "n").collect()
    }
    assert [running_totals[key] for key, _ in sorted_rows] == list(
        itertools.accumulate(value for _, value in sorted_rows)
    )


@pytest.mark.parametrize("dense", [True, False])
@pytest.mark.parametrize("shape", ["spread", "hot_value", "huge_and_close", "constant"])
def test_ranks_match_reference(spark, shape, dense):
    values = [Decimal(f"{value}e-2") for value in random_cents(shape, 600)]
    ranked_df = with_ranks(
        spark.createDataFrame([(value,) for value in values], "x decimal(38,2)"),
        dense=dense,
        rank="x",
    )
    compared_values = set(values) if dense else values
    assert sorted(ranked_df.collect()) == sorted(
        (value, 1 + sum(other > value for other in compared_values)) for value in values
    )


def test_null_safe_join_splits_skewed_partition(spark, with_settings):
    with_settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    df = spark.range(90_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    joined_df = join_null_safe(df, repeated_keys(df, ["key"]), ["key"], "left")
    assert [row.row_count for row in joined_df.collect() if row.row_count] == [
        30_000
    ] * 30_000
    assert "skew=true" in executed_plan(joined_df)


def test_leaderboards_break_ties_by_key_and_skip_null_values(spark):
    df = spark.createDataFrame(
        [("b", 5), (None, 5), ("a", 5), ("c", 1), ("d", None), ("e", -2)],
        "key string, x int",
    )
    leaderboard_rows = build_leaderboards(
        df, ["key"], [top("x", 3), bottom("x", 2, among=F.col("x") > 0)]
    ).collect()
    assert sorted(
        (row.direction, row.list_position, row.key) for row in leaderboard_rows
    ) == [
        ("bottom", 1, "c"),
        ("bottom", 2, "a"),
        ("top", 1, "a"),
        ("top", 2, "b"),
        ("top", 3, None),
    ]


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).withColumn("parity", F.col("id") % 2)
    top_df = top_n_rows_per_group(df, ["parity"], [F.desc("id")], 2)
    assert sorted(row.id for row in top_df.collect()) == [996, 997, 998, 999]
    assert "2, Partial" in executed_plan(top_df)


def random_edges(num_nodes, num_edges):
    rng = random.Random(num_edges)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(1, 1)],
        list(itertools.pairwise(range(200))),
        list(itertools.pairwise(random.Random(0).sample(range(-100, 100), 200))),
        [(999, node) for node in range(300)],
        random_edges(300, 200),
    ],
    ids=["none", "loop", "chain", "shuffled_chain", "hub", "random"],
)
def test_connected_components_match_reference(spark, links):
    components = {node: {node} for edge in links for node in edge}
    for left, right in links:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    actual = find_component_roots(
        spark.createDataFrame(links, "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_audit_reports_every_failed_check(spark):
    df = spark.createDataFrame(
        [(None, 1), (None, 2), ("a", -3)], "key string, units bigint"
    )
    assert audit_table("t", df, ["key", "units"], [control_totals(df, ["units"])]) == 3
    error_pattern = "1 repeated keys.*row_count adds up to 3.*units adds up to 0 instead of 3.*1 rows with a loss"
    with pytest.raises(CheckFailed, match=error_pattern):
        audit_table(
            "t",
            df,
            ["key"],
            [control_totals(df.filter("units > 0"), ["units"])],
            {"a loss": F.col("units") < 0},
        )


def test_have_same_rows_compares_duplicate_counts(spark):
    def make_int_df(*values):
        return spark.createDataFrame([(value,) for value in values], "x int")

    assert have_same_rows(make_int_df(1, None, 1), make_int_df(None, 1, 1))
    assert not have_same_rows(make_int_df(1, None, 1), make_int_df(None, None, 1))
    assert not have_same_rows(make_int_df(), make_int_df(1))


def test_distinct_ids_detects_duplicate_next_to_gap(spark):
    ids_df = spark.createDataFrame(
        [(1,), (2,), (2,), (4,), (2**40,), (2**40 + 32768,)], "id bigint"
    )
    assert distinct_ids(ids_df, "id").first().distinct_ids == 5


def test_distinct_ids_handles_negative_and_boundary_values(spark):
    values = [0, 1, -1, 32768, -32768, 32769, 2**63 - 1, 1 - 2**63, -(2**63)]
    ids_df = spark.createDataFrame([(value,) for value in values * 2], "id bigint")
    assert distinct_ids(ids_df, "id").first().distinct_ids == len(values)


def test_run_concurrently_finishes_all_steps_before_raising(spark):
    completed_counts = []

    def run_step(num_rows):
        if not num_rows:
            raise CheckFailed("no rows")
        completed_counts.append(spark.range(num_rows).count())

    with pytest.raises(CheckFailed):
        run_concurrently(spark, run_step, [0, 5, 7])
    assert sorted(completed_counts) == [5, 7]
