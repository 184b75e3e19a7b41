"""Test execution properties that do not affect results but determine performance at scale. Data is synthetic."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_same_rows, executed_plan
from tests.made_up import make_edge_case_tables, make_row, make_upload, write_tables
from tillwright.operators.audit import distinct_ids
from tillwright.operators.components import find_component_roots
from tillwright.operators.lineage import checkpoint_reliably, get_checkpoint_dir
from tillwright.plans.intelligence.products import (
    build_product_table,
    build_inventory_table,
)
from tillwright.plans.ledgers import Ledger
from tillwright.plans.publishing import publish, publish_together
from tillwright.plans.reports.comparisons import (
    monthly_purchase_vs_sales,
    purchase_vs_sales_value,
)
from tillwright.plans.reports.distribution import (
    assortment_counts_approx,
    sales_distribution_approx,
    sales_outliers,
)
from tillwright.plans.reports.performance import product_sales_performance
from tillwright.plans.uploads.applying import ingest_uploaded_sales
from tillwright.plans.uploads.parsing import upload_prepare_sales
from tillwright.sources.datasets import ACTIVITY, SALES, UPLOADS
from tillwright.sources.files import glob_paths
from tillwright.sources.tables import read_table

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000
# A task sorts its rows before writing unless this setting exceeds the number of destination tables.
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def folder(data_dir, with_settings):
    with_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return data_dir / "sf0.001"


@pytest.fixture
def sorted_writes(spark, with_settings, monkeypatch):
    """Record whether each partitioned write of loaded and rejected rows needed a sort, starting from Spark's defaults."""
    with_settings({MAX_FILE_WRITERS_KEY: "0"})
    sort_flags = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        initial_max_writers = int(spark.conf.get(MAX_FILE_WRITERS_KEY))
        original_parquet(writer, path)
        if glob_paths(spark, f"{path}/part=*"):
            sort_flags.append(
                min(initial_max_writers, int(spark.conf.get(MAX_FILE_WRITERS_KEY))) <= 2
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return sort_flags


def count_scanned_columns(df):
    return [
        schema.count(":")
        for schema in re.findall("ReadSchema: struct<(.*)>", executed_plan(df))
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, folder):
    monthly_df = monthly_purchase_vs_sales(spark, folder)
    assert (
        "GreaterThanOrEqual(po_date,2024-01-01), LessThan(po_date,2025-01-01)"
        in executed_plan(monthly_df)
    )
    assert count_scanned_columns(monthly_df) == [3, 3]


def test_outlier_cutoff_is_pushed_down_to_full_row_scan(spark, folder):
    outliers_df = sales_outliers(spark, folder, size=3)
    min_quantity = min(
        row.sales_quantity
        for row in outliers_df.collect()
        if row.measure == "sales_quantity"
    )
    assert f"GreaterThanOrEqual(sales_quantity,{min_quantity})" in executed_plan(
        outliers_df
    )


@pytest.mark.parametrize(
    ("job", "columns"), [(sales_distribution_approx, 3), (assortment_counts_approx, 4)]
)
def test_two_stage_sketch_merge_gives_same_estimates(
    spark, folder, tmp_path, monkeypatch, job, columns
):
    read_table(spark, folder, SALES).repartition(6).write.parquet(
        f"{tmp_path}/raw_sales.parquet"
    )
    monkeypatch.setattr("tillwright.plans.reports.distribution.SKETCHES_PER_MERGE", 1)
    estimates_df = job(spark, tmp_path)
    assert sorted(estimates_df.collect()) == sorted(job(spark, folder).collect())
    assert count_scanned_columns(estimates_df) == [columns]


def test_strings_are_trimmed_only_after_aggregation(spark, folder):
    plan = executed_plan(purchase_vs_sales_value(spark, folder))
    scan_stages = [stage for stage in plan.split("Exchange") if "FileScan" in stage]
    map_side_plans = [stage.partition("FileScan")[0] for stage in scan_stages]
    assert [
        "partial_sum" in subplan and "trim" not in subplan for subplan in map_side_plans
    ] == [True, True]


def test_shares_and_ranks_do_not_rescan_sales(spark, folder):
    assert "FileScan" not in executed_plan(product_sales_performance(spark, folder))


@pytest.mark.parametrize("setting", ["0", "7"])
def test_upload_ingestion_writes_base_sales_without_sort(
    spark, tmp_path, sorted_writes, with_settings, setting
):
    with_settings({MAX_FILE_WRITERS_KEY: setting})
    write_tables(
        tmp_path,
        {
            SALES: [make_row(SALES), make_row(SALES, brand=None)] * 20,
            UPLOADS: [make_upload(1, make_row(SALES))],
        },
    )
    assert ingest_uploaded_sales(spark, tmp_path).collect() == [
        (1, "appended", 1, 0, 1, 21)
    ]
    assert sorted_writes == [False]
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == setting


def test_distinct_ids_does_not_sort(spark):
    values = [*range(-200, 200), 63, -1, 2**63 - 1, -(2**63), None]
    count_df = distinct_ids(
        spark.createDataFrame([(value,) for value in values], "id bigint"), "id"
    )
    assert "Sort" not in executed_plan(count_df)
    assert count_df.first().distinct_ids == 402


@pytest.mark.parametrize("codec", [None, "snappy"])
def test_tables_use_zstd_unless_session_sets_codec(
    spark, warehouse, with_settings, codec
):
    with_settings({"spark.sql.parquet.compression.codec": codec} if codec else {})
    df = spark.range(3, numPartitions=1).selectExpr("id", "'dealt' AS destination")
    with warehouse.change() as txn:
        txn.replace("whole", df)
        txn.replace_each(df, df.destination, {"dealt": df.columns})
    for name in ("whole", "dealt"):
        (file,) = warehouse.read(name).inputFiles()
        assert file.endswith(f".{codec or 'zstd'}.parquet")
        assert warehouse.read(name).collect() == df.collect()


def test_product_tables_published_together_aggregate_each_fact_table_once(
    spark, tmp_path, monkeypatch
):
    source = write_tables(tmp_path, make_edge_case_tables(seed=3))
    tables = [build_product_table(), build_inventory_table()]
    published_separately = {
        table.name: publish(spark, source, None, table) for table in tables
    }
    aggregated_datasets = []
    original_subtotals = Ledger.subtotals

    def spy_subtotals(ledger, df, *keys):
        if keys:
            aggregated_datasets.append(ledger.dataset)
        return original_subtotals(ledger, df, *keys)

    monkeypatch.setattr(Ledger, "subtotals", spy_subtotals)
    published_together = publish_together(
        spark, source, None, [[table] for table in tables]
    )
    assert aggregated_datasets == list(ACTIVITY)
    for name, expected_df in published_separately.items():
        assert published_together.read(name).dtypes == expected_df.dtypes
        assert_same_rows(published_together.read(name).collect(), expected_df.collect())


def test_size_estimates_do_not_compound_across_connected_component_iterations(spark):
    roots_df = find_component_roots(spark.range(16).selectExpr("id", "id + 1 AS next"))
    assert (
        roots_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1_000_000
    )


def test_checkpoint_is_reliable_and_truncates_lineage(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/numbers")
    checkpointed_df = checkpoint_reliably(spark.read.parquet(f"{tmp_path}/numbers"))
    spark.range(0).write.parquet(f"{tmp_path}/numbers", mode="overwrite")
    assert checkpointed_df.count() == 5
    assert "ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString().decode()


def test_checkpoint_dir_is_required_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
