"""Test that streams match batch results regardless of arrival order, batch boundaries and restarts. Data is synthetic."""

import random
import threading
import time
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_matches_sql, get_reference_sql
from tests.made_up import (
    add_parquet_file,
    make_edge_case_tables,
    csv_text,
    make_row,
    make_upload,
    write_exports,
)
from tillwright.catalog import jobs_in
from tillwright.plans.reports.distribution import OutlierThresholds
from tillwright.sources.datasets import BEGIN_INVENTORY, PURCHASES, SALES, UPLOADS
from tillwright.sources.warehouse import MAX_DATA_DIRS, Warehouse
from tillwright.streaming.jobs import (
    stream_monthly_sales,
    stream_sales_outlier_alerts,
    stream_uploaded_sales,
)
from tillwright.streaming.running import TriggerConfig

STREAMING_JOBS = jobs_in("streaming")
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def write_input_batches(input_dir, *batch_indexes):
    """Write the given input batches (0-3), each containing a random quarter of every streamed table."""
    tables = make_edge_case_tables(seed=5)
    for dataset in (SALES, PURCHASES, BEGIN_INVENTORY, UPLOADS):
        random.Random(0).shuffle(tables[dataset])
        for batch_index in batch_indexes:
            add_parquet_file(input_dir, dataset, tables[dataset][batch_index::4])
    return input_dir


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_batch_replay_is_idempotent(spark, tmp_path, warehouse, name):
    input_dir = write_input_batches(tmp_path / "arrivals", 2, 0)
    STREAMING_JOBS[name](spark, input_dir, warehouse, ONE_FILE_PER_BATCH)
    # Simulate a crash after the last batch was written but before it was committed to the checkpoint.
    for commit_file in Path(warehouse.root).glob("_streams/*/*/commits/*1*"):
        commit_file.unlink()

    result_df = STREAMING_JOBS[name](
        spark, write_input_batches(input_dir, 3, 1), Warehouse(spark, warehouse.root)
    )
    assert_matches_sql(result_df, get_reference_sql(STREAMING_JOBS[name]), input_dir)


@pytest.mark.parametrize(
    "name", [name for name in STREAMING_JOBS if name != "stream_sales_outlier_alerts"]
)
def test_batch_is_reprocessed_after_publish_failure(
    spark, tmp_path, warehouse, monkeypatch, name
):
    def raise_storage_error(*_):
        raise OSError("storage is away")

    input_dir = write_input_batches(tmp_path / "arrivals", 0)
    STREAMING_JOBS[name](spark, input_dir, warehouse)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("tillwright.sources.files.create_text", raise_storage_error)
        STREAMING_JOBS[name](spark, write_input_batches(input_dir, 1), warehouse)
    assert_matches_sql(
        STREAMING_JOBS[name](spark, input_dir, warehouse),
        get_reference_sql(STREAMING_JOBS[name]),
        input_dir,
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_empty_input_dir_returns_no_rows(spark, tmp_path, name):
    for dataset in (SALES, PURCHASES, BEGIN_INVENTORY, UPLOADS):
        (tmp_path / f"{dataset.table}.parquet").mkdir()
    assert STREAMING_JOBS[name](spark, tmp_path).collect() == []
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_records_rejected_uploads_and_deduplicates_redeliveries(
    spark, tmp_path, warehouse
):
    sale = make_row(SALES)
    valid_upload = make_upload(1, sale)
    add_parquet_file(
        tmp_path,
        UPLOADS,
        [
            valid_upload,
            valid_upload,
            make_upload(2, sale, sale | {"sales_date": "soon"}),
            make_upload(3),
            make_upload(4, dataset=None),
        ],
    )
    add_parquet_file(tmp_path, UPLOADS, [valid_upload, make_upload(5, sale)])
    sales_df = stream_uploaded_sales(spark, tmp_path, warehouse, ONE_FILE_PER_BATCH)
    assert sorted(row.upload_id for row in sales_df.collect()) == [1, 5]
    receipts_df = warehouse.read("upload_receipts").select("upload_id", "reject_reason")
    assert sorted(receipts_df.collect()) == [
        (1, None),
        (2, "bad_rows"),
        (3, "no_rows"),
        (4, "no_dataset"),
        (5, None),
    ]


def test_many_small_batches_stay_within_data_dir_limit(spark, tmp_path, warehouse):
    num_batches = MAX_DATA_DIRS + 3
    for upload_id in range(num_batches):
        add_parquet_file(
            tmp_path,
            UPLOADS,
            [make_upload(upload_id, make_row(SALES)), make_upload(0, make_row(SALES))],
        )
    sales_df = stream_uploaded_sales(spark, tmp_path, warehouse, ONE_FILE_PER_BATCH)
    assert sorted(row.upload_id for row in sales_df.collect()) == list(
        range(num_batches)
    )
    assert all(
        len(table.folders) <= MAX_DATA_DIRS
        for table in warehouse.snapshot().tables.values()
    )


def test_alerts_from_csv_with_custom_thresholds(spark, tmp_path):
    sales = [
        make_row(SALES, sales_quantity=2),
        make_row(SALES, sales_quantity=3, sales_dollars=None),
        make_row(SALES, sales_dollars="10.01"),
    ]
    alerts_df = stream_sales_outlier_alerts(
        spark,
        write_exports(tmp_path, {SALES: sales}),
        limits=OutlierThresholds(2, Decimal(10)),
    )
    assert sorted(alerts_df.select("high_quantity", "high_dollars").collect()) == [
        (False, True),
        (True, False),
    ]


@pytest.mark.parametrize(("sound", "damaged"), [("ACME", "ACME, INC"), ("Gin", '"Gin')])
def test_stream_fails_on_malformed_record(spark, tmp_path, sound, damaged):
    # Intentionally corrupt a column that this stream does not use.
    (tmp_path / "sales.csv").write_text(
        csv_text(SALES, [make_row(SALES)]).replace(sound, damaged)
    )
    with pytest.raises(StreamingQueryException, match="sales.csv"):
        stream_monthly_sales(spark, tmp_path)


def test_long_running_stream_picks_up_new_files(spark, tmp_path, warehouse):
    def wait_for_sales_rows(expected_count):
        deadline = time.monotonic() + 120
        table = "live_monthly_sales"
        while (
            table not in warehouse.snapshot()
            or warehouse.read(table).first().sales_rows != expected_count
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    add_parquet_file(tmp_path, SALES, [make_row(SALES)])
    stream_thread = threading.Thread(
        target=stream_monthly_sales,
        args=(spark, tmp_path, warehouse, TriggerConfig(every="1 second")),
    )
    stream_thread.start()
    try:
        wait_for_sales_rows(1)
        add_parquet_file(tmp_path, SALES, [make_row(SALES)] * 2)
        wait_for_sales_rows(3)
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()
