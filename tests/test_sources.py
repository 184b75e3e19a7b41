"""Test CSV exports and the warehouse. All file contents are synthetic, and some are intentionally corrupted."""

from datetime import date
from decimal import Decimal

import pytest

from tests.comparing import assert_same_rows, executed_plan
from tests.made_up import (
    BYTE_ORDER_MARK,
    make_edge_case_tables,
    csv_text,
    make_df,
    make_row,
    write_exports,
)
from tillwright.errors import CheckFailed, ConcurrentChange, MissingInput
from tillwright.sources import files
from tillwright.sources.csv_files import write_csv
from tillwright.sources.datasets import INVOICES, PRICE_LIST, SALES
from tillwright.sources.tables import Folder, read_table
from tillwright.sources.warehouse import MAX_DATA_DIRS, Warehouse
from tillwright.streaming.jobs import stream_sales_outlier_alerts


def numbers(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "n int")


def read_stored_values(warehouse, table_name):
    return sorted(row.n for row in warehouse.read(table_name).collect())


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_export_columns_are_resolved_by_name(spark, tmp_path, multiline):
    sale = make_row(
        SALES,
        description=' A, "B" ',
        sales_quantity="2.0",
        sales_price="n/a",
        sales_date="3/9/2024",
        size=None,
    )
    headers = [*reversed(SALES.headers), "Till", "", "brand", "Store"]
    (tmp_path / "sales.csv").write_text(
        BYTE_ORDER_MARK + csv_text(SALES, [sale], headers, lineterminator="\r\n")
    )
    rows = read_table(spark, Folder(spark, str(tmp_path), multiline), SALES).collect()
    expected = sale | {
        "sales_quantity": 2,
        "sales_price": None,
        "sales_date": date(2024, 3, 9),
    }
    assert [row.asDict() for row in rows] == [expected]


def test_errors_name_missing_files_and_columns(spark, tmp_path):
    with pytest.raises(MissingInput, match="sales.csv"):
        read_table(spark, tmp_path, SALES)
    (tmp_path / "sales.csv").write_text(
        csv_text(SALES, [], ["store", *SALES.headers[2:]])
    )
    with pytest.raises(CheckFailed, match="InventoryId, Store"):
        read_table(spark, tmp_path, SALES)
    with pytest.raises(CheckFailed, match="brand"):
        read_table(spark, {SALES.table: make_df(spark, SALES, []).drop("brand")}, SALES)


def test_parquet_read_requires_all_columns_and_widens_types(spark, tmp_path):
    sales_df = make_df(spark, SALES, [make_row(SALES)])
    sales_df.withColumnRenamed("sales_dollars", "dollars").write.parquet(
        f"{tmp_path}/renamed/raw_sales.parquet"
    )
    with pytest.raises(CheckFailed, match="sales_dollars"):
        read_table(spark, tmp_path / "renamed", SALES)
    sales_df.withColumn("brand", sales_df.brand.cast("int")).write.parquet(
        f"{tmp_path}/narrow/raw_sales.parquet"
    )
    widened_df = read_table(spark, tmp_path / "narrow", SALES)
    assert (widened_df.dtypes, widened_df.collect()) == (
        sales_df.dtypes,
        sales_df.collect(),
    )


def test_read_fails_on_part_file_with_mismatched_header(spark, tmp_path):
    (tmp_path / "sales.csv").mkdir()
    (tmp_path / "sales.csv" / "1.csv").write_text(csv_text(SALES, [make_row(SALES)]))
    (tmp_path / "sales.csv" / "2.csv").write_text(
        csv_text(SALES, [make_row(SALES)], SALES.headers[::-1])
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_table(spark, tmp_path, SALES).collect()


def test_price_list_preserves_row_order_across_splits(spark, tmp_path, with_settings):
    with_settings({"spark.sql.files.maxPartitionBytes": "5000"})
    write_exports(
        tmp_path,
        {
            PRICE_LIST: [
                make_row(PRICE_LIST, brand=-line_no) for line_no in range(1, 2001)
            ]
        },
    )
    entries = read_table(spark, tmp_path, PRICE_LIST).collect()
    assert sorted((entry.line_no, entry.brand) for entry in entries) == [
        (line_no, -line_no) for line_no in range(1, 2001)
    ]


@pytest.mark.parametrize(
    "dataset", [SALES, INVOICES], ids=lambda dataset: dataset.export
)
def test_csv_round_trip_preserves_values(spark, tmp_path, dataset):
    df = make_df(
        spark,
        dataset,
        [
            *make_edge_case_tables(seed=2)[dataset],
            make_row(dataset, vendor_name="\x00"),
        ],
    )
    write_csv(df.toDF(*dataset.headers), f"{tmp_path}/{dataset.export}.csv")
    assert_same_rows(
        read_table(
            spark, Folder(spark, str(tmp_path), multiline_csv=True), dataset
        ).collect(),
        df.collect(),
    )


def test_fingerprint_changes_when_part_file_is_rewritten(spark, tmp_path):
    (tmp_path / "part.csv").write_text("1")
    original_fingerprint = files.fingerprint_paths(spark, [str(tmp_path)])
    assert files.fingerprint_paths(spark, [str(tmp_path)]) == original_fingerprint
    (tmp_path / "part.csv").write_text("2")
    assert files.fingerprint_paths(spark, [str(tmp_path)]) != original_fingerprint


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    assert files.create_text(spark, f"{tmp_path}/a", "first é")
    assert not files.create_text(spark, f"{tmp_path}/a", "second")
    assert files.read_text(spark, f"{tmp_path}/a") == "first é"


def test_transactions_are_atomic(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace("a", numbers(spark, 1))
        assert "a" not in warehouse.snapshot()
    old_snapshot_df = warehouse.read("a")

    with pytest.raises(CheckFailed), warehouse.change() as txn:
        txn.replace("a", numbers(spark, 2))
        txn.replace("b", numbers(spark, 2))
        raise CheckFailed("stopped")
    assert read_stored_values(warehouse, "a") == [1]
    with pytest.raises(MissingInput):
        warehouse.read("b")

    with warehouse.change() as txn:
        txn.replace("a", numbers(spark, 3))
        txn.append("a", numbers(spark, 4))
    assert read_stored_values(Warehouse(spark, warehouse.root), "a") == [3, 4]
    assert old_snapshot_df.collect() == [(1,)]


def test_tables_are_isolated_by_business(spark, warehouse):
    other_warehouse = Warehouse(spark, warehouse.root, business_id=2)
    for business_warehouse in (warehouse, other_warehouse):
        with business_warehouse.change() as txn:
            txn.replace("a", numbers(spark, business_warehouse.business_id))
    assert (
        read_stored_values(warehouse, "a"),
        read_stored_values(other_warehouse, "a"),
    ) == ([1], [2])


def test_concurrent_transactions_conflict_only_on_same_table(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.root)
    with warehouse.change() as outer_txn, other_writer.change() as inner_txn:
        outer_txn.replace("a", numbers(spark, 1))
        inner_txn.replace("b", numbers(spark, 2))
    with pytest.raises(
        ConcurrentChange, match="a"
    ), warehouse.change() as outer_txn, other_writer.change() as inner_txn:
        outer_txn.append("a", numbers(spark, 3))
        inner_txn.append("a", numbers(spark, 4))
    assert (read_stored_values(warehouse, "a"), read_stored_values(warehouse, "b")) == (
        [1, 4],
        [2],
    )


def test_append_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(CheckFailed, match="cannot take"), warehouse.change() as txn:
        txn.replace("a", numbers(spark, 1))
        txn.append("a", spark.createDataFrame([(Decimal(1),)], "n decimal(5,2)"))


def test_upserts_keep_latest_row_and_stay_within_data_dir_limit(spark, warehouse):
    expected = {}
    for step in range(MAX_DATA_DIRS + 3):
        updates = {step: step, None: step, step // 2: -step}
        expected |= updates
        with warehouse.change() as txn:
            txn.upsert(
                "a",
                spark.createDataFrame(list(updates.items()), "key int, n int"),
                ["key"],
            )
    assert_same_rows(warehouse.read("a").collect(), list(expected.items()))
    assert len(warehouse.snapshot().paths("a")) <= MAX_DATA_DIRS


def test_small_writes_do_not_rewrite_or_shuffle_large_table(spark, warehouse):
    large_df = spark.range(200_000).selectExpr("id AS key", "hash(id) AS n")
    with warehouse.change() as txn:
        txn.append("appended", large_df)
        txn.upsert("upserted", large_df, ["key"])
    base_paths = {name: txn.paths(name)[0] for name in ("appended", "upserted")}
    for step in range(30):
        with warehouse.change() as txn:
            txn.append("appended", spark.sql(f"SELECT {step}L AS key, 0 AS n"))
            txn.upsert(
                "upserted",
                spark.sql(f"SELECT {step % 20}L AS key, {step} AS n"),
                ["key"],
            )
        for name, base_path in base_paths.items():
            assert (
                txn.paths(name)[0] == base_path
                and len(txn.paths(name)) <= MAX_DATA_DIRS
            )

    upserted_df = warehouse.read("upserted")
    assert (warehouse.read("appended").count(), upserted_df.count()) == (
        200_030,
        200_000,
    )
    assert [row.n for row in upserted_df.orderBy("key").take(20)] == [
        *range(20, 30),
        *range(10, 20),
    ]
    assert "BroadcastHashJoin" in executed_plan(upserted_df)


def test_empty_append_adds_no_data_dir(spark, warehouse):
    for values in ([1], []):
        with warehouse.change() as txn:
            txn.append("a", numbers(spark, *values))
    assert len(warehouse.snapshot().paths("a")) == 1


def test_compaction_preserves_rows_and_metadata(spark, warehouse):
    with warehouse.change() as txn:
        for value in (1, 1, 2):
            txn.append("a", numbers(spark, value))
        txn.note("a", row_count=3)
        txn.compact("a")
    table = warehouse.snapshot().tables["a"]
    assert (read_stored_values(warehouse, "a"), len(table.folders), table.notes) == (
        [1, 1, 2],
        1,
        {"row_count": 3},
    )
