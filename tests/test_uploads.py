"""Tests for upload validation and ingestion. All files are synthetic, and some are deliberately malformed."""

import random
from datetime import date
from decimal import Decimal

import pytest

from tests.comparing import assert_matches_sql
from tests.made_up import (
    make_edge_case_tables,
    csv_text,
    make_df,
    make_row,
    make_upload,
    write_exports,
    write_tables,
)
from tillwright.errors import CheckFailed
from tillwright.plans.uploads import applying
from tillwright.plans.uploads.applying import (
    append_uploaded_sales,
    read_archived_files,
    ingest_uploaded_sales,
    merge_into_archive,
    merge_into_dashboard,
    upload_archive_upsert,
    upload_dashboard_refresh,
)
from tillwright.plans.uploads.applying_sql import UPLOAD_ARCHIVE_UPSERT
from tillwright.plans.uploads.parsing import (
    LINES_PER_BLOCK,
    upload_prepare_sales,
    upload_validate_files,
)
from tillwright.sources.datasets import SALES, UPLOADS
from tillwright.streaming.jobs import stream_uploaded_sales

SALE = make_row(SALES)
VALID_CSV = csv_text(SALES, [SALE])


@pytest.fixture
def folder(tmp_path):
    """Source folder with two loadable sales and four uploads: two valid, one with an invalid row and one non-CSV."""
    uploads = [
        make_upload(1, SALE, SALE),
        make_upload(2, SALE, SALE | {"brand": "x"}),
        make_upload(3, SALE, file_name="a.txt"),
        make_upload(4, SALE),
    ]
    return write_tables(
        tmp_path / "tables",
        {SALES: [SALE, SALE, SALE | {"brand": None}], UPLOADS: uploads},
    )


def test_file_status_reports_first_failed_check(spark):
    cases = [
        ({"dataset": "", "file_name": None}, ("no_dataset", None, None)),
        ({"dataset": "Sales"}, ("bad_dataset", None, None)),
        ({"file_name": "", "csv_text": None}, ("no_file", None, None)),
        ({"file_name": "a.csv.gz"}, ("not_csv", None, None)),
        ({"csv_text": "\r\n\n"}, ("unreadable", None, None)),
        ({"csv_text": 'a,b\n"two\nlines",c'}, ("unreadable", None, None)),
        ({"csv_text": "a,b\n1,2,3"}, ("unreadable", None, None)),
        (
            {"csv_text": ",".join(SALES.headers[1:-1])},
            ("missing_columns", "InventoryId,VendorName", None),
        ),
        ({"csv_text": csv_text(SALES, [])}, ("no_rows", None, None)),
        (
            {"file_name": "A.CSV", "csv_text": f"\n{VALID_CSV}\nshort"},
            ("valid", None, 2),
        ),
    ]
    uploads_df = make_df(
        spark,
        UPLOADS,
        [
            make_upload(upload_id, SALE, **overrides)
            for upload_id, (overrides, _) in enumerate(cases)
        ],
    )
    results = sorted(upload_validate_files(spark, {"uploads": uploads_df}).collect())
    assert [row[1:] for row in results] == [expected for _, expected in cases]


@pytest.mark.parametrize("count", [LINES_PER_BLOCK, 2 * LINES_PER_BLOCK + 1])
def test_large_file_preserves_all_rows_in_order(spark, count):
    sales = [
        SALE | {"brand": row_no, "inventory_id": " a ", "size": " "}
        for row_no in range(1, count + 1)
    ]
    prepared_df = upload_prepare_sales(
        spark, {"uploads": make_df(spark, UPLOADS, [make_upload(1, *sales)])}
    )
    expected = [(row_no, row_no, " a ", "") for row_no in range(1, count + 1)]
    assert (
        sorted(prepared_df.select("row_no", "brand", "inventory_id", "size").collect())
        == expected
    )


def test_file_append_is_atomic_and_idempotent(spark, folder, warehouse):
    expected = [
        (1, "appended", 2, 0, 2, 4),
        (2, "bad_rows", 2, 1, 0, 4),
        (3, "bad_file", 0, 0, 0, 4),
        (4, "appended", 1, 0, 1, 5),
    ]
    for _ in range(2):
        assert (
            sorted(ingest_uploaded_sales(spark, folder, warehouse).collect())
            == expected
        )

    receipts_df = append_uploaded_sales(
        warehouse, make_df(spark, UPLOADS, [make_upload(4, SALE), make_upload(5, SALE)])
    )
    assert receipts_df.select("upload_id", "total_rows_after").collect() == [(5, 6)]
    sales = warehouse.read("sales").collect()
    assert sorted(sale.upload_id or 0 for sale in sales) == [0, 0, 1, 1, 4, 5]
    assert len({sale.sales_id for sale in sales}) == 6


def test_reads_uploads_from_per_dataset_folders(spark, tmp_path, warehouse):
    def write_upload(name, text):
        (tmp_path / "uploads" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "uploads" / name).write_text(text)

    write_upload("sales/till 1+2 é%.csv", VALID_CSV)
    write_upload("sales/notes.txt", VALID_CSV)
    write_upload("returns/a.csv", VALID_CSV)
    statuses = upload_validate_files(spark, tmp_path).collect()
    assert sorted(row.status for row in statuses) == ["bad_dataset", "not_csv", "valid"]
    assert [
        row.stored_name for row in upload_archive_upsert(spark, tmp_path).collect()
    ] == ["till 1+2 é%.csv"]
    assert stream_uploaded_sales(spark, tmp_path, warehouse).count() == 1

    write_upload("sales/till 1+2 é%.csv", VALID_CSV)
    write_upload("sales/more.csv", VALID_CSV)
    ingest_uploaded_sales(spark, write_exports(tmp_path, {SALES: [SALE]}), warehouse)
    assert stream_uploaded_sales(spark, tmp_path, warehouse).count() == 2


def test_records_receipts_for_empty_and_hidden_files(
    spark, tmp_path, warehouse, monkeypatch
):
    sales_dir = tmp_path / "uploads" / "sales"
    sales_dir.mkdir(parents=True)
    for name, text in {
        "ok.csv": VALID_CSV,
        "_monday.csv": VALID_CSV,
        "empty.csv": "",
        "_SUCCESS": "",
    }.items():
        (sales_dir / name).write_text(text)
    assert sorted(
        row.status for row in upload_validate_files(spark, tmp_path).collect()
    ) == [
        "unreadable",
        "valid",
        "valid",
    ]
    assert stream_uploaded_sales(spark, tmp_path, warehouse).count() == 2
    (sales_dir / ".tuesday.csv").write_text(VALID_CSV)
    assert stream_uploaded_sales(spark, tmp_path, warehouse).count() == 3
    assert warehouse.read("upload_receipts").count() == 4

    monkeypatch.setattr("tillwright.sources.dropped_files.MAX_HIDDEN_BYTES", 10)
    with pytest.raises(CheckFailed, match="_monday.csv"):
        upload_validate_files(spark, tmp_path)


def test_export_backfill_preserves_streamed_rows(spark, tmp_path, warehouse):
    stream_uploaded_sales(
        spark,
        write_tables(tmp_path / "earlier", {UPLOADS: [make_upload(1, SALE)]}),
        warehouse,
    )
    backfill_dir = write_tables(tmp_path / "later", {SALES: [SALE] * 5})
    for _ in range(2):
        assert ingest_uploaded_sales(spark, backfill_dir, warehouse).collect() == [
            (1, "appended", 1, 0, 1, 6)
        ]
    sales_ids = [sale.sales_id for sale in warehouse.read("sales").collect()]
    assert len(sales_ids) == len(set(sales_ids)) == 6


def test_dashboard_overflow_error_identifies_upload(spark, folder, warehouse):
    rows_before = upload_dashboard_refresh(spark, folder, warehouse).collect()
    overflow_df = make_df(
        spark,
        UPLOADS,
        [make_upload(8, SALE), make_upload(9, SALE | {"sales_quantity": 2**63 - 1})],
    )
    with pytest.raises(
        CheckFailed, match="Upload 9 takes the units of 2024-03 beyond bigint"
    ):
        merge_into_dashboard(warehouse, overflow_df)
    assert upload_dashboard_refresh(spark, folder, warehouse).collect() == rows_before


def test_append_rolls_back_on_row_count_mismatch(spark, folder, warehouse, monkeypatch):
    original_judge_uploads = applying.judge_uploads

    def drop_accepted_row(*args):
        statuses_df, accepted_df = original_judge_uploads(*args)
        return statuses_df, accepted_df.filter("row_no = 1")

    monkeypatch.setattr(applying, "judge_uploads", drop_accepted_row)
    with pytest.raises(CheckFailed, match="grew by 2 rows, not 3"):
        ingest_uploaded_sales(spark, folder, warehouse)
    assert (
        warehouse.read("sales").count() == 2
        and "upload_receipts" not in warehouse.snapshot()
    )


def test_late_arriving_rows_update_their_sales_month(spark, folder, warehouse):
    for _ in range(2):
        assert upload_dashboard_refresh(spark, folder, warehouse).collect() == [
            ("2024-03", 5, Decimal(50), 3, Decimal(30))
        ]
    late_uploads_df = make_df(
        spark,
        UPLOADS,
        [
            make_upload(4, SALE),
            make_upload(5, SALE, SALE | {"sales_date": date(2025, 1, 2)}),
        ],
    )
    expected = [
        ("2024-03", 6, Decimal(60), 4, Decimal(40)),
        ("2025-01", 1, Decimal(10), 1, Decimal(10)),
    ]
    for _ in range(2):
        assert (
            sorted(merge_into_dashboard(warehouse, late_uploads_df).collect())
            == expected
        )


def test_archive_upsert_is_independent_of_batching_order_and_duplicates(
    spark, tmp_path, warehouse
):
    uploads = make_edge_case_tables(seed=4)[UPLOADS]
    random.Random(0).shuffle(uploads)
    for batch in (uploads[:50], uploads[90:], uploads[30:100]):
        merge_into_archive(warehouse, make_df(spark, UPLOADS, batch))
    archive_df = read_archived_files(warehouse)
    assert_matches_sql(
        archive_df.drop("csv_text"),
        UPLOAD_ARCHIVE_UPSERT,
        write_tables(tmp_path / "all", {UPLOADS: uploads}),
    )
    csv_text_by_id = {upload["upload_id"]: upload["csv_text"] for upload in uploads}
    assert [
        row.csv_text == csv_text_by_id[row.upload_id] for row in archive_df.collect()
    ] == [True] * 4
