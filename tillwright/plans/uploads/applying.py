"""Apply uploads to the sales table, the dashboard's monthly totals and the archive.

Each target records its processed upload ids in the same transaction that applies them. Processing is therefore
idempotent, and uploads may arrive in any batches and in any order.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.errors import CheckFailed
from tillwright.functions.arithmetic import MONEY_TYPE, total
from tillwright.functions.columns import first_match
from tillwright.operators.audit import collect_metrics, require
from tillwright.operators.lineage import checkpoint_reliably
from tillwright.operators.lookups import join_null_safe
from tillwright.operators.ranking import with_running_total
from tillwright.operators.sieve import prefilter_by_hash
from tillwright.operators.totals import union_by_name, sum_by
from tillwright.plans.ledgers import SALES_LEDGER, monthly_totals
from tillwright.plans.loads.facts import UPLOAD_ORIGIN, UPLOAD_RECEIPTS, stage_facts
from tillwright.plans.loads.rules import SALES_RULES
from tillwright.plans.resuming import RunInputs, publish_if_stale
from tillwright.plans.uploads.parsing import (
    is_sales_upload,
    sales_lines,
    validate_files,
)
from tillwright.sources.datasets import SALES, UPLOADS
from tillwright.sources.tables import Source, read_table
from tillwright.sources.warehouse import Transaction, Warehouse

DASHBOARD_TOTALS = "dashboard_monthly_sales"
ARCHIVE = "upload_archive"
ARCHIVE_CONTENTS = "upload_archive_contents"

# Sum quantities as decimals so that a bigint overflow can be traced to the upload that caused it.
_ADDED = SALES_LEDGER.plus(
    sales_quantity="sum(CAST(sales_quantity AS decimal(20, 0)))",
    added_rows="count(*)",
    added_revenue="sum(sales_dollars)",
)


class ValidatedUploads(NamedTuple):
    verdicts: DataFrame
    accepted_rows: DataFrame


def judge_uploads(uploads: DataFrame, business_id: int) -> ValidatedUploads:
    """Parse each file once and accept the sales files in which every row is valid.

    ``verdicts`` has one row per file, with ``reject_reason`` (null if accepted), ``uploaded_rows`` and ``invalid_rows``.
    """
    lines = checkpoint_reliably(sales_lines(uploads, business_id))
    file_stats = lines.groupBy("upload_id", "uploaded_at", "dataset", "status").agg(
        F.count("row_no").alias("uploaded_rows"),
        F.count_if(F.isnotnull("row_no") & ~F.col("row_valid")).alias("invalid_rows"),
    )
    reject_rules = [
        (F.col("status") != "valid", F.col("status")),
        (~is_sales_upload(), "not_sales"),
        (F.col("invalid_rows") > 0, "bad_rows"),
    ]
    results = checkpoint_reliably(
        file_stats.withColumn("reject_reason", first_match(reject_rules)).drop("status")
    )
    rejected_ids = results.filter(F.isnotnull("reject_reason")).select("upload_id")
    accepted = join_null_safe(lines, rejected_ids, ["upload_id"], "left_anti")
    return ValidatedUploads(
        results, accepted.select("business_id", *SALES.columns, *UPLOAD_ORIGIN)
    )


def append_uploaded_sales(
    warehouse: Warehouse, uploads: DataFrame, dry_run: bool = False
) -> DataFrame:
    """Atomically append each new upload to the sales table and return one receipt per upload.

    Commits only if the number of appended rows matches the receipts. A ``dry_run`` never commits.
    Existing sales are not scanned, so the cost depends only on the uploads.
    """
    with warehouse.change() as txn:
        results, accepted = judge_uploads(
            _filter_new_uploads(uploads, txn, UPLOAD_RECEIPTS), warehouse.business_id
        )
        receipts = _build_receipts(results, _get_sales_table_stats(txn)["row_count"])
        return receipts if dry_run else _append_with_audit(txn, receipts, accepted)


def ingest_uploaded_sales(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Atomically append each sales upload to the sales table and return all receipts.

    If the sales export is not loaded yet, it is first backfilled ahead of any rows added by the upload stream.
    A ``dry_run`` returns the receipts that the new uploads would get, without modifying the warehouse.
    """
    warehouse = warehouse or Warehouse(spark)
    if SALES_RULES.rejected_table not in warehouse.snapshot():
        warehouse = (
            Warehouse(spark, business_id=warehouse.business_id)
            if dry_run
            else warehouse
        )
        _backfill_sales_export(warehouse, source)
    new_receipts = append_uploaded_sales(
        warehouse, read_table(spark, source, UPLOADS).filter(is_sales_upload()), dry_run
    )
    receipts = (
        new_receipts
        if dry_run
        else warehouse.read(UPLOAD_RECEIPTS).filter(is_sales_upload())
    )
    return receipts.select(
        "upload_id",
        "outcome",
        "uploaded_rows",
        "invalid_rows",
        "inserted_rows",
        "total_rows_after",
    )


def merge_into_dashboard(warehouse: Warehouse, uploads: DataFrame) -> DataFrame:
    """Aggregate the accepted rows of new uploads by sales month and add them to the stored totals."""
    processed_table = f"{DASHBOARD_TOTALS}_uploads"
    quantity = F.col("sales_quantity")
    with warehouse.change() as txn:
        stored_totals = txn.read(DASHBOARD_TOTALS)
        new_uploads = _filter_new_uploads(
            uploads.filter(is_sales_upload()), txn, processed_table
        )
        results, accepted = judge_uploads(new_uploads, warehouse.business_id)
        added_totals = monthly_totals(accepted, _ADDED, "sales_date")
        merged = sum_by(union_by_name([stored_totals, added_totals]), ["month"])
        totals = txn.replace(
            DASHBOARD_TOTALS,
            merged.withColumn("sales_quantity", quantity.try_cast("bigint")),
        )
        if overflow_months := [
            row.month for row in totals.filter(quantity.isNull()).collect()
        ]:
            overflow_rows = accepted.filter(
                F.date_format("sales_date", "yyyy-MM").isin(overflow_months)
            )
            (upload_id,) = overflow_rows.agg(
                F.max_by("upload_id", F.abs(quantity.cast("double")))
            ).first()
            raise CheckFailed(
                f"Upload {upload_id} takes the units of {', '.join(overflow_months)} beyond bigint; withdraw it"
            )
        txn.append(processed_table, results.select("upload_id"))
        return totals


def upload_dashboard_refresh(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the dashboard's monthly totals to match a full recompute of valid sales plus accepted uploads.

    The sales export is re-aggregated only when it has changed; otherwise only new uploads are read.
    """
    warehouse = warehouse or Warehouse(spark)

    def rebuild_totals(txn: Transaction) -> None:
        valid_sales = read_table(spark, source, SALES).filter(
            ~SALES_RULES.lacks_required()
        )
        base = txn.replace(
            f"{DASHBOARD_TOTALS}_base",
            monthly_totals(valid_sales, SALES_LEDGER, "sales_date"),
        )
        zero_columns = {
            "added_rows": F.lit(0).cast("bigint"),
            "added_revenue": F.lit(0).cast(MONEY_TYPE),
        }
        txn.replace(DASHBOARD_TOTALS, base.withColumns(zero_columns))
        txn.withdraw(f"{DASHBOARD_TOTALS}_uploads")

    publish_if_stale(
        warehouse,
        [f"{DASHBOARD_TOTALS}_base"],
        RunInputs(warehouse, source).stamp([SALES]),
        rebuild_totals,
    )
    return merge_into_dashboard(warehouse, read_table(spark, source, UPLOADS))


def merge_into_archive(warehouse: Warehouse, uploads: DataFrame) -> DataFrame:
    """Archive each new valid file and its ``csv_text`` by file name, unless a later upload has the same name.

    File contents are appended once; only the narrow index table is upserted. Returns the index.
    """
    processed_table = f"{ARCHIVE}_uploads"
    version_columns = ("upload_id", "uploaded_at", "dataset", "data_rows")
    with warehouse.change() as txn:
        new_uploads = _filter_new_uploads(uploads, txn, processed_table).withColumn(
            "stored_name", F.substring_index("file_name", "/", -1)
        )
        valid_files = validate_files(new_uploads).filter(F.col("status") == "valid")
        candidates = [
            valid_files.select(
                "stored_name", *version_columns, F.lit(1).alias("versions")
            )
        ]
        if ARCHIVE in txn:
            names = new_uploads.select("stored_name").distinct()
            candidates.append(txn.read(ARCHIVE).join(names, "stored_name", "left_semi"))
        latest = F.max_by(
            F.struct(*version_columns), F.struct("uploaded_at", "upload_id")
        ).alias("latest")
        latest_files = (
            union_by_name(candidates)
            .groupBy("stored_name")
            .agg(latest, F.sum("versions").alias("versions"))
        )
        latest_files = txn.upsert(
            ARCHIVE,
            latest_files.select("stored_name", "latest.*", "versions"),
            ["stored_name"],
        )
        contents = new_uploads.join(latest_files, "upload_id", "left_semi")
        txn.append(
            ARCHIVE_CONTENTS, contents.select("stored_name", "upload_id", "csv_text")
        )
        txn.append(processed_table, new_uploads.select("upload_id"))
    return txn.read(ARCHIVE)


def read_archived_files(warehouse: Warehouse) -> DataFrame:
    """Return the archive index joined with the current ``csv_text`` for each file name."""
    snapshot = warehouse.snapshot()
    return snapshot.read(ARCHIVE).join(
        snapshot.read(ARCHIVE_CONTENTS), ["stored_name", "upload_id"]
    )


def upload_archive_upsert(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest valid upload for each file name and return the archive index.

    Contents are stored as table rows, which avoids creating millions of small files and ensures that an
    uploaded file name is never used as a path.
    """
    return merge_into_archive(
        warehouse or Warehouse(spark), read_table(spark, source, UPLOADS)
    )


def _get_sales_table_stats(txn: Transaction) -> dict[str, int]:
    return (
        txn.tables[SALES.loaded].notes
        if SALES.loaded in txn
        else {"row_count": 0, "last_id": 0}
    )


def _append_with_audit(
    txn: Transaction, receipts: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Append receipts and their sales rows, failing unless the row counts reconcile. Returns the written receipts."""
    prior_stats = _get_sales_table_stats(txn)
    receipts = txn.append(UPLOAD_RECEIPTS, receipts)
    sales_id = F.monotonically_increasing_id() + prior_stats["last_id"] + 1
    appended = txn.append(
        SALES.loaded, accepted.select(sales_id.alias("sales_id"), "*")
    )
    metrics = collect_metrics(
        receipts.agg(total("inserted_rows").alias("promised")),
        appended.agg(F.count("*").alias("added"), F.max("sales_id").alias("last_id")),
    )
    require(
        metrics["added"] == metrics["promised"],
        f"Sales grew by {metrics['added']} rows, not {metrics['promised']}",
    )
    last_id = metrics["last_id"] or prior_stats["last_id"]
    txn.note(
        SALES.loaded,
        row_count=prior_stats["row_count"] + metrics["added"],
        last_id=last_id,
    )
    return receipts


def _backfill_sales_export(warehouse: Warehouse, source: Source) -> None:
    """Load the sales export, then re-append any existing uploads as if the export had been loaded first."""
    with warehouse.change() as txn:
        existing_dfs = [
            txn.read(name)
            for name in (UPLOAD_RECEIPTS, SALES.loaded)
            if UPLOAD_RECEIPTS in txn
        ]
        stage_facts(txn, RunInputs(warehouse, source), SALES_RULES)
        if existing_dfs:
            receipts, sales = existing_dfs
            rows_after = (
                F.col("total_rows_after") + _get_sales_table_stats(txn)["row_count"]
            )
            _append_with_audit(
                txn,
                receipts.withColumn("total_rows_after", rows_after),
                sales.drop("sales_id"),
            )


def _filter_new_uploads(
    uploads: DataFrame, txn: Transaction, processed_table: str
) -> DataFrame:
    """Return uploads not in ``processed_table``, which is read only within their id range and is never shuffled."""
    if processed_table not in txn:
        return uploads
    min_id, max_id = uploads.agg(F.min("upload_id"), F.max("upload_id")).first()
    processed_ids = (
        txn.read(processed_table)
        .select("upload_id")
        .filter(F.col("upload_id").between(min_id, max_id))
    )
    return uploads.join(
        prefilter_by_hash(processed_ids, uploads, "upload_id"), "upload_id", "left_anti"
    )


def _build_receipts(validation_results: DataFrame, rows_before: int) -> DataFrame:
    reason = F.col("reject_reason")
    receipts = validation_results.withColumns(
        {
            "outcome": first_match(
                [(reason.isNull(), "appended"), (reason == "bad_rows", "bad_rows")],
                "bad_file",
            ),
            "inserted_rows": F.when(reason.isNull(), F.col("uploaded_rows")).otherwise(
                0
            ),
        }
    )
    with_totals = with_running_total(
        receipts, ["uploaded_at", "upload_id"], "inserted_rows", "total_rows_after"
    )
    return with_totals.withColumn(
        "total_rows_after", F.col("total_rows_after") + rows_before
    )
