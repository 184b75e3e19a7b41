"""Streaming jobs. Each returns its output table after processing the available input.

No job uses a watermark, because late sales must always be counted. Replaying a micro-batch after a
failure is idempotent: aggregates are upserted as absolute values, uploads are deduplicated by ID, and
alerts are written through Spark's exactly-once file sink.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import money_total, total
from tillwright.functions.text import trim_string_columns, trim_whitespace
from tillwright.operators.totals import union_by_name, sum_by
from tillwright.plans.loads.facts import UPLOAD_ORIGIN
from tillwright.plans.reports.distribution import OutlierThresholds
from tillwright.plans.uploads.applying import append_uploaded_sales
from tillwright.sources.datasets import BEGIN_INVENTORY, PURCHASES, SALES, UPLOADS
from tillwright.sources.tables import Source, open_source, read_stream
from tillwright.sources.warehouse import Warehouse
from tillwright.streaming.running import TriggerConfig, run_stream

# Maps each stock balance column to its source dataset and column.
_STOCK_MOVEMENTS = {
    "begin_quantity": (BEGIN_INVENTORY, "on_hand"),
    "purchased_quantity": (PURCHASES, "quantity"),
    "sold_quantity": (SALES, "sales_quantity"),
}


def stream_uploaded_sales(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each incoming upload to the sales table atomically and return the uploaded rows.

    Every file gets a row in upload_receipts, including the reason if it was rejected. Empty and hidden files do
    not trigger a micro-batch; they are ingested at startup and after each batch.
    """
    warehouse = warehouse or Warehouse(spark)

    def ingest_skipped_uploads() -> None:
        if skipped_df := open_source(spark, source).overlooked_uploads():
            append_uploaded_sales(warehouse, skipped_df.dropDuplicates(["upload_id"]))

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        append_uploaded_sales(warehouse, batch_df.dropDuplicates(["upload_id"]))
        ingest_skipped_uploads()

    writer = read_stream(
        spark, source, UPLOADS, pace.files_per_batch
    ).writeStream.foreachBatch(ingest_batch)
    ingest_skipped_uploads()
    run_stream(writer, warehouse, "uploaded_sales", pace)
    sales_df = _read_table_or_empty(
        warehouse,
        SALES.loaded,
        f"upload_id bigint, row_no bigint, business_id int, {SALES.schema}",
    )
    return sales_df.filter(F.isnotnull("upload_id")).select(
        *UPLOAD_ORIGIN, "business_id", *SALES.columns
    )


def stream_monthly_sales(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update live_monthly_sales with the row count, quantity and revenue per month as sales arrive."""
    sales_df = read_stream(spark, source, SALES, pace.files_per_batch).filter(
        F.isnotnull("sales_date")
    )
    monthly_df = sales_df.groupBy(F.trunc("sales_date", "month").alias("month")).agg(
        F.count("*").alias("sales_rows"),
        total("sales_quantity").alias("sales_quantity"),
        money_total("sales_dollars").alias("sales_revenue"),
    )
    formatted_df = monthly_df.withColumn("month", F.date_format("month", "yyyy-MM"))
    return _upsert_streaming_aggregate(
        formatted_df, warehouse or Warehouse(spark), "live_monthly_sales", "month", pace
    )


def stream_sales_outlier_alerts(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = TriggerConfig(),
    limits: OutlierThresholds = OutlierThresholds(),
) -> DataFrame:
    """Append an alert to the warehouse's sales_alerts directory for each incoming sale that exceeds a threshold."""
    warehouse = warehouse or Warehouse(spark)
    outliers_df = read_stream(spark, source, SALES, pace.files_per_batch).filter(
        limits.any_exceeded()
    )
    alerts_df = outliers_df.select(
        trim_whitespace("inventory_id").alias("inventory_id"),
        "store_number",
        "brand",
        "vendor_number",
        "sales_date",
        "sales_quantity",
        "sales_dollars",
        F.coalesce(limits.exceeded("sales_quantity"), F.lit(False)).alias(
            "high_quantity"
        ),
        F.coalesce(limits.exceeded("sales_dollars"), F.lit(False)).alias(
            "high_dollars"
        ),
    )
    output_path = warehouse.folder("sales_alerts")
    run_stream(
        alerts_df.writeStream.format("parquet").option("path", output_path),
        warehouse,
        "sales_alerts",
        pace,
    )
    return spark.read.schema(alerts_df.schema).parquet(output_path)


def stream_stock_balance(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update live_stock_balance with the book quantity per inventory ID as purchases and sales arrive.

    Beginning inventory is read as a separate stream, so it enters the state store once and is not reread by later batches.
    """
    warehouse = warehouse or Warehouse(spark)
    movements_df = union_by_name(
        read_stream(spark, source, dataset, pace.files_per_batch).select(
            "inventory_id", F.col(source_col).alias(target_col)
        )
        for target_col, (dataset, source_col) in _STOCK_MOVEMENTS.items()
    )
    item_totals_df = sum_by(
        trim_string_columns(movements_df).filter(F.col("inventory_id") != ""),
        ["inventory_id"],
    )
    book_quantity = (
        F.col("begin_quantity") + F.col("purchased_quantity") - F.col("sold_quantity")
    )
    balances_df = item_totals_df.withColumn("book_quantity", book_quantity)
    return _upsert_streaming_aggregate(
        balances_df,
        warehouse,
        "live_stock_balance",
        "inventory_id",
        pace,
        large_state=True,
    )


def _upsert_streaming_aggregate(
    agg_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    key_col: str,
    pace: TriggerConfig,
    large_state: bool = False,
) -> DataFrame:
    """Run a streaming aggregation in update mode and upsert each micro-batch into a table."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with warehouse.change() as txn:
            txn.upsert(table_name, batch_df, [key_col])

    run_stream(
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        warehouse,
        table_name,
        pace,
        large_state,
    )
    return _read_table_or_empty(warehouse, table_name, agg_df.schema.toDDL())


def _read_table_or_empty(
    warehouse: Warehouse, table_name: str, schema: str
) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame if no batch has created it yet."""
    snapshot = warehouse.snapshot()
    return (
        snapshot.read(table_name)
        if table_name in snapshot
        else warehouse.spark.createDataFrame([], schema)
    )
