"""Test the dashboard serving layer. All accounts and rows are synthetic."""

import pytest
from tests.made_up import add_parquet_file, make_row, make_upload, write_exports
from tillwright.plans.serving import end_to_end
from tillwright.plans.serving.dashboards import owner_dashboard_lists
from tillwright.plans.serving.end_to_end import warehouse_to_dashboard
from tillwright.plans.serving.portal import (
    vendor_portal_metrics,
    vendor_portal_recommendations,
    vendor_portal_serving,
)
from tillwright.sources.datasets import EXPORTS, SALES, UPLOADS


def test_dashboard_pipeline_resumes_after_failure_and_loads_uploads_incrementally(
    spark, tmp_path, warehouse, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    def run_and_collect_revenues():
        totals_df = (
            warehouse_to_dashboard(spark, input_dir, warehouse)
            .groupBy("table_name")
            .sum("sales_revenue")
        )
        return sorted(revenue or 0 for _, revenue in totals_df.collect())

    exports = {dataset: [make_row(dataset)] for dataset in EXPORTS} | {
        SALES: [make_row(SALES), make_row(SALES, brand=None)]
    }
    input_dir = write_exports(tmp_path / "exports", exports)
    add_parquet_file(
        input_dir,
        UPLOADS,
        [
            make_upload(1, make_row(SALES)),
            make_upload(2, make_row(SALES), make_row(SALES, brand=None)),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "publish_together", raise_interrupted)
        warehouse_to_dashboard(spark, input_dir, warehouse)
    initial_sales_paths = warehouse.snapshot().paths("sales")
    assert run_and_collect_revenues() == [0] + [20] * 5

    add_parquet_file(input_dir, UPLOADS, [make_upload(3, make_row(SALES))])
    assert run_and_collect_revenues() == [0] + [30] * 5
    assert warehouse.snapshot().paths("sales")[:-1] == initial_sales_paths
