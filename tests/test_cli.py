"""Tests for the command-line interface. All data is synthetic."""

import inspect

import pytest

from tests.made_up import make_row, write_exports
from tillwright.catalog import all_jobs
from tillwright.cli import main
from tillwright.sources.datasets import SALES


def test_list_includes_every_job_and_each_has_a_docstring(capsys):
    assert main(["list"]) == 0
    output = capsys.readouterr().out
    assert all(
        f"  {name} " in output and inspect.getdoc(job)
        for name, job in all_jobs().items()
    )


@pytest.mark.parametrize(
    "arguments",
    [
        "no_such_job --source x",
        "sales_forecast --source x --set months=3",
        "sales_forecast --source x --set horizon=soon",
        "sales_outliers --source x --set limits=3",
        "load_sales --source x --set warehouse=y",
        "monthly_sales --from-warehouse",
        "sql_database_sync --source x",
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(["run", *arguments.split()])
    assert exc_info.value.code == 2


def test_load_then_report_from_warehouse(spark, tmp_path, capsys):
    exports_dir = write_exports(
        tmp_path / "exports", {SALES: [make_row(SALES), make_row(SALES, brand=None)]}
    )
    warehouse_args = f"--warehouse {tmp_path}/warehouse --business-id 7"

    assert (
        main(
            f"run load_sales --source {exports_dir} {warehouse_args} --set strict=true".split(),
            spark,
        )
        == 1
    )
    assert "1 rows were rejected" in capsys.readouterr().err
    assert (
        main(f"run load_sales --source {exports_dir} {warehouse_args}".split(), spark)
        == 0
    )
    assert (
        main(
            f"run monthly_sales --from-warehouse {warehouse_args} --csv {tmp_path}/out".split(),
            spark,
        )
        == 0
    )
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert part_file.read_text() == "month,units_sold,sales_amount\n2024-03,1,10.00\n"
    assert (
        main(
            f"run monthly_sales --from-warehouse {warehouse_args} --csv {tmp_path}/out".split(),
            spark,
        )
        == 1
    )


def test_tables_command_lists_readable_parquet_paths(spark, warehouse, capsys):
    for row_count in (1, 2):
        with warehouse.change() as txn:
            txn.replace("numbers", spark.range(row_count))

    assert main(["tables", "--warehouse", warehouse.root], spark) == 0
    name, path = capsys.readouterr().out.split()
    assert (name, spark.read.parquet(path).count()) == ("numbers", 2)
    assert main(["tables", "--warehouse", warehouse.root, "--superseded"], spark) == 0
    assert spark.read.parquet(*capsys.readouterr().out.split()).count() == 1


def test_run_filters_sorts_and_limits_results(spark, tmp_path, capsys):
    sales = [
        make_row(SALES, vendor_number=number, sales_quantity=units)
        for number, units in enumerate((5, 9, 7, 7), 1)
    ]
    arguments = f"run vendor_sales --source {write_exports(tmp_path, {SALES: sales})} --where units_sold<9 --rows 2"
    assert (
        main(f"{arguments} --highest units_sold --lowest vendor_number".split(), spark)
        == 0
    )
    vendor_numbers = [
        line.split("|")[1].strip()
        for line in capsys.readouterr().out.splitlines()
        if "ACME" in line
    ]
    assert vendor_numbers == ["3", "4"]
