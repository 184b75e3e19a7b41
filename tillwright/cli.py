"""Command-line interface for listing jobs, running a job and showing warehouse table locations."""

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.catalog import JOB_MODULES, Job, all_jobs, jobs_in, get_job_summary
from tillwright.errors import CheckFailed, ConcurrentChange, MissingInput
from tillwright.operators.audit import require
from tillwright.operators.leaderboards import tie_break_order
from tillwright.reporting import log
from tillwright.session import build_session
from tillwright.sources import files
from tillwright.sources.csv_files import write_csv
from tillwright.sources.database import SqlDatabase
from tillwright.sources.tables import Folder
from tillwright.sources.warehouse import Warehouse

# Job parameters that are set through dedicated CLI options rather than --set.
_LOCATION_OPTIONS = ("warehouse", "business_id", "database")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the CLI and return 0 on success, or 1 on a validation failure, write conflict or missing input.

    Invalid arguments exit with status 2 before Spark starts.
    """
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_jobs()
        return 0
    if args.command == "tables":
        warehouse = Warehouse(
            spark or build_session(args.master), args.warehouse, args.business_id
        )
        _print_tables(warehouse, args.superseded)
        return 0

    try:
        job = _resolve_job(args)
        settings = parse_job_settings(job, args.set)
    except ValueError as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        _run_job(spark or build_session(args.master), job, args, settings)
    except (CheckFailed, ConcurrentChange, MissingInput) as exc:
        print(f"{args.job} stopped: {exc}", file=sys.stderr)
        return 1
    return 0


def parse_job_settings(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` or ``name.field=value`` into keyword arguments, casting each to its default's type."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default is not parameter.empty and name not in _LOCATION_OPTIONS
    }
    settings: dict[str, Any] = {}
    for assignment in assignments:
        key, _, raw_value = assignment.partition("=")
        name, _, field = key.partition(".")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no setting {name}; it has: {', '.join(defaults) or 'none'}"
            )
        current = settings.get(name, defaults[name])
        try:
            settings[name] = (
                _override_field(current, field, raw_value)
                if field
                else _cast_like_default(current, raw_value)
            )
        except (
            ArithmeticError,
            AttributeError,
            KeyError,
            TypeError,
            ValueError,
        ) as exc:
            raise ValueError(f"cannot apply {assignment} to {current!r}") from exc
    return settings


def _override_field(setting: Any, field: str, raw_value: str) -> Any:
    """Return a copy of a mapping of counts with one entry set, or of a dataclass with one field replaced."""
    if isinstance(setting, Mapping):
        return {**setting, field: int(raw_value)}
    return dataclasses.replace(
        setting, **{field: _cast_like_default(getattr(setting, field), raw_value)}
    )


def _cast_like_default(default: Any, raw_value: str) -> Any:
    if dataclasses.is_dataclass(default) or isinstance(default, Mapping):
        raise TypeError("name one of its parts")
    if isinstance(default, bool):
        return {"true": True, "false": False}[raw_value.lower()]
    if isinstance(default, date):
        return date.fromisoformat(raw_value)
    if isinstance(default, tuple):
        return tuple(
            _cast_like_default(default[0], item) for item in raw_value.split(",")
        )
    return raw_value if default is None else type(default)(raw_value)


def _resolve_job(args: argparse.Namespace) -> Job:
    job = all_jobs().get(args.job)
    if job is None:
        raise ValueError(f"unknown job {args.job}; see the list command")
    if args.from_warehouse and not args.warehouse:
        raise ValueError("--from-warehouse needs --warehouse")
    if (
        args.from_database or "database" in inspect.signature(job).parameters
    ) and not args.database:
        raise ValueError("this needs --database")
    return job


def _run_job(
    spark: SparkSession, job: Job, args: argparse.Namespace, settings: dict[str, Any]
) -> None:
    output_path = args.csv or args.parquet
    require(
        not (output_path and files.exists(spark, output_path)),
        f"{output_path} exists already",
    )
    locations = {
        "warehouse": Warehouse(spark, args.warehouse, args.business_id),
        "business_id": args.business_id,
    }
    if args.database:
        properties = (
            json.loads(args.database_properties.read_text())
            if args.database_properties
            else {}
        )
        locations["database"] = SqlDatabase(
            spark, args.database, properties, args.business_id
        )
    if args.source:
        source = Folder(spark, args.source.rstrip("/"), args.multiline_csv)
    else:
        source = locations["warehouse" if args.from_warehouse else "database"]

    job_params = inspect.signature(job).parameters
    result_df = job(
        spark,
        source,
        **{name: value for name, value in locations.items() if name in job_params},
        **settings,
    )
    _output_result(result_df, args)


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.where:
        df = df.filter(args.where)
    if args.highest or args.lowest:
        df = df.orderBy(*map(F.desc, args.highest), *tie_break_order(args.lowest))
    if args.csv:
        write_csv(df, args.csv)
    elif args.parquet:
        df.write.parquet(args.parquet)
    else:
        df.show(args.rows, truncate=60)


def _print_jobs() -> None:
    for area in JOB_MODULES:
        print(f"\n{area}")
        for name, job in jobs_in(area).items():
            print(f"  {name:<37}{get_job_summary(job)}")


def _print_tables(warehouse: Warehouse, superseded: bool) -> None:
    snapshot = warehouse.snapshot()
    table_lines = [
        f"{name}\t{path}"
        for name in sorted(snapshot.tables)
        for path in snapshot.paths(name)
    ]
    for line in warehouse.superseded_folders() if superseded else table_lines:
        print(line)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--business-id", type=int, default=1, help="whose tables to use; 1 by default"
    )
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(
        prog="tillwright", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what they do")

    tables_parser = subparsers.add_parser(
        "tables",
        parents=[common_parser],
        help="list a warehouse's tables and their folders",
    )
    tables_parser.add_argument("--warehouse", metavar="FOLDER", required=True)
    tables_parser.add_argument(
        "--superseded",
        action="store_true",
        help="list the folders that no table uses instead",
    )

    run_parser = subparsers.add_parser("run", parents=[common_parser], help="run a job")
    run_parser.add_argument("job")
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source",
        metavar="FOLDER",
        help="read CSV exports or Parquet tables from this folder",
    )
    source_group.add_argument(
        "--from-warehouse",
        action="store_true",
        help="read the loaded tables of the warehouse",
    )
    source_group.add_argument(
        "--from-database",
        action="store_true",
        help="read the tables of the SQL database",
    )
    run_parser.add_argument(
        "--multiline-csv",
        action="store_true",
        help="let a stream read line breaks in quoted CSV cells",
    )
    run_parser.add_argument(
        "--warehouse",
        metavar="FOLDER",
        help="where tables are published; without it they are not kept",
    )
    run_parser.add_argument("--database", metavar="JDBC_URL")
    run_parser.add_argument(
        "--database-properties",
        metavar="FILE",
        type=Path,
        help="JSON with user, password and the like",
    )
    run_parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        action="append",
        default=[],
        help="such as horizon=6",
    )
    run_parser.add_argument(
        "--where",
        metavar="CONDITION",
        help="keep the result rows that satisfy this SQL condition",
    )
    run_parser.add_argument(
        "--highest",
        metavar="COLUMN",
        nargs="+",
        default=[],
        help="sort the result, highest first",
    )
    run_parser.add_argument(
        "--lowest",
        metavar="COLUMN",
        nargs="+",
        default=[],
        help="sort it, or its ties, lowest first",
    )
    output_group = run_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--csv", metavar="FOLDER", help="write the result to this new folder"
    )
    output_group.add_argument(
        "--parquet", metavar="FOLDER", help="write the result to this new folder"
    )
    run_parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to show when the result is not written",
    )
    return parser
