"""Command-line interface. See `python -m tillhouse --help`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import all_jobs, get_job_area
from tillhouse.ingest.synthetic import SyntheticExtract
from tillhouse.plans.refresh import (
    STAGE_TIMEOUT,
    STAGES,
    WAREHOUSE_TABLES,
    StageFailedError,
    refresh_with_retry,
    run_stage,
)
from tillhouse.session import build_session
from tillhouse.sources.extract import Extract
from tillhouse.sources.folders import LockHeldError
from tillhouse.sources.reports import compute_control_totals
from tillhouse.sources.tables import SchemaError
from tillhouse.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in all_jobs().items():
            print(
                f"{get_job_area(job):<12}{name:<34}{inspect.getdoc(job).splitlines()[0]}"
            )
        return
    if (
        options.command == "run"
        and options.target
        and "target" not in _get_job_parameters(options.job)
    ):
        parser.error(f"{options.job} stores no table; use --output to keep its result")
    if options.command == "stage" and (options.number == 1) != bool(options.source):
        parser.error("stage 1 needs --source, and the others read only the warehouse")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = options.action(build_session(), options)
    except StageFailedError as failure:
        raise SystemExit(
            f"{failure}: {failure.__cause__ or 'no attempt is left'}"
        ) from failure
    except (AnalysisException, LockHeldError, LookupError, SchemaError) as error:
        raise SystemExit(str(error)) from error

    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _run_refresh_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.target)
    if options.source:
        source = Extract(spark, options.source)
    else:
        source = SyntheticExtract(spark, options.as_of, options.generate)
    refresh_with_retry(
        warehouse, source, options.as_of, options.run_id, time_limit=options.time_limit
    )
    return compute_control_totals(warehouse, WAREHOUSE_TABLES).orderBy("tbl")


def _run_stage_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    stage = STAGES[options.number - 1]
    warehouse = Warehouse(spark, options.target)
    source = Extract(spark, options.source) if options.source else None
    run_stage(stage, warehouse, options.as_of, options.time_limit, source)
    return compute_control_totals(warehouse, stage.tables).orderBy("tbl")


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    cli_kwargs = {"target": options.target, "as_of": options.as_of}
    job_kwargs = {
        name: value
        for name, value in cli_kwargs.items()
        if name in _get_job_parameters(options.job)
    }
    return all_jobs()[options.job](spark, options.source, **job_kwargs)


def _run_sql_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.target)
    warehouse.register(table for table in WAREHOUSE_TABLES if warehouse.folders(table))
    return spark.sql(options.statement)


def _get_job_parameters(job_name: str) -> Sequence[str]:
    return list(inspect.signature(all_jobs()[job_name]).parameters)


def _build_parser() -> argparse.ArgumentParser:
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=40, help="rows to print without --output"
    )
    as_of_args = argparse.ArgumentParser(add_help=False, parents=[output_args])
    as_of_args.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now().replace(microsecond=0),
        help="the run time, such as 2025-06-30T12:00 (default: now)",
    )
    pipeline_args = argparse.ArgumentParser(add_help=False, parents=[as_of_args])
    pipeline_args.add_argument(
        "--target", required=True, help="the folder of the warehouse"
    )
    pipeline_args.add_argument(
        "--time-limit",
        type=lambda minutes: timedelta(minutes=float(minutes)),
        default=STAGE_TIMEOUT,
        metavar="MINUTES",
        help="end an attempt at a stage after this long (default: six hours)",
    )

    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail warehouse on PySpark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the jobs")

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[pipeline_args], help="rebuild a whole warehouse"
    )
    source_group = refresh_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="the folder of the extract")
    source_group.add_argument(
        "--generate",
        type=float,
        metavar="SCALE",
        help="generate SCALE times 100,000 raw rows",
    )
    refresh_parser.add_argument(
        "--run-id", help="resume the run with this id and this --as-of"
    )
    refresh_parser.set_defaults(action=_run_refresh_command)

    stage_parser = subparsers.add_parser(
        "stage", parents=[pipeline_args], help="run one stage of the refresh"
    )
    stage_parser.add_argument(
        "number",
        type=int,
        choices=[stage.number for stage in STAGES],
        help=", ".join(f"{stage.number}: {stage.name}" for stage in STAGES),
    )
    stage_parser.add_argument("--source", help="the folder of the extract, for stage 1")
    stage_parser.set_defaults(action=_run_stage_command)

    run_parser = subparsers.add_parser("run", parents=[as_of_args], help="run one job")
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument("--source", required=True, help="the folder of the extract")
    run_parser.add_argument(
        "--target", help="the folder of the warehouse (default: a scratch folder)"
    )
    run_parser.set_defaults(action=_run)

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_args], help="query a warehouse with Spark SQL"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--target", required=True, help="the folder of the warehouse"
    )
    sql_parser.set_defaults(action=_run_sql_command)
    return parser
