"""Command-line interface: run, backfill, audit or query the pipeline, watch a drop folder, or run any job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from freguesia.config import FlowConfig
from freguesia.export import export_tables
from freguesia.flow import STEPS, Flow
from freguesia.functions.rfv import DEFAULT_RULES
from freguesia.jobs import (
    bronze,
    gold,
    matching,
    models,
    quality,
    retention,
    silver,
    streams,
)
from freguesia.plans.predictions import DEFAULT_HORIZON
from freguesia.plans.segments import build_daily_summary
from freguesia.session import build_session
from freguesia.sources.tables import Table

_JOB_MODULES = (bronze, matching, silver, gold, quality, retention, models, streams)
_PARSERS = {int: int, int | None: int, float: float, str: str, date: date.fromisoformat}
# These jobs persist state between runs, so, like streaming jobs, they must not write to a scratch directory.
_STATEFUL_JOBS = (
    bronze.snapshot_backfill,
    bronze.ingest_catalog,
    bronze.transaction_change_feed,
    silver.customer_key_gate,
    silver.customer_upsert,
    silver.transactions_incremental_load,
    silver.customer_erasure,
    gold.rfv_incremental_merge,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def _get_configurable_params(job: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return {
        p.name: p
        for p in parameters
        if p.default is not p.empty and p.annotation in _PARSERS
    }


def _describe_job(job_name: str | None) -> str:
    if job_name is None:
        return "\n".join(
            f"{name:32}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in get_jobs().items()
        )
    job = get_jobs()[job_name]
    settings = " ".join(
        f"{name}={p.default}" for name, p in _get_configurable_params(job).items()
    )
    return f"{inspect.getdoc(job)}\n\nSettings: {settings or 'none'}"


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    Flow(spark, FlowConfig.from_file(args.config)).run(
        args.steps, args.run_id, args.since
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    cubes_df = Flow(spark, FlowConfig.from_file(args.config)).backfill(args.days)
    build_daily_summary(cubes_df).orderBy(
        "ingest_date", "n_customers", ascending=False
    ).show()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    export_tables(spark, FlowConfig.from_file(args.config), args.folder)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    Flow(spark, FlowConfig.from_file(args.config)).audit()


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    Flow(spark, FlowConfig.from_file(args.config)).watch(args.every).wait().show()


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    Flow(spark, FlowConfig.from_file(args.config)).create_views()
    _output_result(spark.sql(args.query), args)


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result_df = Table(result_df.sparkSession, args.save, args.format).replace(
            result_df
        )
    result_df.show(args.show, truncate=40)


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = get_jobs()[args.name]
    if not args.out and (job in _STATEFUL_JOBS or job.__module__ == streams.__name__):
        raise SystemExit(
            f"{args.name} keeps its state between runs; give it a folder with --out."
        )
    rules = FlowConfig.from_file(args.config).rules if args.config else DEFAULT_RULES
    as_of = args.as_of or rules.as_of
    candidate_kwargs = {
        "out_dir": args.out,
        "rules": replace(rules, as_of=as_of),
        "as_of": as_of,
        "horizon": replace(
            DEFAULT_HORIZON,
            cutoff=args.cutoff or as_of - timedelta(DEFAULT_HORIZON.days),
        ),
        "month": args.cutoff + timedelta(1) if args.cutoff else as_of - timedelta(1),
    }
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in candidate_kwargs.items() if name in job_params
    }
    param_parsers = {
        name: _PARSERS[p.annotation]
        for name, p in _get_configurable_params(job).items()
    }
    for name, _, raw_value in (setting.partition("=") for setting in args.set):
        if name not in param_parsers:
            raise SystemExit(
                f"{args.name} has no setting '{name}'; it has {sorted(param_parsers)}."
            )
        job_kwargs[name] = param_parsers[name](raw_value)
    _output_result(job(spark, args.data, **job_kwargs), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="freguesia", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    list_parser = subparsers.add_parser("list", help="list the jobs, or describe one")
    list_parser.add_argument("name", nargs="?", choices=get_jobs(), metavar="NAME")

    def add_pipeline_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument("config", help="TOML, JSON or YAML configuration")
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_pipeline_command(
        "run", _run, "run the flow from raw files to the checked cube"
    )
    run_parser.add_argument("--steps", nargs="+", choices=STEPS, default=STEPS)
    run_parser.add_argument(
        "--run-id", help="give the same id after a stop to skip the finished steps"
    )
    run_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="skip raw folders dated earlier",
    )
    backfill_parser = add_pipeline_command(
        "backfill", _backfill, "build the cubes of the landed days that have none"
    )
    backfill_parser.add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="rebuild these days instead"
    )
    add_pipeline_command(
        "audit",
        _audit,
        "check the ingest log for drift and gaps, and the landed files for damage",
    )
    watch_parser = add_pipeline_command(
        "watch", _watch, "land and log the files that appear in the raw folder"
    )
    watch_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    export_parser = add_pipeline_command(
        "export", _export, "write the landed deliveries as a data folder for the jobs"
    )
    export_parser.add_argument("folder", help="a folder that does not exist yet")
    sql_parser = add_pipeline_command(
        "sql", _sql, "query the stored silver and gold tables"
    )
    sql_parser.add_argument("query", help="Spark SQL")

    job_parser = subparsers.add_parser("job", help="run one job")
    job_parser.set_defaults(action=_job)
    job_parser.add_argument("name", choices=get_jobs(), metavar="NAME")
    job_parser.add_argument(
        "--data", required=True, help="folder with the raw or the silver tables"
    )
    job_parser.add_argument("--out", help="folder for the tables that the job keeps")
    job_parser.add_argument(
        "--config", help="configuration to take the scoring rules from"
    )
    job_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="the day that recency counts back from"
    )
    job_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="the last day that a model may learn from",
    )
    job_parser.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="settings; see 'list NAME'",
    )
    for subparser in (sql_parser, job_parser):
        subparser.add_argument(
            "--save", help="publish the result as a table in this folder"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "csv"), default="parquet"
        )
        subparser.add_argument("--show", type=int, default=20, help="rows to print")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(_describe_job(args.name))
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("freguesia").setLevel(logging.INFO)
    try:
        args.action(build_session(args.master), args)
    except (FileNotFoundError, FileExistsError) as error:
        raise SystemExit(str(error)) from error
