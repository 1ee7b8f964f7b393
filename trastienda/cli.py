"""Command-line interface: `python -m trastienda` or `spark-submit trastienda/__main__.py`."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trastienda.config import Config, load_config
from trastienda.layers.lake import Lake
from trastienda.plans.journal import RunConflictError
from trastienda.plans.nightly import TASKS, NightlyRun
from trastienda.plans.refresh import full_refresh
from trastienda.plans.reporting import alert_on_volumes
from trastienda.quality.gate import QualityGateError
from trastienda.registry import QUERIES
from trastienda.session import build_session, local_settings
from trastienda.sources.csv_files import CsvExtracts
from trastienda.sources.database import Database, load_database
from trastienda.sources.evidence import Evidence
from trastienda.sources.tables import InputTables, MissingTablesError, TableSet

MAX_DISPLAY_ROWS = 50

# Read credentials from the environment to keep them out of files and shell history.
JDBC_URL_ENV_VAR = "TRASTIENDA_JDBC_URL"
JDBC_OPTION_ENV_VARS = {
    "user": "TRASTIENDA_JDBC_USER",
    "password": "TRASTIENDA_JDBC_PASSWORD",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command; return exit code 1 on a quality gate failure, missing table or run conflict."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trastienda").setLevel(logging.INFO)
    spark = build_session(local_settings() if options.local else None)
    try:
        options.run(spark, options).show(MAX_DISPLAY_ROWS, truncate=80)
    except (QualityGateError, MissingTablesError, RunConflictError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trastienda", description="Retail data jobs on Spark."
    )
    parser.add_argument(
        "--local", action="store_true", help="tune Spark for this one machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    refresh = subparsers.add_parser(
        "refresh", help="rebuild Silver and Gold, and check them"
    )
    refresh.set_defaults(run=_run_refresh)
    nightly = subparsers.add_parser(
        "nightly", help="do the nightly run, from ingest to publication"
    )
    nightly.add_argument(
        "--run-id", help="name the run, or resume the stopped run of this name"
    )
    nightly.add_argument("--until", choices=TASKS, default=TASKS[-1], metavar="TASK")
    nightly.set_defaults(run=_run_nightly)
    load = subparsers.add_parser(
        "load-database", help="load the CSV extracts into the database"
    )
    load.set_defaults(run=_load_database)
    volumes = subparsers.add_parser(
        "volumes", help="warn of unusual volumes in the last ingest"
    )
    volumes.set_defaults(run=_check_volumes)
    for subparser in (refresh, nightly, load, volumes):
        subparser.add_argument(
            "config", type=_parse_config_arg, help="the TOML configuration"
        )
    for subparser in (refresh, nightly):
        subparser.add_argument(
            "--source", choices=("csv", "parquet", "database"), default="csv"
        )

    subparsers.add_parser("list", help="list the queries")
    query = subparsers.add_parser(
        "query", help="run one query on a folder of Parquet tables"
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="a new folder in which to store the result as Parquet"
    )
    query.add_argument(
        "--folder", help="where a job that keeps tables stores and resumes them"
    )
    query.add_argument(
        "--config",
        type=_parse_config_arg,
        help="a configuration, for its section [loads]",
    )
    query.set_defaults(run=_run_query)
    return parser


def _parse_config_arg(path: str) -> Config:
    try:
        return load_config(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return full_refresh(spark, options.config, _get_source(spark, options))


def _run_nightly(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return NightlyRun(_get_source(spark, options), options.config, options.run_id).run(
        options.until
    )


def _load_database(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    evidence = Evidence(spark, options.config.folders.evidence)
    return load_database(
        CsvExtracts.configured(spark, options.config), _get_database(spark), evidence
    )


def _check_volumes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return alert_on_volumes(Lake(spark, options.config.folders))


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = QUERIES[options.name]
    if options.folder:
        if "folder" not in inspect.signature(query).parameters:
            raise SystemExit(
                f"{options.name} takes no --folder; use --output to store its result"
            )
        query = partial(query, folder=options.folder)
    if options.config and "loads" in inspect.signature(query).parameters:
        query = partial(query, loads=options.config.loads)
    result = query(spark, options.data_dir)
    if not options.output:
        return result
    result.write.parquet(options.output)
    return spark.read.parquet(options.output)


def _get_source(spark: SparkSession, options: argparse.Namespace) -> TableSet:
    if options.source == "database":
        return _get_database(spark)
    if options.source == "parquet":
        return InputTables(spark, options.config.folders.extracts)
    return CsvExtracts.configured(spark, options.config)


def _get_database(spark: SparkSession) -> Database:
    if JDBC_URL_ENV_VAR not in os.environ:
        raise SystemExit(
            f"Set {JDBC_URL_ENV_VAR} to the address of the source database"
        )
    jdbc_options = {
        key: os.environ[name]
        for key, name in JDBC_OPTION_ENV_VARS.items()
        if name in os.environ
    }
    return Database(spark, os.environ[JDBC_URL_ENV_VAR], jdbc_options)
