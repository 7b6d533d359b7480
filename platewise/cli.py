"""Command-line interface: ``platewise list``, ``run``, ``load``, ``sql`` and ``superseded``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from platewise.jobs import JOBS
from platewise.plans.ingest import LOADS
from platewise.session import build_session
from platewise.sources.catalog import register_views
from platewise.sources.jdbc import Database
from platewise.sources.tables import StoredTable
from platewise.streaming.review_tables import get_or_create_silver_table

# Read the password from the environment to keep it out of process lists and shell history.
PASSWORD_ENV_VAR = "PLATEWISE_DB_PASSWORD"

# How to parse a job parameter, keyed by the type of its default value.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    str: {},
    type(None): {},
}
_LOADS_BY_SOURCE = {load.source: load for load in LOADS}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("platewise").setLevel(logging.INFO)
    options.action(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="platewise")
    commands = parser.add_subparsers(required=True)
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--save", metavar="PATH", help="write the result to this new folder"
    )

    commands.add_parser("list", help="name and describe all jobs").set_defaults(
        action=_list
    )

    jobs = commands.add_parser("run", help="run a job").add_subparsers(
        metavar="JOB", required=True
    )
    for name, job in JOBS.items():
        run = jobs.add_parser(name, parents=[output], description=inspect.getdoc(job))
        run.add_argument("data_dir", help="folder of the input tables")
        for parameter, default in _get_job_parameters(job).items():
            flag = "--" + parameter.replace("_", "-")
            kwargs = _ARGPARSE_KWARGS_BY_TYPE[type(default)]
            run.add_argument(
                flag, default=default, help="default: %(default)s", **kwargs
            )
        run.set_defaults(action=_run, job=job)

    load = commands.add_parser("load", help="merge a source table into a bronze table")
    load.add_argument("kind", choices=_LOADS_BY_SOURCE)
    load.add_argument(
        "source", help="path or catalog name; with --url, a table of the database"
    )
    load.add_argument("target", help="path or catalog name; created if absent")
    load.add_argument(
        "--url", help=f"JDBC address; the password is read from ${PASSWORD_ENV_VAR}"
    )
    load.add_argument("--user", default="")
    load.add_argument(
        "--slices", type=int, default=8, help="parallel database connections"
    )
    load.add_argument(
        "--slice-by", default="id", help="an evenly spread number or time column"
    )
    load.add_argument(
        "--nulls-match", action="store_true", help="let null equal null in the key"
    )
    load.set_defaults(action=_load)

    sql = commands.add_parser(
        "sql", parents=[output], help="query a folder's stored tables"
    )
    sql.add_argument("folder")
    sql.add_argument(
        "query", help="Spark SQL, in which the tables go by their folder names"
    )
    sql.set_defaults(action=_sql)

    superseded = commands.add_parser(
        "superseded", help="list a table's folders that can expire"
    )
    superseded.add_argument("table", help="path of a stored table")
    superseded.set_defaults(action=_superseded)
    return parser


def _get_job_parameters(job: Callable) -> dict[str, object]:
    """Return the names and defaults of the optional job parameters that the CLI can parse."""
    parameters = inspect.signature(job).parameters.values()
    return {
        p.name: p.default
        for p in parameters
        if type(p.default) in _ARGPARSE_KWARGS_BY_TYPE
    }


def _list(options: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = options.job
    parameters = {name: getattr(options, name) for name in _get_job_parameters(job)}
    _write_or_show(
        job(build_session(job.__name__), options.data_dir, **parameters), options.save
    )


def _load(options: argparse.Namespace) -> None:
    spark = build_session(f"load_{options.kind}")
    load = replace(_LOADS_BY_SOURCE[options.kind], nulls_match=options.nulls_match)
    if options.url:
        database = Database(
            options.url, options.user, os.environ.get(PASSWORD_ENV_VAR, "")
        )
        partition_options = {"slices": options.slices, "slice_by": options.slice_by}
        load.run_from_database(
            spark, database, options.source, options.target, **partition_options
        )
    else:
        load.run(spark, options.source, options.target)


def _sql(options: argparse.Namespace) -> None:
    spark = build_session()
    register_views(spark, options.folder)
    if StoredTable.exists(spark, silver_path := f"{options.folder}/reviews_silver"):
        get_or_create_silver_table(spark, silver_path).read().createOrReplaceTempView(
            "reviews_silver"
        )
    _write_or_show(spark.sql(options.query), options.save)


def _superseded(options: argparse.Namespace) -> None:
    for location in StoredTable(build_session(), options.table).superseded():
        print(location)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)
