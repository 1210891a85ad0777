"""Command line: run the workflow or a named job, and look into a warehouse."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tillhouse.layers import governance
from tillhouse.layers.feeds import FEEDS
from tillhouse.layers.workflow import Workflow
from tillhouse.plans import (
    access,
    buyers,
    dimension,
    estimates,
    ingestion,
    invoices,
    marts,
    predictions,
    products,
    removal,
    sales,
    streams,
    workflow,
)
from tillhouse.session import build_session
from tillhouse.sources.scratch import working_space
from tillhouse.sources.warehouse import Warehouse

LAYER_JOBS = (ingestion, dimension, invoices, marts, access, removal, workflow, streams)
ANALYSIS_JOBS = (sales, buyers, products, estimates, predictions)


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: job
        for module in (*LAYER_JOBS, *ANALYSIS_JOBS)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    with working_space():
        options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command("run", _run_workflow)
    run_parser.add_argument(
        "--landing",
        required=True,
        help="folder with the subfolders customers and invoices",
    )
    run_parser.add_argument(
        "--full-refresh",
        action="store_true",
        help="forget everything first and load all files again",
    )
    run_parser.add_argument(
        "--infer",
        action="store_true",
        help="take the bronze types from the feeds' first files",
    )
    for feed in FEEDS:
        run_parser.add_argument(
            f"--{feed.name}-hints",
            default="",
            help="types to force, such as 'CustomerID string'",
        )

    add_command("jobs", _list_jobs)
    job_parser = add_command("job", _run_job)
    job_parser.add_argument("name", choices=discover_jobs(), metavar="name")
    job_parser.add_argument(
        "--data",
        required=True,
        help="folder of input tables, or the root of a warehouse to read",
    )
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the job; lists with commas",
    )

    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument(
        "statement", help="such as 'SELECT * FROM gold_sales.sales'"
    )

    obsolete_parser = add_command("obsolete", _list_obsolete)

    for subparser in (run_parser, job_parser):
        subparser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            help="when new versions start; default: now",
        )
    for subparser in (job_parser, sql_parser):
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; default: show its first rows",
        )
    for subparser in (run_parser, job_parser, sql_parser, obsolete_parser):
        subparser.add_argument(
            "--warehouse",
            required=subparser is not job_parser,
            help="root folder of the warehouse",
        )
        subparser.add_argument(
            "--prefix",
            default="",
            help="put before the names of the warehouse's databases",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
    return parser


def _run_workflow(options: argparse.Namespace) -> None:
    """Take new landing files through bronze and silver to gold."""
    warehouse = _open_warehouse(options)
    hints = {feed.name: getattr(options, f"{feed.name}_hints") for feed in FEEDS}
    pipeline = Workflow(warehouse, options.landing, hints, options.infer)
    if options.full_refresh:
        pipeline.full_refresh(options.run_time)
    else:
        pipeline.run(options.run_time)
    for table in warehouse.layer_tables:
        print(f"{table.name}: version {table.version}")


def _list_jobs(_: argparse.Namespace) -> None:
    """List the named jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:34} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a named job."""
    job = discover_jobs()[options.name]
    parameters = inspect.signature(job).parameters
    if options.warehouse and "warehouse" not in parameters:
        raise SystemExit(f"{options.name} doesn't write to a warehouse")
    job_kwargs = (
        {"run_time": options.run_time or datetime.now(UTC)}
        if "run_time" in parameters
        else {}
    )
    for name, _, raw_value in (setting.partition("=") for setting in options.set):
        if name not in parameters:
            raise SystemExit(f"{options.name} has no argument {name}")
        job_kwargs[name] = _parsed(raw_value, parameters[name].annotation)
    if (
        options.warehouse
        and job is removal.faulty_loads_rollback
        and not {"since", "before"} <= set(job_kwargs)
    ):
        raise SystemExit("name the faulty loads with --set since=... --set before=...")
    if options.warehouse:
        job_kwargs["warehouse"] = _open_warehouse(options)
    _write_or_show(
        job(build_session(options.master), options.data, **job_kwargs), options
    )


def _parsed(raw_value: str, arg_type: type) -> object:
    """Convert a command-line value to the type annotated in the job's signature."""
    if get_origin(arg_type) is Sequence:
        return [_parsed(item, get_args(arg_type)[0]) for item in raw_value.split(",")]
    arg_type = next(iter(get_args(arg_type)), arg_type)
    return (
        arg_type.fromisoformat(raw_value)
        if arg_type in (date, datetime)
        else arg_type(raw_value)
    )


def _run_sql(options: argparse.Namespace) -> None:
    """Query the tables of a warehouse, as far as its grants, masks and row filters let you."""
    _write_or_show(
        governance.run_query(_open_warehouse(options), options.statement), options
    )


def _list_obsolete(options: argparse.Namespace) -> None:
    """List the folders of a warehouse that can be removed once no job or query is running."""
    for folder in _open_warehouse(options).obsolete_folders():
        print(folder)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(options.master), options.warehouse, options.prefix)


def _write_or_show(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
