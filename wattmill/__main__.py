"""Command-line interface to list jobs, run a job, or query stored tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from wattmill.catalog import JOBS
from wattmill.plans.market import load_rules, load_scenarios
from wattmill.session import build_session, temporary_stages
from wattmill.sources.lakehouse import Lakehouse
from wattmill.streaming.sinks import register_stream_tables


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=int(text))


def _parse_requests(text: str) -> list[tuple[datetime, timedelta]]:
    pairs = [request.split("/") for request in text.split(",")]
    return [
        (datetime.fromisoformat(as_of), _parse_minutes(minutes))
        for as_of, minutes in pairs
    ]


# Job-specific options: job parameter name -> (value parser, help text).
JOB_OPTIONS = {
    "start_at": (str, "stage at which a study resumes"),
    "stop_after": (
        str,
        "stage after which a study ends; 'reports' adds all analyst reports",
    ),
    "every": (
        str,
        "interval at which a stream keeps taking new files, such as '30 seconds'",
    ),
    "horizon": (
        str,
        "age at which a stream closes an interval to late events, such as '1 day'",
    ),
    "as_of": (
        datetime.fromisoformat,
        "moment at which a board is shown, such as 2025-03-18T12:00",
    ),
    "period": (_parse_minutes, "minutes that a board looks back"),
    "requests": (
        _parse_requests,
        "moments and minutes to review, such as 2025-03-18T12:00/30,...",
    ),
    "week": (date.fromisoformat, "any day of the one week to report"),
    "rules": (load_rules, "JSON file of thresholds for prices, charge and load"),
    "scenarios": (load_scenarios, "JSON file of named sets of such thresholds"),
    "max_cut_hours_per_day": (
        int,
        "most hours of a day in which a site may cut its load",
    ),
}


def _to_cli_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_params = inspect.signature(job).parameters
    option_values = {name: getattr(options, name) for name in JOB_OPTIONS}
    job_kwargs = {
        name: value for name, value in option_values.items() if value is not None
    }
    if unsupported := [
        _to_cli_flag(name) for name in job_kwargs if name not in job_params
    ]:
        raise SystemExit(f"{options.job} does not take {' or '.join(unsupported)}")
    writes_tables = "output_dir" in job_params
    if writes_tables:
        job_kwargs["output_dir"] = options.output

    spark = build_session(options.master)
    with temporary_stages():
        result = job(spark, options.input, **job_kwargs)
        if options.output and not writes_tables:
            result = Lakehouse(spark, options.output).replace(
                f"reports.{options.job}", result
            )
        result.show(options.show, truncate=False)


def _run_sql(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    lakehouse = Lakehouse(spark, options.tables)
    lakehouse.register()
    register_stream_tables(lakehouse)
    spark.sql(options.statement).show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    spark_parser.add_argument(
        "--show", type=int, default=20, help="number of result rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="wattmill", description="Energy analytics on Spark."
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="say what each job is for").set_defaults(
        command=_list_jobs
    )

    run_parser = commands.add_parser("run", parents=[spark_parser], help="run one job")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--input", required=True, help="folder of the source tables"
    )
    run_parser.add_argument(
        "--output", help="root folder of the tables; a report goes to reports/JOB"
    )
    for parameter, (parse_value, help_text) in JOB_OPTIONS.items():
        run_parser.add_argument(
            _to_cli_flag(parameter), type=parse_value, help=help_text
        )
    run_parser.set_defaults(command=_run_job)

    sql_parser = commands.add_parser(
        "sql", parents=[spark_parser], help="query stored tables"
    )
    sql_parser.add_argument(
        "statement", help="SQL over layer.table, or layer_table for a stream's"
    )
    sql_parser.add_argument("--tables", required=True, help="root folder of the tables")
    sql_parser.set_defaults(command=_run_sql)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wattmill").setLevel(logging.INFO)
    options.command(options)


if __name__ == "__main__":
    main()
