"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

import leadmill
from leadmill.jobs import FILE_JOBS, JOBS
from leadmill.session import build_session
from leadmill.sources.answers import land_answers

_OPTION_TYPES = {
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    int: {"type": int},
    float: {"type": float},
    int | None: {"type": int},
    bool: {"action": "store_true"},
    str: {},
    str | None: {},
    Sequence[str]: {"nargs": "+"},
}
_COMMANDS = JOBS | FILE_JOBS


def build_parser(jobs: Mapping[str, Callable] = _COMMANDS) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common_parser.add_argument(
        "--conf", action="append", default=[], metavar="KEY=VALUE"
    )

    parser = argparse.ArgumentParser(prog="leadmill", description=leadmill.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    land_parser = subparsers.add_parser(
        "land", parents=[common_parser], help=_get_docstring_summary(land_answers)
    )
    land_parser.add_argument("raw_dir", help="folder of saved CRM answers")
    land_parser.add_argument("data_dir", help="new folder for the landed tables")

    for name, job in jobs.items():
        job_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job),
        )
        input_description = "CSV exports" if name in FILE_JOBS else "landed tables"
        job_parser.add_argument("data_dir", help=f"folder of {input_description}")
        job_parser.add_argument(
            "--output", help="new folder for the result; else it is shown"
        )
        for parameter in _get_job_options(job):
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_OPTION_TYPES[parameter.annotation],
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = _COMMANDS
) -> None:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("leadmill").setLevel(logging.INFO)
    spark = build_session(args.master, dict(item.split("=", 1) for item in args.conf))
    if args.command == "land":
        land_answers(spark, args.raw_dir, args.data_dir)
        return

    job = jobs[args.command]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    result_df = job(spark, args.data_dir, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0]


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]
