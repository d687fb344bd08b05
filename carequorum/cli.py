"""Command-line interface."""

import argparse
import inspect
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException

from carequorum.catalog import JOBS, Job
from carequorum.plans.loading.loaders import load_file
from carequorum.plans.report.questions import COHORT_YEAR, VISIT_YEAR
from carequorum.plans.report.raw_answers import clinical_report
from carequorum.session import build_session
from carequorum.sources.filesystem import require_empty_folder
from carequorum.sources.layouts import FILE_LAYOUTS
from carequorum.sources.storage import write_table

_LAYOUTS = {layout.name: layout for layout in FILE_LAYOUTS}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="carequorum", description="Clinical analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    report = subparsers.add_parser(
        "report", help="answer the standard questions from raw files"
    )
    for name in _LAYOUTS:
        report.add_argument(
            f"--{name}", required=True, help=f"the raw {name} file or folder"
        )
    report.add_argument("--cohort-year", type=int, default=COHORT_YEAR)
    report.add_argument("--visit-year", type=int, default=VISIT_YEAR)
    report.set_defaults(command=_report)

    load = subparsers.add_parser(
        "load", help="load one raw file into a typed Parquet table"
    )
    load.add_argument("kind", choices=_LAYOUTS)
    load.add_argument("path", help="the raw file or folder")
    load.set_defaults(command=_load)

    for subparser in (report, load):
        subparser.add_argument("--output", required=True, help="a new or empty folder")
        subparser.add_argument(
            "--strict",
            dest="on_error",
            action="store_const",
            const="fail",
            default="drop",
            help="stop at a bad line instead of skipping it",
        )

    run = subparsers.add_parser(
        "run", help="run a job on a data folder; 'run --help' lists them"
    )
    _add_job_subparsers(run, JOBS.values())
    _execute(parser, argv)


def run_jobs(
    program: str, jobs: Iterable[Job], argv: Sequence[str] | None = None
) -> None:
    """Run a CLI equivalent to ``carequorum run`` for jobs outside the job registry."""
    parser = argparse.ArgumentParser(prog=program)
    _add_job_subparsers(parser, jobs)
    _execute(parser, argv)


def _add_job_subparsers(parser: argparse.ArgumentParser, jobs: Iterable[Job]) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        doc = job.__doc__
        _add_job_options(
            subparsers.add_parser(job.__name__, help=doc, description=doc), job
        )


def _execute(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except (AnalysisException, FileExistsError, SparkRuntimeException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [p for p in parameters if p.name not in ("spark", "data_dir", "output_dir")]


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the Parquet tables"
    )
    parser.add_argument(
        "--output", help="write the result here instead of showing its first rows"
    )
    for option in _get_job_options(job):
        flag = f"--{option.name.replace('_', '-')}"
        parser.add_argument(flag, type=type(option.default), default=option.default)
    parser.set_defaults(command=_run, job=job)


def _report(arguments: argparse.Namespace) -> None:
    report_df = clinical_report(
        build_session(),
        arguments.patients,
        arguments.prescriptions,
        arguments.diagnoses,
        arguments.output,
        arguments.on_error,
        arguments.cohort_year,
        arguments.visit_year,
    )
    for row in report_df.orderBy("position").collect():
        print(row.line)


def _load(arguments: argparse.Namespace) -> None:
    layout = _LAYOUTS[arguments.kind]
    df = load_file(
        build_session(), layout, arguments.path, arguments.output, arguments.on_error
    )
    print(f"Loaded {df.count()} rows into {arguments.output}")


def _run(arguments: argparse.Namespace) -> None:
    spark = build_session()
    job = arguments.job
    output = arguments.output
    options = {
        option.name: getattr(arguments, option.name) for option in _get_job_options(job)
    }
    if output is None:
        job(spark, arguments.data_dir, **options).show(truncate=60)
        return
    require_empty_folder(spark, f"{output}/result")
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = f"{output}/tables"
    write_table(job(spark, arguments.data_dir, **options), f"{output}/result")
