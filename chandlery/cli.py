"""Command-line interface: `python -m chandlery JOB SOURCE [options]`."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from chandlery.registry import PACKAGES, discover_jobs
from chandlery.session import build_session


def _parse_option_value(text: str) -> object:
    """Parse a value as JSON (number, boolean, list or mapping), falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def build_parser(packages: Sequence[str] = PACKAGES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword parameter of the job."""
    parser = argparse.ArgumentParser(
        prog="chandlery", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs(packages).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="the folder with the input tables")
        subparser.add_argument(
            "--output", help="write the result to this new folder, not the screen"
        )
        subparser.add_argument(
            "--format", default="parquet", choices=("parquet", "csv", "json")
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            is_list = isinstance(parameter.default, tuple)
            is_string = is_list or parameter.annotation in (str, str | None)
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                nargs="*" if is_list else None,
                type=str if is_string else _parse_option_value,
                default=parameter.default,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None, packages: Sequence[str] = PACKAGES) -> None:
    """Parse the command-line arguments and run the requested job from `packages`."""
    options = vars(build_parser(packages).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    output_format = options.pop("format")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("chandlery").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output:
        result.write.option("header", True).save(output, format=output_format)
    else:
        result.show(truncate=40)
