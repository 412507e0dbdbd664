"""Command-line interface for jobs: `JOB --data-dir DIR --out-dir DIR [options]`."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from tarn.session import build_session
from tarn.sources.store import OutputFolder

# argparse settings by parameter annotation. Parameters of other types can only be set from Python.
OPTION_TYPES = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    Sequence[float]: {"nargs": "+", "type": float},
    date: {"type": date.fromisoformat},
}
DIRECTORY_OPTIONS = {
    "data_dir": "the folder of the input tables",
    "out_dir": "the folder for everything that the job writes",
}


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tarn", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for dir_option, help_text in DIRECTORY_OPTIONS.items():
            subparser.add_argument(
                _to_cli_flag(dir_option), required=True, help=help_text
            )
        for param in inspect.signature(job).parameters.values():
            if param.name not in DIRECTORY_OPTIONS and param.annotation in OPTION_TYPES:
                subparser.add_argument(
                    _to_cli_flag(param.name),
                    default=param.default,
                    help="default: %(default)s",
                    **OPTION_TYPES[param.annotation],
                )
    return parser


def main(jobs: Mapping[str, Callable], argv: Sequence[str] | None = None) -> None:
    """Run the selected job, write its result under `results/`, and print the output path."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job, spark = jobs[options["job"]], build_session()
    job_params = inspect.signature(job).parameters
    result = job(
        spark, **{name: value for name, value in options.items() if name in job_params}
    )
    print(
        OutputFolder(spark, options["out_dir"]).write(
            f"results/{options['job']}", result
        )
    )
