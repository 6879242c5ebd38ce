"""Command-line interface: `python -m tallybin JOB --data DIR`, or `python -m tallybin` to list the jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from tallybin.jobs import (
    audit,
    bills,
    builds,
    controls,
    costs,
    forecasting,
    loading,
    models,
    monitoring,
    outcomes,
    policy,
    remediation,
    streams,
    warehouse,
)
from tallybin.session import start_session
from tallybin.settings import DEFAULTS

JOB_MODULES = (
    loading,
    warehouse,
    bills,
    audit,
    remediation,
    controls,
    forecasting,
    models,
    policy,
    monitoring,
    outcomes,
    costs,
    streams,
    builds,
)

# Job-specific options: maps each job parameter to its flag and help text.
OPTIONS = {
    "out_dir": ("--out", "folder for the tables that the job stores"),
    "schedule_dir": ("--schedule", "a stored schedule for the queue to follow"),
    "forecasts_dir": ("--forecasts", "stored weekly forecasts to monitor"),
    "model_dir": (
        "--model",
        "a folder with a stored model, to use instead of searching",
    ),
    "day": ("--day", "the day on which to retrain or score, as YYYY-MM-DD"),
    "stop_after": ("--stop-after", "the last stage of a refresh to run"),
}


def discover_jobs() -> dict[str, Callable]:
    """Return the job modules' public functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and not name.startswith("_")
        and job.__module__ == module.__name__
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallybin", description="Run an inventory analytics job on Spark."
    )
    parser.add_argument("job", nargs="?", help="the job to run; leave out to list them")
    parser.add_argument(
        "--data",
        metavar="DIR",
        help="folder that holds <table>.parquet for each source",
    )
    parser.add_argument(
        "--settings", metavar="FILE", type=Path, help="JSON file of changed settings"
    )
    parser.add_argument(
        "--result",
        metavar="DIR",
        help="new folder for the result, instead of a preview",
    )
    parser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        type=_key_and_value,
        action="append",
        default=[],
        help="a Spark setting, which overrides the recommended one",
    )
    for parameter, (flag, description) in OPTIONS.items():
        arg_type = date.fromisoformat if parameter == "day" else str
        parser.add_argument(flag, dest=parameter, type=arg_type, help=description)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser, jobs = _build_parser(), discover_jobs()
    args = parser.parse_args(argv)
    if not args.job:
        for name, job in jobs.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(f"there is no job {args.job}; run without arguments for the list")
    if not args.data:
        parser.error("--data is required")

    job = jobs[args.job]
    options = {name: getattr(args, name) for name in OPTIONS if getattr(args, name)}
    parameters = inspect.signature(job).parameters
    for name, (flag, _) in OPTIONS.items():
        if name in options and name not in parameters:
            parser.error(f"{args.job} does not take {flag}")
        if (
            name not in options
            and name in parameters
            and parameters[name].default is inspect.Parameter.empty
        ):
            parser.error(f"{args.job} needs {flag}")
    settings = DEFAULTS
    if args.settings:
        try:
            settings = settings.updated(
                json.loads(args.settings.read_text(encoding="utf-8"))
            )
        except (OSError, ValueError) as exc:
            parser.error(f"cannot use {args.settings}: {exc}")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallybin").setLevel(logging.INFO)
    result = job(
        start_session(f"tallybin {args.job}", dict(args.conf)),
        args.data,
        settings,
        **options,
    )
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=40)
