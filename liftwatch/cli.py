"""Command-line interface: ``liftwatch <job> <data> [options]``, with one option per keyword-only job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from liftwatch.operators.units import ArmPair
from liftwatch.periods import Period, as_utc
from liftwatch.plans import (
    audience,
    estimates,
    experiments,
    ingestion,
    learning,
    monitoring,
    network,
    portfolio,
    reports,
    streams,
    validation,
)
from liftwatch.scratch import scratch_scope
from liftwatch.session import get_session
from liftwatch.sources.database import Split

_MODULES = (
    experiments,
    validation,
    portfolio,
    reports,
    audience,
    monitoring,
    ingestion,
    streams,
    estimates,
    network,
    learning,
)

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*_MODULES)


def _period(text: str) -> Period:
    first, last = text.split("..")
    return Period.days(first, last)


def _pair(text: str) -> ArmPair:
    control, treatment = text.split(",")
    return int(control), int(treatment)


def _time(text: str) -> datetime:
    return datetime.now(UTC).replace(microsecond=0) if text == "now" else as_utc(text)


def _names(text: str) -> dict[str, str]:
    return dict(entry.split("=", 1) for entry in text.split(","))


def _split(text: str) -> Split:
    column, *bounds, num_partitions = text.split(",")
    lower, upper = (
        int(bound) if bound.lstrip("-").isdigit() else date.fromisoformat(bound)
        for bound in bounds
    )
    return Split(column, lower, upper, int(num_partitions))


# argparse settings for each supported parameter type.
_OPTIONS = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": _time, "metavar": "TIME|now"},
    Period: {"type": _period, "metavar": "FIRST..LAST"},
    ArmPair: {"type": _pair, "metavar": "CONTROL,TREATMENT"},
    Sequence[ArmPair]: {"type": _pair, "nargs": "+", "metavar": "CONTROL,TREATMENT"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "*", "metavar": "DATE"},
    Split | None: {"type": _split, "metavar": "COLUMN,LOW,HIGH,READERS"},
    Mapping[str, str] | None: {"type": _names, "metavar": "DECLARED=OWN,..."},
}


def _default_help(default: object) -> str | None:
    if default is None:
        return None
    formatted = (
        ", ".join(map(str, default)) if isinstance(default, tuple) else str(default)
    )
    return f"default: {formatted.replace('%', '%%')}"


def _is_incremental(job: Callable[..., DataFrame]) -> bool:
    """Return whether this is a streaming or upsert job, which needs an explicit output directory to resume."""
    return not {"every", "cuts"}.isdisjoint(inspect.signature(job).parameters)


def build_parser(jobs: Jobs, program: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on a folder or database of tables."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        job_doc, module_doc = (
            inspect.getdoc(obj).replace("``", "")
            for obj in (job, inspect.getmodule(job))
        )
        command = commands.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc, epilog=module_doc
        )
        command.add_argument(
            "data", help="folder or catalog database that holds the tables"
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to a new folder instead of showing it",
        )
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to show"
        )
        type_hints = typing.get_type_hints(job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = f"--{parameter.name.replace('_', '-')}"
                kwargs = _OPTIONS[type_hints[parameter.name]]
                required = parameter.name == "output" and _is_incremental(job)
                help_text = _default_help(parameter.default)
                command.add_argument(
                    flag,
                    default=parameter.default,
                    required=required,
                    help=help_text,
                    **kwargs,
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, program: str = "liftwatch"
) -> None:
    parser = build_parser(jobs, program)
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("save")
    num_rows = options.pop("rows")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("liftwatch").setLevel(logging.INFO)
    with scratch_scope():
        try:
            result = jobs[job_name](get_session(f"liftwatch {job_name}"), **options)
        except (ValueError, FileNotFoundError) as error:
            parser.exit(1, f"liftwatch: {error}\n")
        if output_dir:
            result.write.parquet(output_dir)
        else:
            result.show(num_rows, truncate=False)
