"""Run a job, and show or store the table that it returns."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from featureline.errors import NotFoundError, SchemaError, WriteConflictError
from featureline.plans.catalog import Job, all_jobs
from featureline.session import build_session

_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def duration(text: str) -> timedelta:
    """Parse a duration such as 500ms, 15s, 5m, 1h or 90d."""
    match = re.fullmatch(rf"(\d+(?:\.\d+)?)({'|'.join(_DURATION_UNITS)})", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: float(match[1])})


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp (UTC unless it has an offset), `now`, or a relative time such as `now-15m`."""
    if text == "now" or text.startswith("now-"):
        timestamp = datetime.now(UTC) - duration(text[len("now-") :] or "0s")
    else:
        timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def integers(text: str) -> tuple[int, ...]:
    """Parse comma-separated integers such as 128,64."""
    return tuple(int(part) for part in text.split(","))


_ARGUMENT_PARSERS: dict[Any, Callable[[str], Any]] = {
    timedelta: duration,
    datetime: utc_time,
    date: date.fromisoformat,
    Sequence[int]: integers,
}


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type, options = parameter.annotation, {}
    if get_origin(arg_type) is UnionType:
        (arg_type,) = set(get_args(arg_type)) - {NoneType}
    if arg_type not in _ARGUMENT_PARSERS and get_origin(arg_type) is Sequence:
        (arg_type,), options["nargs"] = get_args(arg_type), "+"
    options |= (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": _ARGUMENT_PARSERS.get(arg_type, arg_type)}
    )

    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is not parameter.empty:
        help_text = (
            None
            if parameter.default is None or "nargs" in options
            else f"default: {parameter.default}"
        )
        parser.add_argument(flag, default=parameter.default, help=help_text, **options)
    elif parameter.kind is parameter.KEYWORD_ONLY:
        parser.add_argument(flag, required=True, **options)
    else:
        parser.add_argument(parameter.name, **options)


def _add_command(subparsers: Any, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        _add_parameter(parser, parameter)
    parser.add_argument(
        "--output",
        help="store the returned table as Parquet in this new folder instead of showing it",
    )
    parser.set_defaults(job=job)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the credit scoring jobs."""
    parser = argparse.ArgumentParser(prog="featureline", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        _add_command(subparsers, name, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = arguments.pop("job")
    output_path = arguments.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("featureline").setLevel(logging.INFO)

    try:
        result_df = job(build_session(f"featureline {job.__name__}"), **arguments)
    except (NotFoundError, SchemaError, WriteConflictError) as error:
        raise SystemExit(f"{job.__name__}: {error}") from error
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
