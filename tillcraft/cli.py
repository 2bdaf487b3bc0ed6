"""Command-line interface: ``python -m tillcraft <job> --source <folder> [--target <folder>] [options]``.

Every public function with the signature ``(spark, source, ...)`` in the ``plans`` and ``streaming`` packages is
exposed as a subcommand, with its parameters as options.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import UTC, date, datetime
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from tillcraft import plans, streaming
from tillcraft.errors import CheckFailed, Refused
from tillcraft.plans.model.terms import POLICIES, Policy
from tillcraft.session import build_session

Job = Callable[..., DataFrame]


def get_jobs() -> dict[str, Job]:
    """Return all retail queries and jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs |= discover_jobs(importlib.import_module(module.name))
    return dict(sorted(jobs.items()))


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` with the signature ``(spark, source, ...)``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run a job from ``offered`` (default: the retail jobs), then preview the result or write it as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tillcraft", description="Run a query or job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in (offered or get_jobs()).items():
        doc = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(
                name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
            ),
            job,
        )
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillcraft").setLevel(logging.INFO)

    try:
        result_df = args["job"](
            build_session(), args["source"], **_build_job_kwargs(args["job"], args)
        )
    except (Refused, CheckFailed) as exc:
        parser.exit(1, f"{type(exc).__name__}: {exc}\n")
    if args["output"]:
        result_df.write.parquet(args["output"])
    else:
        result_df.show(args["show"], truncate=False)


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "--source",
        required=True,
        help="a folder of tables, or the target of an earlier job",
    )
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        help="how many rows to print if there is no --output",
    )
    for name, kind, default in _get_job_parameters(job):
        if kind is Policy:
            parser.add_argument(
                "--policy", choices=POLICIES, help="the set of thresholds to start from"
            )
        if is_dataclass(kind):
            for field in fields(kind):
                _add_option(parser, field.name, field.type, field.default)
        else:
            _add_option(parser, name, kind, default)


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    kind = _unwrap_optional(kind)
    is_collection = get_origin(kind) in (Sequence, Mapping)
    element_type = (
        Mapping
        if get_origin(kind) is Mapping
        else get_args(kind)[0] if is_collection else kind
    )
    converters = {
        date: date.fromisoformat,
        datetime: _instant,
        Mapping: lambda text: text.split("=", 1),
    }
    required = default is inspect.Parameter.empty
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=converters.get(element_type, element_type),
        nargs="+" if is_collection else None,
        required=required,
        help=None if required else f"default: {default}",
    )


def _build_job_kwargs(job: Job, args: Mapping[str, Any]) -> dict[str, Any]:
    """Build the job's keyword arguments from the parsed command-line options."""
    args = {name: value for name, value in args.items() if value is not None}
    kwargs = {}
    for name, kind, default in _get_job_parameters(job):
        if is_dataclass(kind):
            base_config = POLICIES[args[name]] if name in args else default
            kwargs[name] = replace(
                base_config,
                **{f.name: args[f.name] for f in fields(kind) if f.name in args},
            )
        elif name in args:
            kwargs[name] = (
                dict(args[name])
                if get_origin(_unwrap_optional(kind)) is Mapping
                else args[name]
            )
    return kwargs


def _get_job_parameters(job: Job) -> list[tuple[str, Any, Any]]:
    """Return the name, type and default of each parameter after ``spark`` and ``source``."""
    hints = get_type_hints(job)
    return [
        (name, hints[name], parameter.default)
        for name, parameter in inspect.signature(job).parameters.items()
    ][2:]


def _unwrap_optional(kind: Any) -> Any:
    return get_args(kind)[0] if isinstance(kind, UnionType) else kind


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
