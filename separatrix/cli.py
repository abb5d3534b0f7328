"""Command-line interface: ``python -m separatrix JOB DATA_DIR [options]``.

Each job's options are derived from its function signature.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence

from separatrix.plans.accounts import classification, parameters, review, selection
from separatrix.plans.contacts import (
    comparison,
    fisher,
    levels,
    preparation,
    profile,
    separability,
)
from separatrix.plans.exports import files, lines
from separatrix.plans.leads import routing, scoring
from separatrix.plans.observations import (
    benchmarks,
    curves,
    models,
    refresh,
    risk,
    sampling,
)
from separatrix.plans.scores import decisions, offers, ranking
from separatrix.session import build_session
from separatrix.streaming import ingest, leads, monitors

_JOB_MODULES = (
    *(files, lines),
    *(profile, preparation, fisher, levels, separability, comparison),
    *(scoring, routing),
    *(parameters, classification, review, selection),
    *(sampling, benchmarks, models, refresh, risk, curves),
    *(ranking, decisions, offers),
    *(ingest, leads, monitors),
)


def discover_jobs() -> dict[str, Callable]:
    """Return the built-in jobs by name: public functions that take a ``spark`` parameter."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show its result or save it as Parquet."""
    arguments = vars(_build_parser().parse_args(argv))
    job = discover_jobs()[arguments["job"]]
    options = {
        parameter.name: _resolve_argument(parameter, arguments)
        for parameter in _get_job_parameters(job)
    }
    result = job(build_session(), **options)
    if result is None:
        return
    if arguments["save"]:
        result.write.parquet(arguments["save"])
    else:
        result.show(arguments["show"], truncate=100)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="separatrix", description="Run a ready-made job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in _get_job_parameters(job):
            if parameter.default is inspect.Parameter.empty:
                subparser.add_argument(parameter.name)
            elif dataclasses.is_dataclass(parameter.default):
                for field, default in dataclasses.asdict(parameter.default).items():
                    _add_option(subparser, field, default)
            else:
                _add_option(subparser, parameter.name, parameter.default)
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=40, help="rows to print"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    is_multi_value = isinstance(default, tuple)
    sample_value = default[0] if is_multi_value else default
    parser.add_argument(
        "--" + name.replace("_", "-"),
        type=str if sample_value is None else type(sample_value),
        nargs="+" if is_multi_value else None,
        default=default,
        help=None if default is None else "default: %(default)s",
    )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [p for p in inspect.signature(job).parameters.values() if p.name != "spark"]


def _resolve_argument(
    parameter: inspect.Parameter, arguments: dict[str, object]
) -> object:
    if dataclasses.is_dataclass(parameter.default):
        fields = {
            name: arguments[name] for name in dataclasses.asdict(parameter.default)
        }
        return dataclasses.replace(parameter.default, **fields)
    return arguments[parameter.name]
