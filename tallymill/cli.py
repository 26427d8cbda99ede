"""Command-line interface: ``python -m tallymill <area> <job> <data folder> [options]``.

Each public function in an area's modules is exposed as a job, and its parameters become CLI arguments.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tallymill.plans.cafe import queries as cafe
from tallymill.plans.importing import import_csv
from tallymill.plans.inventory import explore as inventory_explore
from tallymill.plans.inventory import queries as inventory
from tallymill.plans.layoffs import explore as layoffs_explore
from tallymill.plans.layoffs import queries as layoffs
from tallymill.plans.retail import queries as retail
from tallymill.plans.salaries import queries as salaries
from tallymill.plans.sales import explore as sales_explore
from tallymill.plans.sales import queries as sales
from tallymill.plans.titles import explore as titles_explore
from tallymill.plans.titles import queries as titles
from tallymill.session import build_session
from tallymill.streaming import queries as streams

AREAS = {
    "sales": (sales, sales_explore),
    "titles": (titles, titles_explore),
    "layoffs": (layoffs, layoffs_explore),
    "inventory": (inventory, inventory_explore),
    "salaries": (salaries,),
    "cafe": (cafe,),
    "retail": (retail,),
    "stream": (streams,),
}


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def jobs(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in ``area``, keyed by name."""
    return discover_jobs(*AREAS[area])


def add_job_subcommands(
    parser: argparse.ArgumentParser, *modules: ModuleType
) -> argparse.ArgumentParser:
    """Add a subcommand for each job in ``modules`` and return the parser."""
    job_subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(*modules).items():
        _add_job_arguments(
            job_subparsers.add_parser(name.replace("_", "-"), **_get_help_kwargs(job)),
            job,
        )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="tallymill", description="Clean and analyse business tables."
    )
    area_subparsers = parser.add_subparsers(required=True, metavar="area")
    for area, modules in AREAS.items():
        add_job_subcommands(
            area_subparsers.add_parser(area, **_get_help_kwargs(modules[0])), *modules
        )
    _add_job_arguments(
        area_subparsers.add_parser("import-csv", **_get_help_kwargs(import_csv)),
        import_csv,
    )
    return parser


def _get_help_kwargs(obj: object) -> dict[str, str]:
    text = inspect.getdoc(obj).replace("``", "")
    return {"help": text.partition("\n")[0], "description": text}


def _add_job_arguments(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    subparser.set_defaults(job=job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name)
        else:
            _add_option(subparser, parameter)
    subparser.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    subparser.add_argument(
        "--show", type=int, default=20, help="rows to print when not saving"
    )


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = next(
            member for member in get_args(param_type) if member is not NoneType
        )
    if param_type is bool:
        option_kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is Sequence:
        option_kwargs = {"nargs": "+", "type": get_args(param_type)[0]}
    else:
        option_kwargs = {"type": _day if param_type is date else param_type}
    option = "--" + parameter.name.replace("_", "-")
    subparser.add_argument(
        option, default=parameter.default, help="default: %(default)s", **option_kwargs
    )


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one job and print or save its result."""
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("save")
    n_rows = options.pop("show")
    result = job(build_session(), **options)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(n_rows, truncate=False)
