"""Discover jobs by name and look up the equivalent SQL for their results."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from closebell import plans, streaming
from closebell.sources.lake import Lake

Job = Callable[[SparkSession, str], DataFrame]

_PREFIX = "run_"
_SHARED_RELATIONS = Path(__file__).parent / "operators" / "shared_relations.sql"

# Maps report parameter names to lake tables.
_LAKE_TABLES = {
    "prices": "stg_prices",
    "listings": "stg_tickers",
    "facts": "facts",
    "dim_ticker": "dim_ticker",
    "dim_date": "dim_date",
}


def discover_jobs() -> dict[str, Job]:
    """Return every ``run_<name>(spark, data_dir)`` function in the batch and streaming packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            jobs |= {
                name.removeprefix(_PREFIX): job
                for name, job in members.items()
                if name.startswith(_PREFIX)
            }
    return jobs


def discover_reports() -> dict[str, Callable[[Lake], DataFrame]]:
    """Return the jobs that only read staging and the star schema, keyed by name, as callables that take a lake."""
    reports = {}
    for name, job in discover_jobs().items():
        report = getattr(inspect.getmodule(job), name, None)
        if report and set(_required_parameters(report)) <= _LAKE_TABLES.keys():
            reports[name] = partial(_report_on_lake, report)
    return reports


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _report_on_lake(report: Callable[..., DataFrame], lake: Lake) -> DataFrame:
    return report(
        *(
            getattr(lake, _LAKE_TABLES[name]).read()
            for name in _required_parameters(report)
        )
    )


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring, falling back to the docstring of the function it wraps."""
    doc_source = (
        job
        if job.__doc__
        else getattr(inspect.getmodule(job), job.__name__.removeprefix(_PREFIX))
    )
    return doc_source.__doc__.splitlines()[0]


def equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query that reproduces the job's result, or None for estimates and models.

    The query is stored next to the job's module as ``<name>.sql``. It reads views named after the tables and may
    reference the shared relations.
    """
    sql_path = Path(inspect.getfile(job)).with_name(
        f"{job.__name__.removeprefix(_PREFIX)}.sql"
    )
    return prepend_shared_relations(sql_path.read_text()) if sql_path.exists() else None


def prepend_shared_relations(statement: str) -> str:
    """Prepend the shared relation definitions to a SQL statement."""
    return f"{_SHARED_RELATIONS.read_text()}SELECT * FROM (\n{statement})"
