"""Look up jobs and their reference SQL queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files
from string import Template
from types import ModuleType

from pyspark.sql import DataFrame

from burstwatch.plans import (
    detection,
    ingest,
    investigation,
    labelling,
    monitoring,
    reporting,
    state,
    streams,
    tuning,
)

JOB_MODULES = (
    streams,
    ingest,
    detection,
    labelling,
    state,
    monitoring,
    tuning,
    reporting,
    investigation,
)

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def all_jobs() -> dict[str, Job]:
    """Return the jobs from all job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in get_module_jobs(module).items()
    }


def load_reference_sql() -> dict[str, str]:
    """Load the DuckDB reference query for each job that has one, to run against table views."""
    queries = (
        query
        for module in JOB_MODULES
        for query in _read_sql_files(files(module)).items()
    )
    return {name: expand_subqueries(sql) for name, sql in queries}


def expand_subqueries(sql: str) -> str:
    """Recursively replace each ``$name`` with the subquery in ``subqueries/name.sql``."""
    subqueries = _read_sql_files(files(__package__) / "subqueries")
    while (expanded := Template(sql).safe_substitute(subqueries)) != sql:
        sql = expanded
    return sql


def _read_sql_files(directory) -> dict[str, str]:
    paths = (
        path
        for path in sorted(directory.iterdir(), key=str)
        if path.name.endswith(".sql")
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }
