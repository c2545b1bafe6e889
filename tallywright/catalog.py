"""Registry of jobs and their reference SQL definitions."""

from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

PACKAGES = (
    "plans",
    "replication",
    "loads",
    "ledgers",
    "warehouse",
    "reports",
    "dashboards",
    "quality",
    "streaming",
    "estimates",
)


def get_jobs() -> dict[str, Job]:
    """Return all jobs exported by ``PACKAGES``, keyed by name."""
    packages = [import_module(f"tallywright.{name}") for name in PACKAGES]
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def get_sql_definition(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of ``job`` with its default arguments, or None if there is none.

    The query reads the operational tables by name. It is written for clarity rather than speed, shares no code
    with the job, and serves as the reference implementation in tests.
    """
    definition_path = (
        files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    )
    if not definition_path.is_file():
        return None
    terms_path = files("tallywright") / "sql" / "business_terms.sql"
    return f"{terms_path.read_text(encoding='utf-8')}SELECT * FROM (\n{definition_path.read_text(encoding='utf-8')})"
