"""Reference SQL for the reports, in DuckDB's dialect.

Each ``<report>.sql`` file in ``plans/sql`` states what one report returns
over views named after the tables (``advertisement``, ``flats``, ``city``,
``settlement_type``).  The test suite runs them with DuckDB and compares the
results with the Spark reports.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGE = "listing_analytics.plans.sql"


def statement(name: str) -> str:
    return resources.files(SQL_PACKAGE).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(
        entry.name[: -len(".sql")]
        for entry in resources.files(SQL_PACKAGE).iterdir()
        if entry.name.endswith(".sql")
    )


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in names()}
