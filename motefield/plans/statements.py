"""Load the DuckDB SQL statements that define each query's expected result."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files
from string import Template


def load_expected_sql(query: Callable) -> str | None:
    """Load the SQL file named after a query function from its package's ``sql`` directory, or return None if absent."""
    return load_statement(query.__module__.rpartition(".")[0], query.__name__)


def load_statement(package: str, name: str) -> str | None:
    """Load a statement from a package's ``sql`` directory, or return None if absent.

    Each ``$name`` placeholder is replaced with the shared fragment ``plans/sql/name.sql``.
    """
    if (
        not package
        or not (sql_file := files(package) / "sql" / f"{name}.sql").is_file()
    ):
        return None
    fragments = {
        fragment_file.name.removesuffix(".sql"): fragment_file.read_text(
            encoding="utf-8"
        ).strip()
        for fragment_file in (files(__package__) / "sql").iterdir()
    }
    return Template(sql_file.read_text(encoding="utf-8")).safe_substitute(fragments)
