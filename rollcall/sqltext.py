"""Load the ``.sql`` files stored alongside the jobs, which hold equivalent DuckDB queries."""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _read_sql_file(name: str) -> str:
    return files("rollcall").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def with_views(statement: str) -> str:
    """Prepend the shared views listed on a statement's ``-- uses:`` line as CTEs."""
    uses_match = _USES_PATTERN.search(statement)
    if uses_match is None:
        return statement
    view_names = uses_match.group(1).split(", ")
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql_file(f'operators/{name}')})" for name in view_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def sql_text(name: str) -> str:
    """Return the complete SQL statement for a name such as ``plans/first_windows``."""
    return with_views(_read_sql_file(name))
