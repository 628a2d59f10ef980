"""Reference SQL for the built-in queries, in DuckDB's dialect.

The statements favour readability over performance, and the tests validate the Spark queries
against them. Each statement reads views named after the input tables. Its ``-- uses:`` line
lists the CTEs in ``sql/shared`` that it depends on.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(query_name: str) -> bool:
    """Return whether the query has a reference SQL statement."""
    return (_SQL_FOLDER / f"{query_name}.sql").is_file()


def load_statement(query_name: str) -> str:
    """Load the query's reference SQL, including its shared CTEs."""
    return with_definitions(
        (_SQL_FOLDER / f"{query_name}.sql").read_text(encoding="utf-8")
    )


def with_definitions(sql: str) -> str:
    """Prepend the shared CTEs that the statement depends on."""
    ctes = [f"{name} AS (\n{body})" for name, body in _resolve_definitions(sql).items()]
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})"


def _resolve_definitions(sql: str) -> dict[str, str]:
    definitions: dict[str, str] = {}
    for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
        body = (_SQL_FOLDER / "shared" / f"{name}.sql").read_text(encoding="utf-8")
        definitions |= _resolve_definitions(body) | {name: body}
    return definitions
