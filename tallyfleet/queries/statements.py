"""Reference SQL (DuckDB dialect) for independently verifying query results.

Each statement is a file in `sql/`, named for what it computes. It selects from the input tables
and from other statements, declared as dependencies on its first line: `-- uses: name, alias=name`.
"""

from importlib.resources import files

USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether a reference SQL file exists for the query."""
    return _get_sql_path(name).is_file()


def load_statement(name: str) -> str:
    """Load a statement with its dependencies inlined as CTEs, ready to run on the input tables."""
    sql = _get_sql_path(name).read_text(encoding="utf-8")
    if not sql.startswith(USES_DIRECTIVE):
        return sql
    header, body = sql.split("\n", 1)
    dependencies = (
        entry.strip().split("=")
        for entry in header.removeprefix(USES_DIRECTIVE).split(",")
    )
    ctes = ",\n".join(
        f"{parts[0]} AS (\n{load_statement(parts[-1])})" for parts in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"


def _get_sql_path(name: str):
    return files(__package__) / "sql" / f"{name}.sql"
