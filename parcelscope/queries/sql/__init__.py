"""Reference implementations of the queries in DuckDB SQL, one file per query.

The statements are written for clarity, not for scale. They document each definition
independently of the Spark code, and the tests compare the results of the two.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def names() -> set[str]:
    """Return the names of the queries that have a SQL file."""
    filenames = (file.name for file in files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in filenames if name.endswith(".sql")}


def load_statement(name: str) -> str:
    """Load a query as a self-contained statement over views of the raw tables."""
    return inline_dependencies(_read_sql(name))


def inline_dependencies(sql: str) -> str:
    """Prepend a statement's direct and transitive ``-- uses:`` dependencies as CTEs.

    In that directive, ``name=query`` substitutes ``query`` for later references to ``name``.
    """
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _parse_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _parse_dependencies(sql: str) -> dict[str, str]:
    first_line = sql.partition("\n")[0]
    dependencies = {}
    for entry in (
        first_line.removeprefix(_USES_DIRECTIVE).split()
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    ):
        name, _, override = entry.partition("=")
        body = (
            f"{_USES_DIRECTIVE} {override}\nSELECT * FROM {override}\n"
            if override
            else _read_sql(name)
        )
        for cte_name, cte_body in (_parse_dependencies(body) | {name: body}).items():
            dependencies.setdefault(cte_name, cte_body)
    return dependencies
