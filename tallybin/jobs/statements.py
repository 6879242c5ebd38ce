"""Reference implementations of the jobs in plain DuckDB SQL over the source tables.

`sql/<job>.sql` uses the default settings and favors clarity over scalability. The tests compare each job's
output against it. A file declares its dependencies in a line that starts with `-- uses:`.
"""

from importlib.resources import files

SQL_DIR = files("tallybin.jobs") / "sql"
USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    return (SQL_DIR / f"{name}.sql").is_file()


def resolve_dependencies(
    name: str, resolved: dict[str, str] | None = None
) -> dict[str, str]:
    """Return the SQL for `name` and its transitive dependencies, in topological order."""
    resolved = {} if resolved is None else resolved
    if name not in resolved:
        sql = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(USES_DIRECTIVE):
                for dependency in line.removeprefix(USES_DIRECTIVE).split(","):
                    resolve_dependencies(dependency.strip(), resolved)
        resolved[name] = sql
    return resolved


def build_statement(name: str) -> str:
    """Build a single query that depends only on the source tables, registered as views of the same name."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
