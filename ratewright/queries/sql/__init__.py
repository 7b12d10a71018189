"""Reference implementations of the queries, in DuckDB SQL over the input tables.

These definitions favour readability over scalability, and tests compare query results against them.
A file can include another as a subquery with a `$name` placeholder.
"""

from importlib.resources import files
from string import Template


def load_sql_definition(name: str) -> str:
    """Load `<name>.sql`, recursively inlining referenced definitions as subqueries."""
    template = Template(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    subqueries = {
        dependency: f"({load_sql_definition(dependency)})"
        for dependency in template.get_identifiers()
    }
    return template.substitute(subqueries)


def names() -> set[str]:
    """Return the names of all SQL definitions."""
    filenames = (file.name for file in files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in filenames if name.endswith(".sql")}
