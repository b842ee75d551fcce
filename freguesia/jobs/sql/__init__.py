"""Reference implementations of each job in plain DuckDB SQL, written for clarity rather than scale.

Tests compare job output with these statements. ``<module>/<job>.sql`` is a single SELECT over the raw tables,
where ``$other`` is a placeholder for the SELECT in ``other.sql``. Common subqueries are in ``shared``.
"""

from importlib import resources
from string import Template

_FILES = {
    file.name.removesuffix(".sql"): file
    for folder in resources.files(__name__).iterdir()
    if folder.is_dir()
    for file in folder.iterdir()
    if file.name.endswith(".sql")
}


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_FILES)


def expand_references(query: str) -> str:
    """Inline each ``$other`` placeholder as a subquery, so the query depends only on the raw tables."""
    template = Template(query)
    return template.substitute(
        {name: f"(\n{build_statement(name)})" for name in template.get_identifiers()}
    )


def build_statement(name: str) -> str:
    """Load the named SQL statement and expand its references into a self-contained query."""
    return expand_references(_FILES[name].read_text(encoding="utf-8"))
