"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each ``<name>.sql`` file sits next to the Spark code that computes the same result. The SQL favors
simplicity over scalability, and the tests compare the output of the two implementations.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with the given name exists."""
    return name in _files()


def render_definition(name: str) -> str:
    """Render the named SQL, expanding each ``${dependency}`` to that definition as a subquery."""
    template = Template(_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            dependency: f"(\n{render_definition(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
