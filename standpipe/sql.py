"""DuckDB reference queries for the jobs, stored as ``.sql`` files next to each job's code.

They favour clear correctness over performance. The tests validate the Spark jobs against them.
"""

from pathlib import Path
from string import Template


def load_sql(name: str) -> str:
    """Load the statement in ``<name>.sql`` and expand its subqueries."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    return expand_subqueries(path.read_text(encoding="utf-8"))


def expand_subqueries(statement: str) -> str:
    """Replace each ``${name}`` placeholder with the subquery in ``<name>.sql``."""
    template = Template(statement)
    subqueries = {name: f"(\n{load_sql(name)})" for name in template.get_identifiers()}
    return template.safe_substitute(subqueries)
