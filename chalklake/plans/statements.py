"""Load the DuckDB reference queries in the `sql` directory, which define each job's expected output.

The queries favour clarity over scalability and read input tables by name. Tests validate the
Spark jobs against them. A `${name}` placeholder expands to the named statement as a subquery.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load a SQL statement by name, recursively expanding placeholders into subqueries."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
